"""Conventional (signed) order flow: buy volume minus sell volume, per instrument."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.functions.sides import BUY, SELL, side_is
from tradeflow.functions.time import US_PER_HOUR, US_PER_MS, floor_to
from tradeflow.operators.series import assign_tiers, running_sum, running_sum_zscore
from tradeflow.plans.ticks import TICK_US
from tradeflow.sources.tables import table

SIGNED_FLOW_COLUMNS = ["exchange", "symbol", "tick_time", "buy_volume", "sell_volume", "delta", "cvd", "cum_volume"]


def signed_flow_ticks(trades: DataFrame) -> DataFrame:
    """Per (exchange, symbol, millisecond): buy and sell volume (0 when none) and their difference."""
    t = trades.where(F.col("timestamp").isNotNull() & F.col("amount").isNotNull())
    g = t.groupBy("exchange", "symbol", floor_to("timestamp", US_PER_MS).alias(TICK_US)).agg(
        F.coalesce(F.sum(F.when(side_is("side", BUY), F.col("amount"))), F.lit(0.0)).alias("buy_volume"),
        F.coalesce(F.sum(F.when(side_is("side", SELL), F.col("amount"))), F.lit(0.0)).alias("sell_volume"))
    return g.withColumn("delta", F.col("buy_volume") - F.col("sell_volume"))


def signed_volume_cvd_from_ticks(ticks: DataFrame) -> DataFrame:
    """Running delta (the CVD) and running traded volume per instrument, in tick order."""
    t = ticks.withColumn("__traded", F.col("buy_volume") + F.col("sell_volume"))
    summed = running_sum(t, {"cvd": "delta", "cum_volume": "__traded"}, TICK_US, ["exchange", "symbol"],
                         block=US_PER_HOUR)
    return summed.select("exchange", "symbol", F.timestamp_micros(F.col(TICK_US)).alias("tick_time"),
                         "buy_volume", "sell_volume", "delta", "cvd", "cum_volume")


def signed_volume_cvd(trades: DataFrame) -> DataFrame:
    """Trades to the conventional per-instrument CVD."""
    return signed_volume_cvd_from_ticks(signed_flow_ticks(trades))


def signed_volume_cvd_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conventional CVD per venue instrument."""
    return signed_volume_cvd(table(spark, tables_dir, "market_trades"))


SIGNED_VOLUME_CVD_SQL = """
WITH g AS (
  SELECT exchange, symbol, "timestamp" - ((("timestamp" % 1000) + 1000) % 1000) AS tick_us,
         coalesce(sum(amount) FILTER (WHERE side = 'buy'), 0) AS buy_volume,
         coalesce(sum(amount) FILTER (WHERE side = 'sell'), 0) AS sell_volume
  FROM market_trades WHERE "timestamp" IS NOT NULL AND amount IS NOT NULL GROUP BY 1, 2, 3
)
SELECT exchange, symbol, make_timestamp(tick_us) AS tick_time, buy_volume, sell_volume,
       buy_volume - sell_volume AS delta,
       sum(buy_volume - sell_volume) OVER w AS cvd, sum(buy_volume + sell_volume) OVER w AS cum_volume
FROM g WINDOW w AS (PARTITION BY exchange, symbol ORDER BY tick_us)
"""


VOLUME_SIGNED_COLUMNS = ["tier", "tick_time", "volume", "buy_volume", "sell_volume", "delta", "cum_volume", "cvd",
                         "cvd_z"]


def volume_signed_tiered_cvd(trades: DataFrame) -> DataFrame:
    """Tiered CVD whose delta is the tick's buy volume minus its sell volume.

    Ticks pool all trades of a UTC millisecond and take the original volume
    tiers; other sides count in neither buy nor sell volume.  Running sums and
    the z-score are per tier in tick order, as in the flagship.
    """
    t = trades.where(F.col("timestamp").isNotNull())
    g = t.groupBy(floor_to("timestamp", US_PER_MS).alias(TICK_US)).agg(
        F.sum("amount").alias("volume"),
        F.coalesce(F.sum(F.when(side_is("side", BUY), F.col("amount"))), F.lit(0.0)).alias("buy_volume"),
        F.coalesce(F.sum(F.when(side_is("side", SELL), F.col("amount"))), F.lit(0.0)).alias("sell_volume"))
    g = g.withColumn("tier", assign_tiers("volume")).where(F.col("tier").isNotNull())
    g = g.withColumn("delta", F.col("buy_volume") - F.col("sell_volume"))
    s = running_sum_zscore(g, {"cum_volume": "volume", "cvd": "delta"}, TICK_US, ["tier"], "cvd", "cvd_z")
    return s.select("tier", F.timestamp_micros(F.col(TICK_US)).alias("tick_time"), *VOLUME_SIGNED_COLUMNS[2:])


def volume_signed_tiered_cvd_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per original volume tier, the running buy-minus-sell volume of its ticks."""
    return volume_signed_tiered_cvd(table(spark, tables_dir, "market_trades"))


VOLUME_SIGNED_TIERED_CVD_SQL = """
WITH g AS (
  SELECT "timestamp" - ((("timestamp" % 1000) + 1000) % 1000) AS tick_us, sum(amount) AS volume,
         coalesce(sum(amount) FILTER (WHERE side = 'buy'), 0) AS buy_volume,
         coalesce(sum(amount) FILTER (WHERE side = 'sell'), 0) AS sell_volume
  FROM market_trades WHERE "timestamp" IS NOT NULL GROUP BY 1
), t AS (
  SELECT *, CASE WHEN volume < 1 THEN 1 WHEN volume >= 1 AND volume < 5 THEN 2
                 WHEN volume >= 5 AND volume < 10 THEN 3 WHEN volume > 10 THEN 4 END AS tier,
         buy_volume - sell_volume AS delta
  FROM g
), s AS (
  SELECT *, sum(volume) OVER w AS cum_volume, sum(delta) OVER w AS cvd FROM t WHERE tier IS NOT NULL
  WINDOW w AS (PARTITION BY tier ORDER BY tick_us)
)
SELECT CAST(tier AS INTEGER) AS tier, make_timestamp(tick_us) AS tick_time, volume, buy_volume, sell_volume, delta,
       cum_volume, cvd,
       CASE WHEN min(cvd) OVER p < max(cvd) OVER p THEN (cvd - avg(cvd) OVER p) / stddev_samp(cvd) OVER p END AS cvd_z
FROM s WINDOW p AS (PARTITION BY tier)
"""
