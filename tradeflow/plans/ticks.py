"""Trades to ticks and bars.

A tick is every trade of one UTC millisecond (per series key, if any).  One
``groupBy`` computes all tick metrics in a single shuffle with map-side
partial aggregation, so a hot millisecond or instrument is pre-reduced in
each input partition before anything moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.functions.sides import BUY, SELL, encode_side, notional, side_is
from tradeflow.functions.time import epoch_us_to_ms, floor_to, minute_start, US_PER_MINUTE, US_PER_MS
from tradeflow.operators.series import align_series
from tradeflow.plans.rules import AS_WRITTEN, TierRules
from tradeflow.sources.tables import run_dir, table

TICK_US = "tick_us"


def cast_numerics(df: DataFrame) -> DataFrame:
    """Cast price and amount to double; text that is no number becomes null."""
    return df.withColumns({"price": F.col("price").try_cast("double"), "amount": F.col("amount").try_cast("double")})


def tick_bars(trades: DataFrame, keys: Sequence[str] = (), rules: TierRules = AS_WRITTEN,
              time_us: str = "timestamp") -> DataFrame:
    """One row per (keys, millisecond) with volume, mean price, notional and side sum.

    Rows with a null time are dropped.  ``volume`` sums amount, ``mean_price``
    is the unweighted mean price (not VWAP), ``notional`` sums price × amount;
    each skips nulls.  ``side_sum`` sums the rule's side encoding.  Output
    carries ``tick_us`` (epoch microseconds of the millisecond) for ordering
    and ``tick_time`` as a timestamp.
    """
    t = trades.where(F.col(time_us).isNotNull())
    grouped = t.groupBy(*keys, (epoch_us_to_ms(time_us) * F.lit(US_PER_MS)).alias(TICK_US)).agg(
        F.sum("amount").alias("volume"),
        F.avg("price").alias("mean_price"),
        F.sum(notional("price", "amount")).alias("notional"),
        F.sum(encode_side("side", rules.non_buy)).cast("bigint").alias("side_sum"),
    )
    return grouped.select(*keys, TICK_US, F.timestamp_micros(F.col(TICK_US)).alias("tick_time"),
                          "volume", "mean_price", "notional", "side_sum")


TICK_COLUMNS = ["tick_time", "volume", "mean_price", "notional", "side_sum"]


def tick_bars_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pool all trades into one row per UTC millisecond, write the tick table and return it as written."""
    out = run_dir(spark, "tick_bars")
    tick_bars(table(spark, tables_dir, "market_trades")).select(*TICK_COLUMNS).write.parquet(out)
    return spark.read.parquet(out)


def tick_metrics_aligned(trades: DataFrame) -> DataFrame:
    """The four tick metrics computed as separate tables and aligned by inner joins."""
    t = trades.where(F.col("timestamp").isNotNull()).withColumn(TICK_US, floor_to("timestamp", US_PER_MS))
    frames = [
        t.groupBy(TICK_US).agg(F.sum("amount").alias("volume")),
        t.groupBy(TICK_US).agg(F.avg("price").alias("mean_price")),
        t.groupBy(TICK_US).agg(F.sum(notional("price", "amount")).alias("notional")),
        t.groupBy(TICK_US).agg(F.sum(encode_side("side", 0)).cast("bigint").alias("side_sum")),
    ]
    return align_series(frames, [TICK_US]).select(F.timestamp_micros(F.col(TICK_US)).alias("tick_time"),
                                                 "volume", "mean_price", "notional", "side_sum")


def join_tick_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tick metrics from four separate aggregates aligned on tick time."""
    return tick_metrics_aligned(table(spark, tables_dir, "market_trades"))


def symbol_tick_bars(trades: DataFrame) -> DataFrame:
    """Per venue instrument and millisecond: counts, volume, notional, VWAP, mean price."""
    t = trades.where(F.col("timestamp").isNotNull())
    both = F.col("price").isNotNull() & F.col("amount").isNotNull()
    g = t.groupBy("exchange", "symbol", floor_to("timestamp", US_PER_MS).alias(TICK_US)).agg(
        F.count(F.lit(1)).alias("trade_count"),
        F.sum("amount").alias("volume"),
        F.sum(notional("price", "amount")).alias("notional"),
        F.avg("price").alias("mean_price"),
        F.sum(F.when(both, F.col("amount"))).alias("__priced_amount"),
        F.count_if(side_is("side", BUY)).alias("buy_count"),
        F.count_if(side_is("side", SELL)).alias("sell_count"),
    )
    vwap = F.when(F.col("__priced_amount") != 0, F.try_divide(F.col("notional"), F.col("__priced_amount")))
    return g.select("exchange", "symbol", F.timestamp_micros(F.col(TICK_US)).alias("tick_time"),
                    "trade_count", "volume", "notional", "mean_price", vwap.alias("vwap"),
                    "buy_count", "sell_count")


def symbol_tick_bars_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Millisecond bars per venue instrument."""
    return symbol_tick_bars(table(spark, tables_dir, "market_trades"))


def minute_bars(trades: DataFrame) -> DataFrame:
    """One-minute bars per venue instrument: count, volume, notional, high, low, buy and sell volume."""
    t = trades.where(F.col("timestamp").isNotNull())
    g = t.groupBy("exchange", "symbol", floor_to("timestamp", US_PER_MINUTE).alias("__minute_us")).agg(
        F.count(F.lit(1)).alias("trade_count"),
        F.sum("amount").alias("volume"),
        F.sum(notional("price", "amount")).alias("notional"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.coalesce(F.sum(F.when(side_is("side", BUY), F.col("amount"))), F.lit(0.0)).alias("buy_volume"),
        F.coalesce(F.sum(F.when(side_is("side", SELL), F.col("amount"))), F.lit(0.0)).alias("sell_volume"),
    )
    return g.select("exchange", "symbol", minute_start("__minute_us").alias("minute_start"), "trade_count",
                    "volume", "notional", "high_price", "low_price", "buy_volume", "sell_volume")


def minute_bars_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute bars per venue instrument."""
    return minute_bars(table(spark, tables_dir, "market_trades"))


# Reference SQL (DuckDB) for the tick and bar tables.
TICK_BARS_SQL = """
SELECT make_timestamp("timestamp" - ((("timestamp" % 1000) + 1000) % 1000)) AS tick_time, sum(amount) AS volume,
       avg(price) AS mean_price, sum(price * amount) AS notional,
       CAST(count(*) FILTER (WHERE side = 'buy') AS BIGINT) AS side_sum
FROM market_trades WHERE "timestamp" IS NOT NULL GROUP BY 1
"""

SYMBOL_TICK_BARS_SQL = """
SELECT exchange, symbol, make_timestamp("timestamp" - ((("timestamp" % 1000) + 1000) % 1000)) AS tick_time,
       count(*) AS trade_count, sum(amount) AS volume, sum(price * amount) AS notional, avg(price) AS mean_price,
       CASE WHEN sum(amount) FILTER (WHERE price IS NOT NULL) <> 0
            THEN sum(price * amount) / sum(amount) FILTER (WHERE price IS NOT NULL) END AS vwap,
       count(*) FILTER (WHERE side = 'buy') AS buy_count, count(*) FILTER (WHERE side = 'sell') AS sell_count
FROM market_trades WHERE "timestamp" IS NOT NULL GROUP BY 1, 2, 3
"""

MINUTE_BARS_SQL = """
SELECT exchange, symbol, make_timestamp("timestamp" - ((("timestamp" % 60000000) + 60000000) % 60000000))
         AS minute_start,
       count(*) AS trade_count, sum(amount) AS volume, sum(price * amount) AS notional, max(price) AS high_price,
       min(price) AS low_price, coalesce(sum(amount) FILTER (WHERE side = 'buy'), 0) AS buy_volume,
       coalesce(sum(amount) FILTER (WHERE side = 'sell'), 0) AS sell_volume
FROM market_trades WHERE "timestamp" IS NOT NULL GROUP BY 1, 2, 3
"""
