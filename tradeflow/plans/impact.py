"""Price moves after ticks of each volume tier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeflow.functions.sides import BUY, SELL, side_is
from tradeflow.functions.time import US_PER_HOUR, US_PER_MINUTE, US_PER_MS, epoch_us_to_ms, floor_to
from tradeflow.operators.series import assign_tiers
from tradeflow.sources.tables import table


def tier_price_impact(trades: DataFrame, horizon_us: int = US_PER_MINUTE) -> DataFrame:
    """Per instrument and tier: ticks with a direction, and the mean price move in that direction over the horizon.

    Every tick states its price at its own time, and asks for the latest price at the end of its horizon.  Statements and
    questions are ordered together within each hour, so one running value answers all questions of a busy
    instrument.  A tick whose horizon ends in another hour states its price there, too.
    """
    instrument = ["exchange", "symbol"]
    ticks = (trades.where(F.col("timestamp").isNotNull())
             .groupBy(*instrument, (epoch_us_to_ms("timestamp") * US_PER_MS).alias("tick_us"))
             .agg(F.sum("amount").alias("volume"), F.avg("price").alias("price"),
                  F.signum(F.count_if(side_is("side", BUY)) - F.count_if(side_is("side", SELL))).alias("direction"))
             .where(F.col("price") > 0).withColumn("tier", assign_tiers("volume")))
    end = F.col("tick_us") + horizon_us
    own, later = floor_to("tick_us", US_PER_HOUR), floor_to(end, US_PER_HOUR)

    def event(block, at, asks: bool):
        return F.struct(block.alias("block"), at.alias("at"), F.lit(asks).alias("asks"))

    states = F.array(event(own, F.col("tick_us"), False))
    states = F.when(own == later, states).otherwise(F.concat(states, F.array(event(later, F.col("tick_us"), False))))
    asks = F.when(F.col("tier").isNotNull() & (F.col("direction") != 0), F.array(event(later, end, True)))
    events = ticks.select(*instrument, "tier", "direction", "price", F.explode(
        F.concat(states, F.coalesce(asks, F.array().cast("array<struct<block:bigint,at:bigint,asks:boolean>>"))))
        .alias("event")).select("*", "event.*")
    so_far = Window.partitionBy(*instrument, "block").orderBy("at", "asks").rowsBetween(Window.unboundedPreceding, 0)
    stated = F.last(F.when(~F.col("asks"), F.col("price")), ignorenulls=True).over(so_far)
    answered = events.withColumn("later_price", stated).where("asks")
    return answered.groupBy(*instrument, "tier").agg(
        F.count(F.lit(1)).alias("ticks"),
        F.avg(F.col("direction") * (F.col("later_price") / F.col("price") - 1)).alias("mean_impact"))


def tier_price_impact_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far prices move with the flow within a minute after ticks of each volume tier."""
    return tier_price_impact(table(spark, tables_dir, "market_trades"))


TIER_PRICE_IMPACT_SQL = """
WITH t AS (
  SELECT exchange, symbol, "timestamp" // 1000 AS ms, sum(amount) AS volume, avg(price) AS price,
         sign(count(*) FILTER (side = 'buy') - count(*) FILTER (side = 'sell')) AS direction
  FROM market_trades WHERE "timestamp" IS NOT NULL GROUP BY 1, 2, 3 HAVING avg(price) > 0
), k AS (
  SELECT *, ms + 60000 AS until,
         CASE WHEN volume < 1 THEN 1 WHEN volume < 5 THEN 2 WHEN volume < 10 THEN 3 WHEN volume > 10 THEN 4 END AS tier
  FROM t
)
SELECT a.exchange, a.symbol, a.tier, count(*) AS ticks, avg(a.direction * (b.price / a.price - 1)) AS mean_impact
FROM k a ASOF JOIN t b ON a.exchange = b.exchange AND a.symbol = b.symbol AND a.until >= b.ms
WHERE a.tier IS NOT NULL AND a.direction <> 0 GROUP BY 1, 2, 3
"""
