"""The largest fall of an instrument's price from an earlier peak."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeflow.functions.time import US_PER_HOUR, floor_to
from tradeflow.operators.series import broadcast_if_small
from tradeflow.sources.tables import shared_dir, table

INSTRUMENT = ["exchange", "symbol"]


def _peak(price: str) -> Column:
    """Orders peaks: the highest price, and its earliest time."""
    return F.struct(F.col(price).alias("price"), (-F.col("timestamp")).alias("back"))


def _fall(peak: str, trough: str) -> Column:
    """Orders falls: the deepest, then that with the earliest trough, then that with the earliest peak."""
    return F.struct((1 - F.col(f"{trough}.price") / F.col(f"{peak}.price")).alias("drawdown"),
                    (-F.col(f"{trough}.timestamp")).alias("trough_back"), F.col(f"{peak}.back").alias("peak_back"),
                    F.col(f"{peak}.price").alias("peak_price"), F.col(f"{trough}.price").alias("trough_price")).alias("fall")


def instrument_drawdown(trades: DataFrame, block_us: int = US_PER_HOUR) -> DataFrame:
    """Per instrument, the largest fall from a price to a later one, relative to the first, with both ends.

    Each block of time is summed up by its highest and lowest price, which are enough to find the deepest fall that reaches
    from one block to a later one.  A fall within a block is at most as deep as the step between these two, so only blocks
    where that step reaches the deepest fall so far are read again, trade by trade.  An instrument whose price never
    falls has drawdown 0 and no ends.
    """
    shared_dir(trades.sparkSession)
    priced = trades.where(F.col("timestamp").isNotNull() & (F.col("price") > 0) & (F.col("price") < float("inf"))).select(
        *INSTRUMENT, "timestamp", "price", floor_to("timestamp", block_us).alias("block"))
    earlier = Window.partitionBy(*INSTRUMENT).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = priced.groupBy(*INSTRUMENT, "block").agg(
        F.max(_peak("price")).alias("peak"), F.min(F.struct("price", "timestamp")).alias("trough"))
    blocks = blocks.withColumn("earlier_peak", F.max("peak").over(earlier)).checkpoint()
    across = blocks.where("earlier_peak is not null").select(*INSTRUMENT, _fall("earlier_peak", "trough"))

    deepest = across.groupBy(*INSTRUMENT).agg(F.max("fall.drawdown").alias("deepest"))
    step = 1 - F.col("trough.price") / F.col("peak.price")
    left = (blocks.join(deepest, INSTRUMENT, "left").where((step > 0) & (step >= F.coalesce("deepest", F.lit(0.0))))
            .select(*INSTRUMENT, "block").checkpoint())
    times = priced.join(broadcast_if_small(left), [*INSTRUMENT, "block"], "left_semi").groupBy(
        *INSTRUMENT, "block", "timestamp").agg(F.max("price").alias("high"), F.min("price").alias("low"))
    before = Window.partitionBy(*INSTRUMENT, "block").orderBy("timestamp").rowsBetween(Window.unboundedPreceding, -1)
    inside = times.select(*INSTRUMENT, F.max(_peak("high")).over(before).alias("peak"),
                          F.struct(F.col("low").alias("price"), "timestamp").alias("trough")).where("peak is not null")

    falls = across.unionByName(inside.select(*INSTRUMENT, _fall("peak", "trough"))).where("fall.drawdown > 0")
    best = falls.groupBy(*INSTRUMENT).agg(F.max("fall").alias("fall"))
    return blocks.select(*INSTRUMENT).distinct().join(best, INSTRUMENT, "left").select(
        *INSTRUMENT, F.timestamp_micros(-F.col("fall.peak_back")).alias("peak_time"), "fall.peak_price",
        F.timestamp_micros(-F.col("fall.trough_back")).alias("trough_time"), "fall.trough_price",
        F.coalesce("fall.drawdown", F.lit(0.0)).alias("drawdown"))


def instrument_drawdown_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The largest fall of every instrument's price from an earlier peak."""
    return instrument_drawdown(table(spark, tables_dir, "market_trades"))
