"""Recent buying or selling pressure: order flow that fades with time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.functions.sides import BUY, SELL, side_is
from tradeflow.functions.time import US_PER_HOUR, US_PER_MS, floor_to
from tradeflow.operators.decay import decayed_sum
from tradeflow.sources.tables import table


def decayed_flow(trades: DataFrame, half_life_us: int = US_PER_HOUR) -> DataFrame:
    """Per instrument and millisecond with trades: buy minus sell amount, and its sum over time with fading weights.

    Only trades with a time, a positive finite amount and a known side count.
    """
    amount = F.col("amount")
    buy, sell = side_is("side", BUY), side_is("side", SELL)
    known = trades.where(F.col("timestamp").isNotNull() & (amount > 0) & (amount < float("inf")) & (buy | sell))
    ticks = known.groupBy("exchange", "symbol", floor_to("timestamp", US_PER_MS).alias("tick_us")).agg(
        (F.sum(F.when(buy, amount).otherwise(0.0)) - F.sum(F.when(sell, amount).otherwise(0.0))).alias("delta"))
    summed = decayed_sum(ticks, "delta", "flow", "tick_us", ["exchange", "symbol"], half_life_us)
    return summed.select("exchange", "symbol", F.timestamp_micros("tick_us").alias("tick_time"), "delta", "flow")


def decayed_flow_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buy-minus-sell flow of every instrument, with weights that halve every hour."""
    return decayed_flow(table(spark, tables_dir, "market_trades"))
