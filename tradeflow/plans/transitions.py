"""How ticks move between volume tiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeflow.functions.time import US_PER_HOUR, floor_to, utc_date
from tradeflow.operators.series import assign_tiers, broadcast_if_small
from tradeflow.plans.ticks import TICK_US, tick_bars
from tradeflow.sources.tables import shared_dir, table


def tier_transitions(trades: DataFrame) -> DataFrame:
    """Per UTC day and pair of tiers: how often a tick of one follows a tick of the other, and the share of its moves.

    Ticks are ordered within each hour.  The first tick of an hour follows the last one of the latest hour before that has
    ticks, which comes from a table with one row per hour.
    """
    shared_dir(trades.sparkSession)
    ticks = (tick_bars(trades).select(TICK_US, assign_tiers("volume").alias("tier"),
                                      floor_to(TICK_US, US_PER_HOUR).alias("hour"))
             .where(F.col("tier").isNotNull()).checkpoint())
    hours = ticks.groupBy("hour").agg(F.max_by("tier", TICK_US).alias("last"))
    before = hours.select("hour", F.lag("last").over(Window.orderBy("hour")).alias("before")).checkpoint()
    previous = F.lag("tier").over(Window.partitionBy("hour").orderBy(TICK_US))
    moves = (ticks.withColumn("previous", previous).join(broadcast_if_small(before), "hour")
             .select(utc_date(TICK_US).alias("trade_date"), F.coalesce("previous", "before").alias("from_tier"),
                     F.col("tier").alias("to_tier")).where(F.col("from_tier").isNotNull()))
    counts = moves.groupBy("trade_date", "from_tier", "to_tier").agg(F.count(F.lit(1)).alias("transitions"))
    all_moves = F.sum("transitions").over(Window.partitionBy("trade_date", "from_tier"))
    return counts.withColumn("transition_share", F.col("transitions") / all_moves)


def tier_transitions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily counts and shares of moves between the volume tiers of consecutive ticks."""
    return tier_transitions(table(spark, tables_dir, "market_trades"))


TIER_TRANSITIONS_SQL = """
WITH t AS (
  SELECT "timestamp" // 1000 AS ms, sum(amount) AS volume FROM market_trades WHERE "timestamp" IS NOT NULL GROUP BY 1
), k AS (
  SELECT ms, CASE WHEN volume < 1 THEN 1 WHEN volume < 5 THEN 2 WHEN volume < 10 THEN 3 WHEN volume > 10 THEN 4 END AS tier
  FROM t
), m AS (
  SELECT ms, tier, lag(tier) OVER (ORDER BY ms) AS previous FROM k WHERE tier IS NOT NULL
), c AS (
  SELECT CAST(make_timestamp(ms * 1000) AS DATE) AS trade_date, previous AS from_tier, tier AS to_tier,
         count(*) AS transitions
  FROM m WHERE previous IS NOT NULL GROUP BY 1, 2, 3
)
SELECT *, transitions / sum(transitions) OVER (PARTITION BY trade_date, from_tier) AS transition_share FROM c
"""
