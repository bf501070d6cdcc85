"""Tiered cumulative volume delta with tier edges taken from the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.plans.cvd import cvd_series
from tradeflow.plans.ticks import TICK_US, tick_bars
from tradeflow.sources.tables import shared_dir, table

QUARTILES = (0.25, 0.5, 0.75)
# Ranks of the edges are exact to one part in this number.
EDGE_ACCURACY = 1000


def quantile_tiered_cvd(trades: DataFrame, quantiles: tuple[float, ...] = QUARTILES) -> DataFrame:
    """Running volume and CVD of all ticks per tier, where quantiles of tick volume part the tiers.

    A tick's tier is one more than the number of edges at or below its volume, so no tick is lost.  Only the edges reach
    the driver.
    """
    shared_dir(trades.sparkSession)
    ticks = tick_bars(trades).where(F.col("volume").isNotNull()).checkpoint()
    edges = ticks.agg(F.percentile_approx("volume", list(quantiles), EDGE_ACCURACY)).first()[0] or []
    tier = sum((F.when(F.col("volume") >= edge, 1).otherwise(0) for edge in edges), F.lit(1))
    tiered = ticks.withColumn("tier", tier).withColumn("delta", F.col("side_sum") * F.col("volume"))
    bounds = F.array(*[F.lit(x).cast("double") for x in (None, *edges, None)])
    # One row per tier.
    tiers = tiered.groupBy("tier").agg(F.count(F.lit(1)).alias("tier_ticks")).select(
        "tier", "tier_ticks", F.get(bounds, F.col("tier") - 1).alias("lower_edge"),
        F.get(bounds, F.col("tier")).alias("upper_edge"))
    return cvd_series(tiered, ["tier"]).join(F.broadcast(tiers), "tier").select(
        "tick_time", "tier", "lower_edge", "upper_edge", "tier_ticks", "volume", "side_sum", "delta", "cum_volume", "cvd",
        "cvd_z", TICK_US)


def quantile_tiered_cvd_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tick counts and CVD per tier, with the quartiles of tick volume as tier edges."""
    return quantile_tiered_cvd(table(spark, tables_dir, "market_trades")).drop(TICK_US)
