"""Receive-latency quantiles of any range of hours, from stored hourly summaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.functions.time import US_PER_HOUR, floor_to
from tradeflow.sources.tables import run_dir, table

# Accuracy of a summary: ranks are off by about 0.3 % of all values.  It then takes some 25 KB, however many these are.
SKETCH_SIZE = 1000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def hourly_latency(trades: DataFrame) -> DataFrame:
    """Per venue and UTC hour of trading: the number of latencies in microseconds, and a mergeable summary (KLL) of them."""
    known = trades.where(F.col("timestamp").isNotNull() & F.col("local_timestamp").isNotNull())
    return known.groupBy("exchange", F.timestamp_micros(floor_to("timestamp", US_PER_HOUR)).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.kll_sketch_agg_bigint(F.col("local_timestamp") - F.col("timestamp"), SKETCH_SIZE).alias("latencies"))


def _merged(summaries: DataFrame, *keys: str) -> DataFrame:
    merged = summaries.groupBy(*keys).agg(F.sum("row_count").alias("row_count"),
                                          F.kll_merge_agg_bigint("latencies", SKETCH_SIZE).alias("latencies"))
    return merged.select(*keys, "row_count", *[F.kll_sketch_get_quantile_bigint("latencies", F.lit(q)).alias(name)
                                               for name, q in QUANTILES.items()])


def latency_between(summaries: DataFrame, since: dt.datetime, until: dt.datetime) -> DataFrame:
    """Quantiles per venue over the hours that start from ``since`` on and before ``until``."""
    hours = summaries.where((F.col("hour_start") >= F.lit(since)) & (F.col("hour_start") < F.lit(until)))
    return _merged(hours, "exchange")


def rolling_latency(summaries: DataFrame, hours: int = 24) -> DataFrame:
    """Quantiles per venue and hour with trades, over that clock hour and the ones before it, ``hours`` in all."""
    shifted = F.transform(F.sequence(F.lit(0), F.lit(hours - 1)), lambda k: F.timestamp_micros(
        F.unix_micros("hour_start") + k * US_PER_HOUR))
    covered = summaries.select("exchange", F.explode(shifted).alias("hour_start"), "row_count", "latencies")
    return _merged(covered.join(summaries.select("exchange", "hour_start"), ["exchange", "hour_start"], "left_semi"),
                   "exchange", "hour_start")


def latency_sketches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store hourly summaries of receive latency, and answer each hour's last day from them."""
    store = run_dir(spark, "latency_sketches")
    hourly_latency(table(spark, tables_dir, "market_trades")).write.parquet(store)
    return rolling_latency(spark.read.parquet(store))
