"""An incrementally maintained tick table.

Trades arrive in batches (one per file date).  Each batch is reduced to
per-millisecond partial aggregates (sums and counts, which add exactly) and
merged into the stored table as its own partition, ``batch=<id>``, with
dynamic partition overwrite.  Merging a batch again rewrites the same
partition with the same rows, so it changes nothing, and a batch that fails
half-way is simply merged again.  A late row in a later batch contributes a
partial row to its own millisecond, so it updates that earlier day's tick when
the table is read; reading combines the partial rows of each millisecond
(usually one, two for a tick with late rows) in one aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeflow.functions.sides import encode_side, notional
from tradeflow.functions.time import US_PER_MS, floor_to, utc_date
from tradeflow.plans.reports import file_date
from tradeflow.plans.ticks import TICK_COLUMNS, TICK_US
from tradeflow.sources import versioned
from tradeflow.sources.tables import run_dir, table

PARTIAL_SCHEMA = T.StructType([
    T.StructField(TICK_US, T.LongType()),
    T.StructField("volume_sum", T.DoubleType()),
    T.StructField("volume_n", T.LongType()),
    T.StructField("price_sum", T.DoubleType()),
    T.StructField("price_n", T.LongType()),
    T.StructField("notional_sum", T.DoubleType()),
    T.StructField("notional_n", T.LongType()),
    T.StructField("side_sum", T.LongType()),
    T.StructField("tick_date", T.DateType()),
    T.StructField("batch", T.StringType()),
])


def tick_partials(trades: DataFrame) -> DataFrame:
    """Per-millisecond sums and counts of a set of trades (null times dropped)."""
    t = trades.where(F.col("timestamp").isNotNull())
    g = t.groupBy(floor_to("timestamp", US_PER_MS).alias(TICK_US)).agg(
        F.sum("amount").alias("volume_sum"), F.count("amount").alias("volume_n"),
        F.sum("price").alias("price_sum"), F.count("price").alias("price_n"),
        F.sum(notional("price", "amount")).alias("notional_sum"),
        F.count(notional("price", "amount")).alias("notional_n"),
        F.sum(encode_side("side", 0)).cast("bigint").alias("side_sum"))
    return g.withColumn("tick_date", utc_date(TICK_US))


def combine_partials(partials: DataFrame) -> DataFrame:
    """Partial rows to the tick table: one row per millisecond."""
    g = partials.groupBy(TICK_US).agg(
        F.sum("volume_sum").alias("vs"), F.sum("volume_n").alias("vn"),
        F.sum("price_sum").alias("ps"), F.sum("price_n").alias("pn"),
        F.sum("notional_sum").alias("ns"), F.sum("notional_n").alias("nn"),
        F.sum("side_sum").alias("side_sum"))
    return g.select(F.timestamp_micros(F.col(TICK_US)).alias("tick_time"),
                    F.when(F.col("vn") > 0, F.col("vs")).alias("volume"),
                    F.when(F.col("pn") > 0, F.col("ps") / F.col("pn")).alias("mean_price"),
                    F.when(F.col("nn") > 0, F.col("ns")).alias("notional"),
                    F.col("side_sum").cast("bigint").alias("side_sum"), TICK_US)


def merge_batch(trades_batch: DataFrame, batch_id: str, store_uri: str) -> None:
    """Merge one batch of trades into the tick store; re-merging the same batch changes nothing."""
    p = tick_partials(trades_batch).withColumn("batch", F.lit(batch_id))
    (p.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch", "tick_date").parquet(store_uri))


def read_ticks(spark: SparkSession, store_uri: str) -> DataFrame:
    """The tick table as of all merged batches."""
    if not versioned.exists(spark, store_uri):
        return combine_partials(spark.createDataFrame([], PARTIAL_SCHEMA)).select(*TICK_COLUMNS)
    partials = spark.read.schema(PARTIAL_SCHEMA).parquet(store_uri)
    return combine_partials(partials).select(*TICK_COLUMNS)


def merge_tick_bars_incremental_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the trades one file-date batch at a time, in date order, then read the tick table.

    The batch keys (file dates) are the only values brought to the driver;
    each merge is a distributed aggregation of that day's files.  The table is
    written once with a folder per file date, and each merge reads its own.
    """
    root = run_dir(spark, "merge_tick_bars_incremental")
    store, days = f"{root}/ticks", f"{root}/days"
    trades = table(spark, tables_dir, "market_trades").withColumn("__batch", file_date("source_file").cast("string"))
    trades.fillna("undated", ["__batch"]).write.partitionBy("__batch").parquet(days)
    written = spark.read.schema(T.StructType([*trades.drop("__batch").schema.fields,
                                              T.StructField("__batch", T.StringType())])).parquet(days)
    for (b,) in written.select("__batch").distinct().orderBy("__batch").collect():
        merge_batch(written.where(F.col("__batch") == b), b, store)
    return read_ticks(spark, store)
