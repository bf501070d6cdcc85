"""Live monitors: silent instruments, and deliveries that wait for their backfill run.

Both keep partial results in a store, one part per micro-batch, so that rows may arrive in any order and however late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeflow.functions.time import US_PER_MINUTE, floor_to
from tradeflow.plans.backfill import RUN_LOG_SCHEMA
from tradeflow.sources import versioned
from tradeflow.sources.csv import trade_columns
from tradeflow.sources.tables import run_dir
from tradeflow.streaming.store import PartialStore, table_stream, trade_stream

SILENCE_US = 10 * US_PER_MINUTE
# Every report reads all receipts kept so far, so these are merged after so many micro-batches.
COMPACT_EVERY = 8
INSTRUMENT = ["exchange", "symbol"]

DELIVERY_SCHEMA = T.StructType([T.StructField("file_key", T.StringType()), T.StructField("listed_at", T.TimestampType())])


def _receipts(trades: DataFrame) -> DataFrame:
    """First and last receipt of each instrument in each ten minutes: no longer silence can lie between the two."""
    t = trades.where(F.col("local_timestamp").isNotNull())
    return t.groupBy(*INSTRUMENT, floor_to("local_timestamp", SILENCE_US).alias("span")).agg(
        F.min("local_timestamp").alias("first"), F.max("local_timestamp").alias("last"))


def _merged_receipts(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*INSTRUMENT, "span").agg(F.min("first").alias("first"), F.max("last").alias("last"))


def receipt_store(uri: str) -> PartialStore:
    """The partial store of receipt times at ``uri``."""
    return PartialStore(uri, _receipts, _merged_receipts, trade_columns(*INSTRUMENT, "local_timestamp"),
                        compact_every=COMPACT_EVERY)


def silences(receipts: DataFrame) -> DataFrame:
    """Every silence of more than ten minutes, from the merged receipts of all instruments.

    An instrument is silent until now if the latest receipt of any instrument is that much later than its own.
    """
    now = receipts.agg(F.max("last")).first()[0]
    following = F.lead("first").over(Window.partitionBy(*INSTRUMENT).orderBy("span"))
    ends = receipts.withColumn("next", following)
    quiet = ends.where(F.coalesce("next", F.lit(now)) - F.col("last") > SILENCE_US)
    return quiet.select(*INSTRUMENT, F.timestamp_micros("last").alias("last_received"),
                        F.timestamp_micros(F.col("last") + SILENCE_US).alias("alert_time"),
                        F.timestamp_micros("next").alias("resumed_at"))


def stream_feed_outages(stream: DataFrame, store: str, checkpoint: str) -> DataFrame:
    """Silences of more than ten minutes per instrument, over a stream of trades in any order.

    After every micro-batch the report is written anew to ``{store}/report``, silences that still last included; a reader
    takes its latest version.  Trades that arrive late shorten, split or remove silences that were reported before.
    """
    receipts, report = receipt_store(store), f"{store}/report"
    keep = receipts.writer()

    def write(batch: DataFrame, batch_id: int) -> None:
        keep(batch, batch_id)
        versioned.write_next(silences(_merged_receipts(receipts.partials(batch.sparkSession))), report)

    receipts.run(stream, checkpoint, write)
    latest = versioned.latest(stream.sparkSession, report)
    if latest is None:
        return silences(_merged_receipts(receipts.partials(stream.sparkSession)))
    return stream.sparkSession.read.parquet(latest)


def _successes(runs: DataFrame) -> DataFrame:
    return runs.where(F.col("status") == "succeeded").groupBy("file_key", "started_at").agg(F.min("run_id").alias("run_id"))


def delivery_store(uri: str) -> PartialStore:
    """The partial store of deliveries at ``uri``: one row per version of a file."""
    return PartialStore(uri, lambda x: x.select("file_key", "listed_at").distinct(), DataFrame.distinct, DELIVERY_SCHEMA)


def success_store(uri: str) -> PartialStore:
    """The partial store of successful runs at ``uri``: of runs that start together, the first."""
    return PartialStore(uri, _successes, lambda x: x.groupBy("file_key", "started_at").agg(F.min("run_id").alias("run_id")),
                        RUN_LOG_SCHEMA)


def stream_delivery_to_run(deliveries: DataFrame, runs: DataFrame, store: str, checkpoint: str) -> DataFrame:
    """Each file delivery with the first successful run that started after it, from streams of listings and of runs.

    Either may come first, by any time: both are kept, and paired when the result is read.  A delivery without such a run
    has nulls until one arrives, and an earlier run that arrives later takes its place.
    """
    spark = deliveries.sparkSession
    listed, done = delivery_store(f"{store}/deliveries"), success_store(f"{store}/runs")
    listed.run(deliveries, f"{checkpoint}/deliveries")
    done.run(runs, f"{checkpoint}/runs")
    waiting = listed.partials(spark).distinct()
    after = waiting.join(done.partials(spark), "file_key").where("started_at >= listed_at")
    first = after.groupBy("file_key", "listed_at").agg(F.min(F.struct("started_at", "run_id")).alias("run"))
    wait = F.unix_micros("run.started_at") - F.unix_micros("listed_at")
    return waiting.join(first, ["file_key", "listed_at"], "left").select(
        "file_key", "listed_at", "run.run_id", "run.started_at", (wait / 1e6).alias("wait_seconds"))


def stream_feed_outages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silent instruments, from the trade table read as a stream."""
    root = run_dir(spark, "stream_feed_outages")
    trades = trade_stream(spark, f"{tables_dir.rstrip('/')}/market_trades.parquet*")
    return stream_feed_outages(trades, f"{root}/store", f"{root}/checkpoint")


def stream_delivery_to_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each delivery waits for a successful run, from both tables read as streams."""
    root, tables = run_dir(spark, "stream_delivery_to_run"), tables_dir.rstrip("/")
    return stream_delivery_to_run(table_stream(spark, f"{tables}/trade_files.parquet*", DELIVERY_SCHEMA),
                                  table_stream(spark, f"{tables}/backfill_runs.parquet*", RUN_LOG_SCHEMA),
                                  f"{root}/store", f"{root}/checkpoint")
