"""Streaming jobs over the trade table and over arriving raw files.

Each ``stream_*`` function takes a streaming DataFrame of trades, a store
location and a checkpoint location, runs the stream over what is available
and returns the current result read from the store.  Calling it again with the
same locations resumes where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.functions.sides import BUY, SELL, notional, side_is
from tradeflow.functions.time import US_PER_MINUTE, US_PER_MS, floor_to, micros_to_timestamp, minute_start, utc_date
from tradeflow.plans import incremental
from tradeflow.plans.cvd import RESULT_COLUMNS, cvd_series, tier_ticks
from tradeflow.plans.dedupe import dedupe_trades
from tradeflow.plans.flow import signed_volume_cvd_from_ticks
from tradeflow.plans.ingest import parse_lines, read_staged, write_staged
from tradeflow.plans.reports import file_date
from tradeflow.plans.rules import AS_WRITTEN
from tradeflow.plans.ticks import TICK_COLUMNS, TICK_US
from tradeflow.sources.csv import trade_columns
from tradeflow.sources.rawlines import number_lines, with_split
from tradeflow.sources.tables import run_dir
from tradeflow.streaming.store import PartialStore, run_to_end, trade_stream


def _run(stream: DataFrame, store: PartialStore, checkpoint: str) -> DataFrame:
    """Run the stream into the store; returns the store's current partial rows."""
    store.run(stream, checkpoint)
    return store.partials(stream.sparkSession)


def merge_tick_partials(p: DataFrame) -> DataFrame:
    """Tick partial rows folded to one per millisecond, still in partial form."""
    cols = ["volume_sum", "volume_n", "price_sum", "price_n", "notional_sum", "notional_n", "side_sum"]
    return p.groupBy(TICK_US, "tick_date").agg(*[F.sum(c).alias(c) for c in cols]).select(
        TICK_US, *[F.col(c).cast("bigint").alias(c) if c.endswith("_n") or c == "side_sum" else F.col(c)
                   for c in cols], "tick_date")


def tick_store(uri: str) -> PartialStore:
    """The partial store of the tick table at ``uri``.

    It has no folders by day: every task of a micro-batch would write a file for each day it meets.
    """
    return PartialStore(uri, incremental.tick_partials, merge_tick_partials,
                        trade_columns("timestamp", "side", "price", "amount"))


# Tick bars ------------------------------------------------------------------

def stream_tick_bars(stream: DataFrame, store: str, checkpoint: str) -> DataFrame:
    """Tick bars kept current over a trade stream; late rows update their ticks."""
    return _maintain_ticks(stream, store, checkpoint).select(*TICK_COLUMNS)


def _maintain_ticks(stream: DataFrame, store: str, checkpoint: str) -> DataFrame:
    return incremental.combine_partials(_run(stream, tick_store(store), checkpoint))


def stream_tiered_cvd(stream: DataFrame, store: str, checkpoint: str) -> DataFrame:
    """The original tiered CVD over a trade stream.

    The stream maintains the tick table; tiers, running sums and z-scores are
    computed from the current ticks when read, so a late row that moves a
    tick's volume moves its tier and revises every later running sum.
    """
    ticks = _maintain_ticks(stream, store, checkpoint)
    return cvd_series(tier_ticks(ticks, AS_WRITTEN), ["tier"]).select(*RESULT_COLUMNS)


# Minute bars ----------------------------------------------------------------

def minute_partials(trades: DataFrame) -> DataFrame:
    """Per venue instrument and minute: counts, sums, extremes and side volumes of a batch."""
    t = trades.where(F.col("timestamp").isNotNull())
    return t.groupBy("exchange", "symbol", floor_to("timestamp", US_PER_MINUTE).alias("minute_us")).agg(
        F.count(F.lit(1)).alias("trade_count"),
        F.sum("amount").alias("volume"), F.count("amount").alias("volume_n"),
        F.sum(notional("price", "amount")).alias("notional"),
        F.count(notional("price", "amount")).alias("notional_n"),
        F.max("price").alias("high_price"), F.min("price").alias("low_price"),
        F.coalesce(F.sum(F.when(side_is("side", BUY), F.col("amount"))), F.lit(0.0)).alias("buy_volume"),
        F.coalesce(F.sum(F.when(side_is("side", SELL), F.col("amount"))), F.lit(0.0)).alias("sell_volume"))


def merge_minute_partials(p: DataFrame) -> DataFrame:
    """Minute partial rows folded to one per minute, still in partial form."""
    return p.groupBy("exchange", "symbol", "minute_us").agg(
        F.sum("trade_count").cast("bigint").alias("trade_count"), F.sum("volume").alias("volume"),
        F.sum("volume_n").cast("bigint").alias("volume_n"), F.sum("notional").alias("notional"),
        F.sum("notional_n").cast("bigint").alias("notional_n"), F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"), F.sum("buy_volume").alias("buy_volume"),
        F.sum("sell_volume").alias("sell_volume"))


def minute_store(uri: str) -> PartialStore:
    """The partial store of the minute bars at ``uri``."""
    needed = trade_columns("exchange", "symbol", "timestamp", "side", "price", "amount")
    return PartialStore(uri, minute_partials, merge_minute_partials, needed)


def combine_minutes(p: DataFrame) -> DataFrame:
    """Minute partial rows to the minute bars."""
    g = p.groupBy("exchange", "symbol", "minute_us").agg(
        F.sum("trade_count").alias("trade_count"), F.sum("volume").alias("v"), F.sum("volume_n").alias("vn"),
        F.sum("notional").alias("nv"), F.sum("notional_n").alias("nn"),
        F.max("high_price").alias("high_price"), F.min("low_price").alias("low_price"),
        F.sum("buy_volume").alias("buy_volume"), F.sum("sell_volume").alias("sell_volume"))
    return g.select("exchange", "symbol", minute_start("minute_us").alias("minute_start"),
                    F.col("trade_count").cast("bigint").alias("trade_count"),
                    F.when(F.col("vn") > 0, F.col("v")).alias("volume"),
                    F.when(F.col("nn") > 0, F.col("nv")).alias("notional"), "high_price", "low_price",
                    "buy_volume", "sell_volume")


def stream_minute_bars(stream: DataFrame, store: str, checkpoint: str) -> DataFrame:
    """One-minute bars per venue instrument over a trade stream, late rows included."""
    return combine_minutes(_run(stream, minute_store(store), checkpoint))


# Signed CVD -----------------------------------------------------------------

def signed_partials(trades: DataFrame) -> DataFrame:
    """Per venue instrument and millisecond: buy and sell volume of a batch."""
    t = trades.where(F.col("timestamp").isNotNull() & F.col("amount").isNotNull())
    return t.groupBy("exchange", "symbol", floor_to("timestamp", US_PER_MS).alias(TICK_US)).agg(
        F.coalesce(F.sum(F.when(side_is("side", BUY), F.col("amount"))), F.lit(0.0)).alias("buy_volume"),
        F.coalesce(F.sum(F.when(side_is("side", SELL), F.col("amount"))), F.lit(0.0)).alias("sell_volume"))


def merge_signed_partials(p: DataFrame) -> DataFrame:
    """Signed-flow partial rows folded to one per instrument millisecond."""
    return p.groupBy("exchange", "symbol", TICK_US).agg(
        F.sum("buy_volume").alias("buy_volume"), F.sum("sell_volume").alias("sell_volume"))


def signed_store(uri: str) -> PartialStore:
    """The partial store of the signed flow at ``uri``."""
    needed = trade_columns("exchange", "symbol", "timestamp", "side", "amount")
    return PartialStore(uri, signed_partials, merge_signed_partials, needed)


def stream_signed_cvd(stream: DataFrame, store: str, checkpoint: str) -> DataFrame:
    """Conventional per-instrument CVD over a trade stream; late rows revise later running sums."""
    ticks = merge_signed_partials(_run(stream, signed_store(store), checkpoint))
    ticks = ticks.withColumn("delta", F.col("buy_volume") - F.col("sell_volume"))
    return signed_volume_cvd_from_ticks(ticks)


# Dedupe ---------------------------------------------------------------------

def stream_dedupe_trades(stream: DataFrame, store: str, checkpoint: str) -> DataFrame:
    """Repeated and re-delivered trades removed from a trade stream.

    Each micro-batch keeps its best copy of every trade; reading keeps the best
    of those across batches, so a better copy arriving later replaces the
    earlier one and no trade is ever returned twice.
    """
    return dedupe_trades(_run(stream, dedupe_store(store), checkpoint))


def dedupe_store(uri: str) -> PartialStore:
    """The partial store of kept trade copies at ``uri``."""
    return PartialStore(uri, dedupe_trades, dedupe_trades)


# Late trades ----------------------------------------------------------------

def late_partials(trades: DataFrame) -> DataFrame:
    """Per source file: late and early rows and the oldest late trade of a batch."""
    t = trades.where(F.col("timestamp").isNotNull()).select(
        "source_file", "timestamp", file_date("source_file").alias("file_date"), utc_date("timestamp").alias("td"))
    late = F.col("td") < F.col("file_date")
    return t.groupBy("source_file").agg(
        F.first("file_date").alias("file_date"), F.count_if(late).alias("late_rows"),
        F.count_if(F.col("td") > F.col("file_date")).alias("early_rows"),
        F.min(F.when(late, F.col("timestamp"))).alias("oldest_us"))


def merge_late_partials(p: DataFrame) -> DataFrame:
    """Late-trade partial rows folded to one per source file."""
    return p.groupBy("source_file").agg(
        F.first("file_date").alias("file_date"), F.sum("late_rows").cast("bigint").alias("late_rows"),
        F.sum("early_rows").cast("bigint").alias("early_rows"), F.min("oldest_us").alias("oldest_us"))


def late_store(uri: str) -> PartialStore:
    """The partial store of the late-trade counts at ``uri``."""
    return PartialStore(uri, late_partials, merge_late_partials, trade_columns("source_file", "timestamp"))


def stream_late_trade_monitor(stream: DataFrame, store: str, checkpoint: str) -> DataFrame:
    """Trades delivered in another day's file, counted per source file over a trade stream."""
    g = merge_late_partials(_run(stream, late_store(store), checkpoint))
    return g.where((F.col("late_rows") > 0) | (F.col("early_rows") > 0)).select(
        "source_file", "file_date", F.col("late_rows").cast("bigint").alias("late_rows"),
        F.col("early_rows").cast("bigint").alias("early_rows"), micros_to_timestamp("oldest_us").alias("oldest_late"))


# Raw file ingestion ---------------------------------------------------------

def raw_file_stream(spark: SparkSession, landing_uri: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Raw trade files arriving anywhere below ``landing_uri``, as lines with their file and split."""
    text = (spark.readStream.option("lineSep", "\n").option("recursiveFileLookup", "true")
            .option("maxFilesPerTrigger", max_files_per_trigger).text(landing_uri))
    return with_split(text)


def stream_ingest_trades(spark: SparkSession, landing_uri: str, output_uri: str, checkpoint: str,
                         max_files_per_trigger: int = 1,
                         source_file: Callable[[Column], Column] | None = None) -> DataFrame:
    """Ingest raw trade CSV files as they land; each file is staged exactly once.

    The checkpoint records the files taken.  A micro-batch numbers the lines of
    its files, parses them like the batch ingest and writes each file's staged
    folder with dynamic partition overwrite, so a replayed micro-batch rewrites
    the same folders.  A file's ``source_file`` is its path below
    ``landing_uri``, or what the function ``source_file`` makes of its full path.
    """
    root = _qualified(spark, landing_uri)

    def write(batch: DataFrame, batch_id: int) -> None:
        below = F.regexp_replace("file_key", r"^\Q" + root + r"\E/*", "")
        lines = number_lines(batch).withColumn("file_key", source_file(F.col("file_key")) if source_file else below)
        write_staged(parse_lines(lines), output_uri)

    run_to_end(raw_file_stream(spark, landing_uri, max_files_per_trigger), write, checkpoint)
    return read_staged(spark, output_uri)


def _qualified(spark: SparkSession, uri: str) -> str:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(uri)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(path).toString().rstrip("/")


# Jobs over a folder of tables -----------------------------------------------

def _trade_table_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    # The table is one file or a folder of part files; the pattern takes either.
    return trade_stream(spark, f"{tables_dir.rstrip('/')}/market_trades.parquet*")


def _locations(spark: SparkSession, job: str) -> tuple[str, str]:
    root = run_dir(spark, job)
    return f"{root}/store", f"{root}/checkpoint"


def stream_tick_bars_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tick bars over the trade table read as a stream."""
    return stream_tick_bars(_trade_table_stream(spark, tables_dir), *_locations(spark, "stream_tick_bars"))


def stream_tiered_cvd_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The original tiered CVD over the trade table read as a stream."""
    return stream_tiered_cvd(_trade_table_stream(spark, tables_dir), *_locations(spark, "stream_tiered_cvd"))


def stream_minute_bars_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minute bars over the trade table read as a stream."""
    return stream_minute_bars(_trade_table_stream(spark, tables_dir), *_locations(spark, "stream_minute_bars"))


def stream_dedupe_trades_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """De-duplicated trades from the trade table read as a stream."""
    return stream_dedupe_trades(_trade_table_stream(spark, tables_dir), *_locations(spark, "stream_dedupe_trades"))


def stream_signed_cvd_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conventional per-instrument CVD over the trade table read as a stream."""
    return stream_signed_cvd(_trade_table_stream(spark, tables_dir), *_locations(spark, "stream_signed_cvd"))


def stream_late_trade_monitor_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late and early trades per source file over the trade table read as a stream."""
    return stream_late_trade_monitor(_trade_table_stream(spark, tables_dir),
                                     *_locations(spark, "stream_late_trade_monitor"))
