"""Trades stored so that one instrument's trades of any time range lie in few files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.sources.tables import run_dir, table

_ORDER = ["exchange", "symbol", "timestamp"]
ROWS_PER_FILE = 2_000_000


def store_by_instrument(trades: DataFrame, uri: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write trades in order of instrument and time, and an index of where each file begins and ends.

    Files are cut by ranges of instrument and time together, so a busy instrument is spread over several files, each with
    a time range of its own, and quiet ones share a file.  ``{uri}/trades`` holds the files, ``{uri}/index`` one row per
    file.  Trades without a time come first of their instrument.
    """
    files = max(1, -(-trades.count() // rows_per_file))
    (trades.repartitionByRange(files, *_ORDER).sortWithinPartitions(*_ORDER)
     .write.option("parquet.block.size", 32 << 20).parquet(f"{uri}/trades"))
    place = F.struct(*_ORDER)
    (trades.sparkSession.read.parquet(f"{uri}/trades").groupBy(F.col("_metadata.file_path").alias("file"))
     .agg(F.min(place).alias("first"), F.max(place).alias("last"), F.count(F.lit(1)).alias("rows"))
     .coalesce(1).write.parquet(f"{uri}/index"))


def instrument_trades(spark: SparkSession, uri: str, exchange: str, symbol: str, since: dt.datetime, until: dt.datetime
                      ) -> DataFrame:
    """One instrument's trades from ``since`` on and before ``until``, read only from files that can hold any."""
    def place(time: dt.datetime) -> F.Column:
        return F.struct(F.lit(exchange).alias("exchange"), F.lit(symbol).alias("symbol"),
                        F.unix_micros(F.lit(time)).alias("timestamp"))

    files = spark.read.parquet(f"{uri}/index").where((F.col("last") >= place(since)) & (F.col("first") < place(until)))
    paths = [r.file for r in files.select("file").collect()]
    stored = spark.read.parquet(f"{uri}/trades")
    found = spark.read.schema(stored.schema).parquet(*paths) if paths else stored.where("false")
    time = F.col("timestamp")
    return found.where((F.col("exchange") == exchange) & (F.col("symbol") == symbol)
                       & (time >= F.unix_micros(F.lit(since))) & (time < F.unix_micros(F.lit(until))))


def files_per_instrument(spark: SparkSession, uri: str) -> DataFrame:
    """Per instrument: its trades, the files they lie in, and the first and last trade time."""
    stored = spark.read.parquet(f"{uri}/trades").select(*_ORDER, F.col("_metadata.file_path").alias("file"))
    per_file = stored.groupBy("exchange", "symbol", "file").agg(
        F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    return per_file.groupBy("exchange", "symbol").agg(
        F.sum("n").alias("trade_count"), F.count("file").alias("files"),
        F.timestamp_micros(F.min("first")).alias("first_trade"), F.timestamp_micros(F.max("last")).alias("last_trade"))


def instrument_window_lookup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store all trades by instrument and time, and report how many files each instrument needs."""
    uri = run_dir(spark, "instrument_window_lookup")
    store_by_instrument(table(spark, tables_dir, "market_trades"), uri)
    return files_per_instrument(spark, uri)
