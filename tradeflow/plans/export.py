"""Writing the trade table back out as CSV, and reading it back exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.sources import csv as csvio
from tradeflow.sources.tables import run_dir, table

TRADE_COLUMNS = csvio.SOURCED_TRADE_SCHEMA.names
# Text may hold line breaks, so one task reads a file back as a whole: about 60 MB at this size.
ROWS_PER_FILE = 500_000


def export_trades_csv(trades: DataFrame, uri: str, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Write trades as header CSV to ``uri`` (replacing its content) and read them back typed."""
    csvio.write_csv(trades.select(*TRADE_COLUMNS), uri, rows_per_file=rows_per_file)
    return csvio.read_csv(trades.sparkSession, uri, csvio.SOURCED_TRADE_SCHEMA)


def export_trades_csv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all trades as header CSV to a folder, replacing what it holds, and read them back."""
    return export_trades_csv(table(spark, tables_dir, "market_trades"), run_dir(spark, "export_trades_csv"))


def write_gzip_by_file(trades: DataFrame, uri: str) -> None:
    """One gzip header CSV per source file, ``{uri}/source_file=<key>/part-*.csv.gz``, rows in receive order (nulls last)."""
    received = F.col("local_timestamp")
    ordered = (trades.select(*TRADE_COLUMNS).repartition("source_file")
               .sortWithinPartitions("source_file", received.asc_nulls_last()))
    csvio.write_csv(ordered, uri, partition_by=["source_file"], compression="gzip")


def read_gzip_by_file(spark: SparkSession, uri: str) -> DataFrame:
    """Read every written file back together; each row's source file comes from its folder."""
    return csvio.read_csv(spark, uri, csvio.SOURCED_TRADE_SCHEMA).select(*TRADE_COLUMNS)


def export_trades_gzip_by_file_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write trades as gzip CSV per source file and read the set back with each row's file."""
    uri = run_dir(spark, "export_trades_gzip_by_file")
    write_gzip_by_file(table(spark, tables_dir, "market_trades"), uri)
    return read_gzip_by_file(spark, uri)


# Reference SQL (DuckDB): a round trip returns the trade table itself.
TRADES_ROUND_TRIP_SQL = """
SELECT exchange, symbol, "timestamp", local_timestamp, id, side, price, amount, source_file FROM market_trades
"""
