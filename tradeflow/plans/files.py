"""Delivered-file bookkeeping: listings manifest, coverage, backfill state and reruns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.functions.csvlines import clean_line, is_data
from tradeflow.plans.ingest import line_table
from tradeflow.sources.tables import table

LISTING_COLUMNS = ["file_key", "exchange", "market", "trade_date", "chunk", "listed_at", "size_bytes", "etag"]


def listed_files(files: DataFrame) -> DataFrame:
    """One row per listed file key with its exchange, market, trade date and chunk."""
    return files.groupBy("file_key").agg(
        F.first("exchange").alias("exchange"), F.first("market").alias("market"),
        F.first("trade_date").alias("trade_date"), F.first("chunk").alias("chunk"))


def staged_source_key(staged_file) -> F.Column:
    """Object key of the source a staged file came from: drop ``staging/``, add back ``.gz``."""
    c = F.col(staged_file) if isinstance(staged_file, str) else staged_file
    return F.concat(F.regexp_replace(c, r"^staging/", ""), F.lit(".gz"))


def trade_file_coverage(files: DataFrame, trades: DataFrame, lines: DataFrame, staged: DataFrame) -> DataFrame:
    """Rows per listed file from every trade table, plus unlisted source keys."""
    counts = (trades.groupBy(F.col("source_file").alias("file_key")).agg(F.count(F.lit(1)).alias("n"))
              .unionByName(lines.where(is_data(clean_line("line")))
                           .groupBy("file_key").agg(F.count(F.lit(1)).alias("n")))
              .unionByName(staged.groupBy(staged_source_key("staged_file").alias("file_key"))
                           .agg(F.count(F.lit(1)).alias("n")))
              .groupBy("file_key").agg(F.sum("n").alias("trade_rows")))
    out = listed_files(files).join(counts, "file_key", "full_outer")
    return out.select("file_key", "exchange", "market", "trade_date", "chunk",
                      F.coalesce("trade_rows", F.lit(0)).cast("bigint").alias("trade_rows"))


def trade_file_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per listed file across the three trade tables, plus unlisted source keys."""
    return trade_file_coverage(table(spark, tables_dir, "trade_files"), table(spark, tables_dir, "market_trades"),
                               line_table(spark, tables_dir), table(spark, tables_dir, "staged_trades"))


TRADE_FILE_COVERAGE_SQL = """
WITH l AS (
  SELECT file_key, any_value(exchange) AS exchange, any_value(market) AS market, any_value(trade_date) AS trade_date,
         any_value(chunk) AS chunk FROM trade_files GROUP BY file_key
), c AS (
  SELECT file_key, sum(n) AS trade_rows FROM (
    SELECT source_file AS file_key, count(*) AS n FROM market_trades GROUP BY 1
    UNION ALL
    SELECT file_key, count(*) FROM (SELECT DISTINCT file_key, line_no, line FROM trade_csv_lines)
    WHERE regexp_replace(regexp_replace(line, '\\r$', ''), '^\\x{FEFF}', '') NOT IN
          ('', 'exchange,symbol,timestamp,local_timestamp,id,side,price,amount') GROUP BY 1
    UNION ALL
    SELECT regexp_replace(staged_file, '^staging/', '') || '.gz', count(*) FROM staged_trades GROUP BY 1
  ) GROUP BY file_key
)
SELECT coalesce(l.file_key, c.file_key) AS file_key, exchange, market, trade_date, chunk,
       CAST(coalesce(trade_rows, 0) AS BIGINT) AS trade_rows
FROM l FULL OUTER JOIN c ON l.file_key = c.file_key
"""


def first_line(text) -> F.Column:
    """Text before its first line break."""
    c = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract(c, r"^([^\r\n]*)", 1)


def backfill_status(files: DataFrame, runs: DataFrame) -> DataFrame:
    """Per listed file: succeeded, failed, running or pending, with attempts and the last error."""
    failed = F.col("status") == F.lit("failed")
    r = runs.groupBy("file_key").agg(
        F.max(F.col("status") == F.lit("succeeded")).alias("__ok"),
        F.max_by("status", F.struct("attempt", "started_at", "run_id")).alias("__last_status"),
        F.count(F.lit(1)).alias("attempts"),
        F.max("started_at").alias("last_started"),
        F.max_by(F.when(failed, F.col("message")), F.when(failed, F.struct("started_at", "run_id"))).alias("__err"))
    keys = files.select("file_key").distinct()
    out = keys.join(r, "file_key", "left")
    status = (F.when(F.col("__ok"), F.lit("succeeded"))
              .when(F.col("attempts").isNull(), F.lit("pending"))
              .otherwise(F.col("__last_status")))
    return out.select("file_key", status.alias("status"),
                      F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
                      "last_started", first_line("__err").alias("last_error"))


def backfill_status_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State of every listed file after the interrupted backfill."""
    return backfill_status(table(spark, tables_dir, "trade_files"), table(spark, tables_dir, "backfill_runs"))


BACKFILL_STATUS_REPORT_SQL = """
WITH k AS (SELECT DISTINCT file_key FROM trade_files),
r AS (
  SELECT file_key, bool_or(status = 'succeeded') AS ok,
         arg_max(status, (attempt, started_at, run_id)) AS last_status, count(*) AS attempts,
         max(started_at) AS last_started,
         arg_max(message, (started_at, run_id)) FILTER (WHERE status = 'failed') AS err
  FROM backfill_runs GROUP BY file_key
)
SELECT k.file_key,
       CASE WHEN ok THEN 'succeeded' WHEN attempts IS NULL THEN 'pending' ELSE last_status END AS status,
       CAST(coalesce(attempts, 0) AS BIGINT) AS attempts, last_started,
       regexp_extract(err, '^([^\\r\\n]*)', 1) AS last_error
FROM k LEFT JOIN r USING (file_key)
"""


def redelivered_files(files: DataFrame, runs: DataFrame) -> DataFrame:
    """Files listed more than once, and whether their backfill must run again."""
    g = files.groupBy("file_key").agg(
        F.count(F.lit(1)).alias("versions"), F.min("listed_at").alias("first_listed"),
        F.max("listed_at").alias("last_listed"),
        (F.min("size_bytes") != F.max("size_bytes")).alias("size_changed")).where(F.col("versions") > 1)
    ok = (runs.where(F.col("status") == F.lit("succeeded")).groupBy("file_key")
          .agg(F.max("finished_at").alias("last_success")))
    out = g.join(ok, "file_key", "left")
    rerun = F.col("last_success").isNull() | (F.col("last_success") < F.col("last_listed"))
    return out.select("file_key", "versions", "first_listed", "last_listed", "size_changed", "last_success",
                      F.coalesce(rerun, F.lit(True)).alias("rerun"))


def redelivered_files_to_rerun_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files listed more than once and whether their backfill must run again."""
    return redelivered_files(table(spark, tables_dir, "trade_files"), table(spark, tables_dir, "backfill_runs"))


REDELIVERED_FILES_TO_RERUN_SQL = """
WITH g AS (
  SELECT file_key, count(*) AS versions, min(listed_at) AS first_listed, max(listed_at) AS last_listed,
         min(size_bytes) <> max(size_bytes) AS size_changed
  FROM trade_files GROUP BY file_key HAVING count(*) > 1
), ok AS (SELECT file_key, max(finished_at) AS last_success FROM backfill_runs WHERE status = 'succeeded' GROUP BY 1)
SELECT g.*, last_success, coalesce(last_success IS NULL OR last_success < last_listed, true) AS rerun
FROM g LEFT JOIN ok USING (file_key)
"""
