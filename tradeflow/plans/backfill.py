"""Per-file backfill of the tiered CVD, in one job, and its resumption after a stop.

The original job ran one file at a time in a driver loop.  Here every file is
one series key: all files are read together, sums and statistics restart per
(source file, tier), and output is partitioned by source file and tier with
dynamic partition overwrite, so re-running some files replaces only theirs.
"""

from __future__ import annotations

import traceback
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeflow.plans.cvd import RESULT_COLUMNS, read_tiered, read_tiered_schema, replace_series, tiered_cvd, tiered_sql
from tradeflow.plans.rules import AS_WRITTEN, TierRules
from tradeflow.sources import versioned
from tradeflow.sources.tables import run_dir, table

BACKFILL_COLUMNS = ["source_file", *RESULT_COLUMNS]

RUN_LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("file_key", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("finished_at", T.TimestampType()),
    T.StructField("message", T.StringType()),
])


def backfill_cvd(trades: DataFrame, rules: TierRules = AS_WRITTEN) -> DataFrame:
    """Tiered CVD with every source file as its own run; late rows stay in the file that delivered them."""
    return tiered_cvd(trades, ["source_file"], rules)


def write_backfill(trades: DataFrame, uri: str, rules: TierRules = AS_WRITTEN) -> None:
    """Write per (source file, tier) folders, replacing the whole output of the files in ``trades`` and no other."""
    replace_series(backfill_cvd(trades, rules), trades, uri, "source_file")


def read_backfill_schema() -> T.StructType:
    """Schema of written backfill output: result columns, then source file and tier folders."""
    return read_tiered_schema([("source_file", "string"), ("tier", "int")])


def read_backfill(spark: SparkSession, uri: str) -> DataFrame:
    """Read backfill output back, source file and tier taken from the folders."""
    back = read_tiered(spark, uri, (), [("source_file", "string"), ("tier", "int")])
    return back.select(*BACKFILL_COLUMNS)


def run_backfill(trades: DataFrame, output_uri: str, rules: TierRules = AS_WRITTEN) -> DataFrame:
    """Backfill every file in ``trades`` into ``output_uri``; returns what was written."""
    write_backfill(trades, output_uri, rules)
    return read_backfill(trades.sparkSession, output_uri)


def backfill_cvd_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill every delivered file in one job; returns the written output."""
    return run_backfill(table(spark, tables_dir, "market_trades"), run_dir(spark, "backfill_cvd"))


def done_files(runs: DataFrame) -> DataFrame:
    """File keys with at least one attempt whose status is exactly ``succeeded``."""
    return runs.where(F.col("status") == F.lit("succeeded")).select("file_key").distinct()


def pending_trades(trades: DataFrame, runs: DataFrame) -> DataFrame:
    """Trades of source files that have no succeeded attempt."""
    done = done_files(runs).withColumnRenamed("file_key", "source_file")
    return trades.join(done, "source_file", "left_anti")


def _attempts(files: DataFrame, runs: DataFrame, status: str, message: str | None,
              started: F.Column, finished: F.Column) -> DataFrame:
    prior = runs.groupBy("file_key").agg(F.max("attempt").alias("__prev"))
    base = runs.agg(F.max("run_id")).first()[0] or 0
    rows = files.join(prior, "file_key", "left")
    return rows.select(
        (F.lit(base + 1) + F.monotonically_increasing_id()).cast("bigint").alias("run_id"),
        "file_key",
        (F.coalesce("__prev", F.lit(0)) + 1).cast("int").alias("attempt"),
        F.lit(status).alias("status"), started.alias("started_at"), finished.alias("finished_at"),
        F.lit(message).cast("string").alias("message"))


def resume_backfill(trades: DataFrame, runs: DataFrame, output_uri: str, log_uri: str,
                    rules: TierRules = AS_WRITTEN) -> DataFrame:
    """Backfill only files without a succeeded attempt, and log one new attempt per processed file.

    The new attempts are appended to ``log_uri`` (parquet, same columns as the
    run log) with status ``succeeded`` once the output is written, or
    ``failed`` with the error text if the write fails.  Done files' outputs are
    never touched.  Passing ``runs`` together with the appended attempts to a
    later restart processes nothing that already succeeded.  Returns the rows
    written by this run.
    """
    spark = trades.sparkSession
    todo = pending_trades(trades, runs)
    files = todo.select(F.col("source_file").alias("file_key")).distinct()
    started = F.lit(datetime.now(timezone.utc)).cast("timestamp")
    try:
        write_backfill(todo, output_uri, rules)
    except Exception:
        failed = _attempts(files, runs, "failed", traceback.format_exc(), started, F.lit(None).cast("timestamp"))
        failed.write.mode("append").parquet(log_uri)
        raise
    done = _attempts(files, runs, "succeeded", None, started, F.current_timestamp())
    done.write.mode("append").parquet(log_uri)
    if not versioned.exists(spark, output_uri):
        return spark.createDataFrame([], read_backfill_schema()).select(*BACKFILL_COLUMNS)
    # Outputs of earlier runs may lie in the same folder.
    return read_backfill(spark, output_uri).join(
        files.withColumnRenamed("file_key", "source_file"), "source_file", "left_semi").select(*BACKFILL_COLUMNS)


def run_log(spark: SparkSession, runs: DataFrame, log_uri: str) -> DataFrame:
    """The earlier run log together with the attempts appended by resumptions."""
    return runs.select(*RUN_LOG_SCHEMA.names).unionByName(spark.read.schema(RUN_LOG_SCHEMA).parquet(log_uri))


def backfill_cvd_resume_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resume the interrupted backfill: only files without a succeeded attempt."""
    root = run_dir(spark, "backfill_cvd_resume")
    return resume_backfill(table(spark, tables_dir, "market_trades"), table(spark, tables_dir, "backfill_runs"),
                           f"{root}/output", f"{root}/runs")


# Reference SQL (DuckDB): the per-file tiered CVD of files without a succeeded attempt.
BACKFILL_CVD_RESUME_SQL = tiered_sql(
    keys=["source_file"],
    where="AND source_file NOT IN (SELECT file_key FROM backfill_runs WHERE status = 'succeeded')")
