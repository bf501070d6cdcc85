"""Raw, staged and parsed deliveries brought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.plans.backfill import run_backfill
from tradeflow.plans.dedupe import dedupe_trades
from tradeflow.plans.ingest import line_table, parse_lines
from tradeflow.plans.reports import TRADE_COLUMNS
from tradeflow.plans.staged import staged_numerics
from tradeflow.sources.tables import run_dir, table


def raw_files_tiered_cvd_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From raw trade files to the original tiered CVD in one job, each file a run of its own, written per file and tier."""
    return run_backfill(parse_lines(line_table(spark, tables_dir)), run_dir(spark, "raw_files_tiered_cvd"))


def consolidated_trades(parsed: DataFrame, lines: DataFrame, staged: DataFrame) -> DataFrame:
    """One typed table of all deliveries that holds each trade once, as its earliest receipt gives it.

    A staged file stands for the compressed source file of the same name.
    """
    source = F.concat(F.regexp_replace("staged_file", r"\Astaging/", ""), F.lit(".gz"))
    sources = [parsed, parse_lines(lines), staged_numerics(staged).withColumn("source_file", source)]
    every, *more = [x.select(*TRADE_COLUMNS) for x in sources]
    for other in more:
        every = every.unionByName(other)
    return dedupe_trades(every)


def consolidate_trades_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the trades of all venues as one table without copies, and return it as written."""
    out = run_dir(spark, "consolidate_trades")
    consolidated_trades(table(spark, tables_dir, "market_trades"), line_table(spark, tables_dir),
                        table(spark, tables_dir, "staged_trades")).write.parquet(out)
    return spark.read.parquet(out)
