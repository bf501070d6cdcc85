"""Removing repeated and re-delivered trade rows.

Rows with equal (exchange, symbol, id), id not null, are copies of one trade;
rows with a null id are copies only when equal in every column.  Of the
copies, the row with the smallest receive time, then source file, price,
amount and side is kept, nulls last at each step.  One aggregation does it: the kept row is the
minimum of an ordering struct, which combines map-side, so even a trade
delivered a million times costs one row per input partition in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.plans.cvd import RESULT_COLUMNS, tiered_cvd, tiered_sql
from tradeflow.plans.reports import TRADE_COLUMNS
from tradeflow.sources.tables import run_dir, table

_KEPT = ["local_timestamp", "source_file", "price", "amount", "side", "timestamp"]


def trade_key(df: DataFrame) -> list[F.Column]:
    """Grouping key: (exchange, symbol, id), and for a null id every other column too."""
    null_id = F.col("id").isNull()
    rest = [c for c in TRADE_COLUMNS if c not in ("exchange", "symbol", "id")]
    return [F.col("exchange"), F.col("symbol"), F.col("id")] + [
        F.when(null_id, F.col(c)).alias(f"__k_{c}") for c in rest]


def dedupe_trades(trades: DataFrame) -> DataFrame:
    """One row per trade, keeping its earliest receipt."""
    parts = []
    for c in _KEPT:
        parts += [F.col(c).isNull().alias(f"__{c}_null"), F.col(c)]
    order = F.struct(*parts)
    kept = trades.groupBy(*trade_key(trades)).agg(F.min(order).alias("__kept"))
    return kept.select("exchange", "symbol", F.col("__kept.timestamp").alias("timestamp"),
                       F.col("__kept.local_timestamp").alias("local_timestamp"), "id",
                       F.col("__kept.side").alias("side"), F.col("__kept.price").alias("price"),
                       F.col("__kept.amount").alias("amount"), F.col("__kept.source_file").alias("source_file"))


def dedupe_trades_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the deduplicated trade table and return it as written."""
    out = run_dir(spark, "dedupe_trades")
    dedupe_trades(table(spark, tables_dir, "market_trades")).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def tiered_cvd_deduplicated_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The original tiered CVD after repeated and re-delivered rows are removed."""
    return tiered_cvd(dedupe_trades(table(spark, tables_dir, "market_trades"))).select(*RESULT_COLUMNS)


DEDUPE_TRADES_SQL = """
WITH k AS (
  SELECT *, row_number() OVER (
      PARTITION BY exchange, symbol, id,
        CASE WHEN id IS NULL THEN "timestamp" END, CASE WHEN id IS NULL THEN local_timestamp END,
        CASE WHEN id IS NULL THEN side END, CASE WHEN id IS NULL THEN price END,
        CASE WHEN id IS NULL THEN amount END, CASE WHEN id IS NULL THEN source_file END
      ORDER BY local_timestamp NULLS LAST, source_file, price, amount, side, "timestamp") AS rk
  FROM market_trades
)
SELECT exchange, symbol, "timestamp", local_timestamp, id, side, price, amount, source_file FROM k WHERE rk = 1
"""

TIERED_CVD_DEDUPLICATED_SQL = tiered_sql(source="(" + DEDUPE_TRADES_SQL + ")")
