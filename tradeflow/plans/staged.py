"""Trades staged as CSV text by an older ingest, with a ``time`` text column.

The staged files keep every value as text.  These plans type the text the way
the original job did (or strictly, where stated), report the time layouts in
use, and run the original tiered CVD once per staged file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeflow.functions.numbers import parse_integral_long, parse_trimmed_double
from tradeflow.functions.time import epoch_seconds_or_zero, parse_millis, round_to_millis, time_text_format
from tradeflow.plans.cvd import RESULT_COLUMNS, read_tiered, replace_series, tiered_cvd
from tradeflow.plans.rules import AS_WRITTEN, TierRules
from tradeflow.sources import csv as csvio
from tradeflow.sources.tables import run_dir, table

# Layout of a staged CSV file as the staging writer produced it (all text but price).
STAGED_TEXT_SCHEMA = T.StructType([
    T.StructField("row_index", T.LongType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("local_timestamp", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("side", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("amount", T.StringType()),
    T.StructField("time", T.StringType()),
])


def read_staged_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Staged CSV files as a staged-trades table; ``staged_file`` is each row's file path."""
    df = csvio.read_trades(spark, paths, schema=STAGED_TEXT_SCHEMA, with_source=True)
    return df.withColumnRenamed("source_path", "staged_file")


def staged_numerics(staged: DataFrame) -> DataFrame:
    """Type the text numbers, tolerating integers written as ``1709683019133181.0``."""
    return staged.select(
        "staged_file", "row_index", "exchange", "symbol",
        parse_integral_long("timestamp").alias("timestamp"),
        parse_integral_long("local_timestamp").alias("local_timestamp"),
        "id", "side", "price", parse_trimmed_double("amount").alias("amount"))


def staged_trade_numerics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged trades with their text numbers typed."""
    return staged_numerics(table(spark, tables_dir, "staged_trades"))


def time_formats(staged: DataFrame) -> DataFrame:
    """Per staged file and time layout: rows and the smallest text (byte order)."""
    fmt = time_text_format("time")
    return staged.groupBy("staged_file", fmt.alias("time_format")).agg(
        F.count(F.lit(1)).alias("row_count"), F.min(F.when(F.col("time") != "", F.col("time"))).alias("first_text"))


def staged_file_time_formats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time-text layouts used in each staged file, with counts and an example."""
    return time_formats(table(spark, tables_dir, "staged_trades"))


STAGED_FILE_TIME_FORMATS_SQL = r"""
WITH f AS (
  SELECT staged_file, "time",
         CASE WHEN "time" IS NULL OR "time" = '' THEN 'null'
              WHEN regexp_full_match("time", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN 'ms'
              WHEN regexp_full_match("time", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}') THEN 'us'
              WHEN regexp_full_match("time", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN 'seconds'
              WHEN regexp_full_match("time", '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z')
                THEN 'iso'
              ELSE 'other' END AS time_format
  FROM staged_trades
)
SELECT staged_file, time_format, count(*) AS row_count,
       min(CASE WHEN "time" <> '' THEN "time" END) AS first_text
FROM f GROUP BY 1, 2
"""


def _distinct_times(staged: DataFrame, keep_null: bool = False) -> DataFrame:
    t = staged.select(F.col("time").alias("time_text"))
    if not keep_null:
        t = t.where(F.col("time_text").isNotNull())
    return t.distinct()


def round_time_to_ms_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct staged time text rounded to milliseconds, carry into the seconds lost."""
    t = _distinct_times(table(spark, tables_dir, "staged_trades"))
    return t.select("time_text", round_to_millis("time_text", carry=False).alias("rounded_time"))


def parse_time_ms_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct staged time text parsed strictly at millisecond grain."""
    t = _distinct_times(table(spark, tables_dir, "staged_trades"))
    return t.select("time_text", parse_millis("time_text").alias("parsed_time"))


def parse_epoch_guarded_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct staged time text (null included) as epoch seconds, 0 for null or empty."""
    t = _distinct_times(table(spark, tables_dir, "staged_trades"), keep_null=True)
    return t.select("time_text", epoch_seconds_or_zero("time_text").alias("epoch_seconds"))


def staged_tiered_cvd(staged: DataFrame, rules: TierRules = AS_WRITTEN) -> DataFrame:
    """The original tiered CVD per staged file, tick time taken from the rounded time text."""
    typed = staged.select(
        "staged_file", "side", "price", parse_trimmed_double("amount").alias("amount"),
        F.unix_micros(round_to_millis("time", carry=False)).alias("__time_us"))
    return tiered_cvd(typed, ["staged_file"], rules, time_us="__time_us")


def run_staged_tiered_cvd(staged: DataFrame, output_uri: str) -> DataFrame:
    """Compute the per-file tiered CVD, write a CSV folder per staged file and tier under ``output_uri``.

    Works in the caller's session and leaves it open.  Returns what was written.
    """
    replace_series(staged_tiered_cvd(staged), staged, output_uri, "staged_file")
    back = read_tiered(staged.sparkSession, output_uri, (), [("staged_file", "string"), ("tier", "int")])
    return back.select("staged_file", *RESULT_COLUMNS)


def staged_tiered_cvd_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The original tiered CVD run per staged file, written per staged file and tier."""
    return run_staged_tiered_cvd(table(spark, tables_dir, "staged_trades"), run_dir(spark, "staged_tiered_cvd"))


STAGED_TIERED_CVD_SQL = r"""
WITH p AS (
  SELECT *, regexp_extract("time", '^([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})(\.([0-9]+))?$', 1) AS base,
         regexp_extract("time", '^([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})(\.([0-9]+))?$', 3) AS frac
  FROM staged_trades
), t AS (
  SELECT staged_file, side, price,
         CASE WHEN regexp_full_match(trim(amount), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(trim(amount) AS DOUBLE) END AS amount,
         epoch_us(TRY_STRPTIME(base, '%Y-%m-%d %H:%M:%S'))
           + 1000 * ((CAST(rpad(coalesce(substr(frac, 1, 3), ''), 3, '0') AS INTEGER)
                      + CASE WHEN length(frac) >= 4 AND CAST(substr(frac, 4, 1) AS INTEGER) >= 5 THEN 1 ELSE 0 END)
                     % 1000) AS us
  FROM p WHERE base <> ''
), ticks AS (
  SELECT staged_file, us AS tick_us, sum(amount) AS volume, avg(price) AS mean_price, sum(price * amount) AS notional,
         CAST(sum(CASE WHEN side = 'buy' THEN 1 ELSE 0 END) AS BIGINT) AS side_sum
  FROM t WHERE us IS NOT NULL GROUP BY 1, 2
), tiered AS (
  SELECT *, CASE WHEN volume < 1 THEN 1 WHEN volume >= 1 AND volume < 5 THEN 2
                 WHEN volume >= 5 AND volume < 10 THEN 3 WHEN volume > 10 THEN 4 END AS tier
  FROM ticks
), series AS (
  SELECT *, side_sum * volume AS delta, sum(volume) OVER w AS cum_volume, sum(side_sum * volume) OVER w AS cvd
  FROM tiered WHERE tier IS NOT NULL
  WINDOW w AS (PARTITION BY staged_file, tier ORDER BY tick_us)
)
SELECT staged_file, CAST(tier AS INTEGER) AS tier, make_timestamp(tick_us) AS tick_time, volume, mean_price, notional,
       side_sum, cum_volume, side_sum AS direction, delta, cvd,
       CASE WHEN min(cvd) OVER s < max(cvd) OVER s THEN (cvd - avg(cvd) OVER s) / stddev_samp(cvd) OVER s END AS cvd_z
FROM series WINDOW s AS (PARTITION BY staged_file, tier)
"""


_SPLIT_TIME = r"""
  regexp_extract("time", '^([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})(\.([0-9]+))?$', 1) AS base,
  regexp_extract("time", '^([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})(\.([0-9]+))?$', 3) AS frac
"""

# Reference SQL (DuckDB) for the staged-text functions.
STAGED_TRADE_NUMERICS_SQL = r"""
SELECT staged_file, row_index, exchange, symbol,
       CASE WHEN regexp_full_match("timestamp", '\s*[+-]?[0-9]+(\.0+)?\s*')
            THEN TRY_CAST(regexp_extract("timestamp", '^\s*([+-]?[0-9]+)', 1) AS BIGINT) END AS "timestamp",
       CASE WHEN regexp_full_match(local_timestamp, '\s*[+-]?[0-9]+(\.0+)?\s*')
            THEN TRY_CAST(regexp_extract(local_timestamp, '^\s*([+-]?[0-9]+)', 1) AS BIGINT) END AS local_timestamp,
       id, side, price,
       CASE WHEN regexp_full_match(regexp_replace(amount, '^\s+|\s+$', '', 'g'),
                                   '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(regexp_replace(amount, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS amount
FROM staged_trades
"""

ROUND_TIME_TO_MS_SQL = r"""
WITH p AS (SELECT DISTINCT "time" AS time_text, """ + _SPLIT_TIME + r""" FROM staged_trades WHERE "time" IS NOT NULL)
SELECT time_text,
       CASE WHEN base <> '' THEN make_timestamp(epoch_us(TRY_STRPTIME(base, '%Y-%m-%d %H:%M:%S'))
         + 1000 * ((CAST(rpad(substr(frac, 1, 3), 3, '0') AS INTEGER)
                    + CASE WHEN length(frac) >= 4 AND CAST(substr(frac, 4, 1) AS INTEGER) >= 5 THEN 1 ELSE 0 END)
                   % 1000)) END AS rounded_time
FROM p
"""

PARSE_TIME_MS_SQL = r"""
WITH p AS (SELECT DISTINCT "time" AS time_text, """ + _SPLIT_TIME + r""" FROM staged_trades WHERE "time" IS NOT NULL)
SELECT time_text,
       CASE WHEN base <> '' AND length(frac) <= 3
            THEN make_timestamp(epoch_us(TRY_STRPTIME(base, '%Y-%m-%d %H:%M:%S'))
                                + 1000 * CAST(rpad(frac, 3, '0') AS INTEGER)) END AS parsed_time
FROM p
"""

PARSE_EPOCH_GUARDED_SQL = r"""
WITH p AS (SELECT DISTINCT "time" AS time_text, """ + _SPLIT_TIME + r""" FROM staged_trades),
u AS (SELECT time_text, CASE WHEN base <> '' AND length(frac) <= 3
                             THEN epoch_us(TRY_STRPTIME(base, '%Y-%m-%d %H:%M:%S')) END AS us FROM p)
SELECT time_text,
       CASE WHEN time_text IS NULL OR time_text = '' THEN CAST(0 AS BIGINT)
            ELSE CAST((us - (((us % 1000000) + 1000000) % 1000000)) // 1000000 AS BIGINT) END AS epoch_seconds
FROM u
"""
