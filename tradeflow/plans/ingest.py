"""From raw venue CSV lines to typed trades: parsing, validation, quarantine and profiles.

Input is a table of (file_key, line_no, line), as produced by
:func:`tradeflow.sources.rawlines.read_lines` or delivered as such.  All work
is column expressions over lines, so it runs in the scan's own tasks; only
per-file summaries shuffle.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeflow.functions import csvlines as cl
from tradeflow.functions.numbers import DECIMAL_NUMBER, is_decimal_integer
from tradeflow.functions.time import floor_to_millis
from tradeflow.sources import csv as csvio
from tradeflow.sources.tables import run_dir, table

STAGED_COLUMNS = ["source_file", "line_no", "exchange", "symbol", "timestamp", "local_timestamp", "id", "side",
                  "price", "amount", "time"]

STAGED_LINE_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()),
    *csvio.TRADE_SCHEMA.fields,
    T.StructField("time", T.TimestampType()),
    T.StructField("source_file", T.StringType()),
])


QUARANTINE_SCHEMA = T.StructType([
    T.StructField("file_key", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("reason", T.StringType()),
])


def line_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw-lines table with copies of a (file_key, line_no) row kept once, each file's lines in one partition.

    One shuffle by file serves the removal of copies and the staged output, which is one CSV per source file.
    """
    return table(spark, tables_dir, "trade_csv_lines").repartition("file_key").dropDuplicates(["file_key", "line_no"])


def _classified(lines: DataFrame) -> DataFrame:
    """Lines with their cleaned text, field count and unquoted field values, each computed once."""
    c = lines.withColumn("__clean", cl.clean_line("line"))
    return c.withColumns({"__n": F.size(cl.split_fields("__clean")), "__v": cl.field_values("__clean")})


def parse_lines(lines: DataFrame) -> DataFrame:
    """Data lines with exactly eight fields, typed under the trade schema, plus ``time``.

    Repeated lines are kept.  ``time`` is the trade time floored to the
    millisecond, as a timestamp.
    """
    c = _classified(lines)
    data = c.where(cl.is_data("__clean") & (F.col("__n") == cl.FIELD_COUNT))
    typed = data.select(F.col("file_key").alias("source_file"), "line_no", *cl.typed_fields("__v"))
    return typed.withColumn("time", floor_to_millis("timestamp")).select(*STAGED_COLUMNS)


def write_staged(staged: DataFrame, uri: str) -> None:
    """One staged header CSV folder per source file; re-staging a file replaces only its own folder."""
    csvio.write_csv(staged, uri, partition_by=["source_file"], sort_by=["line_no"], replace="partitions")


def read_staged(spark: SparkSession, uri: str) -> DataFrame:
    """Staged output back under its schema; fields come from single raw lines, so files are split."""
    return csvio.read_csv(spark, uri, STAGED_LINE_SCHEMA, multi_line=False).select(*STAGED_COLUMNS)


def ingest_trades(lines: DataFrame, uri: str) -> DataFrame:
    """Parse raw lines, write them staged per source file under ``uri``, return what was written."""
    write_staged(parse_lines(lines), uri)
    return read_staged(lines.sparkSession, uri)


def ingest_trades_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse every raw line into staged trades, written per source file; returns what was written."""
    return ingest_trades(line_table(spark, tables_dir), run_dir(spark, "ingest_trades"))


def line_reasons(lines: DataFrame) -> DataFrame:
    """Every data line with its validation reason (``ok`` for a good line)."""
    c = _classified(lines)
    return c.where(cl.is_data("__clean")).withColumn("reason", cl.line_reason("__n", "__v"))


def quarantine(lines: DataFrame) -> DataFrame:
    """Bad lines with their first failing reason; raw text unchanged."""
    return (line_reasons(lines).where(F.col("reason") != cl.REASON_OK)
            .select("file_key", "line_no", "line", "reason"))


def validate_trade_files(lines: DataFrame, uri: str) -> DataFrame:
    """Split raw lines into good typed trades and a quarantine, and count both per file.

    Writes ``{uri}/trades`` (staged per source file), ``{uri}/quarantine``
    (parquet) and ``{uri}/line_counts``; a bad line never stops the job.  The
    classified lines are held in executor memory while the three outputs are
    written, so the raw text is parsed once.  Returns the quarantine as written.
    """
    spark = lines.sparkSession
    reasons = line_reasons(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        good = reasons.where(F.col("reason") == cl.REASON_OK)
        typed = good.select(F.col("file_key").alias("source_file"), "line_no", *cl.typed_fields("__v"))
        write_staged(typed.withColumn("time", floor_to_millis("timestamp")).select(*STAGED_COLUMNS), f"{uri}/trades")
        bad = reasons.where(F.col("reason") != cl.REASON_OK).select("file_key", "line_no", "line", "reason")
        bad.write.mode("overwrite").parquet(f"{uri}/quarantine")
        (reasons.groupBy("file_key")
         .agg(F.count_if(F.col("reason") == cl.REASON_OK).alias("good_lines"),
              F.count_if(F.col("reason") != cl.REASON_OK).alias("bad_lines"))
         .write.mode("overwrite").parquet(f"{uri}/line_counts"))
    finally:
        reasons.unpersist()
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{uri}/quarantine").select(
        "file_key", "line_no", "line", "reason")


def validate_trade_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate every raw line; returns the quarantine of bad lines with their reasons."""
    return validate_trade_files(line_table(spark, tables_dir), run_dir(spark, "validate_trade_files"))


def quarantine_summary(lines: DataFrame) -> DataFrame:
    """Per file and reason (``ok`` included): lines and the first line number."""
    return line_reasons(lines).groupBy("file_key", "reason").agg(
        F.count(F.lit(1)).alias("line_count"), F.min("line_no").alias("first_line_no"))


def quarantine_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and first line number per raw file and validation reason."""
    return quarantine_summary(line_table(spark, tables_dir))


def raw_file_profile(lines: DataFrame) -> DataFrame:
    """Per file: header, blank, data and malformed lines, CRLF endings, byte-order mark, quoting."""
    c = _classified(lines)
    data = cl.is_data("__clean")
    g = c.groupBy("file_key").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(cl.is_header("__clean")).alias("header_lines"),
        F.count_if(cl.is_blank("__clean")).alias("blank_lines"),
        F.count_if(data).alias("data_lines"),
        F.count_if(data & (F.col("__n") != cl.FIELD_COUNT)).alias("bad_lines"),
        F.count_if(F.col("line").endswith("\r")).alias("crlf_lines"),
        F.coalesce(F.max(F.when(F.col("line_no") == 1, F.col("line").startswith("﻿"))),
                   F.lit(False)).alias("has_bom"),
        F.coalesce(F.max(data & cl.is_quoted(cl.split_fields("__clean"))), F.lit(False)).alias("quoted"))
    return g


def raw_file_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line classes, endings, byte-order mark and quoting per raw file."""
    return raw_file_profile(line_table(spark, tables_dir))


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Type of each header column as a typed CSV read would infer it: bigint, double or string.

    One global aggregate of per-column flags, combined map-side, so the pass
    costs one scan whatever the number of files.
    """
    c = _classified(lines)
    data = c.where(cl.is_data("__clean") & (F.col("__n") == cl.FIELD_COUNT))
    vals = cl.values_at("__v")
    aggs = []
    for i, v in enumerate(vals):
        present = v.isNotNull()
        aggs += [F.count_if(present).alias(f"n{i}"),
                 F.count_if(present & ~is_decimal_integer(v)).alias(f"ni{i}"),
                 F.count_if(present & ~v.rlike(DECIMAL_NUMBER)).alias(f"nd{i}")]
    g = data.agg(*aggs)
    rows = []
    for i, name in enumerate(cl.TRADE_COLUMNS):
        kind = (F.when(F.col(f"n{i}") == 0, F.lit("string"))
                .when(F.col(f"ni{i}") == 0, F.lit("bigint"))
                .when(F.col(f"nd{i}") == 0, F.lit("double"))
                .otherwise(F.lit("string")))
        rows.append(F.struct(F.lit(i + 1).alias("position"), F.lit(name).alias("column_name"),
                             kind.alias("inferred_type")))
    return g.select(F.explode(F.array(*rows)).alias("r")).select("r.position", "r.column_name", "r.inferred_type")


def scan_csv_inferred_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column types of the raw trade files inferred from their values."""
    return infer_column_types(line_table(spark, tables_dir))


# Reference SQL (DuckDB) for the raw-line jobs.  Copies of a (file_key, line_no)
# row count once; lines are cleaned, split on commas, unquoted, and empty fields
# become null, as in the Spark plans.
_LINES_SQL = r"""
WITH l AS (SELECT DISTINCT file_key, line_no, line FROM trade_csv_lines),
c AS (
  SELECT *, CASE WHEN starts_with(t, chr(65279)) THEN substr(t, 2) ELSE t END AS clean
  FROM (SELECT *, CASE WHEN ends_with(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END AS t
        FROM l)
),
f AS (
  SELECT *, clean NOT IN ('', 'exchange,symbol,timestamp,local_timestamp,id,side,price,amount') AS is_data,
         string_split(clean, ',') AS raw_fields,
         list_transform(string_split(clean, ','),
                        lambda x: nullif(CASE WHEN regexp_full_match(x, '".*"') THEN substr(x, 2, length(x) - 2)
                                         ELSE x END, '')) AS v
  FROM c
),
r AS (
  SELECT *,
    CASE WHEN len(raw_fields) <> 8 THEN 'field_count'
         WHEN v[3] IS NULL THEN 'missing_timestamp'
         WHEN (v[3] IS NOT NULL AND NOT (regexp_full_match(v[3], '[+-]?[0-9]+') AND TRY_CAST(v[3] AS BIGINT) IS NOT NULL))
           OR (v[4] IS NOT NULL AND NOT (regexp_full_match(v[4], '[+-]?[0-9]+') AND TRY_CAST(v[4] AS BIGINT) IS NOT NULL))
           OR (v[7] IS NOT NULL AND NOT regexp_full_match(v[7], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
           OR (v[8] IS NOT NULL AND NOT regexp_full_match(v[8], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
           THEN 'bad_number'
         ELSE 'ok' END AS reason
  FROM f
)
"""

INGEST_TRADES_SQL = _LINES_SQL + r"""
, t AS (
  SELECT file_key AS source_file, line_no, v[1] AS exchange, v[2] AS symbol,
         CASE WHEN regexp_full_match(v[3], '[+-]?[0-9]+') THEN TRY_CAST(v[3] AS BIGINT) END AS "timestamp",
         CASE WHEN regexp_full_match(v[4], '[+-]?[0-9]+') THEN TRY_CAST(v[4] AS BIGINT) END AS local_timestamp,
         v[5] AS id, v[6] AS side,
         CASE WHEN regexp_full_match(v[7], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(v[7] AS DOUBLE) END AS price,
         CASE WHEN regexp_full_match(v[8], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(v[8] AS DOUBLE) END AS amount
  FROM r WHERE is_data AND len(raw_fields) = 8
)
SELECT *, make_timestamp("timestamp" - ((("timestamp" % 1000) + 1000) % 1000)) AS "time" FROM t
"""

VALIDATE_TRADE_FILES_SQL = _LINES_SQL + """
SELECT file_key, line_no, line, reason FROM r WHERE is_data AND reason <> 'ok'
"""

QUARANTINE_SUMMARY_SQL = _LINES_SQL + """
SELECT file_key, reason, count(*) AS line_count, min(line_no) AS first_line_no FROM r WHERE is_data GROUP BY 1, 2
"""

RAW_FILE_PROFILE_SQL = _LINES_SQL + r"""
SELECT file_key, count(*) AS lines,
       count(*) FILTER (WHERE clean = 'exchange,symbol,timestamp,local_timestamp,id,side,price,amount') AS header_lines,
       count(*) FILTER (WHERE clean = '') AS blank_lines,
       count(*) FILTER (WHERE is_data) AS data_lines,
       count(*) FILTER (WHERE is_data AND len(raw_fields) <> 8) AS bad_lines,
       count(*) FILTER (WHERE ends_with(line, chr(13))) AS crlf_lines,
       coalesce(bool_or(line_no = 1 AND starts_with(line, chr(65279))), false) AS has_bom,
       coalesce(bool_or(is_data AND list_bool_or(list_transform(raw_fields, lambda x: regexp_full_match(x, '".*"')))),
                false) AS quoted
FROM r GROUP BY file_key
"""

SCAN_CSV_INFERRED_SQL = _LINES_SQL + r"""
, vals AS (
  SELECT p.i AS position, r.v[p.i] AS val
  FROM r, (SELECT unnest(range(1, 9)) AS i) p
  WHERE is_data AND len(raw_fields) = 8
), agg AS (
  SELECT position, count(val) AS n,
         count(val) FILTER (WHERE NOT (regexp_full_match(val, '[+-]?[0-9]+') AND TRY_CAST(val AS BIGINT) IS NOT NULL))
           AS not_int,
         count(val) FILTER (WHERE NOT regexp_full_match(val, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
           AS not_num
  FROM vals GROUP BY position
), cols AS (
  SELECT * FROM (VALUES (1, 'exchange'), (2, 'symbol'), (3, 'timestamp'), (4, 'local_timestamp'), (5, 'id'),
                        (6, 'side'), (7, 'price'), (8, 'amount')) t(position, column_name)
)
SELECT CAST(cols.position AS INTEGER) AS position, column_name,
       CASE WHEN coalesce(n, 0) = 0 THEN 'string' WHEN not_int = 0 THEN 'bigint' WHEN not_num = 0 THEN 'double'
            ELSE 'string' END AS inferred_type
FROM cols LEFT JOIN agg USING (position)
"""
