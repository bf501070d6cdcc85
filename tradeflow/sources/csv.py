"""Trade CSV sources and CSV sinks.

Reading uses a declared schema by default, so no pass over the data is spent
inferring types; inference stays available.  Writing keeps a header, renders
timestamps at microsecond grain in UTC and doubles exactly, and can split the
output into one folder per value of some columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Raw trade file layout, in header order.
TRADE_SCHEMA = T.StructType([
    T.StructField("exchange", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("local_timestamp", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("side", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("amount", T.DoubleType()),
])

# A trade table row: the raw layout plus the object key it came from.
SOURCED_TRADE_SCHEMA = T.StructType(TRADE_SCHEMA.fields + [T.StructField("source_file", T.StringType())])

# Staged trades: the raw layout plus the millisecond ``time`` column.
STAGED_SCHEMA = T.StructType(TRADE_SCHEMA.fields + [T.StructField("time", T.TimestampType())])

CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# Options shared by the writer and the reader so that a round trip is exact:
# RFC 4180 quote doubling, UTC timestamps with six fraction digits, spaces kept.
_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "timestampFormat": CSV_TIMESTAMP_FORMAT,
    "timestampNTZFormat": CSV_TIMESTAMP_FORMAT,
    "timeZone": "UTC",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def trade_columns(*names: str) -> T.StructType:
    """Schema of these columns of the trade table."""
    return T.StructType([SOURCED_TRADE_SCHEMA[n] for n in names])


def read_trades(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType | None = TRADE_SCHEMA,
                with_source: bool = False, multi_line: bool = False, **options) -> DataFrame:
    """Read header CSV trade files, plain or compressed (the suffix picks the codec).

    ``schema=None`` infers column types from the values (one extra pass).  A file
    whose header names other columns than ``schema``, or in another order, is
    refused: its fields would end up in the wrong columns.  With
    ``with_source=True`` each row keeps the path of the file it came from as
    ``source_path``.  Plain files are split across tasks; ``multi_line=True``
    allows quoted line breaks but reads each file in one task.
    """
    reader = spark.read.options(**_CSV_OPTIONS).option("multiLine", str(multi_line).lower()).options(**options)
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema).option("enforceSchema", "false")
    df = reader.csv(list(paths) if not isinstance(paths, str) else paths)
    if with_source:
        df = df.select("*", F.col("_metadata.file_path").alias("source_path"))
    return df


def write_csv(df: DataFrame, uri: str, partition_by: Sequence[str] = (), sort_by: Sequence[str] = (),
              replace: str = "all", compression: str | None = None, rows_per_file: int | None = None) -> None:
    """Write ``df`` as header CSV under ``uri``.

    ``partition_by`` gives one folder per value combination.  ``sort_by`` orders
    rows within each written file.  ``replace="all"`` replaces everything under
    ``uri``; ``replace="partitions"`` replaces only the folders this write
    produces, leaving other partitions' earlier output in place;
    ``replace="nothing"`` adds to what is there.  A file holds at most
    ``rows_per_file`` rows, if given; further rows go to further files.
    """
    out = df
    if sort_by:
        out = out.sortWithinPartitions(*partition_by, *sort_by)
    writer = out.write.options(**_CSV_OPTIONS).mode("append" if replace == "nothing" else "overwrite")
    if rows_per_file:
        writer = writer.option("maxRecordsPerFile", rows_per_file)
    if replace == "partitions":
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if compression:
        writer = writer.option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(uri)


# The writer renders null as an unquoted empty field and an empty string as "".
# The reader maps unquoted empty fields to this marker, which it then reads as
# null, so that "" comes back as an empty string rather than as null.
_READ_NULL_MARKER = "\u0000"


def read_csv(spark: SparkSession, uri: str, schema: T.StructType, multi_line: bool = True) -> DataFrame:
    """Read CSV written by :func:`write_csv` back under a declared schema.

    Partition folders are recognised; their columns take the types in ``schema``.
    Nulls and empty strings are told apart.  ``multi_line`` is needed when text
    values may hold line breaks; without it, large files are split across tasks.
    """
    return (spark.read.options(**_CSV_OPTIONS).option("multiLine", str(multi_line).lower())
            .option("nullValue", _READ_NULL_MARKER).schema(schema).csv(uri))
