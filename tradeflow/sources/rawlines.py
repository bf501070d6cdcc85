"""Raw trade CSV files as numbered lines.

Parsing, validation and profiling need every line of a file with its line
number, including the lines a CSV reader would silently drop or repair.  This
source reads files as text (keeping carriage returns) and numbers the lines
of each file without sending a file through one task and without shuffling
the lines: every input split is numbered in place, and the line count of all
earlier splits of the same file is added from a small per-split table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeflow.operators.series import broadcast_if_small
from tradeflow.sources.tables import shared_dir


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Lines of text files as (file_key, line_no, line), line numbers from 1.

    ``file_key`` is the file's full path.  Compressed files are read through
    their codec; a gzip file is one split.  A leading UTF-8 byte-order mark is
    removed by the text reader.
    """
    text = spark.read.option("lineSep", "\n").text(list(paths) if not isinstance(paths, str) else paths)
    return number_lines(with_split(text))


def with_split(text: DataFrame) -> DataFrame:
    """Text-source rows as (line, file_key, __split): the line, its file and its split's offset."""
    return text.select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("file_key"),
                       F.col("_metadata.file_block_start").alias("__split"))


def number_lines(raw: DataFrame) -> DataFrame:
    """Number the lines of each file, given the rows of a text scan.

    Must be applied directly on a text scan (a batch read, or one micro-batch
    of a text stream): there a split's rows sit in one task, in file order, and
    ``monotonically_increasing_id`` gives them consecutive ids.  So a line's
    number is its id minus its split's first id, plus the lines of the file's
    earlier splits.  Those come from a table with one row per split, which is
    broadcast when small; the lines themselves are never shuffled.
    """
    raw = raw.withColumn("__pos", F.monotonically_increasing_id())
    splits = raw.groupBy("file_key", "__split").agg(F.min("__pos").alias("__first"), F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy("file_key").orderBy("__split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("__off", F.coalesce(F.sum("__n").over(before), F.lit(0))).drop("__n")
    # Counted and joined as written, so that the text is read twice in all: for the splits and for the lines.
    shared_dir(raw.sparkSession)
    numbered = raw.join(broadcast_if_small(offsets.checkpoint()), ["file_key", "__split"], "inner")
    line_no = F.col("__off") + (F.col("__pos") - F.col("__first")) + F.lit(1)
    return numbered.select("file_key", line_no.cast("bigint").alias("line_no"), "line")
