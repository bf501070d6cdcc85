"""The current manifest of delivered trade files, maintained by merging listing batches.

The manifest keeps every distinct listing version seen (file key and
``listed_at``); the current row of a key is its latest version.  Merging is a
union followed by de-duplication on (file_key, listed_at), so applying
batches in any order, in any grouping, or the same batch twice, gives the same
manifest.  The table is one row per listing version, so it is small and is
rewritten as a new version on each merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.plans.files import LISTING_COLUMNS
from tradeflow.sources import versioned
from tradeflow.sources.tables import run_dir, table

MANIFEST_COLUMNS = [*LISTING_COLUMNS, "versions"]


def merge_listing_versions(history: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Distinct listing versions of ``history`` and ``batch`` together."""
    b = batch.select(*LISTING_COLUMNS)
    merged = b if history is None else history.select(*LISTING_COLUMNS).unionByName(b)
    return merged.dropDuplicates(["file_key", "listed_at"])


def current_manifest(history: DataFrame) -> DataFrame:
    """One row per file key: its latest listing and the number of versions."""
    latest = F.max_by(F.struct(*[c for c in LISTING_COLUMNS if c != "file_key"]), "listed_at")
    g = history.groupBy("file_key").agg(latest.alias("__l"), F.count(F.lit(1)).alias("versions"))
    return g.select("file_key", *[F.col(f"__l.{c}").alias(c) for c in LISTING_COLUMNS if c != "file_key"],
                    "versions")


def merge_listings(spark: SparkSession, batch: DataFrame, manifest_uri: str) -> DataFrame:
    """Merge a listing batch into the manifest stored at ``manifest_uri``; returns the current manifest."""
    prev = versioned.latest(spark, manifest_uri)
    history = spark.read.parquet(prev) if prev else None
    merged = merge_listing_versions(history, batch)
    return current_manifest(spark.read.parquet(versioned.write_next(merged, manifest_uri)))


def read_manifest(spark: SparkSession, manifest_uri: str) -> DataFrame:
    """The current manifest stored at ``manifest_uri``."""
    return current_manifest(spark.read.parquet(versioned.latest(spark, manifest_uri)))


def merge_trade_listings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the whole listing table into a new manifest, then merge it again (which changes nothing)."""
    uri = run_dir(spark, "merge_trade_listings")
    listings = table(spark, tables_dir, "trade_files")
    merge_listings(spark, listings, uri)
    return merge_listings(spark, listings, uri)


MERGE_TRADE_LISTINGS_SQL = """
SELECT file_key, arg_max(exchange, listed_at) AS exchange, arg_max(market, listed_at) AS market,
       arg_max(trade_date, listed_at) AS trade_date, arg_max(chunk, listed_at) AS chunk, max(listed_at) AS listed_at,
       arg_max(size_bytes, listed_at) AS size_bytes, arg_max(etag, listed_at) AS etag,
       count(DISTINCT listed_at) AS versions
FROM trade_files GROUP BY file_key
"""
