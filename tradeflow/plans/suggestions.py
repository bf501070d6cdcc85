"""Likely listings for traded symbols that have none: a join on how alike two texts are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeflow.sources.tables import table

LEAST_SIMILARITY = 0.4


def letter_pairs(text: Column | str) -> Column:
    """Distinct pairs of neighbouring characters, in lower case, with the text's ends marked."""
    marked = F.concat(F.lit("^"), F.lower(text), F.lit("$"))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(marked) - 1), lambda k: F.substring(marked, k, F.lit(2))))


def similar_texts(left: DataFrame, right: DataFrame, least: float) -> DataFrame:
    """Pairs of texts that share at least ``least`` (above 0) of their distinct letter pairs: ``a``, ``b``, ``similarity``.

    ``left`` has a column ``a`` and ``right`` a column ``b`` of distinct texts.  If two texts are that much alike, the rarest
    letter pairs of one include one of the other's.  So only those few are joined, never the frequent ones that most texts
    have, and the pairs of texts that meet are then compared in full.
    """
    def rarest(texts: DataFrame, name: str) -> DataFrame:
        pairs = texts.select(name, F.posexplode(letter_pairs(name)).alias("_", "pair")).drop("_")
        ranked = pairs.join(counts, "pair", "left").groupBy(name).agg(
            F.sort_array(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "pair"))).alias("x"))
        size = F.size("x")
        # As many as can be missing from a similar text, and one more.
        few = size - F.ceil(F.round(size * least, 9)).cast("int") + 1
        return ranked.select(name, F.explode(F.slice("x", F.lit(1), few)["pair"]).alias("pair"))

    counts = right.select(F.explode(letter_pairs("b")).alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n"))
    met = rarest(left, "a").join(rarest(right, "b"), "pair").select("a", "b").distinct()
    both = F.size(F.array_intersect(letter_pairs("a"), letter_pairs("b")))
    together = F.size(F.array_union(letter_pairs("a"), letter_pairs("b")))
    return met.select("a", "b", (both / together).alias("similarity")).where(F.col("similarity") >= least)


def symbol_suggestions(trades: DataFrame, instruments: DataFrame, most: int = 3, least: float = LEAST_SIMILARITY) -> DataFrame:
    """For each traded venue symbol without a listing, up to ``most`` listed symbols that look like it, best first.

    Listings of the same venue come before equally similar ones of others.
    """
    listed = instruments.select("exchange", "symbol").distinct()
    unknown = trades.select("exchange", "symbol").distinct().join(listed, ["exchange", "symbol"], "left_anti")
    alike = similar_texts(unknown.select(F.col("symbol").alias("a")).distinct(), listed.select(F.col("symbol").alias("b")).distinct(),
                          least)
    found = unknown.join(alike, F.col("symbol") == F.col("a")).join(
        listed.select(F.col("exchange").alias("listed_exchange"), F.col("symbol").alias("b")), "b")
    order = Window.partitionBy("exchange", "symbol").orderBy(
        F.desc("similarity"), F.col("listed_exchange") != F.col("exchange"), "listed_exchange", "b")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select(
        "exchange", "symbol", "rank", "listed_exchange", F.col("b").alias("listed_symbol"), "similarity")


def symbol_suggestions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each traded symbol without a listing, the listings whose symbols look most like it."""
    return symbol_suggestions(table(spark, tables_dir, "market_trades"), table(spark, tables_dir, "instruments"))
