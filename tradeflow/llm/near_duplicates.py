"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.components import forest, smallest_reachable
from tradeflow.llm.textarrays import slices
from tradeflow.sources.tables import run_dir, shared_dir, table

_SEED = 42
# Bits of each quarter of a fingerprint.  A tile holds fingerprints that agree in the number of ones of every quarter.
_QUARTERS = [0xFFFF << shift for shift in (0, 16, 32, 48)]
TILE_ROWS = 2048
# Parts of a crowded tile that one join key brings together with as many parts of another.
GROUP_PARTS = 8


def _shingle_hashes(text: bytes, words: int) -> list[int]:
    found = text.lower().split()
    if not found:
        return []
    text = b" ".join(found)
    if len(found) <= words:
        return [xxhash.xxh64_intdigest(text, _SEED)]
    lengths = np.fromiter(map(len, found), np.int64, len(found))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[:len(found) - words + 1].tolist()
    digest = xxhash.xxh64_intdigest
    return [digest(text[start:end], _SEED) for start, end in zip(starts, ends[words - 1:].tolist(), strict=True)]


def _majority(hashes: list[int]) -> int:
    """Each bit that is set in over half of the hashes."""
    if len(hashes) < 2:
        return sum(hashes)
    bits = np.unpackbits(np.array(hashes, np.uint64).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(bits), 255):  # sums of up to 255 bits fit into bytes
        ones += np.add.reduce(bits[at:at + 255], axis=0, dtype=np.uint8)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def simhash(text: str | Column, shingle_words: int = 3) -> Column:
    """64-bit SimHash of a text column, as a bigint.

    Words are runs between ASCII white space, compared without ASCII case; every run of ``shingle_words`` words counts
    each time it occurs.  A text with fewer words is one shingle; null and texts without words give zero.
    """
    @F.arrow_udf("bigint")
    def fingerprints(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            found = [_majority(_shingle_hashes(text, shingle_words))
                     for part in slices(column) for text in part.to_pylist()]
            yield pa.array(np.array(found, np.uint64).view(np.int64), pa.int64())

    return fingerprints(text)


def _offsets(radius: int) -> list[tuple[int, ...]]:
    """Differences in ones per quarter that fingerprints within ``radius`` can have; one of each pair of opposites."""
    near = [x for x in product(range(-radius, radius + 1), repeat=len(_QUARTERS)) if sum(map(abs, x)) <= radius]
    return [x for x in near if x >= (0,) * len(_QUARTERS)]


def _tile_links(radius: int):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            children, parents = [], []
            for left, right in zip(batch.column(0), batch.column(1), strict=True):
                own, other = left.values, right.values
                ids = own.field("id").to_numpy(), other.field("id").to_numpy()
                own, other = (x.field("fingerprint").to_numpy().view(np.uint64) for x in (own, other))
                found = []
                for at in range(0, len(own), 256):
                    apart = np.bitwise_count(own[at:at + 256, None] ^ other[None, :])
                    near = np.nonzero(apart <= radius)
                    found.append((ids[0][near[0] + at], ids[1][near[1]]))
                a, b = (np.concatenate(x) for x in zip(*found, strict=True))
                if len(a):
                    child, parent = forest(a, b)
                    children.append(child)
                    parents.append(parent)
            none = np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([none, *x])) for x in (children, parents)],
                                             ["a", "b"])
    return links


def fingerprint_links(prints: DataFrame, radius: int, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links ``a``, ``b`` between the ids of distinct fingerprints that differ in at most ``radius`` bits.

    ``prints`` has the bigint columns ``fingerprint`` (each once) and ``id``.  Fingerprints are packed into tiles by the
    number of ones in each quarter.  Flipping a bit changes one of these counts by one, so tile pairs whose counts
    differ by more than ``radius`` in sum are never formed; all others are compared completely.  A crowded
    tile is cut into parts of about ``tile_rows``, and its pairs of parts are spread over join keys of at most
    ``GROUP_PARTS`` squared pairs.  Of the links found in a pair of parts a spanning forest is returned.
    """
    ones = [F.bit_count(F.col("fingerprint").bitwiseAND(F.lit(q if q < 1 << 63 else q - (1 << 64)))) for q in _QUARTERS]
    tile = sum((x * 32 ** i for i, x in enumerate(ones)), F.lit(0)).cast("int")
    placed = prints.withColumn("tile", tile)
    sizes = placed.groupBy("tile").agg(F.ceil(F.count("*") / tile_rows).alias("parts"))
    tiles = (placed.join(sizes, "tile")
             .groupBy("tile", F.pmod(F.xxhash64("fingerprint"), "parts").alias("part"))
             .agg(F.collect_list(F.struct("fingerprint", "id")).alias("rows")))
    shared_dir(prints.sparkSession)
    tiles = tiles.checkpoint()
    # At most 17^4 tiles exist, so their sizes can go to every task.
    groups = F.broadcast(tiles.groupBy("tile").agg((F.floor(F.max("part") / GROUP_PARTS) + 1).alias("other_groups"))
                         .withColumnRenamed("tile", "other"))
    steps = [sum(d * 32 ** i for i, d in enumerate(x)) for x in _offsets(radius)]
    group = F.floor(F.col("part") / GROUP_PARTS)

    def side(sign: int) -> DataFrame:
        """Every part once for each tile it may have links with and each group of parts there."""
        near = tiles.select("tile", "part", "rows", F.explode(F.array(*map(F.lit, steps))).alias("step"))
        near = near.withColumn("other", F.col("tile") + sign * F.col("step")).join(groups, "other")
        return near.withColumn("other_group", F.explode(F.sequence(F.lit(0).cast("long"), F.col("other_groups") - 1)))

    own = side(1).select(F.col("tile").alias("low"), "step", group.alias("own_group"), "other_group",
                         F.col("part").alias("own_part"), F.col("rows").alias("own"))
    other = side(-1).select(F.col("other").alias("low"), "step", F.col("other_group").alias("own_group"),
                            group.alias("other_group"), "part", "rows")
    pairs = (own.join(other, ["low", "step", "own_group", "other_group"]).where("step <> 0 or own_part <= part")
             .select("own", "rows"))
    return pairs.mapInArrow(_tile_links(radius), "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                          radius: int = 2) -> DataFrame:
    """One row per document: ``id``, ``fingerprint`` and ``component``, the smallest id reachable over links.

    Documents are linked when their fingerprints differ in at most ``radius`` bits.  Documents with one
    fingerprint are one node of the link graph, so groups of copies cost no more than one document.  Rows without an id
    take no part; rows that share an id are linked.
    """
    shared_dir(docs.sparkSession)
    prints = (docs.where(F.col(id_col).isNotNull())
              .select(F.col(id_col).cast("long").alias("id"), simhash(text_col, shingle_words).alias("fingerprint"))
              .checkpoint())
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("id")).checkpoint()
    # A task that finds links and also joins them to components would keep two Python workers in memory.
    found = smallest_reachable(fingerprint_links(distinct, radius).checkpoint())
    component = (distinct.join(found.withColumnRenamed("node", "id"), "id", "left")
                 .select("fingerprint", F.coalesce("component", "id").alias("component")))
    return prints.join(component, "fingerprint").select("id", "fingerprint", "component")


def near_duplicates_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its fingerprint and the smallest document it is linked with, directly or over others."""
    found = near_duplicate_groups(table(spark, sf_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", **options) -> DataFrame:
    """One document of each group, with its columns unchanged: the one with the smallest id.

    Of rows that share this id one is kept.  Rows without an id are compared too, and kept only if their whole group has
    none.
    """
    # Rows are told apart by a number that is written with them, as it may differ when they are computed again.
    path = f"{run_dir(docs.sparkSession, 'near_duplicates')}/rows"
    docs.withColumn("__row", F.monotonically_increasing_id()).write.parquet(path)
    rows = docs.sparkSession.read.parquet(path)
    groups = near_duplicate_groups(rows, id_col="__row", **options).select(F.col("id").alias("__row"), "component")
    order = F.struct(F.col(id_col).isNull().alias("none"), F.col(id_col).alias("id"), "__row")
    first = (groups.join(rows.select("__row", id_col), "__row").groupBy("component").agg(F.min(order).alias("first"))
             .select("first.__row"))
    return rows.join(groups.join(first, "__row", "left_anti"), "__row", "left_anti").select(docs.columns)
