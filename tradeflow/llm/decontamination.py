"""Find passages of benchmark items in documents, by winnowed fingerprints that are extended to whole windows."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.textarrays import StretchHashes, joined, owners, runs, slices, sliding_minimum
from tradeflow.sources.tables import shared_dir, table

# Lower-cased bytes of word characters: digits, letters and everything beyond ASCII; all else separates words.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_WORD = np.zeros(256, np.bool_)
_IS_WORD[48:58] = _IS_WORD[97:123] = _IS_WORD[128:] = True

# Size of the largest filter of benchmark fingerprints, as a power of two: 32 MB.
FILTER_BITS = 28
# What is known of contaminated texts goes to all tasks up to this size; beyond it the documents are shuffled.
BROADCAST_BYTES = 8 << 20


@dataclass
class _Texts:
    """Normalised texts of a slice: words joined by one space, with the text each word belongs to."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> _Texts:
        data, text_ends = joined(column)
        data = _LOWER[data]
        word = _IS_WORD[data]
        keep = word.copy()
        keep[1:] |= word[:-1]
        data = np.where(word, data, np.uint8(32))[keep]
        starts, ends = runs(data != 32)
        kept_before = np.zeros(len(keep) + 1, np.int64)
        np.cumsum(keep, out=kept_before[1:])
        text, counts = owners(starts, kept_before[text_ends])
        return cls(data, starts, ends, text, counts)

    def windows(self, words: int) -> np.ndarray:
        """First words of all windows of ``words`` words that lie within one text."""
        if len(self.text) < words:
            return np.zeros(0, np.int64)
        return np.flatnonzero(self.text[words - 1:] == self.text[:len(self.text) - words + 1])

    def fingerprints(self, words: int, gram: int, hashes: StretchHashes) -> np.ndarray:
        """For each window position, the smallest hash of the word ``gram``s in the window."""
        if len(self.starts) < words:
            return np.zeros(0, np.uint64)
        return sliding_minimum(hashes.of(self.starts[:len(self.starts) - gram + 1], self.ends[gram - 1:]),
                               words - gram + 1)


def _item_windows(window: int, gram: int):
    """All windows of benchmark items with their fingerprints; an item of fewer words is a window of its own."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, at = batch.column(0).to_numpy(), 0
            for part in slices(batch.column(1)):
                block = _Texts.of(part)
                hashes, raw = StretchHashes(block.data), block.data.tobytes()
                lengths = np.minimum(block.counts, window)
                for words in np.unique(lengths[lengths > 0]).tolist():
                    first = block.windows(words)
                    first = first[lengths[block.text[first]] == words]
                    prints = block.fingerprints(words, gram if words == window else words, hashes)[first]
                    texts = [raw[a:b] for a, b in zip(block.starts[first].tolist(),
                                                      block.ends[first + words - 1].tolist(), strict=True)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(prints.view(np.int64)), pa.array([words] * len(first), pa.int32()),
                         pa.array(texts, pa.binary()), pa.array(ids[at + block.text[first]])],
                        ["print", "words", "window", "item"])
                at += len(part)
    return cut


@dataclass
class _Filter:
    """A bitmap over the leading bits of all benchmark fingerprints, and the lengths of their windows in words."""

    bits: int
    lengths: list[int]
    bitmap: np.ndarray

    @classmethod
    def of(cls, known: DataFrame) -> _Filter:
        found = known.agg(F.count("*").alias("n"), F.array_sort(F.collect_set("words")).alias("lengths")).first()
        # 64 to 128 bits for a window, until the bitmap has its full size; a fuller one lets more candidates pass.
        bits = min(FILTER_BITS, max(16, found.n.bit_length() + 6))
        slot = F.shiftrightunsigned("print", 64 - bits) + 1
        parts = known.groupBy(F.bitmap_bucket_number(slot)).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)))
        bitmap = np.zeros((max(1, (1 << bits) >> 15), 1 << 12), np.uint8)
        for bucket, part in parts.toLocalIterator():
            bitmap[bucket - 1] = np.frombuffer(part, np.uint8)
        return cls(bits, found.lengths, bitmap.ravel())

    def has(self, prints: np.ndarray) -> np.ndarray:
        slot = prints >> np.uint64(64 - self.bits)
        return (self.bitmap[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(np.bool_)


def _candidates(shared: Broadcast, window: int, gram: int):
    """Windows of texts whose fingerprints pass the filter, each with all its places in the text."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            at = 0
            for part in slices(batch.column(1)):
                block = _Texts.of(part)
                hashes, raw = StretchHashes(block.data), None
                before = np.cumsum(block.counts) - block.counts
                for words in known.lengths:
                    prints = block.fingerprints(words, gram if words == window else words, hashes)
                    near = np.flatnonzero(known.has(prints))
                    near = near[block.text[near] == block.text[near + words - 1]]
                    if not len(near):
                        continue
                    raw = raw or block.data.tobytes()
                    places: dict[tuple[int, bytes, int], list[int]] = defaultdict(list)
                    text = block.text[near]
                    for row, start, end, value, place in zip(
                            text.tolist(), block.starts[near].tolist(), block.ends[near + words - 1].tolist(),
                            prints[near].view(np.int64).tolist(), (near - before[text]).tolist(), strict=True):
                        places[row, raw[start:end], value].append(place)
                    rows, texts, values = zip(*places, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(at).take(pa.array(rows, pa.int64())),
                         pa.array(values, pa.int64()), pa.array(texts, pa.binary()),
                         pa.array([words] * len(rows), pa.int32()), pa.array(places.values(), pa.list_(pa.int32()))],
                        ["text", "print", "window", "words", "places"])
                at += len(part)
    return search


def _text_key(text_col: str) -> Column:
    return F.md5(F.col(text_col).cast("binary"))


def shared_windows(docs: DataFrame, items: DataFrame, *, text_col: str = "text", item_id_col: str = "item_id",
                   item_text_col: str = "text", window: int = 10, gram: int = 5) -> DataFrame:
    """Per different text that shares a window with a benchmark item: ``text`` (its MD5), ``hits`` and ``items``.

    Each window is known by its smallest ``gram``-word hash, so a shared window has the same fingerprint on both sides.
    Fingerprints of the texts are joined with those of the benchmark, together with the words of the window, which
    decide.  A bitmap of at most 32 MB over the benchmark's fingerprints keeps most other windows out of that join.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    rows = items.select(F.col(item_id_col).cast("long").alias("item"), F.col(item_text_col).cast("binary").alias("text"))
    known = (rows.dropna().mapInArrow(_item_windows(window, gram), "print bigint, words int, window binary, item bigint")
             .groupBy("print", "words", "window").agg(F.collect_set("item").alias("items")).checkpoint())
    shared = spark.sparkContext.broadcast(_Filter.of(known))
    near = docs.select(_text_key(text_col).alias("key"), F.col(text_col).cast("binary").alias("text")).dropna().mapInArrow(
        _candidates(shared, window, gram), "text string, print bigint, window binary, words int, places array<int>")
    covered = F.flatten(F.transform("places", lambda x: F.sequence(x, x + F.col("words") - 1)))
    # Copies of a text have the same windows at the same places, of which one is kept before texts are put together.
    met = (near.join(known.drop("words"), ["print", "window"])
           .groupBy("text", "print", "window").agg(F.first(F.struct(covered.alias("hits"), "items")).alias("met")))
    return met.groupBy("text").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("met.hits")))).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("met.items")))).alias("items"))


def _sent_if_small(met: DataFrame) -> DataFrame:
    met = met.checkpoint()
    arrays = [F.size(name) for name, kind in met.dtypes if kind.startswith("array")]
    size = met.agg(F.sum(64 + 8 * sum(arrays, F.lit(0)))).first()[0] or 0
    return F.broadcast(met) if size <= BROADCAST_BYTES else met


def _word_count(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for column in columns:
        yield pa.array(np.concatenate([np.zeros(0, np.int64), *(_Texts.of(x).counts for x in slices(column))]), pa.int64())


def with_benchmark_hits(docs: DataFrame, items: DataFrame, out: str = "benchmark_hits", *, text_col: str = "text",
                        **options) -> DataFrame:
    """Add a struct column: ``n_words``, ``hits`` (positions of the words in shared windows) and ``items`` met.

    Words are runs of letters, digits and characters beyond ASCII, compared without ASCII case.  A window is
    ``window`` consecutive words of an item, 10 by default; an item with fewer words is one window.  ``options`` are
    those of ``shared_windows``.

    Null and empty texts have no words.  An item without words, text or id is never met; items that share an id are one
    item.  An existing column named ``out`` is replaced; all other columns stay.
    """
    met = _sent_if_small(shared_windows(docs, items, text_col=text_col, **options)).select(
        F.col("text").alias("__text_key"), F.col("hits").alias("__hits"), F.col("items").alias("__items"))
    # Words are counted before the join, so that a caller who drops the text doesn't shuffle it.
    counted = docs.withColumns({"__text_key": _text_key(text_col),
                                "__n_words": F.arrow_udf(_word_count, "bigint")(text_col)})
    return counted.join(met, "__text_key", "left").withColumn(out, F.struct(
        F.col("__n_words").alias("n_words"), F.coalesce("__hits", F.array().cast("array<int>")).alias("hits"),
        F.coalesce("__items", F.array().cast("array<bigint>")).alias("items"))).drop(
        "__text_key", "__n_words", "__hits", "__items")


def benchmark_overlap_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its words, how many lie in windows of benchmark items, and a digest of the items met."""
    hits = F.col("benchmark_hits")
    found = with_benchmark_hits(table(spark, sf_dir, "documents").select("doc_id", "text"),
                                table(spark, sf_dir, "benchmark"))
    items = F.array_sort(F.transform(F.array_distinct(hits["items"]), lambda x: x.cast("string")))
    return found.select("doc_id", hits.n_words.alias("n_words"), F.size(hits.hits).cast("long").alias("n_hit"),
                        F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
                        (F.size(hits.hits) > 0).alias("contaminated"))


def drop_contaminated(docs: DataFrame, items: DataFrame, *, text_col: str = "text", **options) -> DataFrame:
    """Documents that share no window with a benchmark item, with their columns unchanged."""
    met = _sent_if_small(shared_windows(docs, items, text_col=text_col, **options).select(
        F.col("text").alias("__text_key")))
    return docs.withColumn("__text_key", _text_key(text_col)).join(met, "__text_key", "left_anti").drop("__text_key")
