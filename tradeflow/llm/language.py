"""Language identification by prediction by partial matching (PPM) over bytes, with frozen statistics."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.textarrays import joined, slices
from tradeflow.sources.tables import table

# Bytes of context, at most.
ORDER = 3
# Training documents of each language, about; they are drawn by a hash of their text.
DOCUMENTS_PER_LANGUAGE = 2000

UNDETERMINED = "und"
# Texts are scored in slices of about this many bytes.
_SLICE = 1 << 20

# Case and everything that isn't a letter say little about the language: letters are lowered, the rest is a space.
_FOLDED = np.full(256, 32, np.uint8)
_FOLDED[97:123] = _FOLDED[65:91] = np.arange(97, 123)
_FOLDED[128:] = np.arange(128, 256)


class _Table:
    """Numbers by 32-bit keys, for keys that are few among all.

    A key's hash gives its place.  Of keys with one place the first keeps it, and the others move to a further, smaller
    table with another hash, and so on.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.levels, self.kind = [], values.dtype
        while len(keys):
            size = (4 * len(keys)).bit_length()
            multiplier = np.uint32((0x9E3779B1 + 0x3C6EF372 * len(self.levels)) % (1 << 32) | 1)
            place = keys * multiplier >> np.uint32(32 - size)
            _, first = np.unique(place, return_index=True)
            # A free place holds a key that belongs elsewhere, so that no search there finds one.
            held, found = np.full(1 << size, keys[0], np.uint32), np.zeros(1 << size, values.dtype)
            held[place[first]], found[place[first]] = keys[first], values[first]
            self.levels.append((multiplier, np.uint32(32 - size), held, found))
            left = np.ones(len(keys), np.bool_)
            left[first] = False
            keys, values = keys[left], values[left]

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The keys' numbers, anything for unknown ones, and the places of the unknown ones."""
        out, left = np.zeros(len(keys), self.kind), np.arange(len(keys))
        for level, (multiplier, shift, held, found) in enumerate(self.levels):
            place = keys * multiplier >> shift
            if level:
                out[left] = found[place]
            else:
                out = found[place]
            missed = np.flatnonzero(held[place] != keys)
            keys, left = keys[missed], left[missed] if level else missed
        return out, left


def _last(grams: np.ndarray, count: int) -> np.ndarray:
    """The last bytes of byte sequences."""
    return grams & np.uint32((1 << 8 * count) - 1)


class ByteModel:
    """Code lengths of bytes after up to ``ORDER`` others in one language, from counts of the sequences that occur.

    A byte seen after some context shares it with one escape, which weighs as much as the context has distinct bytes.  After
    an escape the next shorter context decides among the bytes not yet ruled out, and at last all 256 are equally likely.
    """

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        self.known, self.escapes = [], []
        before, likely = np.zeros(1, np.uint32), np.full(1, 1 / 256)
        for order in range(ORDER + 1):
            keys, own = np.unique(_last(grams, order + 1), return_inverse=True)
            seen = np.bincount(own, weights=counts)
            contexts, own = np.unique(keys >> np.uint32(8), return_inverse=True)
            distinct, total = np.bincount(own), np.bincount(own, weights=seen)
            # What the shorter context gives to the bytes that this one knows.
            shorter = likely[np.searchsorted(before, _last(keys, order))]
            rest = np.maximum(1 - np.bincount(own, weights=shorter), 1e-12)
            closed = distinct == 256
            total += np.where(closed, 0, distinct)
            before, likely = keys, seen / total[own]
            self.known.append(_Table(keys, -np.log2(likely).astype(np.float32)))
            escape = np.where(closed, 0, -np.log2(distinct / total / rest))
            self.escapes.append(_Table(contexts, escape.astype(np.float32)))
        # Of single bytes and pairs there are few enough to store all.
        self.pairs = np.zeros(0, np.float32)
        self.pairs = self._bits(np.arange(1 << 16, dtype=np.uint32), 1)

    def _bits(self, grams: np.ndarray, order: int) -> np.ndarray:
        if order < 0:
            return np.full(len(grams), 8, np.float32)
        if order == 1 and len(self.pairs):
            return self.pairs[_last(grams, 2)]
        bits, left = self.known[order].find(_last(grams, order + 1))
        if len(left):
            rest = grams[left]
            escape, unseen = self.escapes[order].find(_last(rest, order + 1) >> np.uint32(8))
            # A context that never occurs leaves everything to the shorter one.
            escape[unseen] = 0
            bits[left] = escape + self._bits(rest, order - 1)
        return bits

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Bits of the last byte of each sequence of ``ORDER + 1`` bytes, after the others."""
        return self._bits(grams, ORDER)


def _grams(data: np.ndarray) -> np.ndarray:
    """Each byte with those before it, as one number."""
    data = _FOLDED[data].astype(np.uint32)
    out = data[:len(data) - ORDER].copy()
    for k in range(1, ORDER + 1):
        out <<= np.uint32(8)
        out |= data[k:len(data) - ORDER + k]
    return out


class LanguageModel:
    """The byte statistics of each language."""

    def __init__(self, models: dict[str, ByteModel], grams: np.ndarray):
        self.languages, self.models = list(models), list(models.values())
        # All sequences that any language has, and one that no text has.
        self.grams = np.unique(np.append(grams, np.uint32(0)))
        self.numbers = _Table(self.grams, np.arange(len(self.grams)))

    def lengths(self, column: pa.Array) -> np.ndarray:
        """Bits that each text takes under each language, one row per text."""
        data, ends = joined(column, before=b" " * ORDER, after=b"")
        starts = np.concatenate([[0], ends[:-1]])
        out = np.zeros((len(ends), len(self.languages)))
        full = ends - starts > ORDER
        if full.any():
            grams = _grams(data[:ends[full][-1]])
            cuts = np.column_stack([starts[full], ends[full] - ORDER]).ravel()[:-1]
            # Each language gives its bits once for every distinct sequence; only these are then looked up by place.
            number, new = self.numbers.find(grams)
            number[new] = 0
            there = np.flatnonzero(np.bincount(number, minlength=len(self.grams)))
            place = np.zeros(len(self.grams), np.int32)
            place[there] = np.arange(len(there))
            number = place[number]
            for k, model in enumerate(self.models):
                bits = model.bits(self.grams[there])[number]
                bits[new] = model.bits(grams[new])
                # Between two texts lie the paddings, whose sums are every second one.
                out[full, k] = np.add.reduceat(bits, cuts, dtype=np.float64)[::2]
        return out


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of every context with the byte after it, by language."""
    for batch in batches:
        languages = batch.column(0)
        for language in languages.unique():
            texts = batch.column(1).filter(pc.equal(languages, language))
            for part in slices(texts):
                data, ends = joined(part, before=b" " * ORDER, after=b"")
                # The last ones of a text would reach into the next text.
                across = (ends[:-1, None] - np.arange(1, ORDER + 1)).ravel()
                grams, counts = np.unique(np.delete(_grams(data), across), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language.as_py()] * len(grams), pa.string()), pa.array(grams.astype(np.int64)), pa.array(counts)],
                    ["language", "gram", "n"])


def fit_language_model(docs: DataFrame, *, text_col: str = "text", language_col: str = "lang",
                       documents_per_language: int = DOCUMENTS_PER_LANGUAGE) -> LanguageModel:
    """Learn the byte statistics of every language in ``docs``; rows without text or language teach nothing.

    Spark counts the contexts; the driver gets each distinct one once per language, which the number of
    training documents bounds.
    """
    rows = docs.select(F.col(language_col).alias("language"), F.col(text_col).alias("text")).dropna()
    sizes = {language: n for language, n in rows.groupBy("language").count().collect()}
    if not sizes:
        return LanguageModel({}, np.zeros(0, np.uint32))
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, documents_per_language / n)])
    drawn = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 52)) < share[F.col("language")] * (1 << 52))
    grams = (drawn.mapInArrow(_gram_counts, "language string, gram bigint, n bigint")
             .groupBy("language", "gram").agg(F.sum("n").alias("n")).toArrow())
    gram, n, names = (grams.column(k).to_numpy() for k in ("gram", "n", "language"))
    gram = gram.astype(np.uint32)
    return LanguageModel({x: ByteModel(gram[names == x], n[names == x]) for x in sorted(sizes)}, gram)


def identify_language(spark: SparkSession, model: LanguageModel, text: str | Column) -> Column:
    """Struct column ``language``, ``score``: the language that codes the text shortest, and its share of belief.

    The score compares the probabilities that the languages give the whole text.  Null texts and texts without a letter
    are ``und`` with score 0; on a tie the first language by name wins.
    """
    text = F.col(text) if isinstance(text, str) else text
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<language:string,score:double>")
    def shortest(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = np.array([*shared.value.languages, UNDETERMINED], object)
        for column in columns:
            best, score = [], []
            for part in slices(column, _SLICE):
                bits = shared.value.lengths(part)
                if not bits.shape[1]:
                    best.append(np.zeros(len(part), np.int64))
                    score.append(np.zeros(len(part)))
                    continue
                best.append(bits.argmin(axis=1))
                score.append(1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1))
            best, score = (np.concatenate([[], *x]) for x in (best, score))
            yield pa.StructArray.from_arrays([pa.array(names[best.astype(np.int64)], pa.string()), pa.array(score)],
                                             ["language", "score"])

    nothing = F.struct(F.lit(UNDETERMINED).alias("language"), F.lit(0.0).alias("score"))
    return F.when(text.rlike(r"\p{L}"), shortest(text)).otherwise(nothing)


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept from training: a quarter of all, by the checksum of the id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def language_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: the predicted language and its score, learnt from three quarters of the documents."""
    docs = table(spark, sf_dir, "documents")
    model = fit_language_model(docs.where(~F.coalesce(held_out(), F.lit(False))))
    found = identify_language(spark, model, "text")
    return (docs.select("doc_id", held_out().alias("held_out"), found.alias("found"))
            .select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score"))


def drop_undetermined(docs: DataFrame, model: LanguageModel, *, text_col: str = "text",
                      least_score: float = 0.3) -> DataFrame:
    """Documents with an identified language, with their columns unchanged.

    A text is rejected if it has no letter or no language reaches ``least_score``.
    """
    found = identify_language(docs.sparkSession, model, text_col)
    return (docs.withColumn("__found", found)
            .where((F.col("__found.language") != UNDETERMINED) & (F.col("__found.score") >= least_score))
            .drop("__found"))
