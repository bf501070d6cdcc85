"""SentencePiece encoding by sampling distinct segmentations, and decoding."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeflow.llm.textarrays import joined, mixed, owners, slices
from tradeflow.llm.tokenizers import piece_model
from tradeflow.sources.tables import table

# Texts are encoded in slices of about this size; several share the lattice of their words, which mostly recur.
_SLICE = 1 << 19
_SHARED = 1 << 21
# Edges of a node are marked in the bits of a whole number.
_MOST_BYTES = 62
# Each path takes its random numbers from a range of its own: for steps, for regions and for the piece after a split.
_PATH, _REGIONS, _SPLIT = 1 << 40, 1 << 38, 1 << 39
# Layers after which sums of probabilities are scaled, so that those of long words stay above zero.
_SCALED = 8
_NEVER = -np.inf
# Shares are summed in units of 1 / _ONE.
_ONE = 1 << 40
# Pieces are found by polynomial hashes of their bytes; the upper bits tell most other stretches from pieces.
_BASE = 0x9E3779B97F4A7C15
_NEAR_SHIFT = np.uint64(44)


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


@dataclass
class Pieces:
    """A vocabulary: the bytes of each id, and which stretches of text are pieces with which probability."""

    text: list[bytes]
    keys: np.ndarray
    ids: np.ndarray
    probability: np.ndarray
    longest: int

    @classmethod
    def load(cls, model_file: str) -> Pieces:
        """Read a SentencePiece BPE model.

        BPE ranks its pieces but gives no probabilities; they are set in inverse proportion to the rank, as word
        frequencies are.  Byte pieces come last, and stand only for bytes that are no piece of their own.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        text, rank = [b""] * size, {}
        for k in range(size):
            if model.is_byte(k):
                text[k] = bytes([int(model.id_to_piece(k)[3:5], 16)])
            elif not (model.is_control(k) or model.is_unknown(k) or model.is_unused(k)):
                text[k] = model.id_to_piece(k).replace("▁", " ").encode()
                rank[text[k]] = k, 1 - model.get_score(k)
        for k in filter(model.is_byte, range(size)):
            rank.setdefault(text[k], (k, size))
        if any(b" " in piece.lstrip(b" ") or len(piece) > _MOST_BYTES for piece in rank):
            raise ValueError(f"pieces go on beyond a space or over {_MOST_BYTES} bytes: {model_file}")
        powers = _powers(_BASE, _MOST_BYTES + 1).tolist()
        keys = np.array([sum((x + 1) * powers[k + 1] for k, x in enumerate(piece)) % (1 << 64) for piece in rank], np.uint64)
        order = np.argsort(keys)
        ids, ranks = (np.array(x)[order] for x in zip(*rank.values(), strict=True))
        return cls(text, keys[order], ids.astype(np.int32), 1 / ranks / (1 / ranks).sum(), max(map(len, rank)))

    @cached_property
    def _by_size(self) -> list[tuple[int, np.ndarray]]:
        """Size and bytes of each piece, the longest first."""
        return [(len(x), np.frombuffer(x, np.uint8)) for x in sorted(self.text, key=len, reverse=True)]

    def longest_in(self, data: np.ndarray) -> int:
        """Size of the longest piece whose bytes all occur in the data."""
        there = np.bincount(data, minlength=256) > 0
        return next((size for size, piece in self._by_size if there[piece].all()), 1)

    @cached_property
    def _near(self) -> tuple[np.ndarray, np.ndarray, int]:
        """Whether keys have given upper bits, the first of them, and how many have the same upper bits at most."""
        upper, first, counts = np.unique(self.keys >> _NEAR_SHIFT, return_index=True, return_counts=True)
        there = np.zeros(1 << 64 - int(_NEAR_SHIFT), np.bool_)
        near = np.zeros(len(there), np.int32)
        there[upper], near[upper] = True, first
        return there, near, int(counts.max())

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, column and place among the pieces of all hashes in a table that are a piece's."""
        there, near, most = self._near
        upper = (keys >> _NEAR_SHIFT).view(np.int64)
        likely = np.flatnonzero(there[upper])
        row, column = np.divmod(likely, keys.shape[1])
        place, keys = near[upper.ravel()[likely]], keys.ravel()[likely]
        for _ in range(1, most):
            place += self.keys[place] < keys
            np.minimum(place, len(self.keys) - 1, out=place)
        known = self.keys[place] == keys
        return row[known], column[known], place[known]

    @cached_property
    def _bytes(self) -> pa.Array:
        return pa.array(self.text, pa.binary())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Texts of lists of ids; bytes that are no valid text are replaced."""
        lists = pa.ListArray.from_arrays(ids.offsets, self._bytes.take(ids.values),
                                         mask=ids.is_null())
        texts = pc.binary_join(lists, b"")
        try:
            texts = texts.cast(pa.string())
        except pa.ArrowInvalid:
            texts = pa.array([x if x is None else x.decode(errors="replace") for x in texts.to_pylist()], pa.string())
        return pc.replace_substring_regex(texts, "\\A ", "")


class _Lattice:
    """All segmentations of the distinct words of a slice.

    A word has a node before its first byte and after each byte.  The nodes before all words come first, then those after
    their first bytes, and so on; words go by falling size, so each of these layers holds the first few words.  An edge
    is a piece that ends at a node, in a random segmentation of the word up to there with probability ``share``.  The
    edges of a node follow each other from ``first[node]`` on, the longest piece first; ``up_to`` sums their shares.
    """

    def __init__(self, pieces: Pieces, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray):
        layers = int(sizes.max(initial=0)) + 1
        counts = np.searchsorted(-sizes, -np.arange(layers), side="right")
        begin = np.cumsum(counts) - counts
        powers, inverses = _powers(_BASE, layers), _powers(pow(_BASE, -1, 1 << 64), layers)
        longest = pieces.longest_in(data)
        hashes = np.zeros(counts.sum(), np.uint64)
        total = np.ones(len(hashes))
        edges = [(np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0), np.zeros(0, np.int64))]
        for layer in range(1, layers):
            some, here = counts[layer], slice(begin[layer], begin[layer] + counts[layer])
            letters = data[starts[:some] + layer - 1].astype(np.uint64) + np.uint64(1)
            hashes[here] = hashes[begin[layer - 1]:][:some] + letters * powers[layer]
            low = max(0, layer - longest)
            begun = np.stack([hashes[k:k + some] for k in begin[low:layer]], axis=1)
            word, column, piece = pieces.find((hashes[here, None] - begun) * inverses[low:layer])
            before = begin[low + column] + word
            # Every byte is a piece, so every node has an edge.
            first = np.flatnonzero(np.diff(word, prepend=-1))
            weight = pieces.probability[piece] * total[before]
            total[here] = np.add.reduceat(weight, first)
            share = weight / total[here][word]
            # Whole numbers have the same sums wherever a word stands.
            up_to = np.cumsum((share * _ONE).astype(np.int64))
            up_to -= np.concatenate([[0], up_to[first[1:] - 1]])[word]
            up_to[np.append(first[1:], len(word)) - 1] = _ONE
            if layer % _SCALED == 0:
                # By powers of two, which change no share.
                scale = -np.frexp(total[here])[1]
                for k in begin[max(0, layer + 1 - longest):layer + 1]:
                    total[k:k + some] = np.ldexp(total[k:k + some], scale)
            edges.append(((begin[layer] + word).astype(np.int32), before.astype(np.int32), pieces.ids[piece], share, up_to))
        self.node, self.before, self.ids, self.share, self.up_to = map(np.concatenate, zip(*edges, strict=True))
        self.first = np.append(0, np.cumsum(np.bincount(self.node, minlength=len(hashes))))
        self.most = int(np.diff(self.first).max(initial=1))
        self.layer = np.repeat(np.arange(layers), counts)
        self.layers = layers
        self.words = len(sizes)
        self.last = begin[sizes] + np.arange(len(sizes))

    def pick(self, node: np.ndarray, uniform: np.ndarray) -> np.ndarray:
        """An edge of each node, drawn by its share."""
        edge, wanted = self.first[node], (uniform * _ONE).astype(np.int64)
        later = np.flatnonzero(self.up_to[edge] <= wanted)
        while len(later):
            edge[later] += 1
            later = later[self.up_to[edge[later]] <= wanted[later]]
        return edge


def _stream(seed: np.ndarray, counter: np.ndarray | int) -> np.ndarray:
    """64 random bits that depend on nothing but the seed and the counter."""
    return mixed(seed + np.asarray(counter + 1).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _uniform(seed: np.ndarray, counter: np.ndarray | int) -> np.ndarray:
    """The same as a number between 0 and 1."""
    return ((_stream(seed, counter) >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53


def _below(bound: np.ndarray, location: np.ndarray, uniform: np.ndarray) -> np.ndarray:
    """Gumbel values with the given locations that don't exceed the bounds."""
    with np.errstate(over="ignore"):
        return -np.logaddexp(-bound, np.log(-np.log(uniform)) - location)


def _ramp(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ... for each size in turn."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


class _Samples:
    """Segmentations of the texts of a slice, drawn without replacement by perturbed A* search.

    A segmentation is a path that takes, word by word, one piece after the other off the word's end.  Beside each step
    lies the region of all segmentations that agree up to it and then take another piece.  A region's value is the
    highest perturbed log-probability in it: a Gumbel value around the log of its probability, bounded by the value of the
    path it was split off.  The next sample is drawn from the region with the highest value, which splits it further.
    """

    def __init__(self, lattice: _Lattice, word: np.ndarray, counts: np.ndarray, seed: np.ndarray):
        self.lattice, self.word, self.counts = lattice, word, counts
        self.text = np.repeat(np.arange(len(counts)), counts)
        # Every word draws from a stream of its own; each path takes a range of numbers from it.
        self.seed = _stream(_stream(seed, 0)[self.text], _ramp(counts))
        self.paths: list[dict[str, np.ndarray]] = []
        self.value = -np.log(-np.log(_uniform(seed, 1)))
        every = np.arange(len(word))
        self._add(*self._draw(every, lattice.last[word]), np.zeros(len(counts), np.int64), self.value)

    def _draw(self, occurrence: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Take pieces off from the given nodes to the words' beginnings: occurrence and edge of each step."""
        steps, step = [], 0
        index = np.flatnonzero(node >= self.lattice.words)
        node, seed = node[index], self.seed[occurrence[index]]
        while len(index):
            edge = self.lattice.pick(node, _uniform(seed, _PATH * len(self.paths) + step))
            steps.append((index, np.full(len(index), step), edge))
            node = self.lattice.before[edge]
            more = np.flatnonzero(node >= self.lattice.words)
            index, node, seed = index[more], node[more], seed[more]
            step += 1
        if not steps:
            return (np.zeros(0, np.int64),) * 2
        index, step, edge = (np.concatenate(x) for x in zip(*steps, strict=True))
        sizes = np.bincount(index, minlength=len(occurrence))
        edges = np.empty_like(edge)
        edges[(np.cumsum(sizes) - sizes)[index] + step] = edge
        return np.repeat(occurrence, sizes), edges

    def _add(self, occurrence: np.ndarray, edge: np.ndarray, shared: np.ndarray, bound: np.ndarray) -> None:
        """Add a path for each text.  Its first ``shared`` steps are another path's, which keeps the regions there."""
        text = self.text[occurrence]
        sizes = np.bincount(text, minlength=len(self.counts))
        share = self.lattice.share[edge]
        log = np.log(share)
        sums = np.concatenate([[0], np.cumsum(log)])
        start = np.cumsum(sizes) - sizes
        before = sums[:-1] - np.repeat(sums[start], sizes)
        path = {"occurrence": occurrence, "edge": edge, "sizes": sizes, "start": start, "before": before,
                "log": sums[start + sizes] - sums[start], "region": np.full(len(edge), _NEVER),
                "taken": np.int64(1) << edge - self.lattice.first[self.lattice.node[edge]]}
        self.paths.append(path)
        own = _ramp(sizes) >= np.repeat(shared, sizes)
        self._value_regions(path, np.flatnonzero(own & (share < 1 - 1e-14)), 1 - share, bound)

    def _value_regions(self, path: dict[str, np.ndarray], steps: np.ndarray, rest: np.ndarray,
                       bound: np.ndarray) -> None:
        """Value the regions beside the given steps; ``rest`` is the share of the pieces not taken at each step."""
        word = path["occurrence"][steps]
        place = self.lattice.layer[self.lattice.node[path["edge"][steps]]]
        uniform = _uniform(self.seed[word], _PATH * len(self.paths) + _REGIONS + place)
        path["region"][steps] = _below(bound[self.text[word]], path["before"][steps] + np.log(rest[steps]), uniform)

    def _highest(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each text the highest region: value, path and step."""
        value = np.full(len(self.counts), _NEVER)
        owner, step = np.zeros((2, len(self.counts)), np.int64)
        for k, path in enumerate(self.paths):
            some = np.flatnonzero(path["sizes"])
            if not len(some):
                continue
            top = np.full(len(value), _NEVER)
            top[some] = np.maximum.reduceat(path["region"], path["start"][some])
            better = top > value
            hit = np.flatnonzero(path["region"] == np.repeat(np.where(better, top, np.inf), path["sizes"]))
            text = self.text[path["occurrence"][hit]]
            value[better], owner[better] = top[better], k
            step[text[::-1]] = hit[::-1]
        return value, owner, step

    def extend(self) -> None:
        """Add the next sample of every text; texts without a further segmentation get an empty path."""
        value, owner, step = self._highest()
        parts = []
        shared = np.zeros(len(value), np.int64)
        for k, path in enumerate(list(self.paths)):
            text = np.flatnonzero((owner == k) & (value > _NEVER))
            if not len(text):
                continue
            at = step[text]
            start = path["start"][text]
            shared[text] = at - start
            prefix = np.repeat(start, at - start) + _ramp(at - start)
            node, occurrence = self.lattice.node[path["edge"][at]], path["occurrence"][at]
            edges = self.lattice.first[node][:, None] + np.arange(self.lattice.most)
            fits = edges < self.lattice.first[node + 1][:, None]
            fits &= ~(path["taken"][at, None] >> np.arange(self.lattice.most) & 1).astype(bool)
            free = np.where(fits, self.lattice.share[np.where(fits, edges, 0)], 0)
            wanted = _uniform(self.seed[occurrence], _PATH * len(self.paths) + _SPLIT) * (1 - 1e-12) * free.sum(axis=1)
            choice = np.argmax(np.cumsum(free, axis=1) > wanted[:, None], axis=1)
            path["taken"][at] |= np.int64(1) << choice
            free[np.arange(len(at)), choice] = 0
            rest = np.zeros(len(path["edge"]))
            rest[at] = free.sum(axis=1)
            path["region"][at] = _NEVER
            self._value_regions(path, at[rest[at] > 0], rest, value)
            edge = self.lattice.first[node] + choice
            parts += [(path["occurrence"][prefix], path["edge"][prefix]), (occurrence, edge)]
            # The rest of the word, and all words after it.
            later = (np.cumsum(self.counts)[text] - 1) - occurrence
            follow = np.repeat(occurrence + 1, later) + _ramp(later)
            parts.append(self._draw(np.concatenate([occurrence, follow]),
                                    np.concatenate([self.lattice.before[edge], self.lattice.last[self.word[follow]]])))
        occurrence, edge = (np.concatenate(x) for x in zip((np.zeros(0, np.int64),) * 2, *parts, strict=True))
        # Nodes of a word are passed from its end to its beginning.
        order = np.argsort((occurrence + 1) * self.lattice.layers - self.lattice.layer[self.lattice.node[edge]], kind="stable")
        self.value = value
        self._add(occurrence[order], edge[order], shared + 1, value)

    def ids(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of the k-th samples in reading order, and how many each text has."""
        path = self.paths[k]
        ids = self.lattice.ids[path["edge"]]
        sizes = np.bincount(path["occurrence"], minlength=len(self.word))
        back = np.repeat(np.cumsum(sizes), sizes) - 1 - _ramp(sizes)
        return ids[back], path["sizes"]


def _words(pieces: Pieces, texts: pa.Array) -> tuple[_Lattice, np.ndarray, np.ndarray]:
    """The lattice of all distinct words of some texts, each word's place in it, and how many words each text has."""
    data, text_ends = joined(texts, before=b" ", after=b"")
    # A word begins with all spaces before it; no piece goes on beyond a word.
    begins = data == 32
    begins[1:] &= data[:-1] != 32
    begins[np.append(0, text_ends[:-1])] = True
    starts = np.flatnonzero(begins)
    _, counts = owners(starts, text_ends)
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [
        None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(np.ascontiguousarray(data))]).dictionary_encode()
    _, offsets, letters = words.dictionary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[:len(words.dictionary) + 1]
    order = np.argsort(-np.diff(offsets), kind="stable")
    lattice = _Lattice(pieces, np.frombuffer(letters, np.uint8)[:offsets[-1]], offsets[:-1][order], np.diff(offsets)[order])
    return lattice, np.argsort(order)[words.indices.to_numpy()], counts


def _sample(lattice: _Lattice, word: np.ndarray, counts: np.ndarray, seed: np.ndarray, k: int
            ) -> list[tuple[np.ndarray, ...]]:
    """For each of ``k`` samples: ids, ids per text, log-probability, log of the inclusion probability, and existence."""
    samples = _Samples(lattice, word, counts, seed)
    values = [samples.value]
    for _ in range(1, k):
        samples.extend()
        values.append(samples.value)
    threshold = samples._highest()[0]
    out = []
    for i, value in enumerate(values):
        log = samples.paths[i]["log"]
        with np.errstate(over="ignore", divide="ignore"):
            odds = np.exp(np.minimum(log - threshold, 700))
            inclusion = np.where(odds < 1e-9, log - threshold, np.log(-np.expm1(-odds)))
        out.append((*samples.ids(i), log, inclusion, value > _NEVER))
    return out


_SAMPLES = "array<struct<ids:array<int>,log_probability:double,log_inclusion:double,round_trip:boolean>>"


def with_samples(docs: DataFrame, pieces: Pieces, out: str = "samples", *, text_col: str = "text",
                 key_col: str = "doc_id", samples: int = 2, seed: int = 0) -> DataFrame:
    """Add up to ``samples`` distinct segmentations of each text into pieces, as an array of structs.

    They are drawn without replacement in proportion to their probabilities.  ``log_inclusion`` is the log of the
    probability that a segmentation is among the samples, given the highest value that was left out.  The draw depends only
    on ``seed`` and the row's key.  ``round_trip`` tells whether decoding the ids gave the unchanged text back.

    Null and empty texts have one segmentation, without pieces.  A text with fewer segmentations has fewer samples.  An
    existing column named ``out`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pieces)
    columns = [x for x in docs.columns if x != out]
    place = columns.index(text_col)

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in slices(batch.column(place), _SHARED):
                # A function of its own, so that its lattice is gone before the next one is made.
                yield from sample_texts(batch.slice(at, len(texts)), texts)
                at += len(texts)

    def sample_texts(batch: pa.RecordBatch, texts: pa.Array) -> Iterator[pa.RecordBatch]:
        keys = batch.column(len(columns)).to_numpy().view(np.uint64)
        lattice, words, counts = _words(shared.value, texts)
        at = word = 0
        # Samples take several times the room of their texts, so each slice is a batch of its own.
        for part in slices(texts, _SLICE):
            own = counts[at:at + len(part)]
            found = _sample(lattice, words[word:word + own.sum()], own, keys[at:at + len(part)], samples)
            yield pa.RecordBatch.from_arrays(
                [*batch.slice(at, len(part)).columns[:-1], _arrow_samples(shared.value, found, part)], [*columns, out])
            word, at = word + own.sum(), at + len(part)

    schema = T.StructType([*docs.select(columns).schema.fields, T.StructField(out, T.DataType.fromDDL(_SAMPLES))])
    none = F.array(F.struct(F.array().cast("array<int>").alias("ids"), F.lit(0.0).alias("log_probability"),
                            F.lit(0.0).alias("log_inclusion"), F.lit(True).alias("round_trip")))
    return (docs.select(*columns, F.xxhash64(F.lit(seed), key_col).alias("__key")).mapInArrow(sample, schema)
            .withColumn(out, F.when(F.length(text_col) > 0, F.col(out)).otherwise(none)))


def _arrow_samples(pieces: Pieces, found: list[tuple[np.ndarray, ...]], texts: pa.Array) -> pa.Array:
    """Samples by text, from arrays by sample."""
    lists, texts = [], texts.cast(pa.string())
    for ids, sizes, log, inclusion, _ in found:
        offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        ids = pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32()))
        lists.append(pa.StructArray.from_arrays(
            [ids, pa.array(log), pa.array(inclusion), pc.equal(pieces.decode(ids), texts)],
            ["ids", "log_probability", "log_inclusion", "round_trip"]))
    there = np.column_stack([x[-1] for x in found])
    text, sample = np.nonzero(there)
    offsets = np.concatenate([[0], np.cumsum(there.sum(axis=1))]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.concat_arrays(lists).take(pa.array(sample * len(texts) + text)))


def decoded(spark: SparkSession, pieces: Pieces, ids: str | Column) -> Column:
    """Text of a column of piece ids; null ids give null."""
    shared = spark.sparkContext.broadcast(pieces)

    @F.arrow_udf("string")
    def decode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield shared.value.decode(column)

    return decode(ids)


def segmentation_samples(docs: DataFrame, model_file: str | None = None, *, samples: int = 2) -> DataFrame:
    """Per document and sample: its pieces and scores, and whether decoding gives the text back.

    Columns: ``doc_id``, ``sample`` (from 1), ``n_pieces``, ``ids_hash``, ``log_probability``, ``log_inclusion`` and
    ``round_trip``.
    """
    found = with_samples(docs.select("doc_id", "text"), Pieces.load(model_file or piece_model()), samples=samples)
    rows = found.select("doc_id", F.posexplode("samples").alias("k", "x"))
    return rows.select("doc_id", (F.col("k") + 1).alias("sample"), F.size("x.ids").cast("long").alias("n_pieces"),
                       F.xxhash64("x.ids").alias("ids_hash"), "x.log_probability", "x.log_inclusion", "x.round_trip")


def segmentation_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Two sampled segmentations of every document, with their scores and a check of the round trip."""
    return segmentation_samples(table(spark, sf_dir, "documents"))
