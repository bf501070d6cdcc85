"""Find periodic runs of words: stretches that repeat a short sequence several times in a row.

Squares, two equal halves side by side, are caught with blocks of doubling size.  Every completed block of a size is a
catcher.  A square whose halves have at least twice, and less than four times, the size of the blocks holds a
whole block in its first half, and the same words again one period later.  So each word that is appended asks the two
catchers at the right distance whether the latest words, as many as a block has, equal theirs.  Catches with one
period from neighbouring blocks belong to one run.  All words of a slice take this step together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeflow.llm.textarrays import mixed, owners, runs, slices

# Periods that are looked for by comparing words directly.
_SHORT = 4
_ODD = np.uint64(0x9E3779B97F4A7C15)

_RESULT = "struct<n_words:bigint,runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>"


class _Found:
    """Runs found so far: start, end and smallest period."""

    def __init__(self) -> None:
        self.rows = np.zeros((0, 3), np.int64)

    def add(self, start: np.ndarray, end: np.ndarray, period: np.ndarray) -> None:
        rows = np.concatenate([self.rows, np.column_stack([start, end, period])])
        rows = rows[np.lexsort((rows[:, 2], rows[:, 1], rows[:, 0]))]
        # A stretch that repeats a sequence also repeats its multiples.
        new = np.ones(len(rows), np.bool_)
        new[1:] = (rows[1:, :2] != rows[:-1, :2]).any(axis=1)
        self.rows = rows[new]

    def explain(self, start: np.ndarray, end: np.ndarray, period: np.ndarray) -> np.ndarray:
        """Whether stretches lie in a run whose period divides theirs, so that they are no runs of their own."""
        if not len(self.rows):
            return np.zeros(len(start), np.bool_)
        farthest = np.maximum.accumulate(self.rows[:, 1])
        holder = np.maximum.accumulate(np.where(self.rows[:, 1] == farthest, np.arange(len(farthest)), 0))
        place = np.searchsorted(self.rows[:, 0], start, side="right") - 1
        holder = holder[np.maximum(place, 0)]
        return (place >= 0) & (self.rows[holder, 1] >= end) & (period % self.rows[holder, 2] == 0)


def find_runs(words: np.ndarray, longest: int, *, min_length: int = 6, min_periods: int = 4) -> np.ndarray:
    """Start, end and smallest period of every run in an array of word numbers, by start and then period.

    A run is at least ``min_length`` words and ``min_periods`` (two or more) periods long, and no neighbouring word
    extends it.  No run is looked for that is longer than ``longest``.
    """
    found = _Found()
    for period in range(1, _SHORT):
        start, end = runs(words[:-period] == words[period:])
        long = end - start >= max(min_length, min_periods * period) - period
        found.add(start[long], end[long] + period, np.full(long.sum(), period))
    # No word's hash is zero, which stands for no words.
    hashes, size = mixed(words.astype(np.uint64) + _ODD), 1
    while max(min_length, min_periods * 4 * size) <= longest:
        # Hashes of twice as many words from each place on.
        hashes = mixed(hashes[:-size] * _ODD + hashes[size:])
        size *= 2
        blocks = np.zeros(-(-len(hashes) // size) * size, np.uint64)
        blocks[:len(hashes)] = hashes
        blocks = blocks.reshape(-1, size)
        caught = []
        for distance in (2, 3):
            block, offset = np.nonzero(blocks[distance:] == blocks[:-distance, :1])
            order = np.lexsort((block, offset))
            block, period = block[order], distance * size + offset[order]
            first = np.flatnonzero((np.diff(block, prepend=-2) != 1) | (np.diff(period, prepend=0) != 0))
            count = np.diff(np.append(first, len(block)))
            period = period[first]
            # The whole blocks that a run of this period has in all but its last period.
            least = (np.maximum(min_length, min_periods * period) - period + 1) // size - 1
            keep = count >= np.maximum(least, 1)
            start = block[first][keep] * size
            caught.append((start, start + count[keep] * size, period[keep]))
        start, end, period = (np.concatenate(x) for x in zip(*caught, strict=True))
        own = ~found.explain(start, end + period, period)
        found.add(*_whole_runs(words, start[own], end[own], period[own], size, min_length, min_periods))
    return found.rows[np.lexsort((found.rows[:, 2], found.rows[:, 0]))]


def _whole_runs(words: np.ndarray, start: np.ndarray, end: np.ndarray, period: np.ndarray, size: int, min_length: int,
                min_periods: int) -> tuple[np.ndarray, ...]:
    """The runs around blocks that occur again a period later; the words themselves decide, not their hashes."""
    rows = []
    for a, b, p in zip(start.tolist(), end.tolist(), period.tolist(), strict=True):
        low, high = max(0, a - size), min(len(words) - p, b + size)
        first, last = runs(words[low:high] == words[low + p:high + p])
        long = last - first >= max(min_length, min_periods * p) - p
        rows += [(low + x, low + y + p, p) for x, y in zip(first[long].tolist(), last[long].tolist(), strict=True)]
    return tuple(np.array(rows, np.int64).reshape(-1, 3).T)


def _slice_runs(part: pa.Array, min_length: int, min_periods: int) -> pa.StructArray:
    split = pc.ascii_split_whitespace(part.cast(pa.string()))
    text = pc.list_parent_indices(split).to_numpy()
    words = split.flatten()
    # White space at either end of a text leaves an empty word there.
    there = pc.greater(pc.binary_length(words), 0)
    words, text = words.filter(there), text[there.to_numpy(zero_copy_only=False)]
    counts = np.bincount(text, minlength=len(part))
    ends = np.cumsum(counts)
    # Texts follow each other with a word of its own after each, which no run crosses.
    place = np.arange(len(words)) + text
    numbers = -1 - np.arange(len(words) + len(part))
    numbers[place] = words.dictionary_encode().indices.to_numpy()
    start, end, period = find_runs(numbers, int(counts.max(initial=0)), min_length=min_length,
                                   min_periods=min_periods).T
    own, found = owners(start, ends + np.arange(1, len(part) + 1))
    before = (ends - counts + np.arange(len(part)))[own]
    # Words after the first period of any run are dropped.
    depth = np.zeros(len(numbers) + 1, np.int64)
    np.add.at(depth, start + period, 1)
    np.add.at(depth, end, -1)
    kept = (np.cumsum(depth) == 0)[place]
    offsets = np.append(0, np.cumsum(np.bincount(text[kept], minlength=len(part)))).astype(np.int32)
    collapsed = pc.binary_join(pa.ListArray.from_arrays(offsets, words.filter(pa.array(kept))), " ")
    each = pa.StructArray.from_arrays([pa.array(start - before), pa.array(end - start), pa.array(period)],
                                      ["start", "length", "period"])
    return pa.StructArray.from_arrays(
        [pa.array(counts), pa.ListArray.from_arrays(np.append(0, np.cumsum(found)).astype(np.int32), each),
         collapsed], ["n_words", "runs", "collapsed"])


def periodic_runs(text: str | Column, *, min_length: int = 6, min_periods: int = 4) -> Column:
    """Struct column of a text's periodic runs: ``n_words``, ``runs`` and ``collapsed``.

    Words are stretches without ASCII white space, numbered from 0.  ``runs`` lists start, length and smallest period of
    every run, by start and then period.  ``collapsed`` holds the words that remain, joined by single spaces, if every run
    keeps only its first period.

    Null, empty and blank texts have no words and no runs.  Each row stands for itself, so repeated rows have equal results.
    """
    if min_periods < 2:
        raise ValueError("a run repeats its period at least once: min_periods must be 2 or more")

    @F.arrow_udf(_RESULT)
    def search(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            found = [_slice_runs(part, min_length, min_periods) for part in slices(column)]
            yield pa.concat_arrays(found)

    return search(F.col(text) if isinstance(text, str) else text)


def run_digests(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its number of runs, the run with the most periods, and digests of all runs and of the collapsed text.

    Of runs with equally many periods the first one counts, then the one with the smaller period.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), periodic_runs(text_col).alias("found"))
    # Exact comparison of length / period.
    most = F.aggregate("found.runs", F.expr("cast(null as struct<start:bigint,length:bigint,period:bigint>)"),
                       lambda best, x: F.when(best.isNull() | (x["length"] * best["period"] > best["length"] * x["period"]),
                                              x).otherwise(best))
    lines = F.transform("found.runs", lambda x: F.concat(F.concat_ws(",", x["start"], x["length"], x["period"]), F.lit("\n")))
    return (rows.withColumn("most", most)
            .select("doc_id", F.size("found.runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
                    F.expr("most.length * 1000 div most.period").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                    F.sha2("found.collapsed", 256).alias("collapsed_sha256")))
