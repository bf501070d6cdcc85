"""Quality classifier: histogram gradient-boosted trees over document statistics."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.language import held_out
from tradeflow.llm.textarrays import StretchHashes, joined, owners, runs, slices, sums
from tradeflow.sources.tables import shared_dir, table

# Labelled documents that the trees learn from, about; they are drawn by a hash of their id.
TRAINING_ROWS = 20_000


def _bytes(chars: str | range) -> np.ndarray:
    out = np.zeros(256, np.bool_)
    out[[ord(x) if isinstance(x, str) else x for x in chars]] = True
    return out


# Kinds of bytes whose share of a text is a statistic.
_KINDS = {
    "upper": _bytes(range(65, 91)), "lower": _bytes(range(97, 123)), "digits": _bytes(range(48, 58)),
    "beyond_ascii": _bytes(range(128, 256)), "stops": _bytes(".,;:"), "shouts": _bytes("!?"), "bars": _bytes("|<>{}[]"),
    "symbols": _bytes("#$%&*+=/\\^_~@"), "lines": _bytes("\n"),
}
STATISTICS = ["log_bytes", *_KINDS, "word_bytes", "distinct_words", "repeated_words", "distinct_lines"]


def _distinct(hashes: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """Number of distinct hashes of each row."""
    keys = np.sort(row.astype(np.uint64) << np.uint64(40) | hashes >> np.uint64(24))
    first = np.ones(len(keys), np.bool_)
    first[1:] = keys[1:] != keys[:-1]
    return np.bincount((keys[first] >> np.uint64(40)).astype(np.int64), minlength=rows)


def _statistics(column: pa.Array) -> np.ndarray:
    data, ends = joined(column)
    counts = np.diff(ends, prepend=0)
    size = np.maximum(counts - 1, 1)
    shares = [sums(kind[data], counts) / size for kind in _KINDS.values()]
    hashes = StretchHashes(data)
    starts, stops = runs(data > 32)
    row, words = owners(starts, ends)
    keys = hashes.of(starts, stops)
    again = np.zeros(len(keys), np.bool_)
    again[1:] = (keys[1:] == keys[:-1]) & (row[1:] == row[:-1])
    line_starts, line_stops = runs(data != 10)
    line_row, lines = owners(line_starts, ends)
    some = np.maximum(words, 1)
    return np.column_stack([
        np.log1p(counts - 1), *shares, sums(stops - starts, words) / some, _distinct(keys, row, len(ends)) / some,
        sums(again, words) / some,
        _distinct(hashes.of(line_starts, line_stops), line_row, len(ends)) / np.maximum(lines, 1)]).astype(np.float32)


def document_statistics(text: str | Column) -> Column:
    """The values of ``STATISTICS`` for a text column, as an array of floats; null texts count as empty ones."""
    @F.arrow_udf("array<float>")
    def statistics(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            values = np.concatenate([np.zeros((0, len(STATISTICS)), np.float32), *map(_statistics, slices(column))])
            offsets = np.arange(len(values) + 1, dtype=np.int32) * len(STATISTICS)
            yield pa.ListArray.from_arrays(offsets, values.ravel())

    return statistics(text)


@dataclass
class BoostedTrees:
    """Complete binary trees of one depth, flattened: row ``t`` of each array holds tree ``t``, level by level."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def probability(self, values: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        margin = np.full(len(values), self.base)
        rows, inner = np.arange(len(values)), self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(values), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (values[rows, feature[node]] > threshold[node])
            margin += leaf[node - inner]
        return 1 / (1 + np.exp(-margin))


def fit_trees(values: np.ndarray, labels: np.ndarray, *, rounds: int = 60, depth: int = 4, bins: int = 64,
              rate: float = 0.2, penalty: float = 1.0) -> BoostedTrees:
    """Boost trees for the logistic loss; splits are sought among the bins of each statistic's histogram."""
    rows, features = values.shape
    edges = np.full((features, bins), np.inf)
    place = np.zeros((rows, features), np.int64)
    for f in range(features):
        cuts = np.unique(np.quantile(values[:, f], np.linspace(0, 1, bins)[:-1])) if rows else np.zeros(0)
        edges[f, :len(cuts)] = cuts
        place[:, f] = np.searchsorted(cuts, values[:, f], side="left")
    column = place + np.arange(features) * bins
    share = (labels.sum() + 1) / (rows + 2)
    base = float(np.log(share / (1 - share)))
    margin = np.full(rows, base)
    feature = np.zeros((rounds, 2 ** depth - 1), np.int64)
    threshold = np.full((rounds, 2 ** depth - 1), np.inf)
    leaf = np.zeros((rounds, 2 ** depth))
    for tree in range(rounds):
        chance = 1 / (1 + np.exp(-margin))
        slope, curve = chance - labels, chance * (1 - chance)
        node = np.zeros(rows, np.int64)
        for level in range(depth):
            nodes = 2 ** level
            cells = (node[:, None] * features * bins + column).ravel()
            g, h = (np.bincount(cells, np.repeat(x, features), nodes * features * bins)
                    .reshape(nodes, features, bins).cumsum(axis=2) for x in (slope, curve))
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g ** 2 / (h + penalty) + (all_g - g) ** 2 / (all_h - h + penalty) - all_g ** 2 / (all_h + penalty)
            gain[(h < 1) | (all_h - h < 1)] = 0
            best = gain.reshape(nodes, -1).argmax(axis=1)
            f, b = best // bins, best % bins
            useful = gain.reshape(nodes, -1).max(axis=1) > 1e-9
            at = slice(nodes - 1, 2 * nodes - 1)
            feature[tree, at], threshold[tree, at] = f, np.where(useful, edges[f, b], np.inf)
            node = 2 * node + (useful[node] & (place[np.arange(rows), f[node]] > b[node]))
        g, h = (np.bincount(node, x, 2 ** depth) for x in (slope, curve))
        leaf[tree] = -rate * g / (h + penalty)
        margin += leaf[tree][node]
    return BoostedTrees(base, feature, threshold, leaf)


def fit_quality_model(labelled: DataFrame, *, id_col: str = "doc_id", statistics_col: str = "statistics",
                      label_col: str = "quality", training_rows: int = TRAINING_ROWS) -> BoostedTrees:
    """Learn from rows with statistics and a 0 or 1 label; of more than ``training_rows`` rows about so many are drawn."""
    rows = labelled.select(id_col, F.col(statistics_col).alias("statistics"), F.col(label_col).cast("double").alias("y"))
    rows = rows.dropna(subset=["statistics", "y"])
    share = training_rows / max(rows.count(), training_rows)
    drawn = rows.where(F.pmod(F.xxhash64(id_col), F.lit(1 << 20)) < share * (1 << 20)).orderBy(id_col).toArrow()
    values = drawn.column("statistics").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return fit_trees(values.reshape(-1, len(STATISTICS)), drawn.column("y").to_numpy())


def quality_score(spark: SparkSession, model: BoostedTrees, statistics: str | Column) -> Column:
    """Probability of label 1 for a column of ``document_statistics``."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array(shared.value.probability(column.flatten().to_numpy().reshape(-1, len(STATISTICS))))

    return score(statistics)


def quality_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: the chance that its text is of good quality, learnt from labels of three quarters of the ids."""
    shared_dir(spark)
    # The texts are read once; what follows needs only their statistics.
    found = (table(spark, sf_dir, "documents").select("doc_id", document_statistics("text").alias("statistics"))
             .checkpoint())
    labels = table(spark, sf_dir, "labels").where(~F.coalesce(held_out(), F.lit(False)))
    model = fit_quality_model(found.join(labels.select("doc_id", "quality"), "doc_id"))
    scored = found.select("doc_id", held_out().alias("held_out"), quality_score(spark, model, "statistics").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
