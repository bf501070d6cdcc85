"""Mine hard negatives: for each anchor and positive, the most similar vectors of other labels that aren't too similar."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.llm.vector_search import quantised
from tradeflow.sources.tables import run_dir, shared_dir

# Numbers in the anchors that tasks get at a time, which bounds what is sent to them and their table of scores.
ANCHOR_NUMBERS = 1 << 20
MOST_ANCHORS = 2048
# Vectors that are scored at once; the first ones are few, so that the bar is up early.
_STEP = 1024
_FIRST_STEP = 64

_BEST = "anchor_id bigint, slot int, id bigint, score bigint"


@dataclass
class Anchors:
    """Anchors of one piece, with the score limits of each one's slots in descending order; a missing limit is nothing."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    limits: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table, terms: int) -> Anchors:
        limits = [x or [] for x in rows.column("limits").to_pylist()]
        slots = max(map(len, limits), default=0)
        table = np.full((len(limits), slots), np.iinfo(np.int64).min)
        for k, x in enumerate(limits):
            table[k, :len(x)] = x
        return cls(rows.column("id").to_numpy(), rows.column("label").to_numpy(), _matrix(rows.column("weights"), terms),
                   table)


def _matrix(column: pa.Array | pa.ChunkedArray, terms: int) -> np.ndarray:
    """Lists of numbers as the rows of a table, shorter ones filled with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = np.diff(column.offsets.to_numpy())
    matrix = np.zeros((len(column), terms), np.int64)
    matrix[np.arange(terms) < lengths[:, None]] = column.flatten().to_numpy()
    return matrix


def _products(anchors: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers; floating point is exact, and much faster, while sums stay below 2^53."""
    most = float(np.abs(anchors).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * anchors.shape[1]
    if most < 2 ** 53:
        return (anchors.astype(np.float64) @ vectors.T.astype(np.float64)).astype(np.int64)
    return anchors @ vectors.T


class _Best:
    """The ``k`` best vectors of each cell (an anchor's slot) so far; vectors come by ascending id."""

    def __init__(self, cells: int, k: int):
        self.k = k
        self.bar = np.full(cells, np.iinfo(np.int64).min)
        self.cell, self.id, self.score = np.zeros((3, 0), np.int64)

    def add(self, cell: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        cell, ids, score = (np.concatenate(x) for x in [(self.cell, cell), (self.id, ids), (self.score, score)])
        order = np.lexsort((ids, -score, cell))
        cell, ids, score = cell[order], ids[order], score[order]
        first = np.flatnonzero(np.diff(cell, prepend=-1))
        rank = np.arange(len(cell)) - np.repeat(first, np.diff(np.append(first, len(cell))))
        self.bar[cell[rank == self.k - 1]] = score[rank == self.k - 1]
        self.cell, self.id, self.score = cell[rank < self.k], ids[rank < self.k], score[rank < self.k]


def _search(shared: Broadcast, terms: int, k: int, same_label: bool
            ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A partition's best vectors for each slot of each anchor: of the anchor's own label, or of all others."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors: Anchors = shared.value
        slots = anchors.limits.shape[1]
        best, step = _Best(len(anchors.ids) * slots, k), _FIRST_STEP
        for batch in batches:
            at = 0
            while at < len(batch) and slots:
                part = batch.slice(at, step)
                at, step = at + step, _STEP
                ids, labels = part.column(0).to_numpy(), part.column(1).to_numpy()
                score = _products(anchors.vectors, _matrix(part.column(2), terms))
                # A score belongs to the slot of the lowest limit that it doesn't exceed.
                slot = np.full(score.shape, -1)
                for limit in anchors.limits.T:
                    slot += score <= limit[:, None]
                fits = (slot >= 0) & ((anchors.labels[:, None] == labels) == same_label) & (anchors.ids[:, None] != ids)
                cell = np.arange(len(anchors.ids))[:, None] * slots + slot
                # On a tie the smaller id, which came earlier, stays.
                row, column = np.nonzero(fits & (score > best.bar[cell]))
                best.add(cell[row, column], ids[column], score[row, column])
        yield pa.RecordBatch.from_arrays(
            [pa.array(anchors.ids[best.cell // max(slots, 1)], pa.int64()), pa.array(best.cell % max(slots, 1), pa.int32()),
             pa.array(best.id), pa.array(best.score)], ["anchor_id", "slot", "id", "score"])
    return search


def _best_of_slots(vectors: DataFrame, anchors: DataFrame, pieces: int, terms: int, k: int, same_label: bool,
                   folder: str) -> DataFrame:
    """The best ``k`` vectors of every slot, written to a folder.

    Vectors stay where they are; anchors come to them in pieces of bounded size, each with a pass over the vectors.  Each
    partition returns only its best, and those of all partitions are merged.
    """
    spark = vectors.sparkSession
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")
    for piece in range(pieces):
        shared = spark.sparkContext.broadcast(Anchors.of(anchors.where(F.col("piece") == piece).toArrow(), terms))
        found = vectors.mapInArrow(_search(shared, terms, k, same_label), _BEST)
        (found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k).drop("place")
         .write.mode("append").parquet(folder))
    return spark.read.parquet(folder)


def hard_negatives(vectors: DataFrame, is_anchor: str, *, id_col: str = "vec_id", label_col: str = "label",
                   weights_col: str = "weights", positives: int = 5, negatives: int = 10, least_percent: int = 30,
                   most_percent: int = 90) -> DataFrame:
    """For each anchor and each of its positives, the ``negatives`` best vectors of other labels within a window of scores.

    ``is_anchor`` is an SQL condition on the columns.  Scores are inner products of arrays of whole numbers; a missing
    term counts as zero.  An anchor's positives are the ``positives`` best other vectors of its label.  A positive's
    window reaches from ``least_percent`` to ``most_percent`` of its score.  Ties go to smaller ids.  Returns ``anchor_id``,
    ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    The upper ends of an anchor's windows split the scores into slots that don't overlap, and one pass keeps the best of
    each slot.  A window's best are the best of its own slot and all lower ones, down to its lower end.

    Rows without id, label or array take no part.  Of rows that share an id, the one with the smallest label, then the
    smallest array, counts.  An anchor without other vectors of its label has no rows, nor has a window that
    holds no vector, such as that of a negative score.
    """
    shared_dir(vectors.sparkSession)
    folder = run_dir(vectors.sparkSession, "hard_negatives")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                          F.col(weights_col).cast("array<bigint>").alias("weights"),
                          F.coalesce(F.expr(is_anchor), F.lit(False)).alias("anchor"))
    rows = (rows.dropna().groupBy("id").agg(F.min(F.struct("label", "weights", "anchor")).alias("x")).select("id", "x.*")
            .sortWithinPartitions("id").checkpoint())
    count, terms = rows.agg(F.count_if("anchor"), F.coalesce(F.max(F.size("weights")), F.lit(0))).first()
    pieces = max(1, -(-count // min(MOST_ANCHORS, max(1, ANCHOR_NUMBERS // max(1, terms)))))
    anchors = rows.where("anchor").withColumn("piece", F.pmod(F.xxhash64("id"), F.lit(pieces)))
    plain = rows.select("id", "label", "weights")

    everything = anchors.withColumn("limits", F.array(F.lit((1 << 63) - 1)))
    positive = _best_of_slots(plain, everything, pieces, terms, positives, True, f"{folder}/positives").select(
        "anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"),
        # Whole scores s with least * p <= 100 * s <= most * p.
        F.ceil(F.col("score").cast("decimal(19)") * least_percent / 100).cast("long").alias("low"),
        F.floor(F.col("score").cast("decimal(19)") * most_percent / 100).cast("long").alias("high"))

    limits = positive.groupBy("anchor_id").agg(F.sort_array(F.collect_set("high"), asc=False).alias("limits"))
    slotted = anchors.join(limits, anchors["id"] == limits["anchor_id"]).drop("anchor_id")
    best = _best_of_slots(plain, slotted, pieces, terms, negatives, False, f"{folder}/slots")

    windows = positive.join(limits, "anchor_id").withColumn(
        "own_slot", F.array_position("limits", F.col("high")).cast("int") - 1).drop("limits")
    inside = windows.join(best, "anchor_id").where("slot >= own_slot and score >= low")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    return (inside.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))


def with_weights(vectors: DataFrame, vector_col: str = "embedding") -> DataFrame:
    """Add the whole-number ``weights`` of a vector column; null for vectors with null or infinite components."""
    return vectors.withColumn("weights", quantised(vector_col))
