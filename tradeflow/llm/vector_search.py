"""Exact top-k search by inner product with MaxScore pruning."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeflow.sources.tables import run_dir, shared_dir, table

# Vectors of one shard, and numbers in the queries that are sent to the shards at a time.
SHARD_ROWS = 8192
QUERY_NUMBERS = 1 << 20
# Vectors whose postings are traversed before the bar is raised.
_STEP = 1024

_PACKED = "ids array<bigint>, terms int, weights array<bigint>"


def _pack(most: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Vectors as one matrix, shorter ones filled with zeros."""
        for whole in batches:
            for at in range(0, len(whole), most):
                batch = whole.slice(at, most)
                vectors = batch.column(1)
                lengths = np.diff(vectors.offsets.to_numpy())
                matrix = np.zeros((len(batch), int(lengths.max(initial=0))), np.int64)
                matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch.column(0).to_numpy()], pa.list_(pa.int64())),
                     pa.array([matrix.shape[1]], pa.int32()), pa.array([matrix.ravel()], pa.list_(pa.int64()))],
                    ["ids", "terms", "weights"])
    return pack


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def max_score(query: np.ndarray, postings: np.ndarray, ids: np.ndarray, k: int,
              own: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best vectors of a shard without those of the id ``own``, ties to smaller ids.

    ``postings`` holds a row for each term with the weights of all vectors.  A term adds at most its bound to a score.
    The terms with the smallest bounds are non-essential as long as their bounds stay below the bar, the k-th best
    score so far, in sum.  The postings of the essential terms are traversed; the other terms are probed only for
    vectors that can still reach the bar.
    """
    low, high = postings.min(axis=1), postings.max(axis=1)
    bound = np.maximum(query * low, query * high)
    order = np.argsort(-bound, kind="stable")
    query, bound, postings = query[order], bound[order], postings[order]
    after = np.append(np.cumsum(bound[::-1])[::-1], 0)  # most that the terms from here on add
    best_ids, best = ids[:0], np.zeros(0, np.int64)
    for at in range(0, len(ids), _STEP):
        part = slice(at, at + _STEP)
        bar = best[-1] if len(best) == k else None
        essential = len(query) if bar is None else max(1, int(np.argmax(after < bar)) if (after < bar).any() else len(query))
        score = query[:essential] @ postings[:essential, part]
        left = np.arange(at, at + len(score))
        while bar is not None:
            near = score + after[essential] >= bar
            left, score = left[near], score[near]
            if essential == len(query) or not len(left):
                break
            more = slice(essential, essential + 8)
            score = score + query[more] @ postings[more][:, left]
            essential = min(essential + 8, len(query))
        other = ids[left] != own
        left, score = left[other], score[other]
        best_ids, best = _best(np.concatenate([best_ids, ids[left]]), np.concatenate([best, score]), k)
    return best_ids, best


def _search(shared: Broadcast, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each shard's best vectors for every query of a piece."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, terms, weights in zip(*batch.columns, strict=True):
                ids, weights = ids.values.to_numpy(), weights.values.to_numpy()
                postings, found = np.ascontiguousarray(weights.reshape(len(ids), terms.as_py()).T), []
                for query_id, vector, query in shared.value:
                    both = min(len(query), len(postings))  # a term that one side lacks adds nothing
                    if both:
                        others, scores = max_score(query[:both], postings[:both], ids, k, query_id)
                    else:
                        others = ids[ids != query_id]
                        others, scores = _best(others, np.zeros(len(others), np.int64), k)
                    found.append((np.full(len(others), query_id), np.full(len(others), vector), others, scores))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x), pa.int64()) for x in zip(*found, strict=True)],
                                                     ["query_id", "vector", "vec_id", "score"])
    return search


def _piece(rows: pa.Table) -> list[tuple[int, int, np.ndarray]]:
    """Queries with a number that tells apart the vectors of one id."""
    vectors = [x.values.to_numpy() for x in rows.column("w")]
    numbers = [int.from_bytes(blake2b(x.tobytes(), digest_size=8).digest(), "little", signed=True) for x in vectors]
    return list(zip(rows.column("id").to_pylist(), numbers, vectors, strict=True))


def quantised(vector: str | Column, scale: int = 256) -> Column:
    """Components as whole numbers, floor(scale * x); null if the vector or a component is null or not finite."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    infinite = F.lit(float("inf"))
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == infinite))
    return F.when(~odd, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def nearest(vectors: DataFrame, queries: DataFrame, *, id_col: str = "vec_id", weights_col: str = "weights",
            k: int = 5) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables hold ids and arrays of whole numbers, one per term; a missing term counts as zero, a null array or id
    takes no part, and a vector with the query's own id is no result.  Ties go to smaller ids.
    Repeated rows, with the same id and array, count once.  An id with several arrays stands for several vectors: each can
    be a result, and each is a query with ranks of its own.

    The vectors are packed into shards, which stay where they are.  The stated queries come to them in pieces of bounded
    size, each with a pass over the shards.  A shard returns only its best, and the best of all shards are merged.
    """
    spark = vectors.sparkSession
    shared_dir(spark)

    def distinct(rows: DataFrame) -> DataFrame:
        return rows.select(F.col(id_col).cast("long").alias("id"), F.col(weights_col).cast("array<bigint>").alias("w")
                           ).dropna().dropDuplicates()

    # Full shards, however many partitions the rows come from.
    count = max(1, -(-vectors.select(id_col).count() // SHARD_ROWS))
    shards = distinct(vectors).coalesce(count).mapInArrow(_pack(SHARD_ROWS), _PACKED).checkpoint()
    asked = distinct(queries).checkpoint()
    pieces, folder = -(-(asked.agg(F.sum(F.size("w"))).first()[0] or 1) // QUERY_NUMBERS), run_dir(spark, "nearest")
    for piece in range(pieces):
        rows = asked.where(F.pmod(F.xxhash64("id"), F.lit(pieces)) == piece).toArrow()
        found = shards.mapInArrow(_search(spark.sparkContext.broadcast(_piece(rows)), k),
                                  "query_id bigint, vector bigint, vec_id bigint, score bigint")
        found.write.mode("append").parquet(folder)
    found = spark.read.parquet(folder)
    order = Window.partitionBy("query_id", "vector").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding, among all others."""
    vectors = table(spark, sf_dir, "embeddings").select("vec_id", quantised("embedding").alias("weights"))
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))
