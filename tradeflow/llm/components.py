"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.sources.tables import shared_dir


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes that links join, each with the smallest node of its component; the smallest nodes are left out."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[:len(a)], ends[len(a):]
    root = np.arange(len(nodes))
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        open_ = low != high
        a, b, low, high = a[open_], b[open_], low[open_], high[open_]
        np.minimum.at(root, high, low)
        while not np.array_equal(root, root[root]):
            root = root[root]
    member = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[member], nodes[root[member]]


def _local_forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each batch of links by a spanning forest of it."""
    for batch in batches:
        child, parent = forest(*(batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 1)))
        yield pa.RecordBatch.from_arrays([pa.array(child, pa.int64()), pa.array(parent, pa.int64())],
                                         ["child", "parent"])


def smallest_reachable(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """For every node that is not the smallest of its component: ``node`` and ``component``, the smallest node reached.

    ``links`` holds two bigint columns; links with a null end and links of a node to itself join nothing.  Each round
    hangs every node's larger neighbours, then its smaller ones, below the smallest neighbour, until every component is
    a star.  The minimum per node is aggregated before the shuffle and joined back, so a node with very many links
    is never gathered in one task.  Rounds are written to the shared checkpoint folder.
    """
    shared_dir(links.sparkSession)
    rows = links.select(F.col(a).cast("long").alias("a"), F.col(b).cast("long").alias("b")).where("a <> b")
    stars = rows.mapInArrow(_local_forest, "child bigint, parent bigint").distinct().checkpoint()
    while not _settled(stars):
        both = stars.union(stars.select("parent", "child")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        hung = (both.join(least, "node").where("other > node")
                .select(F.col("other").alias("child"), F.least("node", "least").alias("parent")).distinct())
        least = hung.groupBy("child").agg(F.min("parent").alias("least"))
        ends = F.explode(F.array("child", "parent")).alias("child")
        stars = (hung.join(least, "child").select(ends, F.col("least").alias("parent")).where("child <> parent")
                 .distinct().checkpoint())
    return stars.toDF("node", "component")


def _settled(stars: DataFrame) -> bool:
    """Whether every node has one parent and no parent has a parent of its own."""
    parents = stars.select(F.col("parent").alias("child")).distinct()
    return (stars.join(parents, "child", "left_semi").isEmpty()
            and stars.groupBy("child").count().where("count > 1").isEmpty())
