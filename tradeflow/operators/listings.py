"""Matching events to the listing valid at their time (a point-in-interval join).

A venue instrument can have several listings over time, and they may overlap.
The rule is: among listings with ``listed_at <= t`` and ``delisted_at`` null
or later than ``t``, take the latest ``listed_at``, then the smallest id.

Instead of joining every event to every candidate listing and ranking per
event (which needs an event identity and multiplies rows), the listings are
first cut into non-overlapping elementary intervals, each labelled with the
listing that wins there.  Events then match exactly one interval by an equi
join on the instrument plus a range condition.  The interval table is derived
from the listing table alone, so its size is bounded by the listings, not by
the events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.operators.series import broadcast_if_small
from tradeflow.sources.tables import shared_dir

_FAR_FUTURE = 2**62


def effective_intervals(listings: DataFrame, keys: Sequence[str] = ("exchange", "symbol"),
                        start: str = "listed_at", end: str = "delisted_at",
                        rank: Sequence[F.Column] | None = None) -> DataFrame:
    """Non-overlapping ``[__from_us, __to_us)`` intervals with the winning listing's columns.

    ``start``/``end`` are timestamps (``end`` null means open).  ``rank`` orders
    competing listings, best first; by default latest start, then smallest
    ``instrument_id``.
    """
    keys = list(keys)
    rank = rank if rank is not None else [F.col(start).desc(), F.col("instrument_id").asc()]
    lst = listings.withColumns({
        "__s": F.unix_micros(F.col(start)),
        "__e": F.coalesce(F.unix_micros(F.col(end)), F.lit(_FAR_FUTURE)),
    })
    points = (lst.select(*keys, F.col("__s").alias("__p"))
              .unionByName(lst.select(*keys, F.col("__e").alias("__p"))).distinct())
    w = Window.partitionBy(*keys).orderBy("__p")
    pieces = (points.withColumn("__next", F.lead("__p").over(w))
              .where(F.col("__next").isNotNull())
              .select(*keys, F.col("__p").alias("__from_us"), F.col("__next").alias("__to_us")))
    cover = pieces.join(lst, keys, "inner").where(
        (F.col("__s") <= F.col("__from_us")) & (F.col("__e") >= F.col("__to_us")))
    pick = Window.partitionBy(*keys, "__from_us").orderBy(*rank)
    best = cover.withColumn("__rank", F.row_number().over(pick)).where(F.col("__rank") == 1)
    return best.drop("__rank", "__s", "__e")


def match_listing(events: DataFrame, intervals: DataFrame, time_us: str,
                  keys: Sequence[str] = ("exchange", "symbol"), listing_columns: Sequence[str] = ()) -> DataFrame:
    """Inner-join events to the interval containing ``time_us``; unmatched events drop out.

    The interval table is written once and broadcast after a count of its rows;
    trades are then neither shuffled nor sorted, and a hot instrument costs
    nothing extra.  Listing columns are renamed with ``listing_`` when they clash.
    """
    keys = list(keys)
    cols = [c for c in listing_columns if c not in keys]
    right = intervals.select(*[F.col(k).alias(f"__k_{k}") for k in keys], "__from_us", "__to_us",
                             *[F.col(c).alias(f"listing_{c}") for c in cols])
    shared_dir(events.sparkSession)
    right = broadcast_if_small(right.checkpoint())
    cond = [F.col(k) == F.col(f"__k_{k}") for k in keys]
    cond += [F.col(time_us) >= F.col("__from_us"), F.col(time_us) < F.col("__to_us")]
    joined = events.join(right, cond, "inner")
    return joined.drop(*[f"__k_{k}" for k in keys], "__from_us", "__to_us")
