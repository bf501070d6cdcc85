"""Sums that fade with time: every earlier value counts with a weight that halves in a fixed time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.functions.time import floor_div
from tradeflow.operators.series import _null_safe_join, broadcast_if_small
from tradeflow.sources.tables import shared_dir

# Blocks of one half-life that are summed at one scale; its powers of two stay within a double's range.
_GROUP = 256


def _halved(times: Column | str) -> Column:
    return F.pow(F.lit(2.0), -(F.col(times) if isinstance(times, str) else times))


def decayed_sum(df: DataFrame, value: str, out: str, order: str, by: Sequence[str], half_life: int) -> DataFrame:
    """Add ``out``: the sum of ``value`` over this and all earlier rows of the series, each halved per ``half_life`` of age.

    ``order`` is a long such as epoch microseconds, and ``half_life`` a time in its units.  Rows with equal ``order`` share
    one sum.  Null values count as zero; rows without an ``order`` get null.

    Time is cut into blocks of one half-life.  A block hands on two numbers: the sum of its own values as it stands at its
    end, and the half by which it fades what came before.  So rows are summed within their block, blocks within groups of
    them, and groups with the few before them that can still be told from zero.  A series is thus spread over as many tasks
    as it has blocks.  The rows are written once, to the shared checkpoint folder.
    """
    shared_dir(df.sparkSession)
    keys = list(by)
    placed = df.withColumn("__block", floor_div(order, half_life))
    age = (F.col(order) - F.col("__block") * half_life) / half_life
    within = Window.partitionBy(*keys, "__block").orderBy(order).rangeBetween(Window.unboundedPreceding, 0)
    # Values are scaled up to the block's beginning, where they have one scale.
    rows = placed.withColumn("__sum", F.sum(F.coalesce(F.col(value), F.lit(0.0)) / _halved(age)).over(within)).checkpoint()
    last = rows.groupBy(*keys, "__block").agg((F.max_by("__sum", order) / 2).alias("__own"))
    group, place = floor_div("__block", _GROUP), F.pmod("__block", F.lit(_GROUP))
    last = last.withColumns({"__group": group, "__place": place.cast("double")})

    before = Window.partitionBy(*keys, "__group").orderBy("__place").rowsBetween(Window.unboundedPreceding, -1)
    blocks = last.withColumn("__near", _halved("__place") * F.coalesce(
        F.sum(F.col("__own") / _halved(F.col("__place") + 1)).over(before), F.lit(0.0)))
    groups = last.groupBy(*keys, "__group").agg(F.sum(F.col("__own") * _halved(_GROUP - 1 - F.col("__place"))).alias("__all"))
    # A value is below the smallest double, or nearly, after five groups.
    series = Window.partitionBy(*keys).orderBy("__group")
    earlier = sum((F.coalesce(F.sum("__all").over(series.rangeBetween(-k, -k)), F.lit(0.0)) * 2.0 ** (-_GROUP * (k - 1))
                   for k in range(1, 6)), F.lit(0.0))
    far = groups.select(*keys, "__group", earlier.alias("__far"))
    carried = _null_safe_join(blocks, far, [*keys, "__group"]).select(
        *keys, "__block", (F.col("__near") + F.col("__far") * _halved("__place")).alias("__carried")).checkpoint()
    joined = _null_safe_join(rows, broadcast_if_small(carried), [*keys, "__block"])
    return joined.select(*df.columns, (_halved(age) * (F.col("__sum") + F.col("__carried"))).alias(out))
