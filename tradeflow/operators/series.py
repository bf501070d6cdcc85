"""Generic ordered-series operators.

The running sum is the one operator whose naive form does not scale: a window
partitioned only by the series key puts a whole series in one task.  Here it
is computed blockwise (see ``running_sum``), so its parallelism grows with the
time span instead of being fixed by the number of series, and the series
z-score is merged from per-block moments (see ``running_sum_zscore``) instead
of a second pass over the rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.functions.time import US_PER_HOUR, floor_div
from tradeflow.sources.tables import shared_dir


def assign_tiers(value, edges: Sequence[float] = (1.0, 5.0, 10.0), top_inclusive: bool = False) -> Column:
    """Tier number of a value: 1 below the first edge, then one tier per interval.

    Tier ``k`` (2 ≤ k ≤ len(edges)) is ``edges[k-2] <= v < edges[k-1]``.  The
    top tier is ``v > edges[-1]``, or ``v >= edges[-1]`` with ``top_inclusive``.
    Null matches no tier; NaN sorts above every number and lands in the top tier.
    """
    v = F.col(value) if isinstance(value, str) else value
    expr = F.when(v < edges[0], F.lit(1))
    for k in range(1, len(edges)):
        expr = expr.when((v >= edges[k - 1]) & (v < edges[k]), F.lit(k + 1))
    top = (v >= edges[-1]) if top_inclusive else (v > edges[-1])
    return expr.when(top, F.lit(len(edges) + 1)).cast("int")


# Largest per-block or per-series table (in rows) that is broadcast to every task.
BROADCAST_MAX_ROWS = 500_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when a count shows at most ``max_rows`` rows.

    Used for tables whose size depends on the data's time span or number of
    series (one row per block or per series).  The count runs on that small
    aggregated table only.  Beyond the bound the join stays a shuffle join.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join on ``keys`` treating null keys as equal; keeps the left key columns."""
    if not keys:
        one = "__one"
        return _null_safe_join(left.withColumn(one, F.lit(1)), right.withColumn(one, F.lit(1)), [one], how).drop(one)
    renamed = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    nullable = {f.name: f.nullable for f in left.schema.fields}
    nullable.update({k: nullable.get(k, True) or f.nullable for f in right.schema.fields for k in [f.name]
                     if k in keys})
    conds = [F.col(k).eqNullSafe(F.col(f"__r_{k}")) if nullable.get(k, True) else F.col(k) == F.col(f"__r_{k}")
             for k in keys]
    return left.join(renamed, reduce(lambda a, b: a & b, conds), how).drop(*[f"__r_{k}" for k in keys])


def _blocked(df: DataFrame, sums: Mapping[str, str], order: str, by: Sequence[str], block: int,
             materialize: bool):
    """Rows with their running sums within each (series, block).

    With ``materialize`` the windowed rows are written once to the shared
    checkpoint folder (a reliable checkpoint, which also survives the loss of
    an executor), so the per-block totals and the final join both read them
    instead of recomputing the input.  The per-block table is checkpointed as
    well, so its size check and its join read it once computed.
    """
    blk = "__block"
    d = df.withColumn(blk, F.coalesce(floor_div(order, block), F.lit(0).cast("bigint")))
    keys = [*by, blk]
    w_local = (Window.partitionBy(*keys).orderBy(order)
               .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    local = d.select("*", *[F.sum(src).over(w_local).alias(f"__loc_{out}") for out, src in sums.items()])
    if materialize:
        shared_dir(df.sparkSession)
        local = local.checkpoint(eager=True)
    return local, keys


def _offsets(totals: DataFrame, outs: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Per block: the sum of the totals of all earlier blocks of its series."""
    w_prev = Window.partitionBy(*by).orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select("*", *[F.sum(f"__tot_{out}").over(w_prev).alias(f"__off_{out}") for out in outs])


def _add(off: Column, loc: Column) -> Column:
    """offset + local running sum; null only when both are null."""
    return F.when(off.isNull(), loc).when(loc.isNull(), off).otherwise(off + loc)


def running_sum(df: DataFrame, sums: Mapping[str, str], order: str, by: Sequence[str] = (),
                block: int = US_PER_HOUR, materialize: bool = True) -> DataFrame:
    """Add running sums, in ascending ``order`` within each ``by`` series.

    ``sums`` maps an output column to the column it accumulates.  The frame is
    ``RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW``, so rows with equal
    ``order`` share one value.  ``order`` must be a long (for example epoch
    microseconds) and ``block`` a width in its units.

    Computed blockwise: each row's block is ``floor(order / block)``; the sum
    within the (series, block) runs as an ordinary window, and the total of all
    earlier blocks of the series, taken from a per-block table, is added.  Equal
    ``order`` values always share a block, which keeps the RANGE semantics.
    The per-block table has one row per series and block, so it grows with the
    time span, not with the rows; it is broadcast when a count shows it small.  Nulls are skipped as by ``sum``.  With
    ``materialize`` (the default) the windowed rows are checkpointed once, an
    eager step; see :func:`_blocked`.
    """
    local, keys = _blocked(df, sums, order, by, block, materialize)
    totals = local.groupBy(*keys).agg(*[F.sum(src).alias(f"__tot_{out}") for out, src in sums.items()])
    offsets = _offsets(totals, list(sums), by).drop(*[f"__tot_{out}" for out in sums])
    if materialize:
        offsets = offsets.checkpoint(eager=True)
    joined = _null_safe_join(local, broadcast_if_small(offsets), keys, "left")
    return joined.select(*df.columns, *[_add(F.col(f"__off_{out}"), F.col(f"__loc_{out}")).alias(out)
                                        for out in sums])


def running_sum_zscore(df: DataFrame, sums: Mapping[str, str], order: str, by: Sequence[str], z_of: str,
                       z_out: str, block: int = US_PER_HOUR, materialize: bool = True) -> DataFrame:
    """:func:`running_sum`, plus the z-score of the running sum ``z_of`` over each whole series.

    z = (value − series mean) / series sample deviation, null when the series
    is constant or has one value (tested exactly as ``min = max``).

    The series statistics come from the per-block table, not from a second
    pass over the rows: each block contributes its count, mean, second central
    moment, minimum and maximum of the local sums, shifted by the block's
    offset (a shift leaves the central moment unchanged), and blocks are merged
    with the parallel-variance formula.  Rows are windowed once and joined
    once to a table whose size is the number of blocks.
    """
    local, keys = _blocked(df, sums, order, by, block, materialize)
    loc = F.col(f"__loc_{z_of}")
    totals = local.groupBy(*keys).agg(
        *[F.sum(src).alias(f"__tot_{out}") for out, src in sums.items()],
        F.count(loc).alias("__n1"), F.avg(loc).alias("__m1"),
        (F.var_pop(loc) * F.count(loc)).alias("__q1"), F.min(loc).alias("__lo1"), F.max(loc).alias("__hi1"),
        F.count_if(loc.isNull()).alias("__n0"))
    off = _offsets(totals, list(sums), by)
    o = F.col(f"__off_{z_of}")
    shift = F.coalesce(o, F.lit(0.0))
    # Two parts per block: rows with a local sum (shifted by the offset), and rows
    # before the first non-null value, whose running value is the offset itself.
    parts = F.array(
        F.struct(F.col("__n1").cast("double").alias("n"), (F.col("__m1") + shift).alias("m"),
                 F.col("__q1").alias("q"), (F.col("__lo1") + shift).alias("lo"), (F.col("__hi1") + shift).alias("hi")),
        F.struct(F.when(o.isNotNull(), F.col("__n0")).otherwise(0).cast("double").alias("n"), o.alias("m"),
                 F.lit(0.0).alias("q"), o.alias("lo"), o.alias("hi")))
    series = Window.partitionBy(*by)
    moments = off.select(*keys, F.explode(parts).alias("__p")).where(F.col("__p.n") > 0)
    moments = moments.select(*keys, "__p.*").withColumns({
        "__N": F.sum("n").over(series),
        "__mean": F.sum(F.col("n") * F.col("m")).over(series) / F.sum("n").over(series)})
    stats = moments.groupBy(*by).agg(
        F.first("__N").alias("__N"), F.first("__mean").alias("__mean"),
        F.sum(F.col("q") + F.col("n") * (F.col("m") - F.col("__mean")) ** 2).alias("__Q"),
        F.min("lo").alias("__lo"), F.max("hi").alias("__hi"))
    stats = stats.select(*by, "__mean", "__lo", "__hi",
                         F.when(F.col("__N") > 1, F.sqrt(F.col("__Q") / (F.col("__N") - 1))).alias("__std"))
    blocks = _null_safe_join(off.select(*keys, *[f"__off_{out}" for out in sums]), stats, list(by), "left")
    if materialize:
        blocks = blocks.checkpoint(eager=True)
    joined = _null_safe_join(local, broadcast_if_small(blocks), keys, "left")
    value = _add(F.col(f"__off_{z_of}"), loc)
    z = F.when(F.col("__lo") < F.col("__hi"), F.try_divide(value - F.col("__mean"), F.col("__std")))
    return joined.select(*df.columns, *[_add(F.col(f"__off_{out}"), F.col(f"__loc_{out}")).alias(out)
                                        for out in sums], z.alias(z_out))


def series_stats(df: DataFrame, col: str, by: Sequence[str] = (), prefix: str | None = None) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of ``col`` per ``by``.

    Partial aggregates run before the shuffle, so a hot series costs one row
    per input partition, not one row per value.
    """
    p = prefix if prefix is not None else f"{col}_"
    return df.groupBy(*by).agg(
        F.count(col).alias(f"{p}count"),
        F.avg(col).alias(f"{p}mean"),
        F.stddev_samp(col).alias(f"{p}std"),
        F.min(col).alias(f"{p}min"),
        F.max(col).alias(f"{p}max"),
    )


def zscore(df: DataFrame, col: str, by: Sequence[str] = (), out: str | None = None) -> DataFrame:
    """(value − series mean) / series sample deviation, over each whole ``by`` series.

    Null when the series is constant or has one value (detected as
    ``min = max``, which is exact, rather than a deviation of 0, which merged
    partial variances can miss).  The statistics table has one row per series;
    it is broadcast when a count shows it small and shuffled otherwise.
    """
    out = out or f"{col}_z"
    stats = series_stats(df, col, by, prefix="__st_")
    joined = _null_safe_join(df, broadcast_if_small(stats.drop("__st_count")), list(by), "left")
    z = F.when(F.col("__st_min") < F.col("__st_max"),
               F.try_divide(F.col(col) - F.col("__st_mean"), F.col("__st_std")))
    return joined.select(*df.columns, z.alias(out))


def align_series(frames: Sequence[DataFrame], on: Sequence[str]) -> DataFrame:
    """Inner-join one-to-one metric tables on ``on``; a null key never matches."""
    return reduce(lambda a, b: a.join(b, list(on), "inner"), frames)


def tier_counts(df: DataFrame, tier: str = "tier", value: str = "volume") -> DataFrame:
    """Number of rows and total ``value`` per tier."""
    return df.groupBy(tier).agg(F.count(F.lit(1)).alias("tick_count"), F.sum(value).alias("total_volume"))
