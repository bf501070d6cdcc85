"""Which venue's price moves first: correlation of two venues' price moves at time shifts."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeflow.functions.time import US_PER_HOUR, US_PER_SECOND, floor_div
from tradeflow.plans.instruments import listed_trades
from tradeflow.sources.tables import shared_dir, table

_ASSETS = ["base_asset", "quote_asset"]
_SUMS = "base_asset string, quote_asset string, exchange_a string, exchange_b string, lag_seconds int, total double"
_SCHEMA = pa.schema([*((x, pa.string()) for x in ("base_asset", "quote_asset", "exchange_a", "exchange_b")),
                     ("lag_seconds", pa.int32()), ("total", pa.float64())])


class _Path:
    """A venue's log price over one block of time, with the prices around it."""

    def __init__(self, times: np.ndarray, prices: np.ndarray, low: int, high: int):
        order = np.lexsort((prices, times))
        times, prices = times[order], prices[order]
        # The highest of several prices at one time.
        last = np.append(times[1:] != times[:-1], True)
        self.times, self.log = times[last], np.log(prices[last])
        moves = np.diff(self.log)
        own = (self.times >= low) & (self.times < high)
        self.own = self.times[own]
        # The moves that end and begin at each own time.
        self.ending = np.append(0.0, moves)[own]
        self.beginning = np.append(moves, 0.0)[own]

    def products(self, other: _Path, shifts: np.ndarray) -> list[float]:
        """Own moves times the other's moves that overlap them, once the own ones are put later by each of the shifts.

        The overlapping moves lead from the other's last price before a move begins to its first one after the end, so
        each own time adds two prices, whatever the lengths of the moves that meet there.
        """
        times, last = self.own + shifts[:, None], len(other.log) - 1
        after = other.log[np.minimum(np.searchsorted(other.times, times, side="left"), last)]
        before = other.log[np.maximum(np.searchsorted(other.times, times, side="right") - 1, 0)]
        return (after @ self.ending - before @ self.beginning).tolist()


def _block_sums(lags: range, block_us: int) -> Callable[[tuple, pa.Table], pa.Table]:
    def sums(key: tuple, rows: pa.Table) -> pa.Table:
        base, quote, block = (x.as_py() for x in key)
        venue = rows.column("exchange").to_numpy()
        times, prices = (rows.column(x).to_numpy() for x in ("timestamp", "price"))
        paths = {x: _Path(times[venue == x], prices[venue == x], block * block_us, (block + 1) * block_us)
                 for x in sorted(set(venue))}
        out = []
        for a, path in paths.items():
            out.append((base, quote, a, a, 0, float(path.ending @ path.ending)))
            for b, other in paths.items():
                if a < b and len(path.own):
                    found = path.products(other, np.array(lags) * US_PER_SECOND)
                    out += [(base, quote, a, b, lag, x) for lag, x in zip(lags, found, strict=True)]
        return pa.Table.from_pylist([dict(zip(_SCHEMA.names, x, strict=True)) for x in out], _SCHEMA)
    return sums


def venue_lead_lag(trades: DataFrame, instruments: DataFrame, lags: range = range(-10, 11),
                   block_us: int = US_PER_HOUR) -> DataFrame:
    """Per pair of assets and two venues: the correlation of their perpetual swaps' price moves at each lag in seconds.

    Trades come at irregular times, so every move of one venue is multiplied with all moves of the other whose spans
    overlap it once it is put later by the lag.  At positive lags the first venue leads.  The correlation is null if a
    venue's price never moves.

    A pair's trades are compared in blocks of time.  Each block also gets the trades just outside it, up to the longest
    lag, and each venue's next trade on either side, however far away.
    """
    shared_dir(trades.sparkSession)
    reach = max(abs(x) for x in lags) * US_PER_SECOND
    if reach * 2 >= block_us:
        raise ValueError("blocks must be longer than twice the longest lag")
    priced = trades.where((F.col("price") > 0) & (F.col("price") < float("inf")))
    listed = listed_trades(priced, instruments, ["market", *_ASSETS])
    listed = listed.where(F.col("listing_market") == "PERPETUALS").select(
        F.col("listing_base_asset").alias("base_asset"), F.col("listing_quote_asset").alias("quote_asset"), "exchange",
        "timestamp", "price")
    block, time = floor_div("timestamp", block_us), F.col("timestamp")
    near = listed.withColumn("block", F.explode(F.array_distinct(F.array(
        block, floor_div(time - reach, block_us), floor_div(time + reach, block_us)))))

    # The last and first trade of each block, and those that the neighbouring block doesn't get anyway.
    place = F.pmod(time, F.lit(block_us))
    at, back = F.struct("timestamp", "price"), F.struct((-time).alias("back"), "price")
    ends = listed.groupBy(*_ASSETS, "exchange", block.alias("block")).agg(
        F.max(at).alias("last"), F.max(F.when(place < block_us - reach, at)).alias("last_far"),
        F.max(back).alias("first"), F.max(F.when(place >= reach, back)).alias("first_far")).checkpoint()
    grid = ends.select(*_ASSETS, "block").distinct().join(ends.select(*_ASSETS, "exchange").distinct(), _ASSETS)
    order = Window.partitionBy(*_ASSETS, "exchange").orderBy("block")
    around = grid.join(ends, [*_ASSETS, "exchange", "block"], "left").select(
        *_ASSETS, "exchange", "block",
        F.greatest(F.max("last_far").over(order.rangeBetween(-1, -1)),
                   F.max("last").over(order.rangeBetween(Window.unboundedPreceding, -2))).alias("before"),
        F.greatest(F.max("first_far").over(order.rangeBetween(1, 1)),
                   F.max("first").over(order.rangeBetween(2, Window.unboundedFollowing))).alias("after"))
    outside = around.select(*_ASSETS, "exchange", "block", F.explode(F.array_compact(F.array(
        "before", F.struct((-F.col("after.back")).alias("timestamp"), "after.price")))).alias("x")).select(
        *_ASSETS, "exchange", "x.timestamp", "x.price", "block").where("timestamp is not null")

    sums = near.unionByName(outside).groupBy(*_ASSETS, "block").applyInArrow(_block_sums(lags, block_us), _SUMS).groupBy(
        *_ASSETS, "exchange_a", "exchange_b", "lag_seconds").agg(F.sum("total").alias("total")).checkpoint()
    moving = ends.groupBy(*_ASSETS, "exchange").agg(
        F.min(-F.col("first.back")).alias("begin"), F.max("last.timestamp").alias("end")).where("begin < end")
    squares = sums.where("exchange_a = exchange_b").join(
        moving.withColumnRenamed("exchange", "exchange_a"), [*_ASSETS, "exchange_a"], "left_semi")
    a = squares.select(*_ASSETS, "exchange_a", F.col("total").alias("square_a"))
    b = squares.select(*_ASSETS, F.col("exchange_a").alias("exchange_b"), F.col("total").alias("square_b"))
    root = F.sqrt(F.col("square_a") * F.col("square_b"))
    return sums.where("exchange_a < exchange_b").join(a, [*_ASSETS, "exchange_a"]).join(b, [*_ASSETS, "exchange_b"]).select(
        *_ASSETS, "exchange_a", "exchange_b", "lag_seconds", F.when(root > 0, F.col("total") / root).alias("correlation"))


def venue_lead_lag_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of every two venues' perpetual prices at shifts of up to ten seconds."""
    return venue_lead_lag(table(spark, tables_dir, "market_trades"), table(spark, tables_dir, "instruments"))
