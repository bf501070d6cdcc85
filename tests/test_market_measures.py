"""Fading flow, drawdown and lead-lag against plain Python versions, on the trade tables and on made-up trades."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from tests.conftest import tables_dir
from tradeflow.operators.decay import decayed_sum
from tradeflow.plans.drawdown import instrument_drawdown, instrument_drawdown_job
from tradeflow.plans.lead_lag import venue_lead_lag, venue_lead_lag_job
from tradeflow.plans.pressure import decayed_flow_job
from tradeflow.sources.tables import table

HOUR = 3_600_000_000


def trades_of(spark, folder):
    return table(spark, tables_dir(folder), "market_trades").collect()


def us(time):
    return None if time is None else round(time.timestamp() * 1e6)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_decayed_flow(spark, folder):
    deltas = defaultdict(lambda: defaultdict(float))
    for r in trades_of(spark, folder):
        if r.timestamp is not None and r.amount and 0 < r.amount < math.inf and r.side in ("buy", "sell"):
            deltas[r.exchange, r.symbol][r.timestamp // 1000] += r.amount if r.side == "buy" else -r.amount
    expected = {}
    for key, ticks in deltas.items():
        flow, last = 0.0, None
        for ms in sorted(ticks):
            flow = ticks[ms] + (flow * 0.5 ** ((ms - last) / 3_600_000) if last is not None else 0.0)
            last = ms
            expected[*key, ms * 1000] = (ticks[ms], flow)
    rows = {(r.exchange, r.symbol, us(r.tick_time)): (r.delta, r.flow) for r in decayed_flow_job(spark, tables_dir(folder)).collect()}
    assert rows.keys() == expected.keys()
    assert all(math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6) for k in rows for a, b in zip(rows[k], expected[k]))


def test_decayed_sum_over_long_times_and_negative_ones(spark):
    times = [-5000, -4999, -7, 0, 0, 3, 2559, 2560, 2570, 9000]
    rows = [(t, float(k + 1), None if k % 2 else "a") for k, t in enumerate(times)] + [(11, None, "a")]
    frame = spark.createDataFrame(rows, "t long, v double, s string")
    for r in decayed_sum(frame, "v", "x", "t", ["s"], half_life=10).collect():
        exact = sum((v or 0.0) * 0.5 ** ((r.t - t) / 10) for t, v, s in rows if s == r.s and t <= r.t)
        assert r.x == pytest.approx(exact, rel=1e-12)


def deepest_fall(trades):
    best = (0.0,)
    by_time = defaultdict(list)
    for t, p in trades:
        by_time[t].append(p)
    peak = None
    for t in sorted(by_time):
        low, high = min(by_time[t]), max(by_time[t])
        if peak and 1 - low / peak[0] > best[0]:
            best = (1 - low / peak[0], peak[1], peak[0], t, low)
        if peak is None or high > peak[0]:
            peak = (high, t)
    return best if len(best) > 1 else (0.0, None, None, None, None)


def drawdowns(frame):
    return {(r.exchange, r.symbol): (r.drawdown, us(r.peak_time), r.peak_price, us(r.trough_time), r.trough_price)
            for r in frame.collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_drawdown(spark, folder):
    prices = defaultdict(list)
    for r in trades_of(spark, folder):
        if r.timestamp is not None and r.price and 0 < r.price < math.inf:
            prices[r.exchange, r.symbol].append((r.timestamp, r.price))
    assert drawdowns(instrument_drawdown_job(spark, tables_dir(folder))) == {k: deepest_fall(v) for k, v in prices.items()}


def test_drawdown_ties_and_rising_prices(spark):
    series = {"up": [(1, 1.0), (2, 1.0), (3, 2.0)], "same time": [(5, 9.0), (5, 1.0)],
              "twice": [(1, 8.0), (2, 4.0), (3 * HOUR, 8.0), (3 * HOUR + 1, 4.0), (9 * HOUR, 4.0)],
              "peak again": [(0, 8.0), (HOUR, 8.0), (HOUR + 5, 2.0), (2 * HOUR, 2.0)], "inside": [(7, 3.0), (8, 1.0), (2 * HOUR, 2.0)]}
    rows = [("v", s, t, p) for s, x in series.items() for t, p in x] * 2 + [("v", "none", None, 1.0)]
    found = drawdowns(instrument_drawdown(spark.createDataFrame(rows, "exchange string, symbol string, timestamp long, price double")))
    assert found == {("v", s): deepest_fall(x) for s, x in series.items()}


def moves_of(trades):
    best = {}
    for t, p in trades:
        best[t] = max(p, best.get(t, p))
    times = sorted(best)
    return [(a, b, math.log(best[b] / best[a])) for a, b in zip(times, times[1:])]


def correlations(paths, lags):
    out = {}
    moves = {k: moves_of(v) for k, v in paths.items()}
    for (assets, a), own in moves.items():
        for (others, b), other in moves.items():
            if assets == others and a < b and own and other:
                root = math.sqrt(sum(m[2] ** 2 for m in own) * sum(m[2] ** 2 for m in other))
                ends, starts = [m[1] for m in other], [m[0] for m in other]
                for lag in lags:
                    total = 0.0
                    for s, e, r in own:
                        s, e = s + lag * 1_000_000, e + lag * 1_000_000
                        total += r * sum(m[2] for m in other[bisect_right(ends, s):bisect_left(starts, e)])
                    out[*assets, a, b, lag] = total / root if root else None
    return out


def check_lead_lag(found, expected):
    rows = {tuple(r)[:5]: r.correlation for r in found.collect()}
    assert rows.keys() == expected.keys()
    for k, x in rows.items():
        assert x is None if expected[k] is None else x == pytest.approx(expected[k], rel=1e-7, abs=1e-10)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_lead_lag(spark, folder):
    listings = defaultdict(list)
    for r in table(spark, tables_dir(folder), "instruments").collect():
        listings[r.exchange, r.symbol].append(r)
    paths = defaultdict(list)
    for r in trades_of(spark, folder):
        if r.timestamp is None or not r.price or not 0 < r.price < math.inf:
            continue
        fits = [x for x in listings[r.exchange, r.symbol] if us(x.listed_at) <= r.timestamp
                and (x.delisted_at is None or us(x.delisted_at) > r.timestamp)]
        if fits:
            x = max(fits, key=lambda x: (x.listed_at, -x.instrument_id))
            if x.market == "PERPETUALS":
                paths[(x.base_asset, x.quote_asset), r.exchange].append((r.timestamp, r.price))
    check_lead_lag(venue_lead_lag_job(spark, tables_dir(folder)), correlations(paths, range(-10, 11)))


def test_lead_lag_finds_the_leader(spark):
    # Made-up prices: the second venue repeats the first one's prices two seconds later, with one long silence.
    path = [(k * 1_000_000 * (1 if k < 900 else 9), 100 + 5 * math.sin(k * k)) for k in range(1200)]
    rows = [("a", "X", t, p) for t, p in path] + [("b", "X", t + 2_000_000, p) for t, p in path] + [("c", "X", 5, 1.0)]
    rows += [("d", "X", t, 7.0) for t in (HOUR, 2 * HOUR)]
    trades = spark.createDataFrame(rows, "exchange string, symbol string, timestamp long, price double")
    listed = spark.sql("""select cast(x as long) as instrument_id, e as exchange, 'X' as symbol, 'PERPETUALS' as market,
        'K' as base_asset, 'Q' as quote_asset, timestamp_micros(0) as listed_at, cast(null as timestamp) as delisted_at
        from values (1, 'a'), (2, 'b'), (3, 'c'), (4, 'd') as t(x, e)""")
    found = venue_lead_lag(trades, listed)
    paths = {(("K", "Q"), e): [r[2:] for r in rows if r[0] == e] for e in "abcd"}
    check_lead_lag(found, correlations(paths, range(-10, 11)))
    best = max((r for r in found.collect() if r.correlation is not None), key=lambda r: r.correlation)
    assert (best.exchange_a, best.exchange_b, best.lag_seconds) == ("a", "b", 2)
