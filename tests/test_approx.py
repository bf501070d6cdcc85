"""Approximate reports against exact values computed in plain Python."""

import datetime as dt

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.conftest import tables_dir
from tradeflow.plans import reports


def _trades(folder):
    return pq.read_table(f"{tables_dir(folder)}/market_trades.parquet").to_pandas()


def _rank_ok(sorted_vals, value, q):
    n = len(sorted_vals)
    lo = np.searchsorted(sorted_vals, value, side="left") + 1
    hi = np.searchsorted(sorted_vals, value, side="right")
    return value in set(sorted_vals.tolist()) and (hi >= q * n - 0.01 * n) and (lo <= q * n + 0.01 * n)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_latency_quantiles_within_rank_error(spark, folder):
    t = _trades(folder)
    t = t[t["timestamp"].notna() & t["local_timestamp"].notna()]
    lat = {ex: np.sort((g["local_timestamp"] - g["timestamp"]).to_numpy()) for ex, g in t.groupby("exchange")}
    rows = reports.feed_latency_quantiles_job(spark, tables_dir(folder)).collect()
    assert {r.exchange for r in rows} == set(lat)
    for r in rows:
        v = lat[r.exchange]
        assert r.row_count == len(v) and r.p50 <= r.p90 <= r.p99
        for q, p in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            assert _rank_ok(v, p, q)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tick_volume_quantiles_within_rank_error(spark, folder):
    t = _trades(folder)
    t = t[t["timestamp"].notna()]
    vols = t.groupby(t["timestamp"] // 1000)["amount"].sum(min_count=1).dropna()
    v = np.sort(vols.to_numpy())
    rows = sorted(reports.tick_volume_quantiles_job(spark, tables_dir(folder)).collect(), key=lambda r: r.q)
    assert [r.q for r in rows] == reports.TICK_QUANTILES
    assert all(r.ticks == len(v) for r in rows)
    assert all(a.volume_at_q <= b.volume_at_q for a, b in zip(rows, rows[1:]))
    for r in rows:
        assert _rank_ok(v, r.volume_at_q, r.q)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_distinct_ids_within_five_percent(spark, folder):
    t = _trades(folder)
    t = t[t["id"].notna() & t["timestamp"].notna()]
    t["d"] = [(dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=int(x))).date() for x in t["timestamp"]]
    exact = {(ex, d): (len(g), g["id"].nunique()) for (ex, d), g in t.groupby(["exchange", "d"])}
    rows = reports.approx_distinct_trade_ids_job(spark, tables_dir(folder)).collect()
    assert {(r.exchange, r.trade_date) for r in rows} == set(exact)
    for r in rows:
        n, k = exact[(r.exchange, r.trade_date)]
        assert r.row_count == n and r.distinct_ids <= n and abs(r.distinct_ids - k) <= 0.05 * k
