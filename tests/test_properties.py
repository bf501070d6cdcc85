"""Properties of the blocked running sum and z-score, and checks on the physical plans."""

import math

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.conftest import tables_dir
from tradeflow.operators.series import running_sum, running_sum_zscore
from tradeflow.plans import cvd, ticks
from tradeflow.sources.tables import table

rows = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(-50, 400),
                          st.one_of(st.none(), st.integers(-8, 8).map(lambda v: v / 4))), min_size=1, max_size=60)


def _plain(data):
    pdf = pd.DataFrame(data, columns=["k", "t", "v"])
    out = {}
    for k, g in pdf.groupby("k"):
        for t in sorted(set(g["t"])):
            vals = g[g["t"] <= t]["v"].dropna()
            out[(k, t)] = float(vals.sum()) if len(vals) else None
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows, block=st.sampled_from([1, 7, 50, 1000]), parts=st.sampled_from([1, 3, 8]),
       materialize=st.booleans())
def test_blocked_running_sum_equals_plain(spark, data, block, parts, materialize):
    df = spark.createDataFrame(data, "k string, t long, v double").repartition(parts)
    got = running_sum(df, {"s": "v"}, "t", ["k"], block=block, materialize=materialize).collect()
    exp = _plain(data)
    assert len(got) == len(data)
    for r in got:
        e = exp[(r.k, r.t)]
        assert (r.s is None and e is None) or math.isclose(r.s, e, abs_tol=1e-9)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows, block=st.sampled_from([1, 13, 1000]))
def test_blocked_zscore_equals_direct(spark, data, block):
    df = spark.createDataFrame(data, "k string, t long, v double")
    got = running_sum_zscore(df, {"s": "v"}, "t", ["k"], "s", "z", block=block).collect()
    by_key = {}
    for r in got:
        by_key.setdefault(r.k, []).append(r)
    for k, rs in by_key.items():
        vals = [r.s for r in rs if r.s is not None]
        if len(vals) < 2 or min(vals) == max(vals):
            assert all(r.z is None for r in rs)
            continue
        mean = sum(vals) / len(vals)
        std = math.sqrt(sum((x - mean) ** 2 for x in vals) / (len(vals) - 1))
        for r in rs:
            if r.s is not None:
                assert math.isclose(r.z, (r.s - mean) / std, rel_tol=1e-6, abs_tol=1e-9)


def test_last_cum_volume_is_tier_total(spark):
    res = cvd.tiered_cvd(table(spark, tables_dir("sf0.001"), "market_trades"))
    last = {r.tier: r for r in res.orderBy("tick_us").collect()}
    totals = {r[0]: r[1] for r in res.groupBy("tier").sum("volume").collect()}
    for tier, r in last.items():
        assert math.isclose(r.cum_volume, totals[tier], rel_tol=1e-12)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_tick_bars_plan_has_one_scan_and_no_join(spark):
    plan = ticks.tick_bars(table(spark, tables_dir("sf0.001"), "market_trades"))._jdf.queryExecution() \
        .optimizedPlan().toString()
    assert plan.count("Relation ") == 1 and "Join" not in plan


def test_tiered_plan_has_no_python_and_only_blocked_windows(spark):
    tiered = cvd.tier_ticks(ticks.tick_bars(table(spark, tables_dir("sf0.001"), "market_trades")))
    res = running_sum_zscore(tiered, {"cum_volume": "volume", "cvd": "delta"}, "tick_us", ["tier"], "cvd", "cvd_z",
                             materialize=False)
    plan = _plan(res)
    assert "Python" not in plan
    windows = [line for line in plan.splitlines() if "Window [" in line and "__loc_" in line]
    assert windows and all("__block" in line for line in windows)


def test_plain_zscore_and_tier_counts_operators(spark):
    from tradeflow.operators.series import tier_counts, zscore
    data = [("a", 1, 1.0), ("a", 2, 3.0), ("a", 3, 5.0), ("b", 1, 2.0), ("b", 2, 2.0), ("c", 1, 7.0)]
    df = spark.createDataFrame(data, "k string, t long, v double")
    z = {(r.k, r.t): r.v_z for r in zscore(df, "v", ["k"]).collect()}
    assert math.isclose(z[("a", 1)], -1.0) and math.isclose(z[("a", 3)], 1.0) and z[("a", 2)] == 0.0
    assert z[("b", 1)] is None and z[("c", 1)] is None
    counts = {r.tier: (r.tick_count, r.total_volume) for r in
              tier_counts(df.withColumnRenamed("k", "tier").withColumnRenamed("v", "volume")).collect()}
    assert counts == {"a": (3, 9.0), "b": (2, 4.0), "c": (1, 7.0)}
