"""Quantile tiers, equal-volume buckets and the perpetual premium."""

import math
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tests.conftest import assert_same_rows, duck, tables_dir
from tradeflow.plans.basis import PERPETUAL_SPOT_BASIS_SQL, perpetual_spot_basis_job
from tradeflow.plans.impact import TIER_PRICE_IMPACT_SQL, tier_price_impact_job
from tradeflow.plans.quantile_tiers import quantile_tiered_cvd_job
from tradeflow.plans.reports import REPEATED_TRADES_REPORT_SQL, repeated_trades_report_job
from tradeflow.plans.volume_buckets import volume_bucket_imbalance, volume_bucket_imbalance_job


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_perpetual_basis_matches_sql(spark, folder):
    got = perpetual_spot_basis_job(spark, tables_dir(folder))
    assert_same_rows(got, duck(PERPETUAL_SPOT_BASIS_SQL, tables_dir(folder)), key_len=4)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,keys", [(tier_price_impact_job, TIER_PRICE_IMPACT_SQL, 3),
                                          (repeated_trades_report_job, REPEATED_TRADES_REPORT_SQL, 1)])
def test_report_matches_sql(spark, folder, job, sql, keys):
    assert_same_rows(job(spark, tables_dir(folder)), duck(sql, tables_dir(folder)), key_len=keys, abs_=1e-12)


def test_quantile_tiers_hold_all_ticks_in_equal_parts(spark):
    rows = sorted(quantile_tiered_cvd_job(spark, tables_dir("sf0.001")).collect(), key=lambda r: r.tick_time)
    ticks = duck('SELECT sum(amount) FROM market_trades WHERE "timestamp" IS NOT NULL GROUP BY "timestamp" // 1000 '
                 "HAVING sum(amount) IS NOT NULL", tables_dir("sf0.001"))
    assert len(rows) == len(ticks)
    sums, sizes = defaultdict(float), defaultdict(int)
    for r in rows:
        assert (r.lower_edge is None) == (r.tier == 1) and (r.upper_edge is None) == (r.tier == 4)
        assert (r.tier == 1 or r.volume >= r.lower_edge) and (r.tier == 4 or r.volume < r.upper_edge)
        sums[r.tier] += r.side_sum * r.volume
        sizes[r.tier] += 1
        assert math.isclose(r.cvd, sums[r.tier], rel_tol=1e-9, abs_tol=1e-6)
    assert all(r.tier_ticks == sizes[r.tier] for r in rows)
    assert sizes[1] <= 0.26 * len(rows) and sizes[1] + sizes[2] <= 0.51 * len(rows)


def test_buckets_divide_a_large_tick(spark):
    hour = 3_600_000_000
    trades = [("x", "A", 0, "buy", 1.0), ("x", "A", hour, "sell", 5.0), ("x", "A", 2 * hour, "buy", 2.0),
              ("x", "A", None, "buy", 9.0), ("x", "A", hour, None, 9.0), ("x", "A", hour, "buy", float("inf"))]
    frame = spark.createDataFrame(trades, "exchange string, symbol string, timestamp long, side string, amount double")
    rows = sorted(volume_bucket_imbalance(frame, per_day=4).collect(), key=lambda r: r.bucket)
    assert [(r.bucket, r.buy_volume, r.sell_volume, r.imbalance, r.toxicity) for r in rows] == [
        (1, 1.0, 1.0, 0.0, 0.0), (2, 0.0, 2.0, -1.0, 0.5), (3, 0.0, 2.0, -1.0, 2 / 3), (4, 2.0, 0.0, 1.0, 0.75)]
    assert [(r.start_time.hour, r.end_time.hour) for r in rows] == [(0, 1), (1, 1), (1, 1), (2, 2)]


def test_buckets_are_equal_and_keep_all_volume(spark):
    trades = pq.read_table(f"{tables_dir('sf0.01')}/market_trades.parquet").to_pandas()
    trades = trades[trades["timestamp"].notna() & (trades["amount"] > 0) & trades["side"].isin(["buy", "sell"])]
    days = (trades["timestamp"] // 86_400_000_000).groupby([trades["exchange"], trades["symbol"]]).nunique()
    volume = trades.groupby(["exchange", "symbol", "side"])["amount"].sum()
    got = volume_bucket_imbalance_job(spark, tables_dir("sf0.01")).toPandas()
    assert (abs(got["buy_volume"] + got["sell_volume"] - got["bucket_volume"]) <= 1e-6 * got["bucket_volume"]).all()
    assert got["start_time"].notna().all()
    groups = got.groupby(["exchange", "symbol"])
    assert (groups.size() == 50 * days).all()
    for side in ("buy", "sell"):
        expected = volume.xs(side, level="side")
        assert (abs(groups[f"{side}_volume"].sum()[expected.index] - expected) <= 1e-9 * expected).all()


def test_tiny_trades_keep_their_volume(spark):
    # The second trade is too small to move the running sum.
    rows = [("v", "A", k * 1000, side, amount) for k, (side, amount) in enumerate([("buy", 1e9), ("sell", 1e-9), ("buy", 1e9)])]
    trades = spark.createDataFrame(rows, "exchange string, symbol string, timestamp long, side string, amount double")
    got = volume_bucket_imbalance(trades, per_day=2).collect()
    assert sum(r.sell_volume for r in got) == 1e-9
    assert sum(r.buy_volume for r in got) == pytest.approx(2e9)
