"""Hand-written trades covering the tier edges, side rules, nulls and degenerate series."""

import datetime as dt

import pytest

from tests.conftest import assert_same_rows
from tradeflow.plans import cvd
from tradeflow.plans.rules import AS_WRITTEN, SIGNED

# Made-up trades for the test (timestamps in epoch microseconds); each line's
# last field says what it covers.
TRADES = [
    ("A", 100, "buy", 100.0, 0.25),     # two buys in one millisecond
    ("A", 900, "buy", 102.0, 0.25),     # floored, not rounded, into millisecond 0
    ("A", 1000, "sell", 100.0, 0.75),   # sell-only tick
    ("A", 2000, "buy", 100.0, 0.5),     # volume exactly 1 with a tied vote
    ("B", 2500, "sell", 10.0, 0.5),     # symbols are pooled
    ("A", 3000, "buy", 100.0, 5.0),     # volume exactly 5, a one-row tier
    ("A", 4000, "buy", 100.0, 10.0),    # volume exactly 10
    ("A", 5000, "sell", 100.0, 12.0),   # constant series as written
    ("A", 6000, "BUY", 100.0, 11.0),    # side is case-sensitive
    ("A", 7000, "buy", 100.0, None),    # null volume is dropped
    ("A", None, "buy", 100.0, 2.0),     # null time is dropped
    ("A", 8000, None, None, 2.0),       # null side and price
    ("A", 9000, "buy", 100.0, 0.5),     # makes tier 1 vary
]


def ms(n):
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=n)


AS_WRITTEN_ROWS = [
    (1, ms(0), 0.5, 101.0, 50.5, 2, 0.5, 2, 1.0, 1.0, -0.57735),
    (1, ms(1), 0.75, 100.0, 75.0, 0, 1.25, 0, 0.0, 1.0, -0.57735),
    (1, ms(9), 0.5, 100.0, 50.0, 1, 1.75, 1, 0.5, 1.5, 1.154701),
    (2, ms(2), 1.0, 55.0, 55.0, 1, 1.0, 1, 1.0, 1.0, None),
    (2, ms(8), 2.0, None, None, 0, 3.0, 0, 0.0, 1.0, None),
    (3, ms(3), 5.0, 100.0, 500.0, 1, 5.0, 1, 5.0, 5.0, None),
    (4, ms(5), 12.0, 100.0, 1200.0, 0, 12.0, 0, 0.0, 0.0, None),
    (4, ms(6), 11.0, 100.0, 1100.0, 0, 23.0, 0, 0.0, 0.0, None),
]

SIGNED_ROWS = [
    (1, ms(0), 0.5, 101.0, 50.5, 2, 0.5, 1, 0.5, 0.5, 0.872872),
    (1, ms(1), 0.75, 100.0, 75.0, -1, 1.25, -1, -0.75, -0.25, -1.091089),
    (1, ms(9), 0.5, 100.0, 50.0, 1, 1.75, 1, 0.5, 0.25, 0.218218),
    (2, ms(2), 1.0, 55.0, 55.0, 0, 1.0, 0, 0.0, 0.0, 0.707107),
    (2, ms(8), 2.0, None, None, -1, 3.0, -1, -2.0, -2.0, -0.707107),
    (3, ms(3), 5.0, 100.0, 500.0, 1, 5.0, 1, 5.0, 5.0, None),
    (4, ms(4), 10.0, 100.0, 1000.0, 1, 10.0, 1, 10.0, 10.0, 1.014173),
    (4, ms(5), 12.0, 100.0, 1200.0, -1, 22.0, -1, -12.0, -2.0, -0.028976),
    (4, ms(6), 11.0, 100.0, 1100.0, -1, 33.0, -1, -11.0, -13.0, -0.985197),
]


@pytest.mark.parametrize("rules,expected", [(AS_WRITTEN, AS_WRITTEN_ROWS), (SIGNED, SIGNED_ROWS)])
def test_golden_trades(spark, rules, expected):
    df = spark.createDataFrame(TRADES, "symbol string, timestamp long, side string, price double, amount double")
    got = cvd.tiered_cvd(df, rules=rules).select(*cvd.RESULT_COLUMNS)
    assert_same_rows(got, expected, key_len=2, rel=1e-5, abs_=1e-5)


def test_golden_trades_written_per_tier(spark, tmp_path):
    df = spark.createDataFrame(TRADES, "symbol string, timestamp long, side string, price double, amount double")
    got = cvd.run_tiered_cvd(df, str(tmp_path / "out"))
    assert sorted(p.name for p in (tmp_path / "out").iterdir() if p.name.startswith("tier=")) == \
        ["tier=1", "tier=2", "tier=3", "tier=4"]
    header = next((tmp_path / "out" / "tier=1").glob("*.csv")).read_text().splitlines()[0]
    assert header == "tick_time,volume,mean_price,notional,side_sum,cum_volume,direction,delta,cvd,cvd_z"
    assert_same_rows(got, AS_WRITTEN_ROWS, key_len=2, rel=1e-5, abs_=1e-5)


def test_tier_files_in_name_order_are_in_tick_order(spark, tmp_path):
    import csv

    from tests.conftest import tables_dir
    from tradeflow.sources.tables import table
    from pyspark.sql import functions as F
    trades = table(spark, tables_dir("sf0.01"), "market_trades")
    res = cvd.tiered_cvd(trades).repartition(8, F.rand(3))
    out = tmp_path / "out"
    cvd.write_tiered(res, str(out))
    for tier_dir in sorted(p for p in out.iterdir() if p.name.startswith("tier=")):
        times = []
        for f in sorted(tier_dir.glob("*.csv")):
            with open(f, newline="") as fh:
                times += [r["tick_time"] for r in csv.DictReader(fh)]
        assert times == sorted(times) and len(times) > 0
