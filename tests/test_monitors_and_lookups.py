"""Latency summaries, instrument lookups, live monitors, index prices and forecasts against plain Python versions."""

import datetime as dt
import math
import statistics
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, tables_dir
from tests.test_market_measures import us
from tradeflow.plans import forecast, index_prices, latency, lookup
from tradeflow.plans.consolidate import consolidate_trades_job
from tradeflow.sources import versioned
from tradeflow.sources.tables import run_dir, table
from tradeflow.streaming import monitors
from tradeflow.streaming.store import table_stream, trade_stream

HOUR, MINUTE, DAY = 3_600_000_000, 60_000_000, 86_400_000_000


def rank_error(values, x, q):
    """How far the ranks of a value lie from the one that is asked for; 0 if one of them is it."""
    below, upto = sum(v < x for v in values), sum(v <= x for v in values)
    assert upto > below
    return max(0, below + 1 - q * len(values), q * len(values) - upto)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_latency_of_any_hours(spark, folder):
    values = defaultdict(lambda: defaultdict(list))
    trades = table(spark, tables_dir(folder), "market_trades")
    for r in trades.where("timestamp is not null and local_timestamp is not null").collect():
        values[r.exchange][r.timestamp // HOUR].append(r.local_timestamp - r.timestamp)
    rows = latency.latency_sketches_job(spark, tables_dir(folder)).collect()
    assert {(r.exchange, us(r.hour_start) // HOUR) for r in rows} == {(e, h) for e, hours in values.items() for h in hours}
    for r in rows:
        h = us(r.hour_start) // HOUR
        own = [x for k in range(h - 23, h + 1) for x in values[r.exchange].get(k, [])]
        assert r.row_count == len(own) and r.p50 <= r.p90 <= r.p99
        for x, q in ((r.p50, 0.5), (r.p90, 0.9), (r.p99, 0.99)):
            assert rank_error(own, x, q) <= 1 + 0.01 * len(own)
    since = dt.datetime(2024, 3, 3, 5)
    for r in latency.latency_between(latency.hourly_latency(trades), since, since + dt.timedelta(hours=30)).collect():
        first = us(since.replace(tzinfo=dt.timezone.utc)) // HOUR
        assert r.row_count == sum(len(values[r.exchange].get(first + k, [])) for k in range(30))


def test_lookup_reads_few_files(spark):
    trades = table(spark, tables_dir("sf0.01"), "market_trades")
    uri = run_dir(spark, "test_lookup")
    lookup.store_by_instrument(trades, uri, rows_per_file=1500)
    busiest = trades.groupBy("exchange", "symbol").count().orderBy(F.desc("count"), "symbol").first()
    since, until = dt.datetime(2024, 3, 4), dt.datetime(2024, 3, 5, 12)
    found = lookup.instrument_trades(spark, uri, busiest.exchange, busiest.symbol, since, until)
    low, high = (us(x.replace(tzinfo=dt.timezone.utc)) for x in (since, until))
    expected = trades.where((F.col("exchange") == busiest.exchange) & (F.col("symbol") == busiest.symbol)
                            & F.col("timestamp").between(low, high - 1))
    assert expected.count() > 0
    assert_same_rows(found, expected)
    assert len(found.inputFiles()) <= 3 < len(spark.read.parquet(f"{uri}/trades").inputFiles())
    assert lookup.instrument_trades(spark, uri, "~", "~", since, until).count() == 0
    report = lookup.files_per_instrument(spark, uri)
    assert report.agg(F.sum("trade_count")).first()[0] == trades.count()


def silences(trades):
    times = defaultdict(set)
    for e, s, t in trades:
        if t is not None:
            times[e, s].add(t)
    now = max((max(x) for x in times.values()), default=0)
    out = set()
    for key, own in times.items():
        own = sorted(own)
        for a, b in zip(own, [*own[1:], None]):
            if (now if b is None else b) - a > 600_000_000:
                out.add((*key, a, a + 600_000_000, b))
    return out


def test_feed_outages_are_reported_and_corrected(spark, tmp_path):
    trades = table(spark, tables_dir("odd"), "market_trades")
    # Late halves first: silences are reported, then corrected by what arrives later.
    halves = [trades.where("pmod(hash(id), 2) = 0"), trades.where("pmod(hash(id), 2) > 0 or id is null")]
    seen = []
    for k, part in enumerate(halves):
        part.coalesce(2).write.mode("append").parquet(f"{tmp_path}/in")
        seen += part.select("exchange", "symbol", "local_timestamp").collect()
        got = monitors.stream_feed_outages(trade_stream(spark, f"{tmp_path}/in"), f"{tmp_path}/store", f"{tmp_path}/ckpt")
        assert {(r[0], r[1], us(r[2]), us(r[3]), us(r[4])) for r in got.collect()} == silences(seen)
        assert got.where("resumed_at is null").count() > 0
    job = monitors.stream_feed_outages_job(spark, tables_dir("odd"))
    assert {(r[0], r[1], us(r[2]), us(r[3]), us(r[4])) for r in job.collect()} == silences(seen)


def test_feed_outages_merge_what_reports_read(spark, tmp_path):
    trades = table(spark, tables_dir("odd"), "market_trades")
    trades.repartition(monitors.COMPACT_EVERY + 1).write.parquet(f"{tmp_path}/in")
    one_by_one = trade_stream(spark, f"{tmp_path}/in", max_bytes_per_trigger=1)
    got = monitors.stream_feed_outages(one_by_one, f"{tmp_path}/store", f"{tmp_path}/ckpt")
    seen = trades.select("exchange", "symbol", "local_timestamp").collect()
    assert {(r[0], r[1], us(r[2]), us(r[3]), us(r[4])) for r in got.collect()} == silences(seen)
    assert len(versioned.versions(spark, monitors.receipt_store(f"{tmp_path}/store").compacted_uri)) == 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_deliveries_find_their_runs(spark, folder, tmp_path):
    d = tables_dir(folder)
    files, runs = table(spark, d, "trade_files").collect(), table(spark, d, "backfill_runs").collect()
    expected = set()
    for key, listed in {(r.file_key, r.listed_at) for r in files}:
        fits = [(r.started_at, r.run_id) for r in runs if (r.file_key, r.status) == (key, "succeeded") and r.started_at >= listed]
        start, run = min(fits, default=(None, None))
        expected.add((key, listed, run, start, (start - listed).total_seconds() if start else None))
    assert {tuple(r) for r in monitors.stream_delivery_to_run_job(spark, d).collect()} == expected
    # Runs that arrive before and after their listings.
    for name, rows in (("runs", table(spark, d, "backfill_runs")), ("files", table(spark, d, "trade_files"))):
        for half in (0, 1):
            rows.where(F.abs(F.hash("file_key")) % 2 == half).write.parquet(f"{tmp_path}/{name}{half}")
    for k in ("runs0 files1", "runs1 files0"):
        for name in k.split():
            spark.read.parquet(f"{tmp_path}/{name}").write.mode("append").parquet(f"{tmp_path}/{name[:-1]}")
        got = monitors.stream_delivery_to_run(
            table_stream(spark, f"{tmp_path}/files", monitors.DELIVERY_SCHEMA),
            table_stream(spark, f"{tmp_path}/runs", monitors.RUN_LOG_SCHEMA), f"{tmp_path}/store", f"{tmp_path}/ckpt")
        got.count()
    assert {tuple(r) for r in got.collect()} == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_index_prices(spark, folder):
    d = tables_dir(folder)
    listings = defaultdict(list)
    for r in table(spark, d, "instruments").collect():
        listings[r.exchange, r.symbol].append(r)
    trades = defaultdict(lambda: defaultdict(list))
    for r in consolidate_trades_job(spark, d).collect():
        if r.timestamp is None or not r.price or not 0 < r.price < math.inf:
            continue
        fits = [x for x in listings[r.exchange, r.symbol] if us(x.listed_at) <= r.timestamp
                and (x.delisted_at is None or us(x.delisted_at) > r.timestamp)]
        if fits and (x := max(fits, key=lambda x: (x.listed_at, -x.instrument_id))).market == "SPOT":
            trades[x.base_asset, x.quote_asset][r.exchange].append((r.timestamp, r.price))
    expected = []
    for assets, venues in trades.items():
        for m in {t // MINUTE for own in venues.values() for t, _ in own}:
            latest = [max((x for x in own if (m - 59) * MINUTE <= x[0] < (m + 1) * MINUTE), default=None) for own in venues.values()]
            prices = [x[1] for x in latest if x]
            expected.append((*assets, dt.datetime.fromtimestamp(m * 60, dt.timezone.utc), len(prices), statistics.median(prices),
                             max(prices) / min(prices) - 1))
    assert_same_rows(index_prices.venue_index_prices_job(spark, d), expected, key_len=3)


def test_forecasts_learn_from_earlier_days_only(spark):
    d = tables_dir("sf0.01")
    known = {(r.exchange, r.symbol) for r in table(spark, d, "instruments").collect()}
    ticks, last = defaultdict(list), {}
    for r in table(spark, d, "market_trades").collect():
        if r.timestamp is not None and r.price and r.amount and 0 < r.price < math.inf and 0 < r.amount < math.inf \
                and (r.exchange, r.symbol) in known:
            ticks[r.exchange, r.symbol, r.timestamp // 1000].append(r)
            key = r.exchange, r.symbol, r.timestamp // MINUTE
            last[key] = max(last.get(key, (0, 0.0)), (r.timestamp, r.price))
    flows, whole = defaultdict(lambda: [0.0] * 4), defaultdict(float)
    for (e, s, ms), rows in ticks.items():
        v = sum(r.amount for r in rows)
        tier = 0 if v < 1 else 1 if v < 5 else 2 if v < 10 else 3 if v > 10 else None
        whole[e, s, ms * 1000 // MINUTE] += v
        if tier is not None:
            flows[e, s, ms * 1000 // MINUTE][tier] += sum({"buy": 1, "sell": -1}.get(r.side, 0) * r.amount for r in rows)
    data = []
    for (e, s, m), v in whole.items():
        after = last.get((e, s, m + 1), last[e, s, m])[1]
        data.append((m, *[x / v for x in flows[e, s, m]], math.log(after / last[e, s, m][1])))
    data = np.array(sorted(data))
    expected = []
    for day in sorted(set(data[:, 0] // 1440)):
        train, test = data[data[:, 0] + 2 <= day * 1440], data[data[:, 0] // 1440 == day]
        if len(train):
            x = np.column_stack([np.ones(len(train)), train[:, 1:5]])
            b = np.linalg.solve(x.T @ x + np.diag([0, 1, 1, 1, 1]), x.T @ train[:, 5])
            error = test[:, 5] - b[0] - test[:, 1:5] @ b[1:]
            date = (dt.date(1970, 1, 1) + dt.timedelta(days=int(day)))
            expected.append((date, len(train), *b, (error ** 2).mean(), (test[:, 5] ** 2).mean()))
    assert len(expected) > 10
    assert_same_rows(forecast.flow_return_forecast_job(spark, d), [tuple(x.item() if hasattr(x, "item") else x for x in r) for r in expected],
                     key_len=1, rel=1e-6, abs_=1e-12)
