"""Streams fed file by file, stopped and restarted, against the batch jobs."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, tables_dir
from tradeflow.plans import dedupe, flow, reports, ticks
from tradeflow.plans.cvd import tiered_cvd_job
from tradeflow.sources import csv as csvio
from tradeflow.sources.tables import table
from tradeflow.streaming import jobs, monitors
from tradeflow.streaming import store as store_module
from tradeflow.streaming.store import run_to_end, trade_stream


CASES = {
    "tick_bars": (jobs.stream_tick_bars, lambda s, d: ticks.tick_bars_job(s, d), 1),
    "tiered_cvd": (jobs.stream_tiered_cvd, tiered_cvd_job, 2),
    "minute_bars": (jobs.stream_minute_bars, ticks.minute_bars_job, 3),
    "signed_cvd": (jobs.stream_signed_cvd, flow.signed_volume_cvd_job, 3),
    "dedupe": (jobs.stream_dedupe_trades, dedupe.dedupe_trades_job, None),
    "late": (jobs.stream_late_trade_monitor, reports.late_trades_report_job, 1),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_with_restart_equals_batch(spark, tmp_path, name):
    trades = table(spark, tables_dir("sf0.001"), "market_trades")
    files = [r[0] for r in trades.select("source_file").distinct().orderBy(F.desc("source_file")).collect()]
    landing = tmp_path / "landing"
    landing.mkdir()
    half = len(files) // 2
    run, batch, key = CASES[name]
    store, ckpt = str(tmp_path / "store"), str(tmp_path / "ckpt")
    for i, f in enumerate(files[:half]):
        trades.where(F.col("source_file") == f).coalesce(1).write.parquet(str(landing / f"f{i:04d}"))
    schema = trades.schema

    def stream():
        return (spark.readStream.schema(schema).option("recursiveFileLookup", "true")
                .option("pathGlobFilter", "*.parquet").option("maxFilesPerTrigger", 8).parquet(str(landing)))

    run(stream(), store, ckpt)
    for i, f in enumerate(files[half:], start=half):
        trades.where(F.col("source_file") == f).coalesce(1).write.parquet(str(landing / f"f{i:04d}"))
    got = run(stream(), store, ckpt)
    again = run(stream(), store, ckpt)
    expected = batch(spark, tables_dir("sf0.001"))
    assert_same_rows(got, expected, key_len=key)
    assert_same_rows(again, expected, key_len=key)


ODD = {
    "stream_tick_bars": ("tick_bars", 1),
    "stream_tiered_cvd": ("tiered_cvd", 2),
    "stream_minute_bars": ("minute_bars", 3),
    "stream_signed_cvd": ("signed_volume_cvd", 3),
    "stream_dedupe_trades": ("dedupe_trades", None),
    "stream_late_trade_monitor": ("late_trades_report", 1),
}


@pytest.mark.parametrize("name", sorted(ODD))
def test_table_stream_jobs_on_odd_tables(spark, name):
    from tests.conftest import duck
    from tradeflow.plans import cvd as cvd_plans, ticks as tick_plans
    sql = {"tick_bars": tick_plans.TICK_BARS_SQL, "tiered_cvd": cvd_plans.TIERED_CVD_SQL,
           "minute_bars": tick_plans.MINUTE_BARS_SQL, "signed_volume_cvd": flow.SIGNED_VOLUME_CVD_SQL,
           "dedupe_trades": dedupe.DEDUPE_TRADES_SQL, "late_trades_report": reports.LATE_TRADES_REPORT_SQL}
    batch, key = ODD[name]
    d = tables_dir("odd")
    job = getattr(jobs, f"{name}_job")
    assert_same_rows(job(spark, d), duck(sql[batch], d), key_len=key)


def test_compaction_keeps_results(spark, tmp_path):
    trades = table(spark, tables_dir("sf0.001"), "market_trades")
    files = [r[0] for r in trades.select("source_file").distinct().orderBy("source_file").collect()]
    landing = tmp_path / "landing"
    landing.mkdir()
    schema = trades.schema

    def stream():
        return (spark.readStream.schema(schema).option("recursiveFileLookup", "true")
                .option("pathGlobFilter", "*.parquet").option("maxFilesPerTrigger", 8).parquet(str(landing)))

    store, ckpt = str(tmp_path / "store"), str(tmp_path / "ckpt")
    for i, f in enumerate(files[:10]):
        trades.where(F.col("source_file") == f).coalesce(1).write.parquet(str(landing / f"f{i:04d}"))
    jobs.stream_tick_bars(stream(), store, ckpt)
    assert jobs.tick_store(store).compact(spark) is not None
    for i, f in enumerate(files[10:], start=10):
        trades.where(F.col("source_file") == f).coalesce(1).write.parquet(str(landing / f"f{i:04d}"))
    got = jobs.stream_tick_bars(stream(), store, ckpt)
    expected = ticks.tick_bars_job(spark, tables_dir("sf0.001"))
    assert_same_rows(got, expected, key_len=1)
    jobs.tick_store(store).compact(spark)
    from tradeflow.plans.incremental import combine_partials
    assert_same_rows(combine_partials(jobs.tick_store(store).partials(spark)).select(*ticks.TICK_COLUMNS),
                     expected, key_len=1)


def test_automatic_compaction_in_stream(spark, tmp_path):
    from dataclasses import replace

    from tradeflow.plans.incremental import combine_partials
    from tradeflow.sources import versioned
    trades = table(spark, tables_dir("sf0.001"), "market_trades")
    files = [r[0] for r in trades.select("source_file").distinct().orderBy("source_file").collect()]
    landing = tmp_path / "landing"
    landing.mkdir()
    for i, f in enumerate(files):
        trades.where(F.col("source_file") == f).coalesce(1).write.parquet(str(landing / f"f{i:04d}"))
    store = replace(jobs.tick_store(str(tmp_path / "store")), compact_every=3)
    stream = (spark.readStream.schema(trades.schema).option("recursiveFileLookup", "true")
              .option("pathGlobFilter", "*.parquet").option("maxFilesPerTrigger", 10).parquet(str(landing)))
    run_to_end(stream, store.writer(), str(tmp_path / "ckpt"))
    assert versioned.versions(spark, store.compacted_uri)
    got = combine_partials(store.partials(spark)).select(*ticks.TICK_COLUMNS)
    assert_same_rows(got, ticks.tick_bars_job(spark, tables_dir("sf0.001")), key_len=1)


def test_files_of_tick_store_do_not_grow_with_days(spark, tmp_path):
    day = 86_400_000_000
    rows = [("x", "y", k * day // 4, None, str(k), "buy", 2.0, 3.0, "f") for k in range(400)]
    spark.createDataFrame(rows, csvio.SOURCED_TRADE_SCHEMA).coalesce(1).write.parquet(str(tmp_path / "in"))
    store = tmp_path / "store"
    bars = jobs.stream_tick_bars(trade_stream(spark, str(tmp_path / "in")), str(store), str(tmp_path / "ckpt"))
    assert bars.count() == 400
    assert len(list(store.rglob("*.parquet"))) <= int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_trade_table_stored_as_a_folder(spark, tmp_path):
    trades = table(spark, tables_dir("sf0.001"), "market_trades")
    trades.repartition(5).write.parquet(str(tmp_path / "market_trades.parquet"))
    assert_same_rows(jobs.stream_late_trade_monitor_job(spark, str(tmp_path)),
                     reports.late_trades_report_job(spark, tables_dir("sf0.001")), key_len=1)


def test_waiting_files_share_micro_batches(spark, tmp_path):
    trades = table(spark, tables_dir("sf0.001"), "market_trades")
    trades.repartition(12).write.parquet(str(tmp_path / "market_trades.parquet"))
    total = sum(f.stat().st_size for f in (tmp_path / "market_trades.parquet").glob("*.parquet"))

    def batches(name, **options):
        sizes = []
        stream = trade_stream(spark, str(tmp_path / "market_trades.parquet"), **options)
        run_to_end(stream, lambda batch, _: sizes.append(batch.count()), str(tmp_path / name))
        assert sum(sizes) == trades.count()
        return len(sizes)

    assert batches("all") == 1
    assert 3 <= batches("thirds", max_bytes_per_trigger=total // 3) <= 6
    assert batches("single", max_bytes_per_trigger=1) == 12


NEEDED = {
    "minute_bars": ["exchange", "symbol", "timestamp", "side", "price", "amount"],
    "late_trade_monitor": ["source_file", "timestamp"],
    "tiered_cvd": ["timestamp", "side", "price", "amount"],
    "tick_bars": ["timestamp", "side", "price", "amount"],
    "signed_cvd": ["exchange", "symbol", "timestamp", "side", "amount"],
    "feed_outages": ["exchange", "symbol", "local_timestamp"],
}


@pytest.mark.parametrize("name", sorted(NEEDED))
def test_streams_read_only_needed_columns(spark, tmp_path, monkeypatch, name):
    read = []
    monkeypatch.setattr(store_module, "run_to_end", lambda stream, write, checkpoint: read.append(stream.columns))
    (tmp_path / "in").mkdir()
    run = getattr(monitors if name == "feed_outages" else jobs, f"stream_{name}")
    assert run(trade_stream(spark, str(tmp_path / "in")), str(tmp_path / "store"), str(tmp_path / "ckpt")).count() == 0
    assert read == [NEEDED[name]]
