"""Backfill, resumption, listing manifest and the incremental tick table."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, duck, rows_of, tables_dir
from tradeflow.plans import backfill, cvd, incremental, manifest, ticks
from tradeflow.sources.tables import run_dir, table


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_backfill_matches_sql(spark, folder):
    d = tables_dir(folder)
    assert_same_rows(backfill.backfill_cvd_job(spark, d), duck(cvd.BACKFILL_CVD_SQL, d), key_len=3)


def test_resume_skips_done_files_and_logs_attempts(spark):
    d = tables_dir("sf0.001")
    trades, runs = table(spark, d, "market_trades"), table(spark, d, "backfill_runs")
    root = run_dir(spark, "test_resume")
    out = backfill.resume_backfill(trades, runs, f"{root}/out", f"{root}/log")
    done = {r.file_key for r in backfill.done_files(runs).collect()}
    got_files = {r.source_file for r in out.select("source_file").distinct().collect()}
    assert got_files and not (got_files & done)
    full = backfill.backfill_cvd(trades).select(*backfill.BACKFILL_COLUMNS)
    assert_same_rows(out, full.where(~F.col("source_file").isin(list(done))), key_len=3)
    log = spark.read.parquet(f"{root}/log")
    assert {r.file_key for r in log.collect()} == got_files
    assert {r.status for r in log.collect()} == {"succeeded"}
    prior = {r.file_key: r.a for r in runs.groupBy("file_key").agg(F.max("attempt").alias("a")).collect()}
    for r in log.collect():
        assert r.attempt == prior.get(r.file_key, 0) + 1
    again = backfill.resume_backfill(trades, backfill.run_log(spark, runs, f"{root}/log"), f"{root}/out2",
                                     f"{root}/log2")
    assert again.count() == 0


def test_backfill_rerun_replaces_only_its_file(spark):
    d = tables_dir("sf0.001")
    trades = table(spark, d, "market_trades")
    uri = run_dir(spark, "test_rerun")
    backfill.run_backfill(trades, uri)
    first = backfill.read_backfill(spark, uri).count()
    one = trades.select("source_file").orderBy("source_file").first()[0]
    backfill.run_backfill(trades.where(F.col("source_file") == one), uri)
    assert backfill.read_backfill(spark, uri).count() == first


def test_backfill_writes_all_tiers_of_a_file_in_one_task(spark, tmp_path):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        backfill.write_backfill(table(spark, tables_dir("sf0.001"), "market_trades"), str(tmp_path / "out"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    folders = list((tmp_path / "out").glob("source_file=*"))
    assert any(len(list(x.glob("tier=*"))) > 1 for x in folders)
    assert all(len({f.name.split("-")[1] for f in x.glob("tier=*/*.csv")}) == 1 for x in folders)


def test_backfill_rerun_leaves_no_rows_of_a_tier_that_became_empty(spark):
    trades = table(spark, tables_dir("sf0.001"), "market_trades")
    uri = run_dir(spark, "test_rerun_tier")
    first = backfill.run_backfill(trades, uri)
    one = first.where("tier = 4").select("source_file").orderBy("source_file").first()[0]
    others = rows_of(first.where(F.col("source_file") != one))
    small = trades.where(F.col("source_file") == one).withColumn("amount", F.lit(1e-6))
    again = backfill.run_backfill(small, uri)
    assert {r.tier for r in again.where(F.col("source_file") == one).select("tier").distinct().collect()} == {1}
    assert_same_rows(again.where(F.col("source_file") != one), others, key_len=3)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_manifest_merge_any_order(spark, folder):
    d = tables_dir(folder)
    files = table(spark, d, "trade_files")
    expected = duck(manifest.MERGE_TRADE_LISTINGS_SQL, d)
    assert_same_rows(manifest.merge_trade_listings_job(spark, d), expected)
    uri = run_dir(spark, "test_manifest")
    late = files.where(F.col("listed_at") >= F.lit("2024-03-08").cast("timestamp"))
    early = files.where(F.col("listed_at") < F.lit("2024-03-08").cast("timestamp"))
    for batch in [late, early, late]:
        got = manifest.merge_listings(spark, batch, uri)
    assert_same_rows(got, expected)
    assert_same_rows(manifest.read_manifest(spark, uri), expected)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_incremental_ticks_equal_tick_bars(spark, folder):
    d = tables_dir(folder)
    assert_same_rows(incremental.merge_tick_bars_incremental_job(spark, d), ticks.tick_bars_job(spark, d))


def test_incremental_remerge_changes_nothing(spark):
    d = tables_dir("sf0.001")
    trades = table(spark, d, "market_trades")
    uri = run_dir(spark, "test_incremental")
    day = trades.where(F.col("source_file").contains("2024-03-02"))
    rest = trades.where(~F.col("source_file").contains("2024-03-02"))
    incremental.merge_batch(day, "2024-03-02", uri)
    incremental.merge_batch(rest, "rest", uri)
    before = rows_of(incremental.read_ticks(spark, uri))
    incremental.merge_batch(day, "2024-03-02", uri)
    assert_same_rows(incremental.read_ticks(spark, uri), before)
    assert_same_rows(before, ticks.tick_bars_job(spark, d))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_resume_matches_sql(spark, folder):
    d = tables_dir(folder)
    assert_same_rows(backfill.backfill_cvd_resume_job(spark, d), duck(backfill.BACKFILL_CVD_RESUME_SQL, d), key_len=3)


def test_resume_returns_only_files_of_this_run(spark):
    d = tables_dir("sf0.001")
    trades, runs = table(spark, d, "market_trades"), table(spark, d, "backfill_runs")
    root = run_dir(spark, "test_resume_done")
    done = backfill.done_files(runs).first().file_key
    backfill.write_backfill(trades.where(F.col("source_file") == done), f"{root}/out")
    got = backfill.resume_backfill(trades, runs, f"{root}/out", f"{root}/log")
    assert got.where(F.col("source_file") == done).count() == 0
    assert_same_rows(got, duck(backfill.BACKFILL_CVD_RESUME_SQL, d), key_len=3)
    assert backfill.read_backfill(spark, f"{root}/out").where(F.col("source_file") == done).count() > 0
