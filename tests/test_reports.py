"""Each report against its DuckDB reference SQL, on the small and the odd tables."""

import pytest

from tests.conftest import assert_same_rows, duck, tables_dir
from tradeflow.plans import cvd, dedupe, files, flow, instruments, reports, ticks

CASES = {
    "tier_counts": (reports.tier_counts_job, reports.TIER_COUNTS_SQL),
    "series_stats": (reports.series_stats_job, reports.SERIES_STATS_SQL),
    "epoch_us_to_ms": (reports.epoch_us_to_ms_job, reports.EPOCH_US_TO_MS_SQL),
    "format_epoch": (reports.format_epoch_job, reports.FORMAT_EPOCH_SQL),
    "side_encodings": (reports.side_encodings_job, reports.SIDE_ENCODINGS_SQL),
    "daily_trade_summary": (reports.daily_trade_summary_job, reports.DAILY_TRADE_SUMMARY_SQL),
    "top_symbols_daily": (reports.top_symbols_daily_job, reports.TOP_SYMBOLS_DAILY_SQL),
    "intraday_activity_profile": (reports.intraday_activity_profile_job, reports.INTRADAY_ACTIVITY_PROFILE_SQL),
    "feed_latency_stats": (reports.feed_latency_stats_job, reports.FEED_LATENCY_STATS_SQL),
    "late_trades_report": (reports.late_trades_report_job, reports.LATE_TRADES_REPORT_SQL),
    "repeated_trades_report": (reports.repeated_trades_report_job, reports.REPEATED_TRADES_REPORT_SQL),
    "trade_gap_report": (reports.trade_gap_report_job, reports.TRADE_GAP_REPORT_SQL),
    "daily_cvd_close": (reports.daily_cvd_close_job, reports.DAILY_CVD_CLOSE_SQL),
    "tier_daily_share": (reports.tier_daily_share_job, reports.TIER_DAILY_SHARE_SQL),
    "cvd_minute_snapshots": (reports.cvd_minute_snapshots_job, reports.CVD_MINUTE_SNAPSHOTS_SQL),
    "signed_volume_cvd": (flow.signed_volume_cvd_job, flow.SIGNED_VOLUME_CVD_SQL),
    "instrument_activity_daily": (instruments.instrument_activity_daily_job,
                                  instruments.INSTRUMENT_ACTIVITY_DAILY_SQL),
    "cross_venue_minute_cvd": (instruments.cross_venue_minute_cvd_job, instruments.CROSS_VENUE_MINUTE_CVD_SQL),
    "unknown_instruments": (instruments.unknown_instruments_job, instruments.UNKNOWN_INSTRUMENTS_SQL),
    "dedupe_trades": (dedupe.dedupe_trades_job, dedupe.DEDUPE_TRADES_SQL),
    "trade_file_coverage": (files.trade_file_coverage_job, files.TRADE_FILE_COVERAGE_SQL),
    "backfill_status_report": (files.backfill_status_report_job, files.BACKFILL_STATUS_REPORT_SQL),
    "redelivered_files_to_rerun": (files.redelivered_files_to_rerun_job, files.REDELIVERED_FILES_TO_RERUN_SQL),
    "tiered_cvd_perpetuals": (cvd.tiered_cvd_perpetuals_job, cvd.TIERED_CVD_PERPETUALS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, name, folder):
    job, sql = CASES[name]
    d = tables_dir(folder)
    assert_same_rows(job(spark, d), duck(sql, d))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_join_tick_metrics_equals_tick_bars(spark, folder):
    d = tables_dir(folder)
    assert_same_rows(ticks.join_tick_metrics_job(spark, d), ticks.tick_bars_job(spark, d))


MORE = {
    "tick_bars": (ticks.tick_bars_job, ticks.TICK_BARS_SQL, 1),
    "symbol_tick_bars": (ticks.symbol_tick_bars_job, ticks.SYMBOL_TICK_BARS_SQL, 3),
    "minute_bars": (ticks.minute_bars_job, ticks.MINUTE_BARS_SQL, 3),
    "tiered_cvd_by_symbol": (cvd.tiered_cvd_by_symbol_job, cvd.TIERED_CVD_BY_SYMBOL_SQL, 4),
    "daily_tiered_cvd": (cvd.daily_tiered_cvd_job, cvd.DAILY_TIERED_CVD_SQL, 3),
    "tiered_cvd_deduplicated": (dedupe.tiered_cvd_deduplicated_job, dedupe.TIERED_CVD_DEDUPLICATED_SQL, 2),
    "volume_signed_tiered_cvd": (flow.volume_signed_tiered_cvd_job, flow.VOLUME_SIGNED_TIERED_CVD_SQL, 2),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(MORE))
def test_tick_and_tier_variants_match_sql(spark, name, folder):
    job, sql, key = MORE[name]
    d = tables_dir(folder)
    assert_same_rows(job(spark, d), duck(sql, d), key_len=key)
