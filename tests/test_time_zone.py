"""Results do not depend on the session time zone."""

import pytest

from tests.conftest import assert_same_rows, duck, tables_dir
from tradeflow.plans import cvd, instruments, reports, staged, ticks

CASES = {
    "tiered_cvd": (cvd.tiered_cvd_job, cvd.TIERED_CVD_SQL, 2),
    "daily_tiered_cvd": (cvd.daily_tiered_cvd_job, cvd.DAILY_TIERED_CVD_SQL, 3),
    "daily_trade_summary": (reports.daily_trade_summary_job, reports.DAILY_TRADE_SUMMARY_SQL, None),
    "epoch_us_to_ms": (reports.epoch_us_to_ms_job, reports.EPOCH_US_TO_MS_SQL, None),
    "format_epoch": (reports.format_epoch_job, reports.FORMAT_EPOCH_SQL, None),
    "intraday_activity_profile": (reports.intraday_activity_profile_job, reports.INTRADAY_ACTIVITY_PROFILE_SQL, None),
    "late_trades_report": (reports.late_trades_report_job, reports.LATE_TRADES_REPORT_SQL, None),
    "minute_bars": (ticks.minute_bars_job, ticks.MINUTE_BARS_SQL, 3),
    "instrument_activity_daily": (instruments.instrument_activity_daily_job,
                                  instruments.INSTRUMENT_ACTIVITY_DAILY_SQL, None),
    "staged_tiered_cvd": (staged.staged_tiered_cvd_job, staged.STAGED_TIERED_CVD_SQL, 3),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_same_result_in_another_session_zone(spark, name):
    job, sql, key = CASES[name]
    d = tables_dir("sf0.001")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        got = job(spark, d).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same_rows(got, duck(sql, d), key_len=key)


def test_time_text_across_a_clock_change_and_before_a_line_break(spark):
    from pyspark.sql import functions as F

    from tradeflow.functions import time as t
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = spark.createDataFrame([(1710037800123456, "2024-03-10 02:30:00.123\n")], "us long, text string")
        got = rows.select(t.format_epoch("us"), t.parse_millis("text"), t.round_to_millis("text"),
                          t.time_text_format("text"), t.parse_millis(F.rtrim(F.regexp_replace("text", "\n", "")))
                          == F.timestamp_micros(F.lit(1710037800123000))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(got) == ("2024-03-10 02:30:00.123", None, None, "other", True)
