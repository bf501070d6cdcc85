"""Time-text parsing and rounding against a plain-Python version, on generated texts."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tradeflow.functions.time import floor_div, format_epoch, parse_millis, round_to_millis

EPOCH = dt.datetime(1970, 1, 1)


def py_round(text, carry=False):
    date, _, frac = text.partition(".")
    base = dt.datetime.strptime(date, "%Y-%m-%d %H:%M:%S")
    ms = int((frac + "000")[:3]) + (1 if len(frac) >= 4 and int(frac[3]) >= 5 else 0)
    if not carry:
        ms %= 1000
    return base + dt.timedelta(milliseconds=ms)


def py_parse(text):
    date, _, frac = text.partition(".")
    if len(frac) > 3:
        return None
    base = dt.datetime.strptime(date, "%Y-%m-%d %H:%M:%S")
    return base + dt.timedelta(milliseconds=int((frac + "000")[:3]) if frac else 0)


texts = st.tuples(st.datetimes(min_value=dt.datetime(1971, 1, 1), max_value=dt.datetime(2099, 12, 31)),
                  st.one_of(st.just(""), st.text(alphabet="0123456789", min_size=1, max_size=8))).map(
    lambda p: p[0].strftime("%Y-%m-%d %H:%M:%S") + ("." + p[1] if p[1] else ""))


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(texts, min_size=1, max_size=40))
def test_round_and_parse_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    rows = df.select("t", round_to_millis("t").alias("r"), round_to_millis("t", carry=True).alias("c"),
                     parse_millis("t").alias("p")).collect()
    for r in rows:
        assert r.r == py_round(r.t)
        assert r.c == py_round(r.t, carry=True)
        assert r.p == py_parse(r.t)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(-2 * 10**15, 4 * 10**15), min_size=1, max_size=40))
def test_format_epoch_truncates_in_utc(spark, values):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = spark.createDataFrame([(v,) for v in values], "us long").select(
            "us", format_epoch("us").alias("t")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for r in rows:
        w = EPOCH + dt.timedelta(microseconds=r.us)
        assert r.t == w.strftime("%Y-%m-%d %H:%M:%S.") + f"{w.microsecond // 1000:03d}"


def test_floor_div_is_exact_for_every_long(spark):
    values = [s * (2**k + d) for k in range(50, 63) for d in (-1, 0, 1, 998, 999) for s in (1, -1)] + [-2**63, 2**63 - 1]
    frame = spark.createDataFrame([(v,) for v in values], "v long")
    for r in frame.select("v", floor_div("v", 1000).alias("q")).collect():
        assert r.q == r.v // 1000
