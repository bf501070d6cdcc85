import datetime as dt

import pytest

from tests.conftest import assert_same_rows, duck, tables_dir
from tradeflow.functions.time import epoch_seconds_or_zero, parse_millis, round_to_millis, time_text_format
from tradeflow.plans import staged


def test_time_text_cases(spark):
    texts = ["2024-03-01 00:00:05.000000", "2024-03-01 00:00:05.120000", "2024-03-01 00:00:05.123499",
             "2024-03-01 00:00:05.123500", "2024-03-01 00:00:05.999600", "2024-03-01 00:00:05.12",
             "2024-03-01T00:00:05.123Z", "2024-02-30 00:00:05.123", " 2024-03-01 00:00:05", "2024-03-01 00:00:05",
             "2024-03-01 24:00:05", None, ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r for r in df.select("t", round_to_millis("t").alias("r"), round_to_millis("t", carry=True).alias("c"),
                                     parse_millis("t").alias("p"), epoch_seconds_or_zero("t").alias("e"),
                                     time_text_format("t").alias("f")).collect()}
    base = dt.datetime(2024, 3, 1, 0, 0, 5)

    def ms(n):
        return base + dt.timedelta(milliseconds=n)

    assert got["2024-03-01 00:00:05.000000"].r == ms(0)
    assert got["2024-03-01 00:00:05.120000"].r == ms(120)
    assert got["2024-03-01 00:00:05.123499"].r == ms(123)
    assert got["2024-03-01 00:00:05.123500"].r == ms(124)
    assert got["2024-03-01 00:00:05.999600"].r == ms(0)
    assert got["2024-03-01 00:00:05.999600"].c == ms(1000)
    assert got["2024-03-01 00:00:05.12"].p == ms(120)
    assert got["2024-03-01 00:00:05.123500"].p is None
    assert got["2024-03-01T00:00:05.123Z"].r is None and got["2024-03-01T00:00:05.123Z"].f == "iso"
    assert got["2024-02-30 00:00:05.123"].p is None
    assert got[" 2024-03-01 00:00:05"].p is None and got[" 2024-03-01 00:00:05"].f == "other"
    assert got["2024-03-01 00:00:05"].f == "seconds" and got["2024-03-01 00:00:05"].e == 1709251205
    assert got["2024-03-01 24:00:05"].p is None
    assert got[None].e == 0 and got[""].e == 0 and got[None].f == "null"
    assert got["2024-03-01 00:00:05.123500"].f == "us"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_time_formats_match_sql(spark, folder):
    d = tables_dir(folder)
    assert_same_rows(staged.staged_file_time_formats_job(spark, d), duck(staged.STAGED_FILE_TIME_FORMATS_SQL, d))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_staged_tiered_cvd_matches_sql(spark, folder):
    d = tables_dir(folder)
    assert_same_rows(staged.staged_tiered_cvd_job(spark, d), duck(staged.STAGED_TIERED_CVD_SQL, d), key_len=3)


SQL_CASES = {
    "staged_trade_numerics": (staged.staged_trade_numerics_job, staged.STAGED_TRADE_NUMERICS_SQL),
    "round_time_to_ms": (staged.round_time_to_ms_job, staged.ROUND_TIME_TO_MS_SQL),
    "parse_time_ms": (staged.parse_time_ms_job, staged.PARSE_TIME_MS_SQL),
    "parse_epoch_guarded": (staged.parse_epoch_guarded_job, staged.PARSE_EPOCH_GUARDED_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL_CASES))
def test_staged_text_functions_match_sql(spark, name, folder):
    job, sql = SQL_CASES[name]
    d = tables_dir(folder)
    assert_same_rows(job(spark, d), duck(sql, d))


def test_staged_cvd_from_staged_csv_files(spark, tmp_path):
    from pyspark.sql import functions as F

    from tradeflow.sources.tables import table
    d = tables_dir("sf0.001")
    rows = table(spark, d, "staged_trades")
    src = tmp_path / "staged"
    (rows.select("row_index", "exchange", "symbol", "timestamp", "local_timestamp", "id", "side", "price", "amount",
                 "time", "staged_file")
     .write.option("header", "true").option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false").partitionBy("staged_file").csv(str(src)))
    files = staged.read_staged_files(spark, str(src / "*" / "*.csv"))
    from_files = staged.staged_tiered_cvd(files).select(
        F.url_decode(F.url_decode(F.regexp_extract("staged_file", r"staged_file=([^/]+)/", 1))).alias("folder"),
        *staged.RESULT_COLUMNS)
    from_table = staged.staged_tiered_cvd(rows).select(F.col("staged_file").alias("folder"), *staged.RESULT_COLUMNS)
    assert_same_rows(from_files, from_table, key_len=3)


def test_cast_numerics_nulls_bad_text(spark):
    from tradeflow.plans.ticks import cast_numerics
    df = spark.createDataFrame([("1.5", "2"), ("x", None), ("1e3", "-0.25")], "price string, amount string")
    got = [(r.price, r.amount) for r in cast_numerics(df).collect()]
    assert got == [(1.5, 2.0), (None, None), (1000.0, -0.25)]
