import csv
import gzip

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, tables_dir
from tradeflow.plans import export
from tradeflow.sources import csv as csvio
from tradeflow.sources.tables import run_dir, table


def _exact(spark, a, b):
    cols = export.TRADE_COLUMNS
    assert a.count() == b.count()
    assert a.select(*cols).exceptAll(b.select(*cols)).count() == 0
    assert b.select(*cols).exceptAll(a.select(*cols)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_csv_round_trip_exact(spark, folder):
    trades = table(spark, tables_dir(folder), "market_trades")
    _exact(spark, export.export_trades_csv_job(spark, tables_dir(folder)), trades)


def test_csv_round_trip_awkward_text(spark, tmp_path):
    # Made-up rows for the test: text with commas, quotes, line breaks and padding.
    rows = [("ex,1", 'sy"m', 1, None, "id\nx", " buy ", 0.1, 1e-300, "f"),
            (None, "", None, 2, '""', "sell", float("nan"), -0.0, "f"),
            ("e", "s", 3, 4, "\\", None, 1.7976931348623157e308, 5e-324, "f")]
    df = spark.createDataFrame(rows, "exchange string, symbol string, timestamp long, local_timestamp long, "
                                     "id string, side string, price double, amount double, source_file string")
    back = export.export_trades_csv(df, str(tmp_path / "out"))
    got = sorted(map(repr, back.collect()))
    assert got == sorted(map(repr, df.collect()))


def test_csv_export_bounds_its_files(spark, tmp_path):
    trades = table(spark, tables_dir("sf0.001"), "market_trades").coalesce(1)
    _exact(spark, export.export_trades_csv(trades, str(tmp_path / "out"), rows_per_file=1000), trades)
    assert len(list((tmp_path / "out").glob("*.csv"))) == -(-trades.count() // 1000) > 1


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_gzip_by_file_round_trip(spark, folder):
    trades = table(spark, tables_dir(folder), "market_trades")
    _exact(spark, export.export_trades_gzip_by_file_job(spark, tables_dir(folder)), trades)


def test_gzip_files_per_source_in_receive_order(spark, tmp_path):
    trades = table(spark, tables_dir("sf0.001"), "market_trades")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        export.write_gzip_by_file(trades, str(tmp_path / "out"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = sorted((tmp_path / "out").glob("*/*.csv.gz"))
    assert len(files) == len({f.parent for f in files}) == trades.select("source_file").distinct().count()
    for file in files:
        with gzip.open(file, "rt", newline="") as lines:
            received = [row["local_timestamp"] for row in csv.DictReader(lines)]
        keys = [(not x, int(x or 0)) for x in received]
        assert keys == sorted(keys)


def test_csv_export_replaces_earlier_rows(spark, tmp_path):
    trades = table(spark, tables_dir("sf0.001"), "market_trades")
    export.export_trades_csv(trades, str(tmp_path / "out"))
    few = trades.limit(5)
    assert export.export_trades_csv(few, str(tmp_path / "out")).count() == 5


def test_read_trades_gzip_with_source_and_inference(spark):
    from tradeflow.sources import csv as csvio
    trades = table(spark, tables_dir("sf0.001"), "market_trades")
    uri = run_dir(spark, "test_read_trades")
    export.write_gzip_by_file(trades, uri)
    back = csvio.read_trades(spark, f"{uri}/*/*.csv.gz", with_source=True)
    assert back.count() == trades.count()
    assert back.where(F.col("source_path").endswith(".csv.gz")).count() == trades.count()
    assert back.schema["timestamp"].dataType.simpleString() == "bigint"
    inferred = csvio.read_trades(spark, f"{uri}/*/*.csv.gz", schema=None)
    types = dict((f.name, f.dataType.simpleString()) for f in inferred.schema.fields)
    assert types["price"] == "double" and types["exchange"] == "string"


def test_read_trades_refuses_another_column_order(spark, tmp_path):
    # Made up for the test.
    (tmp_path / "good.csv").write_text("exchange,symbol,timestamp,local_timestamp,id,side,price,amount\nv,A,1,2,x,buy,100.0,3.0\n")
    (tmp_path / "swapped.csv").write_text("exchange,symbol,timestamp,local_timestamp,id,side,amount,price\nv,A,1,2,x,buy,3.0,100.0\n")
    row = csvio.read_trades(spark, f"{tmp_path}/good.csv").first()
    assert (row.price, row.amount) == (100.0, 3.0)
    assert csvio.read_trades(spark, f"{tmp_path}/good.csv").select("amount").first() == (3.0,)
    with pytest.raises(Exception, match="(?i)header"):
        csvio.read_trades(spark, f"{tmp_path}/swapped.csv").collect()
