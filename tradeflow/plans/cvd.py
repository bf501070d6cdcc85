"""Tiered cumulative volume delta (CVD), the flagship pipeline, and its variants.

trades → ticks (one shuffle) → tier per tick → direction and delta →
blocked running sums per (keys, tier) → z-score against each whole series →
optional CSV output with one folder per tier (or per key and tier).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeflow.functions.sides import clamp, volume_delta
from tradeflow.functions.time import US_PER_HOUR, utc_date
from tradeflow.operators.series import assign_tiers, running_sum_zscore
from tradeflow.plans.rules import AS_WRITTEN, SIGNED, TierRules
from tradeflow.plans.ticks import TICK_US, tick_bars
from tradeflow.sources import csv as csvio
from tradeflow.sources import versioned
from tradeflow.sources.tables import run_dir, table

RESULT_COLUMNS = ["tier", "tick_time", "volume", "mean_price", "notional", "side_sum",
                  "cum_volume", "direction", "delta", "cvd", "cvd_z"]


def tier_ticks(ticks: DataFrame, rules: TierRules = AS_WRITTEN) -> DataFrame:
    """Add ``tier``, ``direction`` and ``delta`` to ticks; ticks without a tier are dropped."""
    tiered = ticks.withColumn("tier", assign_tiers("volume", rules.edges, rules.top_inclusive))
    tiered = tiered.where(F.col("tier").isNotNull())
    direction = clamp("side_sum", rules.clamp_lower, rules.clamp_upper)
    return tiered.withColumns({"direction": direction}).withColumn(
        "delta", volume_delta("direction", "volume"))


def cvd_series(tiered: DataFrame, by: Sequence[str] = ("tier",), block: int = US_PER_HOUR) -> DataFrame:
    """Running volume and CVD in tick order within each ``by`` series, plus the CVD z-score.

    Sums run in blocks of an hour, which holds at most 3.6 M millisecond ticks however busy the series is.
    """
    return running_sum_zscore(tiered, {"cum_volume": "volume", "cvd": "delta"}, TICK_US, list(by), "cvd", "cvd_z",
                              block)


def tiered_cvd(trades: DataFrame, keys: Sequence[str] = (), rules: TierRules = AS_WRITTEN,
               time_us: str = "timestamp", block: int = US_PER_HOUR) -> DataFrame:
    """Trades to the tiered CVD result, one row per (keys, tier, tick).

    ``keys`` are extra series columns (for example ``exchange, symbol`` or
    ``source_file``); by default all trades are pooled, as the original job
    pooled a whole market file.  The result keeps ``tick_us`` for ordering.
    """
    ticks = tick_bars(trades, keys, rules, time_us)
    series = cvd_series(tier_ticks(ticks, rules), [*keys, "tier"], block)
    return series.select(*keys, *RESULT_COLUMNS, TICK_US)


def write_tiered(result: DataFrame, uri: str, partition_by: Sequence[str] = ("tier",),
                 replace: str = "all", bounded: bool = False) -> None:
    """Write one header CSV folder per ``partition_by`` value, rows in tick order.

    Range partitioning on (partition keys, tick time) gives each task one
    contiguous stretch of one series, so part files of a folder, taken in
    name order, are in tick order, and no series has to fit in one task.
    ``bounded=True`` says that all rows with one value of the first partition key
    come from one source or staged file, which one task read anyway: they are then
    hash-placed in one task and sorted there, which spares the range sampling and
    lets Spark's commit move the value's folders together.
    """
    cols = [c for c in result.columns if c != TICK_US]
    placed = result.repartition(partition_by[0]) if bounded else result.repartitionByRange(*partition_by, TICK_US)
    ordered = placed.sortWithinPartitions(*partition_by, TICK_US)
    csvio.write_csv(ordered.select(*cols), uri, partition_by, replace=replace)


def replace_series(result: DataFrame, runs: DataFrame, uri: str, key: str) -> None:
    """Write (``key``, tier) folders so that every key in ``runs`` has this result's rows only.

    Folders of other keys stay.  A tier that an earlier run of a key had and this result lacks is overwritten with no
    rows; the write itself replaces only folders it has rows for.
    """
    spark, keys = result.sparkSession, [(key, "string"), ("tier", "int")]
    stale, written = [], versioned.exists(spark, uri)
    if written:
        folder = F.regexp_replace(F.regexp_replace("_metadata.file_path", "/[^/]*$", ""), r"\\+", "%2B")
        old = read_tiered(spark, uri, (), keys).select(key, "tier", F.url_decode(folder).alias("folder")).distinct()
        stale = (old.join(runs.select(key).distinct(), key, "left_semi")
                 .join(result.select(key, "tier").distinct(), [key, "tier"], "left_anti").collect())
    # The first output has no folders to replace, and is spared their replacement one by one.
    write_tiered(result, uri, [key, "tier"], replace="partitions" if written else "nothing", bounded=True)
    for row in stale:
        csvio.write_csv(spark.createDataFrame([], T.StructType(_result_fields())), row.folder)


_KEY_TYPES = {"string": T.StringType(), "int": T.IntegerType(), "date": T.DateType()}


def _result_fields() -> list[T.StructField]:
    return [
        T.StructField("tick_time", T.TimestampType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("mean_price", T.DoubleType()),
        T.StructField("notional", T.DoubleType()),
        T.StructField("side_sum", T.LongType()),
        T.StructField("cum_volume", T.DoubleType()),
        T.StructField("direction", T.LongType()),
        T.StructField("delta", T.DoubleType()),
        T.StructField("cvd", T.DoubleType()),
        T.StructField("cvd_z", T.DoubleType()),
    ]


def read_tiered(spark: SparkSession, uri: str, data_keys: Sequence[tuple[str, str]] = (),
                partition_keys: Sequence[tuple[str, str]] = (("tier", "int"),)) -> DataFrame:
    """Read output of :func:`write_tiered` back under its declared schema.

    ``data_keys`` are key columns kept inside the files, ``partition_keys`` the
    ones that became folders, each as (name, type).
    """
    return csvio.read_csv(spark, uri, read_tiered_schema(partition_keys, data_keys), multi_line=False)


def read_tiered_schema(partition_keys: Sequence[tuple[str, str]] = (("tier", "int"),),
                       data_keys: Sequence[tuple[str, str]] = ()) -> T.StructType:
    """Schema of written tiered output: key columns in the files, result columns, then partition folders."""
    fields = [T.StructField(n, _KEY_TYPES[t]) for n, t in data_keys]
    fields = [f for f in fields if f.name != "tier"] + _result_fields()
    fields += [T.StructField(n, _KEY_TYPES[t]) for n, t in partition_keys]
    return T.StructType(fields)


def run_tiered_cvd(trades: DataFrame, output_uri: str, rules: TierRules = AS_WRITTEN) -> DataFrame:
    """Compute the pooled tiered CVD, write one CSV folder per tier, return what was written."""
    result = tiered_cvd(trades, rules=rules)
    write_tiered(result, output_uri, ["tier"])
    return read_tiered(trades.sparkSession, output_uri).select(*RESULT_COLUMNS)


def tiered_cvd_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: the original tiered CVD over all trades, written per tier."""
    return run_tiered_cvd(table(spark, tables_dir, "market_trades"), run_dir(spark, "tiered_cvd"))


def tiered_cvd_signed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tiered CVD with conventional ±1 sides and a −1..1 direction, written per tier."""
    return run_tiered_cvd(table(spark, tables_dir, "market_trades"), run_dir(spark, "tiered_cvd_signed"), SIGNED)


def tiered_cvd_by_symbol(trades: DataFrame, rules: TierRules = AS_WRITTEN) -> DataFrame:
    """Tiered CVD with each venue instrument as its own set of series."""
    return tiered_cvd(trades, ["exchange", "symbol"], rules)


def tiered_cvd_by_symbol_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tiered CVD kept apart per venue instrument, written per exchange and tier."""
    out = run_dir(spark, "tiered_cvd_by_symbol")
    result = tiered_cvd_by_symbol(table(spark, tables_dir, "market_trades"))
    write_tiered(result, out, ["exchange", "tier"])
    back = read_tiered(spark, out, [("symbol", "string")], [("exchange", "string"), ("tier", "int")])
    return back.select("exchange", "symbol", *RESULT_COLUMNS)


def perpetual_trades(trades: DataFrame, files: DataFrame, market: str = "PERPETUALS") -> DataFrame:
    """Trades whose source file is listed under ``market`` (a key listed twice counts once)."""
    keys = files.where(F.col("market") == F.lit(market)).select(F.col("file_key").alias("source_file")).distinct()
    return trades.join(keys, "source_file", "left_semi")


def tiered_cvd_perpetuals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The original tiered CVD over perpetual-swap files only."""
    trades = perpetual_trades(table(spark, tables_dir, "market_trades"), table(spark, tables_dir, "trade_files"))
    return tiered_cvd(trades).select(*RESULT_COLUMNS)


def daily_tiered_cvd(trades: DataFrame, rules: TierRules = AS_WRITTEN) -> DataFrame:
    """Tiered CVD whose sums and statistics restart every UTC day of the tick."""
    ticks = tick_bars(trades, (), rules).withColumn("trade_date", utc_date(TICK_US))
    series = cvd_series(tier_ticks(ticks, rules), ["trade_date", "tier"])
    return series.select("trade_date", *RESULT_COLUMNS, TICK_US)


def daily_tiered_cvd_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily-restarting tiered CVD, written per trade date and tier."""
    out = run_dir(spark, "daily_tiered_cvd")
    result = daily_tiered_cvd(table(spark, tables_dir, "market_trades"))
    write_tiered(result, out, ["trade_date", "tier"])
    back = read_tiered(spark, out, (), [("trade_date", "date"), ("tier", "int")])
    return back.select("trade_date", *RESULT_COLUMNS)


def tiered_sql(source: str = "market_trades", keys: Sequence[str] = (), signed: bool = False,
               where: str = "", daily: bool = False) -> str:
    """Reference SQL (DuckDB) for the tiered CVD: plain windows over the whole series.

    ``keys`` are extra series columns of ``source``; ``daily`` restarts every
    UTC day of the tick; ``signed`` selects the conventional preset.
    """
    k = "".join(f"{c}, " for c in keys)
    non_buy, tier4 = ("-1", "volume >= 10") if signed else ("0", "volume > 10")
    direction = ("CASE WHEN side_sum < -1 THEN -1 WHEN side_sum > 1 THEN 1 ELSE side_sum END" if signed
                 else "CASE WHEN side_sum < -1 THEN -1 ELSE side_sum END")
    day = "CAST(make_timestamp(tick_us) AS DATE) AS trade_date, " if daily else ""
    part = k + ("trade_date, " if daily else "")
    groups = ", ".join(str(i + 1) for i in range(len(keys) + 1))
    return f"""
WITH ticks AS (
  SELECT {k}"timestamp" - ((("timestamp" % 1000) + 1000) % 1000) AS tick_us,
         sum(amount) AS volume, avg(price) AS mean_price, sum(price * amount) AS notional,
         CAST(sum(CASE WHEN side = 'buy' THEN 1 ELSE {non_buy} END) AS BIGINT) AS side_sum
  FROM {source} AS src
  WHERE "timestamp" IS NOT NULL {where}
  GROUP BY {groups}
), tiered AS (
  SELECT {day}*,
         CASE WHEN volume < 1 THEN 1 WHEN volume >= 1 AND volume < 5 THEN 2
              WHEN volume >= 5 AND volume < 10 THEN 3 WHEN {tier4} THEN 4 END AS tier,
         CAST({direction} AS BIGINT) AS direction
  FROM ticks
), series AS (
  SELECT *, direction * volume AS delta,
         sum(volume) OVER w AS cum_volume,
         sum(direction * volume) OVER w AS cvd
  FROM tiered WHERE tier IS NOT NULL
  WINDOW w AS (PARTITION BY {part}tier ORDER BY tick_us RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT {part}CAST(tier AS INTEGER) AS tier, make_timestamp(tick_us) AS tick_time, volume, mean_price, notional,
       side_sum, cum_volume, direction, delta, cvd,
       CASE WHEN min(cvd) OVER t < max(cvd) OVER t
            THEN (cvd - avg(cvd) OVER t) / stddev_samp(cvd) OVER t END AS cvd_z
FROM series
WINDOW t AS (PARTITION BY {part}tier)
"""


# Reference SQL (DuckDB) for the tiered CVD variants.
TIERED_CVD_SQL = tiered_sql()
TIERED_CVD_SIGNED_SQL = tiered_sql(signed=True)
TIERED_CVD_PERPETUALS_SQL = tiered_sql(
    where="AND source_file IN (SELECT file_key FROM trade_files WHERE market = 'PERPETUALS')")
TIERED_CVD_BY_SYMBOL_SQL = tiered_sql(keys=["exchange", "symbol"])
DAILY_TIERED_CVD_SQL = tiered_sql(daily=True)
BACKFILL_CVD_SQL = tiered_sql(keys=["source_file"])
