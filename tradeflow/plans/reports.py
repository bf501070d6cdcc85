"""Trade reports: tier and series statistics, time renderings, activity, feed quality.

Each report is one or two aggregations.  Where a report needs a count of
distinct values inside a group it aggregates twice (first by the finer key,
then by the report key) instead of a distinct aggregate, so every step keeps
map-side partial aggregation and no group has to be held whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeflow.functions.sides import BUY, encode_side, notional, side_is
from tradeflow.functions.time import (US_PER_MINUTE, floor_to, floor_to_millis, format_epoch, micros_to_timestamp,
                                      minute_start, utc_date, utc_hour_of_day)
from tradeflow.operators.series import assign_tiers, running_sum, series_stats
from tradeflow.plans.cvd import tier_ticks
from tradeflow.plans.rules import AS_WRITTEN
from tradeflow.plans.ticks import TICK_US, tick_bars
from tradeflow.sources.tables import table

_TICKS_SQL = """
WITH ticks AS (
  SELECT "timestamp" - ((("timestamp" % 1000) + 1000) % 1000) AS tick_us, sum(amount) AS volume,
         CAST(sum(CASE WHEN side = 'buy' THEN 1 ELSE 0 END) AS BIGINT) AS side_sum
  FROM market_trades WHERE "timestamp" IS NOT NULL GROUP BY 1
), tiered AS (
  SELECT *, CASE WHEN volume < 1 THEN 1 WHEN volume >= 1 AND volume < 5 THEN 2
                 WHEN volume >= 5 AND volume < 10 THEN 3 WHEN volume > 10 THEN 4 END AS tier
  FROM ticks
), series AS (
  SELECT *, sum(volume) OVER w AS cum_volume, sum(side_sum * volume) OVER w AS cvd
  FROM tiered WHERE tier IS NOT NULL
  WINDOW w AS (PARTITION BY tier ORDER BY tick_us RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
"""


def _trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "market_trades")


def tiered_series(trades: DataFrame) -> DataFrame:
    """Pooled ticks with tier, running volume and CVD (no z-score), original rules."""
    tiered = tier_ticks(tick_bars(trades, (), AS_WRITTEN), AS_WRITTEN)
    return running_sum(tiered, {"cum_volume": "volume", "cvd": "delta"}, TICK_US, ["tier"])


def tier_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticks and their volume per volume tier under the original tier rules."""
    ticks = tick_bars(_trades(spark, tables_dir)).withColumn("tier", assign_tiers("volume"))
    return (ticks.where(F.col("tier").isNotNull()).groupBy("tier")
            .agg(F.count(F.lit(1)).alias("tick_count"), F.sum("volume").alias("total_volume")))


TIER_COUNTS_SQL = _TICKS_SQL + """
SELECT CAST(tier AS INTEGER) AS tier, count(*) AS tick_count, sum(volume) AS total_volume
FROM tiered WHERE tier IS NOT NULL GROUP BY tier
"""


def series_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, sample deviation and range of each tier's whole CVD series."""
    stats = series_stats(tiered_series(_trades(spark, tables_dir)), "cvd", ["tier"], prefix="cvd_")
    return stats.select("tier", F.col("cvd_count").alias("tick_count"), "cvd_mean", "cvd_std", "cvd_min", "cvd_max")


SERIES_STATS_SQL = _TICKS_SQL + """
SELECT CAST(tier AS INTEGER) AS tier, count(*) AS tick_count, avg(cvd) AS cvd_mean, stddev_samp(cvd) AS cvd_std,
       min(cvd) AS cvd_min, max(cvd) AS cvd_max
FROM series GROUP BY tier
"""


def epoch_us_to_ms_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct trade epoch floored to its millisecond, with its UTC date."""
    ts = _trades(spark, tables_dir).select("timestamp").where(F.col("timestamp").isNotNull()).distinct()
    return ts.select("timestamp", floor_to_millis("timestamp").alias("tick_time"),
                     utc_date("timestamp").alias("trade_date"))


EPOCH_US_TO_MS_SQL = """
SELECT DISTINCT "timestamp",
       make_timestamp("timestamp" - ((("timestamp" % 1000) + 1000) % 1000)) AS tick_time,
       CAST(make_timestamp("timestamp") AS DATE) AS trade_date
FROM market_trades WHERE "timestamp" IS NOT NULL
"""


def format_epoch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct trade epoch as UTC ``yyyy-MM-dd HH:mm:ss.SSS`` text."""
    ts = _trades(spark, tables_dir).select("timestamp").where(F.col("timestamp").isNotNull()).distinct()
    return ts.select("timestamp", format_epoch("timestamp").alias("time_text"))


FORMAT_EPOCH_SQL = """
SELECT DISTINCT "timestamp",
       strftime(make_timestamp("timestamp" - ((("timestamp" % 1000) + 1000) % 1000)), '%Y-%m-%d %H:%M:%S.%g')
         AS time_text
FROM market_trades WHERE "timestamp" IS NOT NULL
"""


def side_encodings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each delivered side value with its buy flag, signed form and row count."""
    return (_trades(spark, tables_dir).groupBy("side")
            .agg(F.count(F.lit(1)).alias("trade_count"))
            .select("side", encode_side("side", 0).alias("buy_flag"), encode_side("side", -1).alias("side_sign"),
                    "trade_count"))


SIDE_ENCODINGS_SQL = """
SELECT side, CAST(CASE WHEN side = 'buy' THEN 1 ELSE 0 END AS INTEGER) AS buy_flag,
       CAST(CASE WHEN side = 'buy' THEN 1 ELSE -1 END AS INTEGER) AS side_sign, count(*) AS trade_count
FROM market_trades GROUP BY side
"""


def daily_trade_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC trade date and venue instrument: counts, volume, notional, first and last trade."""
    t = _trades(spark, tables_dir).where(F.col("timestamp").isNotNull())
    g = t.groupBy(utc_date("timestamp").alias("trade_date"), "exchange", "symbol").agg(
        F.count(F.lit(1)).alias("trade_count"),
        F.sum("amount").alias("volume"),
        F.sum(notional("price", "amount")).alias("notional"),
        F.count_if(side_is("side", BUY)).alias("buy_count"),
        F.min("timestamp").alias("__first"),
        F.max("timestamp").alias("__last"),
    )
    return g.select("trade_date", "exchange", "symbol", "trade_count", "volume", "notional", "buy_count",
                    micros_to_timestamp("__first").alias("first_trade"),
                    micros_to_timestamp("__last").alias("last_trade"))


DAILY_TRADE_SUMMARY_SQL = """
SELECT CAST(make_timestamp("timestamp") AS DATE) AS trade_date, exchange, symbol, count(*) AS trade_count,
       sum(amount) AS volume, sum(price * amount) AS notional,
       count(*) FILTER (WHERE side = 'buy') AS buy_count,
       make_timestamp(min("timestamp")) AS first_trade, make_timestamp(max("timestamp")) AS last_trade
FROM market_trades WHERE "timestamp" IS NOT NULL GROUP BY 1, 2, 3
"""


def top_symbols_daily_job(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` venue instruments by traded notional on each UTC day."""
    t = _trades(spark, tables_dir).where(F.col("timestamp").isNotNull())
    g = (t.groupBy(utc_date("timestamp").alias("trade_date"), "exchange", "symbol")
         .agg(F.sum(notional("price", "amount")).alias("notional"), F.count(F.lit(1)).alias("trade_count"))
         .where(F.col("notional").isNotNull()))
    w = Window.partitionBy("trade_date").orderBy(F.col("notional").desc(), "exchange", "symbol")
    ranked = g.withColumn("notional_rank", F.row_number().over(w))
    return ranked.where(F.col("notional_rank") <= top).select(
        "trade_date", "notional_rank", "exchange", "symbol", "notional", "trade_count")


TOP_SYMBOLS_DAILY_SQL = """
WITH g AS (
  SELECT CAST(make_timestamp("timestamp") AS DATE) AS trade_date, exchange, symbol,
         sum(price * amount) AS notional, count(*) AS trade_count
  FROM market_trades WHERE "timestamp" IS NOT NULL GROUP BY 1, 2, 3
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY trade_date ORDER BY notional DESC, exchange, symbol) AS INTEGER)
              AS notional_rank
  FROM g WHERE notional IS NOT NULL
)
SELECT trade_date, notional_rank, exchange, symbol, notional, trade_count FROM r WHERE notional_rank <= 10
"""


def intraday_activity_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity by UTC hour of day per venue, averaged over the days trading in that hour."""
    t = _trades(spark, tables_dir).where(F.col("timestamp").isNotNull())
    per_day = t.groupBy("exchange", utc_hour_of_day("timestamp").alias("hour_of_day"),
                        utc_date("timestamp").alias("__day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("v"), F.count_if(side_is("side", BUY)).alias("b"))
    g = per_day.groupBy("exchange", "hour_of_day").agg(
        F.sum("n").alias("trade_count"), F.sum("v").alias("volume"), F.sum("b").alias("__buys"),
        F.count(F.lit(1)).alias("days"))
    return g.select("exchange", "hour_of_day", "trade_count", "volume",
                    (F.col("__buys") / F.col("trade_count")).alias("buy_share"), "days",
                    (F.col("trade_count") / F.col("days")).alias("trades_per_day"))


INTRADAY_ACTIVITY_PROFILE_SQL = """
SELECT exchange, CAST(hour(make_timestamp("timestamp")) AS INTEGER) AS hour_of_day, count(*) AS trade_count,
       sum(amount) AS volume, count(*) FILTER (WHERE side = 'buy') / count(*) AS buy_share,
       count(DISTINCT CAST(make_timestamp("timestamp") AS DATE)) AS days,
       count(*) / count(DISTINCT CAST(make_timestamp("timestamp") AS DATE)) AS trades_per_day
FROM market_trades WHERE "timestamp" IS NOT NULL GROUP BY 1, 2
"""


def _latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _trades(spark, tables_dir)
    t = t.where(F.col("timestamp").isNotNull() & F.col("local_timestamp").isNotNull())
    return t.select("exchange", (F.col("local_timestamp") - F.col("timestamp")).alias("latency"))


def feed_latency_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact receive-latency statistics per venue."""
    return _latency(spark, tables_dir).groupBy("exchange").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.avg("latency").alias("mean_latency_us"),
        F.min("latency").alias("min_latency_us"),
        F.max("latency").alias("max_latency_us"),
        F.count_if(F.col("latency") < 0).alias("negative_rows"),
        F.count_if(F.col("latency") > 1_000_000).alias("over_1s_rows"),
    )


FEED_LATENCY_STATS_SQL = """
SELECT exchange, count(*) AS row_count, avg(local_timestamp - "timestamp") AS mean_latency_us,
       min(local_timestamp - "timestamp") AS min_latency_us, max(local_timestamp - "timestamp") AS max_latency_us,
       count(*) FILTER (WHERE local_timestamp - "timestamp" < 0) AS negative_rows,
       count(*) FILTER (WHERE local_timestamp - "timestamp" > 1000000) AS over_1s_rows
FROM market_trades WHERE "timestamp" IS NOT NULL AND local_timestamp IS NOT NULL GROUP BY exchange
"""

# Rank error of the approximate percentiles is about 1 / accuracy of the rows.
QUANTILE_ACCURACY = 1000


def feed_latency_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile receive latency per venue."""
    g = _latency(spark, tables_dir).groupBy("exchange").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.percentile_approx("latency", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("__q"))
    return g.select("exchange", "row_count", *[F.col("__q")[i].cast("bigint").alias(n)
                                              for i, n in enumerate(["p50", "p90", "p99"])])


TICK_QUANTILES = [0.1, 0.25, 0.5, 0.75, 0.9, 0.99]


def tick_volume_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of pooled tick volume, for choosing tier edges from the data."""
    ticks = tick_bars(_trades(spark, tables_dir)).where(F.col("volume").isNotNull())
    g = ticks.agg(F.count(F.lit(1)).alias("ticks"),
                  F.percentile_approx("volume", TICK_QUANTILES, QUANTILE_ACCURACY).alias("__v"))
    qs = F.array(*[F.lit(q) for q in TICK_QUANTILES])
    z = g.select("ticks", F.arrays_zip(qs.alias("q"), F.col("__v").alias("v")).alias("__z"))
    return z.select(F.explode("__z").alias("__e"), "ticks").select(
        F.col("__e.q").cast("double").alias("q"), "ticks", F.col("__e.v").alias("volume_at_q"))


def approx_distinct_trade_ids_job(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct trade ids per venue and UTC day (HyperLogLog++)."""
    t = _trades(spark, tables_dir).where(F.col("id").isNotNull() & F.col("timestamp").isNotNull())
    g = t.groupBy("exchange", utc_date("timestamp").alias("trade_date")).agg(
        F.count(F.lit(1)).alias("row_count"), F.approx_count_distinct("id", rsd).alias("__d"))
    return g.select("exchange", "trade_date", "row_count", F.least("__d", "row_count").alias("distinct_ids"))


def file_date(source_file) -> F.Column:
    """The ``yyyy-mm-dd`` date in an object key, from the path segment after ``trades/``."""
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    text = F.regexp_extract(c, r"trades/([0-9]{4}-[0-9]{2}-[0-9]{2})(/|$)", 1)
    return F.try_to_date(F.when(text != "", text), "yyyy-MM-dd")


def late_trades(trades: DataFrame) -> DataFrame:
    """Per source file, rows whose UTC trade date is before (late) or after (early) the file's date."""
    t = trades.where(F.col("timestamp").isNotNull()).select(
        "source_file", "timestamp", file_date("source_file").alias("file_date"),
        utc_date("timestamp").alias("__td"))
    late = F.col("__td") < F.col("file_date")
    early = F.col("__td") > F.col("file_date")
    g = t.groupBy("source_file").agg(
        F.first("file_date").alias("file_date"),
        F.count_if(late).alias("late_rows"),
        F.count_if(early).alias("early_rows"),
        F.min(F.when(late, F.col("timestamp"))).alias("__oldest"))
    return g.where((F.col("late_rows") > 0) | (F.col("early_rows") > 0)).select(
        "source_file", "file_date", "late_rows", "early_rows", micros_to_timestamp("__oldest").alias("oldest_late"))


def late_trades_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source file, trades dated before or after the file's date."""
    return late_trades(_trades(spark, tables_dir))


LATE_TRADES_REPORT_SQL = """
WITH t AS (
  SELECT source_file, "timestamp",
         TRY_CAST(regexp_extract(source_file, 'trades/([0-9]{4}-[0-9]{2}-[0-9]{2})(/|$)', 1) AS DATE) AS file_date,
         CAST(make_timestamp("timestamp") AS DATE) AS td
  FROM market_trades WHERE "timestamp" IS NOT NULL
)
SELECT source_file, any_value(file_date) AS file_date, count(*) FILTER (WHERE td < file_date) AS late_rows,
       count(*) FILTER (WHERE td > file_date) AS early_rows,
       make_timestamp(min("timestamp") FILTER (WHERE td < file_date)) AS oldest_late
FROM t GROUP BY source_file
HAVING count(*) FILTER (WHERE td < file_date) > 0 OR count(*) FILTER (WHERE td > file_date) > 0
"""

TRADE_COLUMNS = ["exchange", "symbol", "timestamp", "local_timestamp", "id", "side", "price", "amount", "source_file"]


def repeated_trades(trades: DataFrame) -> DataFrame:
    """Per source file: rows, exact repeated rows, and trades delivered with several receive times."""
    # Each step groups the one before by fewer columns, so one scan of the trades feeds all three counts.
    trade = ["source_file", "exchange", "symbol", "id"]
    counts = [F.sum("row_count").alias("row_count"), F.sum("distinct_rows").alias("distinct_rows")]
    rows = trades.groupBy(*TRADE_COLUMNS).agg(F.count(F.lit(1)).alias("row_count"), F.lit(1).alias("distinct_rows"))
    receipts = rows.groupBy(*trade, "local_timestamp").agg(*counts)
    deliveries = receipts.groupBy(*trade).agg(*counts, F.count(F.lit(1)).alias("receipts"))
    return deliveries.groupBy("source_file").agg(
        *counts, F.count_if(F.col("id").isNotNull() & (F.col("receipts") >= 2)).alias("redelivered_trades")).select(
        "source_file", "row_count", (F.col("row_count") - F.col("distinct_rows")).alias("exact_repeats"),
        "redelivered_trades")


def repeated_trades_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source file, exact repeated rows and re-delivered trades."""
    return repeated_trades(_trades(spark, tables_dir))


REPEATED_TRADES_REPORT_SQL = """
WITH d AS (
  SELECT source_file, exchange, symbol, "timestamp", local_timestamp, id, side, price, amount, count(*) AS n
  FROM market_trades GROUP BY ALL
), f AS (
  SELECT source_file, sum(n) AS row_count, count(*) AS distinct_rows FROM d GROUP BY source_file
), r AS (
  SELECT source_file, count(*) AS redelivered_trades FROM (
    SELECT source_file, exchange, symbol, id FROM (SELECT DISTINCT source_file, exchange, symbol, id, local_timestamp
                                                   FROM d WHERE id IS NOT NULL)
    GROUP BY ALL HAVING count(*) >= 2) GROUP BY source_file
)
SELECT f.source_file, CAST(row_count AS BIGINT) AS row_count, CAST(row_count - distinct_rows AS BIGINT) AS exact_repeats,
       coalesce(redelivered_trades, 0) AS redelivered_trades
FROM f LEFT JOIN r USING (source_file)
"""


def trade_gaps(trades: DataFrame, min_gap_us: int = 10 * US_PER_MINUTE) -> DataFrame:
    """Gaps of more than ``min_gap_us`` between consecutive trade times of each venue instrument.

    Trade times are summarised per instrument and block of width ``min_gap_us``
    (earliest and latest time).  Two times within one block are less than a
    gap apart, so every gap runs from the latest time of one non-empty block to
    the earliest of the next.  Only the small block table is ordered; no
    window ever runs over trades, so a hot instrument costs one row per block.
    """
    t = trades.where(F.col("timestamp").isNotNull())
    blocks = t.groupBy("exchange", "symbol", floor_to("timestamp", min_gap_us).alias("__blk")).agg(
        F.min("timestamp").alias("__first"), F.max("timestamp").alias("__last"))
    w = Window.partitionBy("exchange", "symbol").orderBy("__blk")
    paired = blocks.withColumn("__prev", F.lag("__last").over(w))
    gaps = paired.where(F.col("__prev").isNotNull() & ((F.col("__first") - F.col("__prev")) > min_gap_us))
    return gaps.select("exchange", "symbol", micros_to_timestamp("__prev").alias("gap_start"),
                       micros_to_timestamp("__first").alias("gap_end"),
                       ((F.col("__first") - F.col("__prev")) / F.lit(1e6)).alias("gap_seconds"))


def trade_gap_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed outages: gaps of more than ten minutes between trades of a venue instrument."""
    return trade_gaps(_trades(spark, tables_dir))


TRADE_GAP_REPORT_SQL = """
WITH d AS (SELECT DISTINCT exchange, symbol, "timestamp" FROM market_trades WHERE "timestamp" IS NOT NULL),
l AS (SELECT *, lag("timestamp") OVER (PARTITION BY exchange, symbol ORDER BY "timestamp") AS prev FROM d)
SELECT exchange, symbol, make_timestamp(prev) AS gap_start, make_timestamp("timestamp") AS gap_end,
       ("timestamp" - prev) / 1e6 AS gap_seconds
FROM l WHERE "timestamp" - prev > 600000000
"""


def daily_cvd_close_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day and tier: the original tiered CVD's closing values and the day's change."""
    s = tiered_series(_trades(spark, tables_dir)).withColumn("trade_date", utc_date(TICK_US))
    g = s.groupBy("trade_date", "tier").agg(
        F.count(F.lit(1)).alias("ticks"),
        F.max(TICK_US).alias("__close"),
        F.max_by("cum_volume", TICK_US).alias("close_cum_volume"),
        F.max_by("cvd", TICK_US).alias("close_cvd"),
        F.sum("delta").alias("day_delta"))
    return g.select("trade_date", "tier", "ticks", micros_to_timestamp("__close").alias("close_time"),
                    "close_cum_volume", "close_cvd", "day_delta")


DAILY_CVD_CLOSE_SQL = _TICKS_SQL + """
SELECT CAST(make_timestamp(tick_us) AS DATE) AS trade_date, CAST(tier AS INTEGER) AS tier, count(*) AS ticks,
       make_timestamp(max(tick_us)) AS close_time, arg_max(cum_volume, tick_us) AS close_cum_volume,
       arg_max(cvd, tick_us) AS close_cvd, sum(side_sum * volume) AS day_delta
FROM series GROUP BY 1, 2
"""


def tier_daily_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tier's share of the day's tiered ticks and volume."""
    ticks = tick_bars(_trades(spark, tables_dir)).withColumn("tier", assign_tiers("volume"))
    g = (ticks.where(F.col("tier").isNotNull())
         .groupBy(utc_date(TICK_US).alias("trade_date"), "tier")
         .agg(F.count(F.lit(1)).alias("ticks"), F.sum("volume").alias("volume")))
    day = Window.partitionBy("trade_date")
    day_ticks = F.sum("ticks").over(day)
    day_volume = F.sum("volume").over(day)
    return g.select("trade_date", "tier", "ticks", "volume", (F.col("ticks") / day_ticks).alias("tick_share"),
                    F.when(day_volume != 0, F.try_divide(F.col("volume"), day_volume)).alias("volume_share"))


TIER_DAILY_SHARE_SQL = _TICKS_SQL + """
, g AS (
  SELECT CAST(make_timestamp(tick_us) AS DATE) AS trade_date, CAST(tier AS INTEGER) AS tier, count(*) AS ticks,
         sum(volume) AS volume
  FROM tiered WHERE tier IS NOT NULL GROUP BY 1, 2
)
SELECT trade_date, tier, ticks, volume, ticks / sum(ticks) OVER (PARTITION BY trade_date) AS tick_share,
       CASE WHEN sum(volume) OVER (PARTITION BY trade_date) <> 0
            THEN volume / sum(volume) OVER (PARTITION BY trade_date) END AS volume_share
FROM g
"""


def cvd_minute_snapshots_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The original tiered CVD sampled at the last tick of every minute with ticks."""
    s = tiered_series(_trades(spark, tables_dir))
    g = s.groupBy("tier", floor_to(TICK_US, US_PER_MINUTE).alias("__m")).agg(
        F.count(F.lit(1)).alias("ticks"), F.max(TICK_US).alias("__last"),
        F.max_by("cum_volume", TICK_US).alias("cum_volume"), F.max_by("cvd", TICK_US).alias("cvd"))
    return g.select("tier", minute_start("__m").alias("minute_start"), "ticks",
                    micros_to_timestamp("__last").alias("last_tick"), "cum_volume", "cvd")


CVD_MINUTE_SNAPSHOTS_SQL = _TICKS_SQL + """
SELECT CAST(tier AS INTEGER) AS tier, make_timestamp(tick_us - (((tick_us % 60000000) + 60000000) % 60000000))
         AS minute_start,
       count(*) AS ticks, make_timestamp(max(tick_us)) AS last_tick, arg_max(cum_volume, tick_us) AS cum_volume,
       arg_max(cvd, tick_us) AS cvd
FROM series GROUP BY 1, 2
"""
