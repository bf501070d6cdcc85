"""Reports that relate trades to the venue instrument listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.functions.sides import BUY, SELL, notional, side_is
from tradeflow.functions.time import US_PER_DAY, US_PER_MINUTE, floor_to, micros_to_timestamp, minute_start, utc_date
from tradeflow.operators.listings import effective_intervals, match_listing
from tradeflow.operators.series import running_sum
from tradeflow.sources.tables import table


def listed_trades(trades: DataFrame, instruments: DataFrame, columns) -> DataFrame:
    """Trades with a non-null time, each matched to the listing valid at its time."""
    t = trades.where(F.col("timestamp").isNotNull())
    return match_listing(t, effective_intervals(instruments), "timestamp", listing_columns=columns)


def instrument_activity_daily(trades: DataFrame, instruments: DataFrame) -> DataFrame:
    """Daily trade activity per listed instrument."""
    m = listed_trades(trades, instruments, ["instrument_id", "market", "base_asset"])
    g = m.groupBy(F.col("listing_instrument_id").alias("instrument_id"), utc_date("timestamp").alias("trade_date"),
                  "exchange", "symbol", F.col("listing_market").alias("market"),
                  F.col("listing_base_asset").alias("base_asset"))
    out = g.agg(
        F.count(F.lit(1)).alias("trade_count"), F.sum("amount").alias("volume"),
        F.sum(notional("price", "amount")).alias("notional"))
    return out


def instrument_activity_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily activity per instrument listing, each trade matched to the listing valid at its time."""
    return instrument_activity_daily(table(spark, tables_dir, "market_trades"),
                                     table(spark, tables_dir, "instruments"))


_MATCH_SQL = """
WITH m AS (
  SELECT t.*, i.instrument_id, i.market, i.base_asset, i.contract_size,
         row_number() OVER (PARTITION BY t.rid ORDER BY i.listed_at DESC, i.instrument_id) AS rk
  FROM (SELECT *, row_number() OVER () AS rid FROM market_trades WHERE "timestamp" IS NOT NULL) t
  JOIN instruments i ON i.exchange = t.exchange AND i.symbol = t.symbol
   AND epoch_us(i.listed_at) <= t."timestamp"
   AND (i.delisted_at IS NULL OR epoch_us(i.delisted_at) > t."timestamp")
), best AS (SELECT * FROM m WHERE rk = 1)
"""

INSTRUMENT_ACTIVITY_DAILY_SQL = _MATCH_SQL + """
SELECT instrument_id, CAST(make_timestamp("timestamp") AS DATE) AS trade_date, any_value(exchange) AS exchange,
       any_value(symbol) AS symbol, any_value(market) AS market, any_value(base_asset) AS base_asset,
       count(*) AS trade_count, sum(amount) AS volume, sum(price * amount) AS notional
FROM best GROUP BY 1, 2
"""


def cross_venue_minute_cvd(trades: DataFrame, instruments: DataFrame) -> DataFrame:
    """Buy-minus-sell flow per traded asset and minute across venues, in asset units, with its running total."""
    t = trades.where(F.col("amount").isNotNull())
    m = listed_trades(t, instruments, ["base_asset", "contract_size"])
    units = F.when(F.col("listing_contract_size").isNull(), F.col("amount")).otherwise(
        F.col("amount") * F.col("listing_contract_size"))
    m = m.select(F.col("listing_base_asset").alias("base_asset"), "exchange", "side",
                 floor_to("timestamp", US_PER_MINUTE).alias("__m"), units.alias("units"))
    per_venue = m.groupBy("base_asset", "__m", "exchange").agg(
        F.sum(F.when(side_is("side", BUY), F.col("units"))).alias("b"),
        F.sum(F.when(side_is("side", SELL), F.col("units"))).alias("s"))
    g = per_venue.groupBy("base_asset", "__m").agg(
        F.coalesce(F.sum("b"), F.lit(0.0)).alias("buy_units"),
        F.coalesce(F.sum("s"), F.lit(0.0)).alias("sell_units"),
        F.count(F.lit(1)).alias("venues"))
    g = g.withColumn("delta", F.col("buy_units") - F.col("sell_units"))
    summed = running_sum(g, {"cvd": "delta"}, "__m", ["base_asset"], block=US_PER_DAY)
    return summed.select("base_asset", minute_start("__m").alias("minute_start"), "buy_units", "sell_units",
                         "delta", "cvd", "venues")


def cross_venue_minute_cvd_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per traded asset and minute: buy and sell units across venues and their running delta."""
    return cross_venue_minute_cvd(table(spark, tables_dir, "market_trades"), table(spark, tables_dir, "instruments"))


CROSS_VENUE_MINUTE_CVD_SQL = _MATCH_SQL + """
, u AS (
  SELECT base_asset, exchange, side, "timestamp" - ((("timestamp" % 60000000) + 60000000) % 60000000) AS m,
         CASE WHEN contract_size IS NULL THEN amount ELSE amount * contract_size END AS units
  FROM best WHERE amount IS NOT NULL
), g AS (
  SELECT base_asset, m, coalesce(sum(units) FILTER (WHERE side = 'buy'), 0) AS buy_units,
         coalesce(sum(units) FILTER (WHERE side = 'sell'), 0) AS sell_units, count(DISTINCT exchange) AS venues
  FROM u GROUP BY 1, 2
)
SELECT base_asset, make_timestamp(m) AS minute_start, buy_units, sell_units, buy_units - sell_units AS delta,
       sum(buy_units - sell_units) OVER (PARTITION BY base_asset ORDER BY m) AS cvd, venues
FROM g
"""


def unknown_instruments(trades: DataFrame, instruments: DataFrame) -> DataFrame:
    """Traded venue symbols that have no listing at all, whatever its dates."""
    known = instruments.select("exchange", "symbol").distinct()
    unknown = trades.join(known, ["exchange", "symbol"], "left_anti")
    per_file = unknown.groupBy("exchange", "symbol", "source_file").agg(
        F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi"))
    g = per_file.groupBy("exchange", "symbol").agg(
        F.sum("n").alias("trade_count"), F.min("lo").alias("__first"), F.max("hi").alias("__last"),
        F.count("source_file").alias("files"))
    return g.select("exchange", "symbol", "trade_count", micros_to_timestamp("__first").alias("first_trade"),
                    micros_to_timestamp("__last").alias("last_trade"), "files")


def unknown_instruments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traded venue symbols without any listing."""
    return unknown_instruments(table(spark, tables_dir, "market_trades"), table(spark, tables_dir, "instruments"))


UNKNOWN_INSTRUMENTS_SQL = """
SELECT exchange, symbol, count(*) AS trade_count, make_timestamp(min("timestamp")) AS first_trade,
       make_timestamp(max("timestamp")) AS last_trade, count(DISTINCT source_file) AS files
FROM market_trades t
WHERE NOT EXISTS (SELECT 1 FROM instruments i WHERE i.exchange = t.exchange AND i.symbol = t.symbol)
GROUP BY 1, 2
"""
