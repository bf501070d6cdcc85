"""One index price per pair of assets and minute: the median of all venues' latest spot prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeflow.functions.time import US_PER_MINUTE, floor_div
from tradeflow.plans.consolidate import consolidated_trades
from tradeflow.plans.ingest import line_table
from tradeflow.plans.instruments import listed_trades
from tradeflow.sources.tables import table

_ASSETS = ["base_asset", "quote_asset"]


def venue_index_prices(trades: DataFrame, instruments: DataFrame, minutes_valid: int = 60) -> DataFrame:
    """Per pair of spot assets and minute with a trade anywhere: the median of the venues' latest prices, and their gap.

    A venue's latest price counts while its trade is at most ``minutes_valid`` minutes old at the minute's end.  One
    aggregation keeps each venue's last price of a minute; only these rows are then carried forward.
    """
    priced = trades.where((F.col("price") > 0) & (F.col("price") < float("inf")))
    listed = listed_trades(priced, instruments, ["market", *_ASSETS])
    latest = (listed.where(F.col("listing_market") == "SPOT")
              .groupBy(F.col("listing_base_asset").alias("base_asset"), F.col("listing_quote_asset").alias("quote_asset"),
                       "exchange", floor_div("timestamp", US_PER_MINUTE).alias("minute"))
              .agg(F.max(F.struct("timestamp", "price")).alias("latest")))
    # Every venue of a pair in every minute in which any of them has a trade.
    grid = latest.select(*_ASSETS, "minute").distinct().join(latest.select(*_ASSETS, "exchange").distinct(), _ASSETS)
    valid = Window.partitionBy(*_ASSETS, "exchange").orderBy("minute").rangeBetween(1 - minutes_valid, 0)
    known = grid.join(latest, [*_ASSETS, "exchange", "minute"], "left").select(
        *_ASSETS, "minute", F.max("latest").over(valid)["price"].alias("price")).where("price is not null")
    return known.groupBy(*_ASSETS, "minute").agg(
        F.count(F.lit(1)).alias("venues"), F.percentile("price", F.lit(0.5)).alias("index_price"),
        (F.max("price") / F.min("price") - 1).alias("price_gap")).select(
        *_ASSETS, F.timestamp_micros(F.col("minute") * US_PER_MINUTE).alias("minute_start"), "venues", "index_price",
        "price_gap")


def venue_index_prices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minute index prices of all spot pairs, from the parsed, raw and staged deliveries of all venues."""
    trades = consolidated_trades(table(spark, tables_dir, "market_trades"), line_table(spark, tables_dir),
                                 table(spark, tables_dir, "staged_trades"))
    return venue_index_prices(trades, table(spark, tables_dir, "instruments"))
