"""Premium of perpetual swaps over the spot price."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeflow.functions.time import US_PER_MINUTE, floor_to, minute_start
from tradeflow.plans.instruments import _MATCH_SQL, listed_trades
from tradeflow.sources.tables import table


def perpetual_spot_basis(trades: DataFrame, instruments: DataFrame) -> DataFrame:
    """Per venue, pair of assets and minute with perpetual trades: their last price against the latest spot price.

    One aggregation keeps the latest trade of either market in each minute, and of trades at the same time the one with
    the highest price.  The latest spot trade is then carried forward over the minutes of a pair, however old it is.
    """
    listed = listed_trades(trades.where(F.col("price") > 0), instruments, ["market", "base_asset", "quote_asset"])
    pair = ["exchange", "base_asset", "quote_asset"]
    latest = F.struct("timestamp", "price")
    minutes = (listed.withColumnsRenamed({"listing_base_asset": "base_asset", "listing_quote_asset": "quote_asset"})
               .where(F.col("listing_market").isin("PERPETUALS", "SPOT"))
               .groupBy(*pair, floor_to("timestamp", US_PER_MINUTE).alias("minute"))
               .agg(F.max(F.when(F.col("listing_market") == "PERPETUALS", latest)).alias("perpetual"),
                    F.max(F.when(F.col("listing_market") == "SPOT", latest)).alias("spot")))
    so_far = Window.partitionBy(*pair).orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)
    found = minutes.withColumn("spot", F.last("spot", ignorenulls=True).over(so_far)).where(
        F.col("perpetual").isNotNull() & F.col("spot").isNotNull())
    return found.select(
        *pair, minute_start("minute").alias("minute_start"), F.col("perpetual.price").alias("perpetual_price"),
        F.col("spot.price").alias("spot_price"), F.timestamp_micros("spot.timestamp").alias("spot_time"),
        (F.col("perpetual.price") / F.col("spot.price") - 1).alias("basis"))


def perpetual_spot_basis_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minute premium of perpetual swaps over spot, per venue and pair of assets."""
    return perpetual_spot_basis(table(spark, tables_dir, "market_trades"), table(spark, tables_dir, "instruments"))


PERPETUAL_SPOT_BASIS_SQL = _MATCH_SQL.replace("i.contract_size", "i.quote_asset").replace(
    'WHERE "timestamp" IS NOT NULL', 'WHERE "timestamp" IS NOT NULL AND price > 0') + """
, p AS (
  SELECT exchange, base_asset, quote_asset, "timestamp" // 60000000 AS minute,
         max(struct_pack(t := "timestamp", p := price)).p AS perpetual_price
  FROM best WHERE market = 'PERPETUALS' GROUP BY ALL
), s AS (
  SELECT exchange, base_asset, quote_asset, "timestamp" AS t, max(price) AS price
  FROM best WHERE market = 'SPOT' GROUP BY ALL
), j AS (
  SELECT p.*, s.t, s.price, row_number() OVER (
           PARTITION BY p.exchange, p.base_asset, p.quote_asset, p.minute ORDER BY s.t DESC) AS age
  FROM p JOIN s USING (exchange, base_asset, quote_asset) WHERE s.t < (p.minute + 1) * 60000000
)
SELECT exchange, base_asset, quote_asset, make_timestamp(minute * 60000000) AS minute_start, perpetual_price,
       price AS spot_price, make_timestamp(t) AS spot_time, perpetual_price / price - 1 AS basis
FROM j WHERE age = 1
"""
