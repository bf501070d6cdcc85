"""Order-flow imbalance over buckets of equal traded volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeflow.functions.sides import BUY, SELL, side_is
from tradeflow.functions.time import US_PER_MS, epoch_us_to_ms, utc_date
from tradeflow.operators.series import running_sum
from tradeflow.sources.tables import table

INSTRUMENT = ["exchange", "symbol"]
BUCKETS_PER_DAY = 50
# Buckets that the running average of the imbalance covers.
TOXICITY_BUCKETS = 50
# Smaller shares of a bucket are rounding, and don't set its first or last tick.
_NEGLIGIBLE = 1e-9


def volume_bucket_imbalance(trades: DataFrame, per_day: int = BUCKETS_PER_DAY) -> DataFrame:
    """Per instrument and bucket: volume by side, its imbalance, and the mean absolute imbalance of the latest buckets.

    An instrument's volume in time order is cut into ``per_day`` equal buckets for each of its trading days.  Blocked
    running sums place every millisecond of trades on the volume axis; one that reaches past a bucket's end is divided,
    with the same shares of buys and sells in each piece.  Trades without a time, a positive finite amount or
    a known side take no part.
    """
    amount = F.col("amount")
    known = trades.where(F.col("timestamp").isNotNull() & (amount > 0) & (amount < float("inf"))
                         & (side_is("side", BUY) | side_is("side", SELL)))
    ticks = known.groupBy(*INSTRUMENT, (epoch_us_to_ms("timestamp") * US_PER_MS).alias("tick_us")).agg(
        F.sum("amount").alias("volume"), F.sum(F.when(side_is("side", BUY), amount).otherwise(0.0)).alias("buy"))
    placed = running_sum(ticks, {"end": "volume"}, "tick_us", INSTRUMENT)
    days = placed.groupBy(*INSTRUMENT, utc_date("tick_us").alias("day")).agg(F.sum("volume").alias("volume"))
    sizes = days.groupBy(*INSTRUMENT).agg((F.count(F.lit(1)) * per_day).alias("buckets"), F.sum("volume").alias("total"))
    sizes = sizes.select(*INSTRUMENT, "buckets", (F.col("total") / F.col("buckets")).alias("bucket_volume"))

    # On an axis where every bucket has length 1.
    final = F.col("buckets") - 1
    axis = placed.join(sizes, INSTRUMENT).withColumns({
        "start": (F.col("end") - F.col("volume")) / F.col("bucket_volume"), "end": F.col("end") / F.col("bucket_volume")})
    first, last = (F.greatest(F.least(F.floor(x), final), F.lit(0)) for x in ("start", "end"))
    pieces = axis.withColumn("bucket", F.explode(F.sequence(first, last)))
    # Rounding at either end of the axis belongs to the outer buckets.
    low = F.when(F.col("bucket") == 0, F.col("start")).otherwise(F.greatest("start", F.col("bucket")))
    high = F.when(F.col("bucket") == final, F.col("end")).otherwise(F.least("end", F.col("bucket") + 1))
    piece = high - low
    # A tick too small to move the running sum has no length and lies in one bucket.
    part = F.when(F.col("end") > F.col("start"), piece / (F.col("end") - F.col("start"))).otherwise(1.0)
    counted = F.when(piece > _NEGLIGIBLE, F.col("tick_us"))
    sums = pieces.groupBy(*INSTRUMENT, "bucket", "bucket_volume").agg(
        F.timestamp_micros(F.min(counted)).alias("start_time"), F.timestamp_micros(F.max(counted)).alias("end_time"),
        F.sum(F.col("buy") * part).alias("buy_volume"),
        F.sum((F.col("volume") - F.col("buy")) * part).alias("sell_volume"))
    latest = Window.partitionBy(*INSTRUMENT).orderBy("bucket").rowsBetween(1 - TOXICITY_BUCKETS, 0)
    imbalance = (F.col("buy_volume") - F.col("sell_volume")) / F.col("bucket_volume")
    return sums.withColumn("imbalance", imbalance).select(
        *INSTRUMENT, (F.col("bucket") + 1).alias("bucket"), "start_time", "end_time", "bucket_volume", "buy_volume",
        "sell_volume", "imbalance", F.avg(F.abs("imbalance")).over(latest).alias("toxicity"))


def volume_bucket_imbalance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Imbalance of buys and sells over equal-volume buckets of every instrument, and its running average."""
    return volume_bucket_imbalance(table(spark, tables_dir, "market_trades"))
