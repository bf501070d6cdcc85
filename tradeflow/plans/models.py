"""Data-driven tiers and side inference.

``kmeans_tiers`` learns tier edges from the tick volumes themselves with a
one-dimensional k-means (Lloyd's iterations).  Each round is one distributed
aggregation over the ticks; only the k centers (a handful of doubles) travel
to the driver between rounds, and the tick table is checkpointed once to the
shared folder (and held in executor memory while the rounds run) so rounds do
not recompute it.

``side_classifier`` trains a logistic regression on trades with a known side
and predicts the aggressor side of trades delivered as unknown or null.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.functions.sides import BUY, SELL
from tradeflow.functions.time import US_PER_HOUR, US_PER_MINUTE, floor_to
from tradeflow.plans.ticks import tick_bars
from tradeflow.sources.tables import shared_dir, table

# Starting centers: the middles of the original tiers (the top one at 20).
TIER_MIDPOINTS = (0.5, 2.5, 7.5, 20.0)


def nearest_center(x: Column, centers: Sequence[float]) -> Column:
    """1-based index of the nearest center; a tie goes to the lower center."""
    best = F.lit(1)
    best_d = F.abs(x - F.lit(centers[0]))
    for i, c in enumerate(centers[1:], start=2):
        d = F.abs(x - F.lit(c))
        closer = d < best_d
        best = F.when(closer, F.lit(i)).otherwise(best)
        best_d = F.when(closer, d).otherwise(best_d)
    return best


def kmeans_1d(points: DataFrame, x: str, weight: str, centers: Sequence[float], max_rounds: int = 100) -> list[float]:
    """Lloyd's k-means on one weighted column; stops when no assignment changes. Returns the final centers.

    Each round is one global aggregate (per-center sums and counts, and the
    number of points whose center changed), combined map-side; only k pairs of
    numbers reach the driver.
    """
    centers = list(centers)
    previous: list[float] | None = None
    xc = F.col(x)
    for _ in range(max_rounds):
        assigned = points.select((xc * F.col(weight)).alias("__x"), F.col(weight).alias("__w"),
                                 nearest_center(xc, centers).alias("__k"),
                                 (nearest_center(xc, previous) if previous is not None else F.lit(0)).alias("__p"))
        cur = F.col("__k")
        aggs = []
        for i in range(1, len(centers) + 1):
            aggs += [F.sum(F.when(cur == i, F.col("__x"))).alias(f"s{i}"), F.sum(F.when(cur == i, F.col("__w"))).alias(f"n{i}")]
        aggs.append(F.count_if(cur != F.col("__p")).alias("moved"))
        row = assigned.agg(*aggs).first()
        if previous is not None and row["moved"] == 0:
            break
        previous = centers
        centers = [row[f"s{i}"] / row[f"n{i}"] if row[f"n{i}"] else c for i, c in enumerate(centers, start=1)]
    return centers


def kmeans_tiers(trades: DataFrame, start_volumes: Sequence[float] = TIER_MIDPOINTS,
                 max_rounds: int = 100) -> DataFrame:
    """Four volume tiers learned by k-means on log10 tick volume, in ascending center order."""
    spark = trades.sparkSession
    shared_dir(spark)
    # Ticks of one volume are one point with their number as weight, so the rounds run over distinct volumes.
    ticks = (tick_bars(trades).where(F.col("volume") > 0).groupBy("volume").agg(F.count(F.lit(1)).alias("ticks"))
             .withColumn("x", F.log10("volume")).checkpoint(eager=True))
    ticks.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        centers = kmeans_1d(ticks, "x", "ticks", [math.log10(v) for v in start_volumes], max_rounds)
    finally:
        ticks.unpersist()
    order = sorted(range(len(centers)), key=lambda i: centers[i])
    k = nearest_center(F.col("x"), centers)
    members = ticks.groupBy(k.alias("k")).agg(
        F.min("volume").alias("lower_volume"), F.max("volume").alias("upper_volume"),
        F.sum("ticks").alias("ticks"))
    rank = F.lit(None).cast("int")
    center = F.lit(None).cast("double")
    for pos, i in enumerate(order, start=1):
        rank = F.when(F.col("k") == i + 1, F.lit(pos)).otherwise(rank)
        center = F.when(F.col("k") == i + 1, F.lit(10 ** centers[i])).otherwise(center)
    clusters = spark.range(1, len(centers) + 1).select(F.col("id").cast("int").alias("k"))
    out = clusters.join(members, "k", "left")
    return out.select(rank.alias("cluster"), center.alias("center_volume"), "lower_volume", "upper_volume",
                      F.coalesce("ticks", F.lit(0)).cast("bigint").alias("ticks"))


def kmeans_tick_tiers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four tiers learned from pooled tick volumes by k-means on their logarithm."""
    return kmeans_tiers(table(spark, tables_dir, "market_trades"))


# Known trades that the side model learns from, about; they are drawn by a hash of the trade.
SIDE_TRAINING_ROWS = 1_000_000
_TRADE = ["exchange", "symbol", "id", "timestamp", "price", "amount", "side"]
_SIDE_FEATURES = ["hour_share", "minute_share"]


def side_features(trades: DataFrame) -> DataFrame:
    """Trades with what the sides of others tell: the buys among other trades of the instrument's hour and minute.

    Copies of a trade count once, so that a trade never tells its own side.  Both features are log odds that are 0 where
    no other side is known, such as for trades without a time.
    """
    known = trades.where(F.col("side").isin(BUY, SELL)).select(_TRADE).distinct()
    out = trades
    for feature, width in zip(_SIDE_FEATURES, (US_PER_HOUR, US_PER_MINUTE), strict=True):
        span = floor_to("timestamp", width)
        counts = known.groupBy("exchange", "symbol", span.alias("__span")).agg(
            F.count_if(F.col("side") == BUY).alias("__buys"), F.count_if(F.col("side") == SELL).alias("__sells"))
        others = [F.coalesce(F.col(count), F.lit(0)) - F.coalesce((F.col("side") == side).cast("int"), F.lit(0))
                  for count, side in (("__buys", BUY), ("__sells", SELL))]
        odds = F.when(F.col("timestamp").isNull(), 0.0).otherwise(F.log((others[0] + 1) / (others[1] + 1)))
        out = (out.withColumn("__span", span).join(counts, ["exchange", "symbol", "__span"], "left")
               .withColumn(feature, odds).drop("__span", "__buys", "__sells"))
    return out


def fit_side_model(features: DataFrame, training_rows: int = SIDE_TRAINING_ROWS):
    """Logistic regression on trades with a known side; of more than ``training_rows`` about so many are drawn."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    shared_dir(features.sparkSession)
    known = features.where(F.col("side").isin(BUY, SELL))
    share = training_rows / max(known.count(), training_rows)
    drawn = known.where(F.pmod(F.xxhash64(*_TRADE), F.lit(1 << 20)) < share * (1 << 20)).dropDuplicates(_TRADE)
    rows = drawn.select(*_SIDE_FEATURES, (F.col("side") == BUY).cast("double").alias("label")).checkpoint()
    return Pipeline(stages=[VectorAssembler(inputCols=_SIDE_FEATURES, outputCol="features"),
                            LogisticRegression(maxIter=50, regParam=0.001)]).fit(rows)


def side_classifier(trades: DataFrame) -> DataFrame:
    """Predicted aggressor side for every trade whose side is not exactly ``buy`` or ``sell``."""
    from pyspark.ml.functions import vector_to_array

    features = side_features(trades)
    model = fit_side_model(features)
    unknown = features.where(~F.coalesce(F.col("side").isin(BUY, SELL), F.lit(False)))
    chance = vector_to_array("probability")[1]
    return model.transform(unknown).select(
        "exchange", "symbol", "timestamp", "id", "side", "source_file",
        F.when(F.col("prediction") == 1.0, BUY).otherwise(SELL).alias("predicted_side"), chance.alias("buy_probability"))


def side_classifier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted buy or sell side for trades delivered without one."""
    return side_classifier(table(spark, tables_dir, "market_trades"))
