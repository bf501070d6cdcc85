"""Does order flow predict prices?  Next-minute returns, forecast by a regression that only knows earlier days."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeflow.functions.sides import BUY, SELL, side_is
from tradeflow.functions.time import US_PER_DAY, US_PER_MINUTE, US_PER_MS, floor_div, floor_to, utc_date
from tradeflow.operators.series import assign_tiers, broadcast_if_small
from tradeflow.sources.tables import run_dir, table

INSTRUMENT = ["exchange", "symbol"]
FLOWS = ["x1", "x2", "x3", "x4"]
_TERMS = ["one", *FLOWS]
_MODEL = ["intercept", "b1", "b2", "b3", "b4"]


def flow_minutes(trades: DataFrame, instruments: DataFrame) -> DataFrame:
    """Per instrument and minute: each volume tier's share of buys minus sells, and the return of the next minute.

    A tier's flow is taken relative to the minute's whole amount.  The return leads from the minute's last price to that of
    the next minute, and is 0 if the next minute has no trades.
    """
    amount, price = F.col("amount"), F.col("price")
    good = trades.where(F.col("timestamp").isNotNull() & (price > 0) & (price < float("inf")) & (amount > 0)
                        & (amount < float("inf")))
    known = good.join(broadcast_if_small(instruments.select(*INSTRUMENT).distinct()), INSTRUMENT, "left_semi")
    side = F.when(side_is("side", BUY), amount).when(side_is("side", SELL), -amount).otherwise(0.0)
    ticks = known.groupBy(*INSTRUMENT, floor_to("timestamp", US_PER_MS).alias("tick_us")).agg(
        F.sum("amount").alias("volume"), F.sum(side).alias("flow"), F.max(F.struct("timestamp", "price")).alias("last"))
    tier = assign_tiers("volume")
    minutes = ticks.groupBy(*INSTRUMENT, floor_to("tick_us", US_PER_MINUTE).alias("minute")).agg(
        *[(F.sum(F.when(tier == k + 1, F.col("flow")).otherwise(0.0)) / F.sum("volume")).alias(x)
          for k, x in enumerate(FLOWS)], F.max("last")["price"].alias("price"))
    later = Window.partitionBy(*INSTRUMENT).orderBy("minute")
    follows = F.lead("minute").over(later) == F.col("minute") + US_PER_MINUTE
    return minutes.withColumn("actual", F.when(follows, F.ln(F.lead("price").over(later) / F.col("price"))).otherwise(0.0)
                              ).select(*INSTRUMENT, "minute", utc_date("minute").alias("trade_date"), *FLOWS, "actual")


def _products() -> list[Column]:
    """Sums that a linear regression is solved from; those of several days add up."""
    columns = [*_TERMS, "actual"]
    return [F.sum(F.col(a) * F.col(b)).alias(f"{a}_{b}") for i, a in enumerate(_TERMS) for b in columns[i:]]


def _solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for days in batches:
        rows = []
        for _, day in days.iterrows():
            square = np.array([[day[f"{min(a, b, key=_TERMS.index)}_{max(a, b, key=_TERMS.index)}"] for b in _TERMS]
                               for a in _TERMS], float)
            # Large weights cost their square; the intercept is free.
            square += np.diag([0.0, 1.0, 1.0, 1.0, 1.0])
            rows.append([day["day"], int(day["one_one"]),
                         *np.linalg.solve(square, np.array([day[f"{a}_actual"] for a in _TERMS], float))])
        yield pd.DataFrame(rows, columns=["day", "training_minutes", *_MODEL])


def daily_models(minutes: DataFrame) -> DataFrame:
    """For each day with minutes, the regression learnt from all minutes whose return was known when the day began.

    Minutes are summed up once, by the first day that may use them, and days take running totals of these sums.
    """
    known_from = floor_div(F.col("minute") + 2 * US_PER_MINUTE - 1, US_PER_DAY) + 1
    daily = minutes.withColumn("one", F.lit(1.0)).groupBy(known_from.alias("day")).agg(*_products())
    sums = [x for x in daily.columns if x != "day"]
    days = minutes.select(floor_div("minute", US_PER_DAY).alias("day")).distinct().withColumn("wanted", F.lit(True))
    so_far = Window.orderBy("day")
    totals = daily.join(days, "day", "full_outer").select("day", "wanted", *[F.sum(x).over(so_far).alias(x) for x in sums])
    return totals.where("wanted and one_one > 0").drop("wanted").mapInPandas(
        _solve, "day bigint, training_minutes bigint, " + ", ".join(f"{x} double" for x in _MODEL))


def write_forecasts(minutes: DataFrame, uri: str) -> DataFrame:
    """Write each minute's forecast beside its actual return; returns the daily models' scores.

    ``model_error`` and ``zero_error`` are mean squared errors of the model and of always forecasting 0.  Days before which
    nothing is known have no forecasts.
    """
    models = daily_models(minutes)  # one row per UTC day
    forecast = sum((F.col(b) * F.col(x) for b, x in zip(_MODEL[1:], FLOWS, strict=True)), F.col("intercept"))
    rows = minutes.withColumn("day", floor_div("minute", US_PER_DAY)).join(F.broadcast(models), "day")
    rows.select(*INSTRUMENT, F.timestamp_micros("minute").alias("minute_start"), "trade_date", "training_minutes", *_MODEL,
                forecast.alias("forecast"), "actual").write.parquet(uri)
    written = minutes.sparkSession.read.parquet(uri)
    return written.groupBy("trade_date", "training_minutes", *_MODEL).agg(
        F.avg((F.col("actual") - F.col("forecast")) ** 2).alias("model_error"), F.avg(F.col("actual") ** 2).alias("zero_error"))


def flow_return_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score daily forecasts of every instrument's next-minute returns from tiered order flow."""
    root = run_dir(spark, "flow_return_forecast")
    flow_minutes(table(spark, tables_dir, "market_trades"), table(spark, tables_dir, "instruments")).write.parquet(
        f"{root}/minutes")
    return write_forecasts(spark.read.parquet(f"{root}/minutes"), f"{root}/forecasts")
