import math

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.conftest import tables_dir
from tradeflow.plans import models
from tradeflow.sources.tables import table


def _ticks(folder):
    t = pq.read_table(f"{tables_dir(folder)}/market_trades.parquet").to_pandas()
    t = t[t["timestamp"].notna()]
    t["ms"] = t["timestamp"] // 1000
    v = t.groupby("ms")["amount"].sum(min_count=1)
    return v[v > 0].to_numpy()


def _brute_kmeans(vols, starts, rounds=100):
    x = np.log10(vols)
    c = np.log10(np.array(starts))
    prev = None
    for _ in range(rounds):
        d = np.abs(x[:, None] - c[None, :])
        a = d.argmin(axis=1)
        if prev is not None and (a == prev).all():
            break
        prev = a
        c = np.array([x[a == i].mean() if (a == i).any() else c[i] for i in range(len(c))])
    return c, a


def test_kmeans_matches_numpy(spark):
    vols = _ticks("sf0.001")
    centers, assign = _brute_kmeans(vols, models.TIER_MIDPOINTS)
    got = sorted(models.kmeans_tick_tiers_job(spark, tables_dir("sf0.001")).collect(), key=lambda r: r.cluster)
    assert [r.cluster for r in got] == [1, 2, 3, 4]
    order = np.argsort(centers)
    for r, i in zip(got, order):
        assert math.isclose(r.center_volume, 10 ** centers[i], rel_tol=1e-9)
        members = vols[assign == i]
        assert r.ticks == len(members)
        if len(members):
            assert r.lower_volume == members.min() and r.upper_volume == members.max()


def test_side_model_beats_the_commoner_side(spark):
    trades = table(spark, tables_dir("sf0.1"), "market_trades")
    features = models.side_features(trades).where(F.col("side").isin("buy", "sell"))
    held_out = F.pmod(F.xxhash64("exchange", "symbol", "id"), F.lit(5)) == 0
    model = models.fit_side_model(features.where(~held_out))
    right, buys = model.transform(features.where(held_out)).agg(
        F.avg(((F.col("prediction") == 1) == (F.col("side") == "buy")).cast("int")),
        F.avg((F.col("side") == "buy").cast("int"))).first()
    assert right >= max(buys, 1 - buys) + 0.1


def test_every_trade_of_unknown_side_gets_a_prediction(spark):
    trades = table(spark, tables_dir("odd"), "market_trades")
    rows = models.side_classifier(trades).collect()
    assert len(rows) == trades.where("side IS NULL OR side NOT IN ('buy', 'sell')").count() > 0
    assert all(r.predicted_side in ("buy", "sell") and 0 <= r.buy_probability <= 1 for r in rows)
