"""Suggested listings against a comparison of all symbols."""

import pytest

from tests.conftest import assert_same_rows, tables_dir
from tradeflow.plans.suggestions import similar_texts, symbol_suggestions_job
from tradeflow.sources.tables import table


def pairs(text):
    text = f"^{text.lower()}$"
    return {text[k:k + 2] for k in range(len(text) - 1)}


def similarity(a, b):
    return len(pairs(a) & pairs(b)) / len(pairs(a) | pairs(b))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_suggestions(spark, folder):
    d = tables_dir(folder)
    listed = {tuple(r) for r in table(spark, d, "instruments").select("exchange", "symbol").collect()}
    traded = {tuple(r) for r in table(spark, d, "market_trades").select("exchange", "symbol").distinct().collect()}
    expected = []
    for exchange, symbol in traded - listed:
        best = sorted((-similarity(symbol, s), e != exchange, e, s) for e, s in listed if similarity(symbol, s) >= 0.4)[:3]
        expected += [(exchange, symbol, k, e, s, -x) for k, (x, _, e, s) in enumerate(best, 1)]
    assert expected
    assert_same_rows(symbol_suggestions_job(spark, d), expected, key_len=3)


@pytest.mark.parametrize("least", [0.2, 0.5, 0.75, 1.0])
def test_no_similar_pair_is_missed(spark, least):
    texts = ["", "a", "A", "ab", "aba", "BTC-PERP", "BTC_PERP", "ETH-PERP", "btcperp", "XBTC-PERPX", "aaaa", "aaaaaa"]
    left = spark.createDataFrame([(x,) for x in texts], "a string")
    found = similar_texts(left, left.toDF("b"), least)
    assert_same_rows(found, [(a, b, similarity(a, b)) for a in texts for b in texts if similarity(a, b) >= least], key_len=2)
