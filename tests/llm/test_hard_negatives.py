"""Hard negatives against a brute-force search, on random vectors with ties, copies and odd rows."""

import random

import pytest

from tradeflow.llm import hard_negatives as module
from tradeflow.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, label int, weights array<long>, slot int"


def brute_force(rows, anchor, positives, negatives, least, most):
    rows = [(i, label, w) for i, label, w, _ in rows if None not in (i, label, w)]
    rows = {i: (label, w) for i, label, w in sorted(rows, reverse=True)}
    out = set()

    def score(a, b):
        return sum(x * y for x, y in zip(a, b))

    for i in filter(anchor, rows):
        label, own = rows[i]
        ranked = sorted((-score(own, w), j) for j, (_, w) in rows.items() if j != i)
        same = [x for x in ranked if rows[x[1]][0] == label][:positives]
        for p, j in same:
            fits = [x for x in ranked if rows[x[1]][0] != label and least * -p <= 100 * -x[0] <= most * -p][:negatives]
            out |= {(i, j, rank + 1, k, -p, -s) for rank, (s, k) in enumerate(fits)}
    return out


@pytest.mark.parametrize("most_anchors", [2048, 3])
def test_against_all_pairs(spark, monkeypatch, most_anchors):
    monkeypatch.setattr(module, "MOST_ANCHORS", most_anchors)
    draw = random.Random(2)
    rows = [(i, draw.randint(0, 3), [draw.randint(-2, 6) for _ in range(draw.choice([5, 5, 5, 4]))], 0) for i in range(400)]
    # Copies of one vector under many ids, repeated rows, one id with two labels, and rows without something.
    rows += [(i, i % 2, [1, 2, 3, 4, 5], 0) for i in range(400, 600)] + rows[:20] + [(40, 9, [1], 0)]
    rows += [(None, 1, [1], 0), (700, None, [1], 0), (710, 1, None, 0), (720, 7, [5, 5], 0), (730, 1, [], 0), (740, 2, [-9], 0)]
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = hard_negatives(vectors, "vec_id % 20 = 0", positives=4, negatives=6, least_percent=35, most_percent=85)
    result = [tuple(r) for r in found.collect()]
    assert len(result) == len(set(result))
    assert set(result) == brute_force(rows, lambda i: i % 20 == 0, 4, 6, 35, 85)


def test_large_numbers_stay_exact(spark):
    big = 1 << 29
    rows = [(0, 1, [big, 1], 0), (1, 1, [big, 1], 0), (2, 2, [big // 2, 5], 0), (3, 2, [big // 2, 6], 0)]
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA), "vec_id = 0").collect()
    assert [(r.rank, r.negative_id, r.negative_score) for r in found] == [(1, 3, big * big // 2 + 6), (2, 2, big * big // 2 + 5)]


def test_no_rows_and_no_anchors(spark):
    vectors = spark.createDataFrame([(1, 1, [1], 0)], SCHEMA)
    assert hard_negatives(vectors, "false").count() == 0
    assert hard_negatives(vectors.where("false"), "true").count() == 0
