"""Periodic runs against a brute-force search, on texts made up for the tests."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tradeflow.llm.periodic_runs import periodic_runs, run_digests


def brute_force(words: list[str], min_length: int, min_periods: int) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // min_periods + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(min_length, min_periods * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def texts() -> list[str | None]:
    draw = random.Random(5)
    out = [None, "", " \n\t ", "one", "a " * 5, "a " * 6, " a\x0bb" * 4, "é " * 400, "a b" * 900]
    # Runs within runs, and two runs that share words.
    inner = ["a"] * 9 + ["b"] * 8
    out += [" ".join(inner * 5), " ".join(["x", *"ab" * 6, *"bc" * 6]), " ".join((["a"] * 40 + ["b"] * 40) * 6)]
    for _ in range(60):
        words = draw.choices("abc", k=draw.randint(1, 200))
        for _ in range(draw.randint(0, 3)):
            sequence = draw.choices("abcd", k=draw.randint(1, 40))
            at = draw.randint(0, len(words))
            words[at:at] = (sequence * 9)[:draw.randint(1, 9 * len(sequence))]
        out.append(draw.choice([" ", "\n", "  "]).join(words))
    return out


@pytest.mark.parametrize(("min_length", "min_periods"), [(6, 4), (1, 2), (10, 3)])
def test_runs_and_collapsed_text(spark, min_length, min_periods):
    rows = list(enumerate(texts()))
    docs = spark.createDataFrame(rows * 2, "doc_id long, text string").repartition(3)
    found = docs.select("doc_id", periodic_runs("text", min_length=min_length, min_periods=min_periods).alias("x"))
    result = found.collect()
    assert len(result) == 2 * len(rows)
    for r in result:
        words = (dict(rows)[r.doc_id] or "").split()
        expected = brute_force(words, min_length, min_periods)
        gone = {k for start, length, period in expected for k in range(start + period, start + length)}
        assert r.x.n_words == len(words)
        assert [tuple(x) for x in r.x.runs] == expected, r.doc_id
        assert r.x.collapsed == " ".join(w for k, w in enumerate(words) if k not in gone)


def test_digests(spark):
    docs = spark.createDataFrame([(1, "x " + "a b " * 4 + "c " * 8, "old"), (2, None, "old"), (2, "a b", "old")],
                                 "doc_id long, text string, found string")
    rows = {(r.doc_id, r.n_runs): r for r in run_digests(docs).collect()}
    one = rows[1, 2]
    assert one[2:6] == (9, 8, 1, 8000)
    assert one.runs_sha256 == hashlib.sha256(b"1,8,2\n9,8,1\n").hexdigest()
    assert one.collapsed_sha256 == hashlib.sha256(b"x a b c").hexdigest()
    nothing = hashlib.sha256(b"").hexdigest()
    both = run_digests(docs).where("doc_id = 2").collect()
    assert {tuple(r)[:7] for r in both} == {(2, 0, None, None, None, None, nothing)}
    assert {r.collapsed_sha256 for r in both} == {nothing, hashlib.sha256(b"a b").hexdigest()}


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert run_digests(docs).count() == 0
    assert docs.select(F.size(periodic_runs("text")["runs"])).count() == 0
