"""Removal of repeated lines against a brute-force version, and the index after adding and taking out documents."""

import random
from collections import Counter

import numpy as np
import pytest

from tradeflow.llm import repeated_lines
from tradeflow.llm.repeated_lines import CuckooFilter, LineIndex
from tradeflow.sources.tables import run_dir

BLANK = " \t\n\v\f\r"


def key(line: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(BLANK))


def expected(rows, counted, least):
    documents = Counter(x for _, text in counted for x in {key(line) for line in (text or "").split("\n")} if x)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if documents[key(x)] < least]
        out.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(4)
    lines = ["Copyright", " copyright\r", "É", "é", "", "  ", "x" * 3000, "a b", "a  b", "A b\t", " a b"]
    lines += [f"line {k}" for k in range(60)]
    out = [(0, None), (1, ""), (2, "\n\n"), (3, "one\n" * 500)]
    out += [(i, draw.choice(["\n", "\n", "\r\n"]).join(draw.choices(lines, k=draw.randint(1, 12)))) for i in range(4, 120)]
    return out + out[10:14]


@pytest.mark.parametrize("shard_lines", [1 << 18, 5])
def test_add_and_take_out(spark, rows, monkeypatch, shard_lines):
    monkeypatch.setattr(repeated_lines, "SHARD_LINES", shard_lines)
    docs = spark.createDataFrame([(i, t, "old") for i, t in rows], "doc_id long, text string, kept string").repartition(5)
    first, second = docs.where("doc_id % 3 = 0"), docs.where("doc_id % 3 > 0")
    index = LineIndex(spark, run_dir(spark, "line_index"), least_documents=8)

    def result():
        return sorted(map(tuple, index.without_repeated_lines(docs).collect()))

    assert result() == expected(rows, [], 8)
    index.add(first)
    assert result() == expected(rows, [x for x in rows if x[0] % 3 == 0], 8)
    index.add(second)
    assert result() == expected(rows, rows, 8)
    index.take_out(first)
    assert result() == expected(rows, [x for x in rows if x[0] % 3 > 0], 8)
    with pytest.raises(Exception, match="can't be taken out"):
        index.take_out(first)
    index.take_out(second)
    assert result() == expected(rows, [], 8)


def test_no_rows(spark):
    index = LineIndex(spark, run_dir(spark, "line_index"))
    nothing = spark.createDataFrame([], "doc_id long, text string")
    index.add(nothing)
    assert index.without_repeated_lines(nothing).count() == 0


def test_filter_never_misses_a_hash():
    draw = np.random.default_rng(1)
    hashes = draw.integers(0, 1 << 64, 20000, np.uint64)
    held = CuckooFilter.of(hashes[:10000])
    assert held.insert(hashes[10000:12000])
    assert held.holds(hashes[:12000]).all()
    assert held.holds(hashes[12000:]).mean() < 0.01
    held.remove(hashes[:9000])
    assert held.holds(hashes[9000:12000]).all()
    assert held.holds(hashes[:9000]).mean() < 0.01
    held.remove(hashes[9000:12000])
    assert not held.table.any()
