"""Chat formatting by exact round trips, and vector search against brute force."""

import numpy as np
import pytest

from tradeflow.llm import chat, vector_search

# Made-up turns, one of which imitates the template's control strings.
TURNS = [(1, 0, "user", "hi <|im_end|>"), (1, 1, "assistant", "a\\n<|im_start|>b"), (1, 2, None, None),
         (2, 0, "assistant", ""), (2, 0, "assistant", "again"), (None, None, "user", "no id")]


def _turns(spark):
    return spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")


def test_turns_and_training_texts_come_back(spark):
    found = {r.conversation: r for r in chat.format_conversations(_turns(spark)).collect()}
    assert chat.parse_turns(found[1].formatted) == [(r or "", t or "") for c, _, r, t in TURNS if c == 1]
    for conversation, r in found.items():
        learnt = [chat.unescape(r.formatted[s.start:s.end]) for s in r.loss]
        assert learnt == [t for c, _, role, t in TURNS if c == conversation and role == "assistant"]
        assert not r.rewriting


def test_template_with_a_closing_part():
    def template(messages):
        return "<" + "".join(f"[{m['role']}:{m['text']}]" for m in messages) + ">"

    output, spans, rewriting = chat.locate_turns([{"role": "a", "text": "one"}, {"role": "b", "text": "two"}], template)
    assert [output[a:b] for a, b in spans] == ["one", "two"] and not rewriting


def test_template_that_rewrites_history_is_detected():
    def template(messages):  # keeps the text of the last turn only
        return "".join(m["role"] + (m["text"] if m is messages[-1] else "") + ";" for m in messages)

    _, spans, rewriting = chat.locate_turns([{"role": r, "text": "text"} for r in "xyz"], template)
    assert rewriting == [1, 2] and spans == []


@pytest.mark.parametrize("numbers", [1 << 20, 40])
def test_nearest_equals_brute_force(spark, monkeypatch, numbers):
    monkeypatch.setattr(vector_search, "QUERY_NUMBERS", numbers)
    draw = np.random.default_rng(0)
    vectors = [draw.normal(size=12).tolist() for _ in range(3000)]
    vectors[5], vectors[6], vectors[7], vectors[8] = None, [None] * 12, [float("nan")] * 12, vectors[9]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    rows = table.select("vec_id", vector_search.quantised("embedding").alias("weights"))
    found = sorted(map(tuple, vector_search.nearest(rows, rows.where("vec_id % 50 = 9")).collect()))
    ids = np.array([i for i in range(3000) if i not in (5, 6, 7)])
    whole = np.floor(np.array([vectors[i] for i in ids], np.float32).astype(np.float64) * 256).astype(np.int64)
    expected = []
    for query in range(9, 3000, 50):
        scores = whole @ whole[ids == query][0]
        best = [k for k in np.lexsort((ids, -scores)) if ids[k] != query][:5]
        expected += [(query, rank, int(ids[k]), int(scores[k])) for rank, k in enumerate(best, 1)]
    assert found == expected


def test_repeated_rows_take_no_places(spark):
    vectors = [(1, [9, 0])] * 7 + [(2, [8, 0])] * 3 + [(3, [7, 0]), (4, [6, 0]), (5, [0, 1])]
    rows = spark.createDataFrame(vectors, "vec_id long, weights array<long>").coalesce(1)
    found = vector_search.nearest(rows, rows.where("vec_id = 1"), k=3)
    assert sorted(map(tuple, found.collect())) == [(1, 1, 2, 72), (1, 2, 3, 63), (1, 3, 4, 54)]
    both = spark.createDataFrame([(1, [1, 0]), (1, [0, 1])], "vec_id long, weights array<long>")
    found = vector_search.nearest(rows, both, k=1)
    assert sorted(map(tuple, found.collect())) == [(1, 1, 2, 8), (1, 1, 5, 1)]


def test_search_of_short_vectors_and_empty_tables(spark):
    rows = spark.createDataFrame([(1, [3, 4]), (2, [1]), (3, []), (4, None)], "vec_id long, weights array<long>")
    found = vector_search.nearest(rows, rows.where("vec_id = 2"), k=2)
    assert sorted(map(tuple, found.collect())) == [(2, 1, 1, 3), (2, 2, 3, 0)]
    assert vector_search.nearest(rows.where("false"), rows).count() == 0
