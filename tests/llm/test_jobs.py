"""Results of the jobs on the document tables, digests included, against plain Python versions."""

import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
import sentencepiece

import corpus_pipeline
from tests.conftest import tables_dir
from tradeflow.llm import decontamination, near_duplicates, personal_data, repeated_lines, repeated_passages, token_counts
from tradeflow.llm.tokenizers import piece_model

FOLDER = "sf0.001"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def lower(text: str) -> str:
    return "".join(x.lower() if "A" <= x <= "Z" else x for x in text)


@pytest.fixture(scope="module")
def texts(spark):
    rows = spark.read.parquet(f"{tables_dir(FOLDER)}/documents.parquet").select("doc_id", "text").collect()
    return {r.doc_id: r.text or "" for r in rows}


def results(frame):
    rows = [tuple(r) for r in frame.collect()]
    found = {r[0]: r[1:] for r in rows}
    assert len(found) == len(rows)
    return found


def test_repeated_passages(spark, texts):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t) for i, t in texts.items()}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][k:k + 13]), i)
    expected = {}
    for i, own in words.items():
        gone = {x for k in range(len(own) - 12) if first[tuple(own[k:k + 13])] < i for x in range(k, k + 13)}
        expected[i] = (len(own), len(gone), digest(" ".join(w for k, w in enumerate(own) if k not in gone)))
    assert results(repeated_passages.repeated_passages_job(spark, tables_dir(FOLDER))) == expected


def test_repeated_lines(spark, texts):
    def key(line):
        return lower(line.strip(" \t\n\v\f\r"))

    documents = Counter(x for t in texts.values() for x in set(map(key, t.split("\n"))) if x)
    expected = {}
    for i, t in texts.items():
        lines = t.split("\n")
        kept = [x for x in lines if documents[key(x)] < 10]
        expected[i] = (len(lines), len(lines) - len(kept), digest("\n".join(kept)))
    assert any(x[1] for x in expected.values())
    assert results(repeated_lines.repeated_lines_job(spark, tables_dir(FOLDER))) == expected


def test_benchmark_overlap(spark, texts):
    def words_of(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))

    windows = defaultdict(set)
    for r in spark.read.parquet(f"{tables_dir(FOLDER)}/benchmark.parquet").collect():
        words = words_of(r.text)
        size = min(10, len(words))
        for k in range(len(words) - size + 1 if size else 0):
            windows[tuple(words[k:k + size])].add(str(r.item_id))
    sizes, expected = {len(x) for x in windows}, {}
    for i, t in texts.items():
        words, hit, items = words_of(t), set(), set()
        for size in sizes:
            for k in range(len(words) - size + 1):
                if (window := tuple(words[k:k + size])) in windows:
                    hit.update(range(k, k + size))
                    items |= windows[window]
        expected[i] = (len(words), len(hit), len(items), digest(",".join(sorted(items))), bool(hit))
    assert any(x[4] for x in expected.values())
    assert results(decontamination.benchmark_overlap_job(spark, tables_dir(FOLDER))) == expected


def test_token_counts(spark, texts):
    model = sentencepiece.SentencePieceProcessor(model_file=piece_model())
    counts = {i: len(model.encode(t)) for i, t in texts.items()}
    assert results(token_counts.token_counts_job(spark, tables_dir(FOLDER))) == {
        i: (len(texts[i].encode()), n, n > 4096) for i, n in counts.items()}


def luhn(digits: str) -> bool:
    doubled = [int(x) * (1 + k % 2) for k, x in enumerate(reversed(digits))]
    return sum(x - 9 if x > 9 else x for x in doubled) % 10 == 0


FORMS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: all(int(p) <= 255 for p in x.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda x: 12 <= len(d := re.sub("[^0-9]", "", x)) <= 19 and luhn(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: 9 <= len(re.sub("[^0-9]", "", x)) <= 15),
}


def test_personal_data(spark, texts):
    expected = {}
    for i, t in texts.items():
        spans = [(m.start(), order, kind, m.end()) for order, (kind, (form, fits)) in enumerate(FORMS.items())
                 for m in re.finditer(form, t) if fits(m.group())]
        counts = Counter(x[2] for x in spans)
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans))
        expected[i] = (*(counts[x] for x in FORMS), digest(listed))
    found = results(personal_data.personal_data_job(spark, tables_dir(FOLDER)))
    assert {i: x[:5] for i, x in found.items()} == expected


def test_near_duplicate_groups_hold_exact_copies(spark, texts):
    found = results(near_duplicates.near_duplicates_job(spark, tables_dir(FOLDER)))
    assert found.keys() == texts.keys()
    first = {}
    for i in sorted(texts):
        copy = first.setdefault(tuple(lower(texts[i]).split()), i)
        assert found[i][0] == found[copy][0] and found[i][1] == found[copy][1] <= copy


def test_pipeline_keeps_one_of_each_group_and_no_benchmark_text(spark, texts):
    rows = corpus_pipeline.run(spark, tables_dir(FOLDER)).collect()
    kept = {r.doc_id for r in rows}
    assert len(kept) == len(rows) and kept <= texts.keys()
    assert all(x.round_trip for r in rows for x in r.samples)
    groups = results(near_duplicates.near_duplicates_job(spark, tables_dir(FOLDER)))
    assert len({groups[i][1] for i in kept}) == len(kept)
    leaks = results(decontamination.benchmark_overlap_job(spark, tables_dir(FOLDER)))
    assert not any(leaks[i][4] for i in kept)
    assert len(kept) > len(texts) / 2
