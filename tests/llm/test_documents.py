"""Document operators against brute-force versions on small texts made up for the tests, odd rows included."""

import itertools
import math
import os
import random
import re

import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

from tests.conftest import tables_dir
from tradeflow.llm import (decontamination, language, near_duplicates, personal_data, quality, repeated_passages,
                           segmentation, token_counts)
from tradeflow.llm.components import smallest_reachable
from tradeflow.llm.tokenizers import piece_model

WORDS = "the of Rain river stone É naïve 12 walk under 日本 light a".split()


def texts(seed: int = 3) -> list[tuple]:
    """Random texts with copies, near copies and shared passages, and null, empty, blank and very long ones."""
    draw = random.Random(seed)
    passage = " ".join(draw.choices(WORDS, k=30))
    out = [None, "", " \n\t", "!!!", "one", "a b", "x" * 5000, " ".join(draw.choices(WORDS, k=9000))]
    for k in range(60):
        words = draw.choices(WORDS, k=draw.randint(1, 120))
        if k % 3 == 0:
            words[len(words) // 2:len(words) // 2] = passage.split()
        out.append(draw.choice(["  ", " ", "\n"]).join(words))
    out += out[8:20] + [out[30] + " more"]
    return list(enumerate(out))


@pytest.fixture(scope="module")
def rows():
    return texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    # A column with the name of a result column must not get in the way.
    return spark.createDataFrame([(i, t, "old") for i, t in rows], "doc_id long, text string, component string"
                                 ).repartition(5)


def test_repeated_passages(docs, rows):
    split = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    first = {}
    for i, words in split.items():
        for k in range(len(words) - 12):
            first.setdefault(tuple(words[k:k + 13]), i)
    for r in repeated_passages.without_repeated_passages(docs).collect():
        words = split[r.id]
        gone = {x for k in range(len(words) - 12) if first[tuple(words[k:k + 13])] < r.id for x in range(k, k + 13)}
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        assert (r.n_words, r.n_removed, bytes(r.kept).decode()) == (len(words), len(gone), kept)


@pytest.mark.parametrize("broadcast_bytes", [1 << 23, 0])
def test_benchmark_hits(spark, docs, rows, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", broadcast_bytes)

    def words_of(text):
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)

    items = [(1, rows[11][1]), (2, "Rain, RIVER"), (3, "..."), (4, None), (5, rows[20][1]), (2, "stone")]
    table = spark.createDataFrame(items, "item_id long, text string")
    windows = {}
    for item, text in items:
        words = words_of(text)
        size = min(10, len(words))
        for k in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[k:k + size]), set()).add(item)
    found = decontamination.with_benchmark_hits(docs, table)
    assert found.columns == [*docs.columns, "benchmark_hits"]
    for r in found.collect():
        words, hits, met = words_of(r.text), set(), set()
        for window, ids in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k:k + len(window)]) == window:
                    hits.update(range(k, k + len(window)))
                    met |= ids
        got = r.benchmark_hits
        assert (got.n_words, got.hits, got["items"]) == (len(words), sorted(hits), sorted(met))
    clean = {r.doc_id for r in found.where(F.size("benchmark_hits.hits") == 0).collect()}
    kept = decontamination.drop_contaminated(docs, table)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == clean != set()


def test_links_are_found_before_they_are_joined(docs, monkeypatch):
    """A task that did both would keep two Python workers in memory."""
    plans = []

    def reachable(links):
        plans.append(links._jdf.queryExecution().executedPlan().toString())
        return smallest_reachable(links)

    monkeypatch.setattr(near_duplicates, "smallest_reachable", reachable)
    near_duplicates.near_duplicate_groups(docs)
    assert len(plans) == 1 and "InArrow" not in plans[0]


def test_near_duplicates(docs, rows):
    prints = {}
    for i, text in rows:
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints[i] = sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))
    group = {i: i for i in prints}
    for _ in prints:
        for a, b in itertools.combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 2:
                group[a] = group[b] = min(group[a], group[b])
    got = {r.id: (r.fingerprint % 2 ** 64, r.component) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert got == {i: (prints[i], group[i]) for i in prints}
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(group.values())


def test_one_row_of_each_group_is_kept(spark):
    rows = [(1, "a b c d")] * 3 + [(2, "a b c d"), (None, "a b c d"), (None, "e f g h"), (None, "e f g h"), (3, "i j k l")]
    kept = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert sorted(map(tuple, kept.collect()), key=str) == [(1, "a b c d"), (3, "i j k l"), (None, "e f g h")]


@pytest.mark.parametrize("group_parts", [1, 8])
def test_tiles_cut_into_parts_lose_no_link(spark, monkeypatch, group_parts):
    monkeypatch.setattr(near_duplicates, "GROUP_PARTS", group_parts)
    draw = random.Random(1)
    base = [draw.getrandbits(63) for _ in range(20)]
    prints = sorted({b ^ (1 << draw.randrange(62)) ^ (1 << draw.randrange(62)) for b in base for _ in range(12)})
    table = spark.createDataFrame(list(enumerate(prints)), "id long, fingerprint long")
    found = smallest_reachable(near_duplicates.fingerprint_links(table, 2, tile_rows=2))
    pairs = [(a, b) for a, b in itertools.combinations(range(len(prints)), 2)
             if (prints[a] ^ prints[b]).bit_count() <= 2]
    whole = smallest_reachable(spark.createDataFrame(pairs, "a long, b long"))
    assert sorted(found.collect()) == sorted(whole.collect()) != []


def test_components_of_a_long_chain_and_a_hub(spark):
    links = [(k, k + 1) for k in range(10, 60)] + [(100, k) for k in range(101, 300)] + [(5, 5), (None, 3)]
    found = smallest_reachable(spark.createDataFrame(links, "a long, b long").repartition(7))
    assert dict(map(tuple, found.collect())) == {**{k: 10 for k in range(11, 61)}, **{k: 100 for k in range(101, 300)}}


def test_token_counts_equal_the_tokenizer(spark, docs):
    model = sentencepiece.SentencePieceProcessor(model_file=piece_model())
    found = docs.select("text", token_counts.token_count(spark, piece_model(), "text").alias("n")).collect()
    assert all(r.n == len(model.encode(r.text or "")) for r in found)


def test_segmentations_are_distinct_and_decode(spark, docs):
    pieces = segmentation.Pieces.load(piece_model())

    def sampled(frame):
        return {r.doc_id: (r.text, r.samples) for r in segmentation.with_samples(frame, pieces, samples=3).collect()}

    found = sampled(docs)
    for text, samples in found.values():
        ids = [tuple(s.ids) for s in samples]
        assert len(set(ids)) == len(ids) and all(s.log_inclusion <= 0 for s in samples)
        assert all(b"".join(pieces.text[i] for i in x).decode().removeprefix(" ") == (text or "") for x in ids)
    rows = segmentation.with_samples(docs, pieces).select("text", "samples", F.explode("samples.ids").alias("ids"))
    back = rows.select("text", "samples", segmentation.decoded(spark, pieces, "ids").alias("back")).collect()
    assert all(r.back == (r.text or "") and all(x.round_trip for x in r.samples) for r in back)
    # The draw depends on the row's key only.
    again = sampled(docs.repartition(2))
    assert all([s.ids for s in found[k][1]] == [s.ids for s in again[k][1]] for k in found)


def test_every_piece_of_a_text_can_be_drawn(spark):
    """Probabilities of segmentations are those of the whole text's lattice, however long its words are."""
    pieces = segmentation.Pieces.load(piece_model())
    known = dict(zip(pieces.ids.tolist(), pieces.probability.tolist(), strict=True))
    chances = {pieces.text[k]: p for k, p in known.items()}
    longest = max(chances, key=len).decode()
    texts = ["日本語の文章には空白がありません" * 9, "https://example.com/" + "path/to/the/page" * 99, f"a{' ' * 15}return",
             f"the {longest.strip()} of", " " * 40, "x"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in segmentation.with_samples(docs, pieces).collect():
        data = b" " + r.text.encode()
        total = [0.0]  # logs of the sums over all segmentations up to each byte
        for end in range(1, len(data) + 1):
            logs = [total[start] + math.log(chances[data[start:end]]) for start in range(max(0, end - pieces.longest), end)
                    if data[start:end] in chances]
            total.append(max(logs) + math.log(sum(math.exp(x - max(logs)) for x in logs)))
        for sample in r.samples:
            assert b"".join(pieces.text[k] for k in sample.ids) == data
            assert sample.log_probability == pytest.approx(sum(math.log(known[k]) for k in sample.ids) - total[-1], abs=1e-6)


def test_long_words_with_equal_polynomial_hashes_stay_apart(spark):
    # The two words' letters change places in the order of Thue and Morse, which no polynomial hash can tell apart.
    word = "".join("ab"[k.bit_count() % 2] for k in range(1024))
    texts = [f"x {word} y", f"x {word.translate({97: 98, 98: 97})} y"]
    rows = segmentation.segmentation_samples(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert rows.where("round_trip").count() == 4


def test_first_segmentation_has_its_probability(spark):
    pieces = segmentation.Pieces.load(piece_model())
    many = spark.range(20000).select("id", F.lit("the").alias("text"))
    first = segmentation.with_samples(many, pieces, key_col="id").select(F.col("samples")[0].alias("x"))
    for r in first.groupBy("x.ids").agg(F.count("*").alias("n"), F.first("x.log_probability").alias("p")).collect():
        assert abs(r.n / 20000 - 2.718281828 ** r.p) < 0.02


def test_personal_data_is_found_and_removed(spark):
    # Made-up personal data.
    near = "ask zyxoria the gardener"
    texts = [f"{near} at zed@mail.example.com number {k} please" for k in range(5)]
    texts += ["call +1 (706) 555-3138 or 10.0.0.256, 10.1.2.3", "card 4111 1111 1111 1111.", "@@@ a@b", None, ""]
    texts += [f"the gardener has a number, please ask him at {k}" for k in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.id: r for r in personal_data.personal_data(docs).collect()}
    assert [tuple(s) for s in found[5].spans] == [("phone", 5, 22), ("ip", 38, 46)]
    assert [s.kind for s in found[6].spans] == ["card"] and not found[7].spans and not found[8].spans
    assert [texts[0][s.start:s.end] for s in found[0].terms if s.kind == personal_data.TERM] == ["zyxoria"]
    clean = {r.doc_id: r.text for r in personal_data.sanitise(docs).collect()}
    assert "zyxoria" not in clean[0] and "[email]" in clean[0] and "gardener" in clean[0]
    assert clean[8] is None and clean[9] == "" and clean[20] == texts[20]


@pytest.mark.parametrize("few_rows", [1 << 18, 0])
def test_disclosing_words_are_removed_wherever_they_stand(spark, monkeypatch, few_rows):
    monkeypatch.setattr(personal_data, "_FEW_ROWS", few_rows)
    draw = random.Random(5)
    # Made-up personal data: the owner's name stands far from the address, and once in a text without it.
    texts = [f"Zyxoria wrote {' '.join(draw.choices(WORDS, k=200))} to zed@mail.example.com" for _ in range(9)]
    texts += ["nobody knows zyxoria here"] + [" ".join(draw.choices(WORDS, k=200)) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in personal_data.sanitise(docs).collect()}
    assert not any("zyxoria" in text.lower() for text in clean.values())
    assert clean[9] == "nobody knows  here" and all(clean[k] == texts[k] for k in range(10, len(texts)))


def test_language_and_quality_on_held_out_documents(spark):
    folder = tables_dir("sf0.01")
    docs, labels = (spark.read.parquet(os.path.join(folder, f"{x}.parquet")) for x in ("documents", "labels"))
    found = language.language_job(spark, folder).join(docs.select("doc_id", "lang"), "doc_id").where("held_out")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.97
    scored = quality.quality_job(spark, folder).join(labels, "doc_id").where("held_out")
    assert scored.agg(F.avg((F.col("quality") == F.col("predicted")).cast("double"))).first()[0] > 0.93


def test_language_of_odd_texts(spark, docs):
    model = language.fit_language_model(docs.select("text", F.lit("xx").alias("lang")))
    found = {r.doc_id: r.x for r in docs.select("doc_id", language.identify_language(spark, model, "text").alias("x")).collect()}
    assert [found[i].language for i in range(5)] == ["und"] * 4 + ["xx"]
    empty = language.fit_language_model(docs.select("text", F.lit(None).cast("string").alias("lang")))
    assert docs.select(language.identify_language(spark, empty, "text")["language"]).distinct().collect() == [("und",)]


def test_empty_tables(spark, docs):
    none = docs.where("false")
    items = none.select(F.col("doc_id").alias("item_id"), "text")
    pieces = segmentation.Pieces.load(piece_model())
    for result in (repeated_passages.without_repeated_passages(none), near_duplicates.near_duplicate_groups(none),
                   decontamination.with_benchmark_hits(none, items), personal_data.sanitise(none),
                   segmentation.with_samples(none, pieces),
                   none.select(quality.document_statistics("text"))):
        assert result.count() == 0
    assert decontamination.drop_contaminated(docs, items).count() == docs.count()
