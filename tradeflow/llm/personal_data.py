"""Personal data: find it by its form, and find the words of the same documents that give it away."""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.sources.tables import shared_dir, table

KINDS = ["email", "ip", "card", "phone"]
# Kinds of the words that disclose personal data: those to remove and those to replace by their shape.
TERM, SHAPE = "term", "shape"

_MAIL_NAME = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_MAIL_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match that starts within a run of digits would also start at the run's beginning.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]")
_WORD = re.compile(r"\w+")

# Words on either side of a word by which copies of a passage are told.
_BESIDE = 8
# Tables of up to this many rows are sent to all tasks.
_FEW_ROWS = 1 << 18
# Words that a task hands on at a time.
_BATCH_ROWS = 1 << 16

Span = tuple[str, int, int]


def _emails(text: str) -> Iterator[Span]:
    end = 0
    at = text.find("@")
    while at >= 0:
        name = text[end:at]
        start = end + len(name.rstrip(_MAIL_NAME))
        host = _MAIL_HOST.match(text, at) if start < at else None
        if host:
            yield "email", start, host.end()
        end = host.end() if host else at + 1  # a name can't reach back beyond an @
        at = text.find("@", end)


def _passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(x), 10)) for x in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def find_personal_data(text: str) -> list[Span]:
    """E-mail and IP addresses, card and phone numbers: kind, start and end, by start."""
    found = list(_emails(text))
    if _DIGITS.search(text):
        for match in _IP.finditer(text):
            if all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) < 256 for part in match[0].split(".")):
                found.append(("ip", *match.span()))
        for match in _CARD.finditer(text):
            if match.end() - match.start() >= 12:
                digits = match[0].replace(" ", "").replace("-", "")
                if 12 <= len(digits) <= 19 and _passes_luhn(digits):
                    found.append(("card", *match.span()))
        if "+" in text:
            for match in _PHONE.finditer(text):
                if 9 <= len(_DIGITS.findall(match[0])) <= 15:
                    found.append(("phone", *match.span()))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def _words(text: str, spans: list[Span]) -> Iterator[re.Match]:
    """Words that have no letter in personal data."""
    covered = at = 0
    for word in _WORD.finditer(text):
        while at < len(spans) and spans[at][1] < word.end():
            covered = max(covered, spans[at][2])
            at += 1
        if covered <= word.start():
            yield word


def _evidence(text: str, spans: list[Span]) -> tuple[list[str], dict[str, int]]:
    """All values of a text, and all other words with a checksum of their surroundings wherever they stand."""
    values = {f"{kind}:{re.sub('[ ().-]', '', text[start:end]) if kind in ('card', 'phone') else text[start:end].lower()}"
              for kind, start, end in spans}
    names = [x[0].lower() for x in _words(text, spans)]
    terms: dict[str, int] = {}
    for k, name in enumerate(names):
        terms[name] = terms.get(name, 0) + crc32(" ".join(names[max(0, k - _BESIDE):k + _BESIDE + 1]).encode())
    return sorted(values), terms


def _row_key(id_col: str, text_col: str) -> Column:
    """Tells rows apart by their id and a checksum of id and text; repeated rows have one key."""
    return F.concat_ws(":", F.xxhash64(id_col, text_col), F.col(id_col).cast("string"))


_SPANS = "array<struct<kind:string,start:int,end:int>>"
_FOUND = f"struct<spans:{_SPANS},values:array<string>,terms:map<string,bigint>>"
_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
_PLACES = pa.map_(pa.string(), pa.int64())


def _scan(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for column in columns:
        spans, values, terms = [], [], []
        for text in column:
            text = text.as_py() or ""
            found = find_personal_data(text)
            spans.append([dict(zip(("kind", "start", "end"), x, strict=True)) for x in found])
            beside = _evidence(text, found) if found else ([], {})
            values.append(beside[0])
            terms.append(list(beside[1].items()))
        yield pa.StructArray.from_arrays([pa.array(spans, pa.list_(_SPAN)), pa.array(values, pa.list_(pa.string())),
                                          pa.array(terms, _PLACES)], ["spans", "values", "terms"])


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of a batch each word occurs outside personal data."""
    for batch in batches:
        counts: dict[str, int] = {}
        for text in batch.column(0):
            text = text.as_py() or ""
            spans = find_personal_data(text)
            words = {x[0] for x in _words(text, spans)} if spans else set(_WORD.findall(text))
            for term in set(map(str.lower, words)):
                counts[term] = counts.get(term, 0) + 1
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                                         ["term", "n"])


def _occurrences(wanted: Broadcast | None):
    """Where the wanted words, or all words, stand outside personal data."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        some = wanted.value if wanted else None
        for batch in batches:
            rows = []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                text = text.as_py() or ""
                if some is not None and some.isdisjoint(map(str.lower, _WORD.findall(text))):
                    continue
                rows += [(key, term, x.start(), x.end()) for x in _words(text, find_personal_data(text))
                         if (term := x[0].lower()) and (some is None or term in some)]
                if len(rows) >= _BATCH_ROWS:
                    yield _occurrence_batch(rows)
                    rows = []
            if rows:
                yield _occurrence_batch(rows)
    return find


def _occurrence_batch(rows: list[tuple[str, str, int, int]]) -> pa.RecordBatch:
    types = [pa.string(), pa.string(), pa.int32(), pa.int32()]
    return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), types, strict=True)],
                                      ["key", "term", "start", "end"])


def disclosing_terms(found: DataFrame, texts: DataFrame, support: int) -> DataFrame:
    """``value``, ``term`` and ``disclosed``: the share of the value's information that the term gives away.

    The information of a value is -log2 of the share of documents that have it.  A term gives away the pointwise mutual
    information between the two, wherever they stand in a document: all of it if the value stands in every document with
    the term.  Pairs whose term has fewer than ``support`` different surroundings are no evidence; copies of a passage
    count as one.
    """
    documents = float(found.count())
    held = found.where(F.size("values") > 0).select(F.explode("values").alias("value"), "terms")
    # A value in fewer documents has no pair with enough support.
    values = held.groupBy("value").agg(F.count("*").alias("with_value")).where(F.col("with_value") >= support).checkpoint()
    few = values.count() <= _FEW_ROWS
    pairs = (held.join(F.broadcast(values.select("value")) if few else values.select("value"), "value")
             .select("value", F.explode("terms").alias("term", "place"))
             .groupBy("value", "term", "place").agg(F.count("*").alias("n"))
             .groupBy("value", "term").agg(F.sum("n").alias("both"), F.count("*").alias("places"))
             .where(F.col("places") >= support))
    terms = (texts.mapInArrow(_count_terms, "term string, n bigint").groupBy("term")
             .agg(F.sum("n").alias("with_term")))
    information = F.log2(F.lit(documents) / F.col("with_value"))
    shared = F.log2(F.col("both") * documents / (F.col("with_value") * F.col("with_term")))
    return (pairs.join(F.broadcast(values) if few else values, "value").join(terms, "term").where(information > 0)
            .select("value", "term", (shared / information).alias("disclosed")))


def personal_data(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", support: int = 3,
                  generalise_at: float = 0.6, remove_at: float = 0.9) -> DataFrame:
    """One row per document: ``id``, ``key``, ``spans`` of personal data and ``terms`` that disclose it.

    Spans have a kind, a start and an end in code points.  A word that gives away at least the share ``remove_at`` of some
    personal data's information is a ``term`` to remove; from ``generalise_at`` on it is one to replace by its ``shape``.
    Such words are listed wherever they stand, also in documents without the data.  ``key`` holds the id and a checksum of the row.
    Null texts count as empty; repeated rows get equal results.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    key = _row_key(id_col, text_col).alias("key")
    found = docs.select(F.col(id_col).alias("id"), key, F.arrow_udf(_scan, _FOUND)(text_col).alias("found")).select(
        "id", "key", "found.*").checkpoint()
    strong = (disclosing_terms(found, docs.select(text_col), support).where(F.col("disclosed") >= generalise_at)
              .groupBy("term").agg(F.max("disclosed").alias("disclosed")).checkpoint())
    wanted = None
    if strong.count() <= _FEW_ROWS:
        wanted = spark.sparkContext.broadcast(frozenset(x.term for x in strong.select("term").collect()))
    span = F.struct(F.when(F.col("disclosed") >= remove_at, TERM).otherwise(SHAPE).alias("kind"), "start", "end")
    terms = (docs.select(key, text_col).mapInArrow(_occurrences(wanted), "key string, term string, start int, end int")
             .join(F.broadcast(strong) if wanted else strong, "term")
             .groupBy("key").agg(F.sort_array(F.collect_set(span)).alias("terms")))
    return (found.select("id", "key", "spans").join(terms, "key", "left")
            .withColumn("terms", F.coalesce("terms", F.array().cast(_SPANS))))


def _replacement(kind: str, text: str) -> str:
    if kind == SHAPE:
        return re.sub(r"\d", "0", re.sub(r"[^\W\d_]", "x", text))
    return "" if kind == TERM else f"[{kind}]"


def _replaced(pairs: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for texts, spans in pairs:
        out = []
        for text, found in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
            if not found:
                out.append(text)
                continue
            parts, end = [], 0
            for span in sorted(found, key=lambda x: (x["start"], -x["end"])):
                if span["start"] < end:  # what overlaps an earlier span goes with it
                    end = max(end, span["end"])
                    continue
                parts += [text[end:span["start"]], _replacement(span["kind"], text[span["start"]:span["end"]])]
                end = span["end"]
            out.append("".join([*parts, text[end:]]))
        yield pa.array(out, pa.string())


def sanitise(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """Documents with personal data replaced by its kind, and disclosing words removed or replaced by their shape."""
    found = personal_data(docs, id_col=id_col, text_col=text_col, **options)
    spans = (found.select(F.col("key").alias("__key"), F.concat("spans", "terms").alias("__spans"))
             .where(F.size("__spans") > 0).dropDuplicates(["__key"]))
    joined = docs.withColumn("__key", _row_key(id_col, text_col)).join(spans, "__key", "left")
    return joined.withColumn(text_col, F.when(F.col("__spans").isNull(), F.col(text_col)).otherwise(
        F.arrow_udf(_replaced, "string")(text_col, "__spans"))).select(docs.columns)


def _listed(spans: Column) -> Column:
    order = F.array(*[F.lit(x) for x in (*KINDS, TERM, SHAPE)])
    ranked = F.array_sort(F.transform(spans, lambda x: F.struct(
        x.start.alias("start"), F.array_position(order, x.kind).alias("rank"), x.end.alias("end"), x.kind.alias("kind"))))
    return F.array_join(F.transform(ranked, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")


def personal_data_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: personal data by kind, a digest of where it stands, and all spans with the disclosing words."""
    kinds = F.transform("spans", lambda x: x.kind)
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return personal_data(table(spark, sf_dir, "documents")).select(
        F.col("id").alias("doc_id"), *counts, F.sha2(_listed(F.col("spans")), 256).alias("base_sha256"),
        _listed(F.concat("spans", "terms")).alias("spans"))
