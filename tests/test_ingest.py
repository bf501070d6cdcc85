"""Raw-line parsing, validation, profiling and type inference against a plain-Python version."""

import re

import pyarrow.parquet as pq
import pytest

from tests.conftest import assert_same_rows, tables_dir
from tradeflow.plans import ingest
from tradeflow.sources.rawlines import read_lines

HEADER = "exchange,symbol,timestamp,local_timestamp,id,side,price,amount"
INT = re.compile(r"[+-]?[0-9]+")
NUM = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def clean(line):
    if line.endswith("\r"):
        line = line[:-1]
    if line.startswith("﻿"):
        line = line[1:]
    return line


def unq(f):
    return f[1:-1] if len(f) >= 2 and f.startswith('"') and f.endswith('"') else f


def as_int(v):
    if v is None or not INT.fullmatch(v):
        return None
    n = int(v)
    return n if -2**63 <= n < 2**63 else None


def as_num(v):
    return float(v) if v is not None and NUM.fullmatch(v) else None


def reason(c):
    fields = c.split(",")
    if len(fields) != 8:
        return "field_count"
    v = [unq(f) or None for f in fields]
    if v[2] is None:
        return "missing_timestamp"
    if (v[2] is not None and as_int(v[2]) is None) or (v[3] is not None and as_int(v[3]) is None) or \
            (v[6] is not None and as_num(v[6]) is None) or (v[7] is not None and as_num(v[7]) is None):
        return "bad_number"
    return "ok"


def lines_of(folder):
    rows = pq.read_table(f"{tables_dir(folder)}/trade_csv_lines.parquet").to_pylist()
    return list({(r["file_key"], r["line_no"]): r for r in rows}.values())


def expected_parse(rows):
    out = []
    for r in rows:
        c = clean(r["line"])
        if c in ("", HEADER):
            continue
        fields = c.split(",")
        if len(fields) != 8:
            continue
        v = [unq(f) or None for f in fields]
        ts = as_int(v[2])
        import datetime as dt
        t = None if ts is None else dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=ts - ts % 1000)
        out.append((r["file_key"], r["line_no"], v[0], v[1], ts, as_int(v[3]), v[4], v[5], as_num(v[6]),
                    as_num(v[7]), t))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ingest_matches_python(spark, folder):
    got = ingest.ingest_trades_job(spark, tables_dir(folder))
    assert got.columns == ingest.STAGED_COLUMNS
    assert_same_rows(got, expected_parse(lines_of(folder)), key_len=2)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_quarantine_matches_python(spark, folder):
    rows = lines_of(folder)
    exp = [(r["file_key"], r["line_no"], r["line"], reason(clean(r["line"]))) for r in rows
           if clean(r["line"]) not in ("", HEADER) and reason(clean(r["line"])) != "ok"]
    assert_same_rows(ingest.validate_trade_files_job(spark, tables_dir(folder)), exp)
    summary = {}
    for r in rows:
        c = clean(r["line"])
        if c in ("", HEADER):
            continue
        k = (r["file_key"], reason(c))
        n, first = summary.get(k, (0, None))
        summary[k] = (n + 1, r["line_no"] if first is None else min(first, r["line_no"]))
    assert_same_rows(ingest.quarantine_summary_job(spark, tables_dir(folder)),
                     [(k[0], k[1], n, f) for k, (n, f) in summary.items()])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_raw_profile_matches_python(spark, folder):
    prof = {}
    for r in lines_of(folder):
        p = prof.setdefault(r["file_key"], [0, 0, 0, 0, 0, 0, False, False])
        c = clean(r["line"])
        p[0] += 1
        p[1] += c == HEADER
        p[2] += c == ""
        data = c not in ("", HEADER)
        p[3] += data
        p[4] += data and len(c.split(",")) != 8
        p[5] += r["line"].endswith("\r")
        p[6] = p[6] or (r["line_no"] == 1 and r["line"].startswith("﻿"))
        p[7] = p[7] or (data and any(len(f) >= 2 and f[0] == '"' and f[-1] == '"' for f in c.split(",")))
    exp = [(k, *v) for k, v in prof.items()]
    assert_same_rows(ingest.raw_file_profile_job(spark, tables_dir(folder)), exp)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_inferred_types_match_python(spark, folder):
    cols = HEADER.split(",")
    seen = [[] for _ in cols]
    for r in lines_of(folder):
        c = clean(r["line"])
        if c in ("", HEADER) or len(c.split(",")) != 8:
            continue
        for i, f in enumerate(c.split(",")):
            v = unq(f)
            if v != "":
                seen[i].append(v)
    exp = []
    for i, vals in enumerate(seen):
        if not vals:
            kind = "string"
        elif all(as_int(v) is not None for v in vals):
            kind = "bigint"
        elif all(NUM.fullmatch(v) for v in vals):
            kind = "double"
        else:
            kind = "string"
        exp.append((i + 1, cols[i], kind))
    assert_same_rows(ingest.scan_csv_inferred_job(spark, tables_dir(folder)), exp)


def test_read_lines_numbers_each_file(spark, tmp_path):
    import gzip
    # Made-up raw file content for the test: CRLF endings, a blank line, a BOM.
    a = tmp_path / "a.csv"
    a.write_bytes(b"\xef\xbb\xbfh1,h2\r\nx,1\r\n\r\ny,2\n")
    with gzip.open(tmp_path / "b.csv.gz", "wb") as f:
        f.write(b"h1,h2\nz,3\n")
    got = sorted((r.file_key.rsplit("/", 1)[-1], r.line_no, r.line) for r in read_lines(spark, str(tmp_path)).collect())
    assert got == [("a.csv", 1, "h1,h2\r"), ("a.csv", 2, "x,1\r"), ("a.csv", 3, "\r"), ("a.csv", 4, "y,2"),
                   ("b.csv.gz", 1, "h1,h2"), ("b.csv.gz", 2, "z,3")]


def test_read_lines_across_many_splits(spark, tmp_path):
    # Made-up file content for the test: numbered lines, some blank, CRLF endings.
    lines = [f"row-{i:05d}," + "x" * (i % 37) + ("\r" if i % 5 == 0 else "") if i % 11 else "" for i in range(1, 3001)]
    (tmp_path / "big.csv").write_text("\n".join(lines) + "\n")
    (tmp_path / "small.csv").write_text("a\nb\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    big = sorted((r.line_no, r.line) for r in got if r.file_key.endswith("big.csv"))
    assert big == list(enumerate(lines, start=1))
    small = sorted((r.line_no, r.line) for r in got if r.file_key.endswith("small.csv"))
    assert small == [(1, "a"), (2, "b")]


SQL_CASES = {
    "ingest_trades": (ingest.ingest_trades_job, ingest.INGEST_TRADES_SQL, 2),
    "validate_trade_files": (ingest.validate_trade_files_job, ingest.VALIDATE_TRADE_FILES_SQL, 2),
    "quarantine_summary": (ingest.quarantine_summary_job, ingest.QUARANTINE_SUMMARY_SQL, 2),
    "raw_file_profile": (ingest.raw_file_profile_job, ingest.RAW_FILE_PROFILE_SQL, 1),
    "scan_csv_inferred": (ingest.scan_csv_inferred_job, ingest.SCAN_CSV_INFERRED_SQL, 1),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL_CASES))
def test_raw_line_jobs_match_sql(spark, name, folder):
    from tests.conftest import duck
    job, sql, key = SQL_CASES[name]
    d = tables_dir(folder)
    assert_same_rows(job(spark, d), duck(sql, d), key_len=key)


def test_one_staged_file_per_source_file_and_all_outputs(spark, tmp_path):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        lines = ingest.line_table(spark, tables_dir("sf0.001"))
        ingest.validate_trade_files(lines, str(tmp_path / "out"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    rows = lines_of("sf0.001")
    good = [r for r in rows if clean(r["line"]) not in ("", HEADER) and reason(clean(r["line"])) == "ok"]
    files = list((tmp_path / "out" / "trades").glob("*/*.csv"))
    assert len(files) == len({r["file_key"] for r in good})
    assert_same_rows(ingest.read_staged(spark, str(tmp_path / "out" / "trades")), expected_parse(good), key_len=2)
    counts = {r.file_key: (r.good_lines, r.bad_lines) for r in spark.read.parquet(str(tmp_path / "out" / "line_counts")).collect()}
    for key in {r["file_key"] for r in rows}:
        reasons = [reason(clean(r["line"])) for r in rows
                   if r["file_key"] == key and clean(r["line"]) not in ("", HEADER)]
        assert counts.get(key, (0, 0)) == (reasons.count("ok"), len(reasons) - reasons.count("ok"))
