"""Remove lines that stand in many documents, with an index that documents can be added to and taken out of again.

The index is cut into shards by the lines' digests.  Each shard has an exact table of how many documents hold each line,
and a cuckoo filter of the lines that are held by enough documents to be removed.  A line is first looked up in the small
filter, which rules out nearly all lines; the table decides on the rest.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.textarrays import mixed, slices
from tradeflow.sources import versioned
from tradeflow.sources.tables import run_dir, shared_dir, table

# Lines that one shard is meant to hold.
SHARD_LINES = 1 << 18
# Slices of text that look up their lines together, each line once.
_BUNDLE = 32
# Two lines with one digest of this many bytes aren't to be expected in any corpus.
_DIGEST = 16
# Slots of a bucket, and turns after which a filter counts as full.
_SLOTS = 4
_TURNS = 500

_PACKET = "bundle bigint, ids binary, n_lines binary, text binary"
_LINES = "bundle bigint, shard int, digests binary, documents binary"
_SHARD = "shards int, shard int, filter binary, digests binary, documents binary"
_RESULT = "id bigint, n_lines bigint, n_dropped bigint, kept string"


class CuckooFilter:
    """A set of 64-bit hashes in two bytes each: no hash in it is ever missed, few others are taken for one in it.

    Each hash has a fingerprint and two buckets of four slots, and each bucket follows from the other and the fingerprint.
    So fingerprints can move between their buckets to make room, and can be removed again.
    """

    def __init__(self, table: np.ndarray):
        self.table = table

    @classmethod
    def of(cls, hashes: np.ndarray) -> CuckooFilter:
        """A filter with room for twice as many hashes."""
        buckets = 1 << max(1, (len(hashes) * 2 // _SLOTS).bit_length())
        while True:
            made = cls(np.zeros((buckets, _SLOTS), np.uint16))
            if made.insert(hashes):
                return made
            buckets *= 2

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        print_ = (hashes >> np.uint64(48)).astype(np.uint16)
        return np.maximum(print_, 1), (hashes % np.uint64(len(self.table))).astype(np.int64)

    def _other(self, bucket: np.ndarray, print_: np.ndarray) -> np.ndarray:
        return bucket ^ (mixed(print_.astype(np.uint64)) % np.uint64(len(self.table))).astype(np.int64)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        """Which of the hashes may be in the set."""
        print_, bucket = self._places(hashes)
        return ((self.table[bucket] == print_[:, None]) | (self.table[self._other(bucket, print_)] == print_[:, None])
                ).any(axis=1)

    def insert(self, hashes: np.ndarray) -> bool:
        """Add hashes; false if there is no room, and the filter has to be made anew from its table."""
        print_, bucket = self._places(hashes)
        for turn in range(_TURNS):
            if not len(print_):
                return True
            # One newcomer for each bucket at a time takes a free slot, or else pushes out what another slot holds.
            _, first = np.unique(bucket, return_index=True)
            row = self.table[bucket[first]]
            slot = np.where((row == 0).any(axis=1), (row == 0).argmax(axis=1), turn % _SLOTS)
            out = row[np.arange(len(first)), slot]
            self.table[bucket[first], slot] = print_[first]
            moved = out > 0
            wait = np.ones(len(print_), np.bool_)
            wait[first] = False
            print_, bucket = (np.concatenate([print_[wait], out[moved]]),
                              np.concatenate([bucket[wait], self._other(bucket[first][moved], out[moved])]))
        return not len(print_)

    def remove(self, hashes: np.ndarray) -> None:
        """Take out hashes that were inserted before."""
        print_, bucket = self._places(hashes)
        other = self._other(bucket, print_)
        pair = np.minimum(bucket, other) << 16 | print_
        while len(pair):
            # Hashes with the same fingerprint and buckets take out one fingerprint each.
            _, first = np.unique(pair, return_index=True)
            left = first
            for place in (bucket, other):
                hit = self.table[place[left]] == print_[left, None]
                found = hit.any(axis=1)
                self.table[place[left][found], hit[found].argmax(axis=1)] = 0
                left = left[~found]
            wait = np.ones(len(pair), np.bool_)
            wait[first] = False
            print_, bucket, other, pair = (x[wait] for x in (print_, bucket, other, pair))


def _digest(line: bytes) -> bytes:
    """What tells lines apart: not their case (A to Z) nor white space at their ends.  Blank lines have none."""
    key = line.strip().lower()
    return blake2b(key, digest_size=_DIGEST).digest() if key else b""


def _split(packet: pa.Scalar) -> list[bytes]:
    return zstandard.decompress(packet.as_py()).split(b"\n")


def _packets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents in packets of bounded size, numbered by bundles."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        ids, at = batch.column(0).to_numpy(), 0
        for part in slices(batch.column(1)):
            texts = part.to_pylist()
            counts = np.array([x.count(b"\n") + 1 for x in texts], np.int64)
            row = [number // _BUNDLE, ids[at:at + len(part)].tobytes(), counts.tobytes(),
                   zstandard.compress(b"\n".join(texts), 1)]
            at, number = at + len(part), number + 1
            yield pa.RecordBatch.from_arrays(
                [pa.array([row[0]]), *(pa.array([x], pa.binary()) for x in row[1:])], ["bundle", "ids", "n_lines", "text"])


def _lines(shards: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each bundle's lines by shard: digests, and how many documents of the bundle hold each."""
    def rows(bundle: int, documents: Counter[bytes]) -> pa.RecordBatch:
        documents.pop(b"", None)
        digests = np.frombuffer(b"".join(documents), np.uint64).reshape(-1, 2)
        shard = (digests[:, 1] % np.uint64(shards)).astype(np.int32)
        order = np.argsort(shard, kind="stable")
        digests, counts = digests[order], np.fromiter(documents.values(), np.int64, len(documents))[order]
        cuts = np.flatnonzero(np.diff(shard[order], prepend=-1, append=-1)) if len(order) else np.zeros(1, np.int64)
        spans = list(zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True))
        return pa.RecordBatch.from_arrays(
            [pa.array([bundle] * len(spans), pa.int64()), pa.array(shard[order][cuts[:-1]]),
             pa.array([digests[a:b].tobytes() for a, b in spans], pa.binary()),
             pa.array([counts[a:b].tobytes() for a, b in spans], pa.binary())], ["bundle", "shard", "digests", "documents"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle, documents = None, Counter()
        for batch in batches:
            for number, sizes, text in zip(*(batch.column(k) for k in (0, 2, 3)), strict=True):
                if number.as_py() != bundle:
                    if documents:
                        yield rows(bundle, documents)
                    bundle, documents = number.as_py(), Counter()
                digests, at = list(map(_digest, _split(text))), 0
                for size in np.frombuffer(sizes.as_py(), np.int64).tolist():
                    documents.update(set(digests[at:at + size]))
                    at += size
        if documents:
            yield rows(bundle, documents)
    return count


def _numbers(column: pa.ChunkedArray, kind: type, width: int = 1) -> np.ndarray:
    return np.frombuffer(b"".join(x.as_py() for x in column), kind).reshape(-1, width)


def _each(digests: bytes) -> list[bytes]:
    return [digests[k:k + _DIGEST] for k in range(0, len(digests), _DIGEST)]


def _shard_row(shards: int, shard: int, held: CuckooFilter, digests: np.ndarray, documents: np.ndarray) -> list[pa.Array]:
    return [pa.array([shards], pa.int32()), pa.array([shard], pa.int32()), pa.array([held.table.tobytes()], pa.binary()),
            pa.array([digests.tobytes()], pa.binary()), pa.array([documents.tobytes()], pa.binary())]


def _update(shards: int, sign: int, least: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """A shard after documents were added (sign 1) or taken out (-1)."""
    def update(changes: pa.Table, state: pa.Table) -> pa.Table:
        digests = np.concatenate([_numbers(x.column("digests"), np.uint64, 2) for x in (state, changes)])
        known, change = (_numbers(x.column("documents"), np.int64) for x in (state, changes))
        documents = np.concatenate([np.repeat(known, 2, axis=1), change * [0, sign]])
        order = np.lexsort((digests[:, 1], digests[:, 0]))
        digests, documents = digests[order], documents[order]
        first = np.flatnonzero(np.append(True, (digests[1:] != digests[:-1]).any(axis=1))[:len(digests)])
        digests = digests[first]
        before, after = np.add.reduceat(documents, first, axis=0).T if len(first) else documents.T
        if (after < 0).any():
            raise ValueError("documents can't be taken out of an index that doesn't hold them")
        held = CuckooFilter(_numbers(state.column("filter"), np.uint16, _SLOTS).copy())
        if len(held.table):
            held.remove(digests[(before >= least) & (after < least), 0])
        if not len(held.table) or not held.insert(digests[(before < least) & (after >= least), 0]):
            held = CuckooFilter.of(digests[after >= least, 0])
        shard = (changes if len(changes) else state).column("shard")[0].as_py()
        return pa.table(_shard_row(shards, shard, held, digests[after > 0], after[after > 0]),
                        ["shards", "shard", "filter", "digests", "documents"])
    return update


def _divide(shards: int, least: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cut shards into smaller ones; their new number is a multiple of the old one."""
    def divide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                digests = np.frombuffer(batch.column("digests")[k].as_py(), np.uint64).reshape(-1, 2)
                documents = np.frombuffer(batch.column("documents")[k].as_py(), np.int64)
                own = (digests[:, 1] % np.uint64(shards)).astype(np.int64)
                for shard in range(batch.column("shard")[k].as_py(), shards, batch.column("shards")[k].as_py()):
                    part = own == shard
                    held = CuckooFilter.of(digests[part & (documents >= least), 0])
                    yield pa.RecordBatch.from_arrays(_shard_row(shards, shard, held, digests[part], documents[part]),
                                                     batch.schema.names)
    return divide


def _look_up(least: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """For each bundle the digests of its lines that enough documents hold."""
    def look_up(lines: pa.Table, state: pa.Table) -> pa.Table:
        bundles, found = [], []
        if len(state) and len(lines):
            held = CuckooFilter(_numbers(state.column("filter"), np.uint16, _SLOTS))
            many = _numbers(state.column("documents"), np.int64)[:, 0] >= least
            repeated = set(_each(_numbers(state.column("digests"), np.uint64, 2)[many].tobytes()))
            for bundle, asked in zip(lines.column("bundle").to_pylist(), lines.column("digests"), strict=True):
                asked = np.frombuffer(asked.as_py(), np.uint64).reshape(-1, 2)
                likely = _each(asked[held.holds(asked[:, 0])].tobytes())
                found.append(b"".join(filter(repeated.__contains__, likely)))
                bundles.append(bundle)
        answers = pa.table({"bundle": pa.array(bundles, pa.int64()), "digests": pa.array(found, pa.binary())})
        return answers.filter(pc.greater(pc.binary_length(answers.column("digests")), 0))
    return look_up


def _remove(packets: pa.Table, answers: pa.Table) -> pa.Table:
    """A bundle's documents without the lines found."""
    repeated = {x for found in answers.column("digests") for x in _each(found.as_py())}
    ids, counts, dropped, kept = [], [], [], []
    for own, sizes, text in zip(*(packets.column(k) for k in ("ids", "n_lines", "text")), strict=True):
        lines, at = _split(text), 0
        ids.append(np.frombuffer(own.as_py(), np.int64))
        counts.append(np.frombuffer(sizes.as_py(), np.int64))
        for size in counts[-1].tolist():
            left = [x for x in lines[at:at + size] if _digest(x) not in repeated]
            at += size
            dropped.append(size - len(left))
            kept.append(b"\n".join(left))
    return pa.table({"id": np.concatenate(ids), "n_lines": np.concatenate(counts), "n_dropped": pa.array(dropped, pa.int64()),
                     "kept": pa.array(kept, pa.binary()).cast(pa.string())})


class LineIndex:
    """How many documents hold each line, kept in a folder; every change writes a new version of it.

    Lines are equal if they differ only in the case of A to Z or in ASCII white space at their ends.  Each row is a
    document and counts once for each of its lines, however often it has it.  Blank lines don't count.
    """

    def __init__(self, spark: SparkSession, folder: str, *, least_documents: int = 10):
        self.spark, self.folder, self.least = spark, folder, least_documents
        shared_dir(spark)

    def _state(self) -> tuple[DataFrame, int]:
        """The latest version, and its number of shards (0: there is no version)."""
        latest = versioned.latest(self.spark, self.folder)
        rows = self.spark.read.parquet(latest) if latest else self.spark.createDataFrame([], _SHARD)
        return rows, rows.agg(F.coalesce(F.max("shards"), F.lit(0))).first()[0]

    def add(self, docs: DataFrame, *, text_col: str = "text") -> None:
        """Count the lines of new documents.  Adding a document twice counts it twice."""
        self._change(docs, text_col, 1)

    def take_out(self, docs: DataFrame, *, text_col: str = "text") -> None:
        """Undo the adding of documents, given with their texts as they were.

        If the index doesn't hold their lines, the job fails and the index stays as it was.
        """
        self._change(docs, text_col, -1)

    def _change(self, docs: DataFrame, text_col: str, sign: int) -> None:
        packets = docs.select(F.lit(0).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text")
                              ).mapInArrow(_packets, _PACKET)
        state, shards = self._state()
        least = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        lines = (state.agg(F.sum(F.octet_length("digests"))).first()[0] or 0) // _DIGEST
        if sign > 0:
            # All lines could be new ones.
            lines += docs.agg(F.sum(_line_count(text_col))).first()[0] or 0
        if not shards:
            shards = max(least, -(-lines // SHARD_LINES))
        elif sign > 0 and lines > 2 * shards * SHARD_LINES:
            shards *= -(-lines // (shards * SHARD_LINES))
            state = state.mapInArrow(_divide(shards, self.least), _SHARD)
        changes = packets.mapInArrow(_lines(shards), _LINES)
        versioned.write_next(changes.groupBy("shard").cogroup(state.groupBy("shard")).applyInArrow(
            _update(shards, sign, self.least), _SHARD), self.folder)

    def without_repeated_lines(self, docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """Documents without the lines that, by this index, ``least_documents`` or more documents hold.

        Returns ``id``, ``n_lines``, ``n_dropped`` and ``kept``, the remaining lines joined by line feeds.  The documents
        needn't be in the index.  A null or empty text is one blank line, and blank lines stay.  Rows without an id are left
        out; rows that share one have a result each.
        """
        rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"),
                                                            F.col(text_col).cast("binary").alias("text"))
        packets = rows.mapInArrow(_packets, _PACKET).checkpoint()
        state, shards = self._state()
        lines = packets.mapInArrow(_lines(max(1, shards)), _LINES)
        answers = lines.groupBy("shard").cogroup(state.groupBy("shard")).applyInArrow(
            _look_up(self.least), "bundle bigint, digests binary")
        return packets.groupBy("bundle").cogroup(answers.groupBy("bundle")).applyInArrow(_remove, _RESULT)


def _line_count(text_col: str) -> Column:
    return F.coalesce(F.length(text_col) - F.length(F.replace(F.col(text_col), F.lit("\n"), F.lit(""))), F.lit(0)) + 1


def repeated_lines_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: lines, lines dropped since ten or more documents hold them, and a digest of the text that is left."""
    docs = table(spark, sf_dir, "documents")
    index = LineIndex(spark, run_dir(spark, "repeated_lines"), least_documents=10)
    index.add(docs)
    return index.without_repeated_lines(docs).select(
        F.col("id").alias("doc_id"), "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
