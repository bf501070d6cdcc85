"""Remove passages that repeat across documents, by sorting word windows in super-k-mer buckets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.textarrays import StretchHashes, owners, runs, slices, sliding_minimum
from tradeflow.sources.tables import shared_dir, table

# Words per minimiser candidate.  Single words would send all text around a frequent word to one bucket.
MINIMISER_WORDS = 3
# Packed text that one bucket is meant to hold.
BUCKET_BYTES = 8 << 20

_PACKET = "packet bigint, data binary"
_STRINGS = "packet bigint, bucket int, data binary"


def _pack(*parts: np.ndarray | bytes) -> bytes:
    """Arrays and texts as one compressed string; arrays as differences, which are mostly small."""
    raw = [x if isinstance(x, bytes) else np.diff(x, prepend=0).astype(np.int64).tobytes() for x in parts]
    sizes = np.array([len(raw), *map(len, raw)], np.int64).tobytes()
    return zstandard.ZstdCompressor(level=3).compress(b"".join([sizes, *raw]))


def _unpack(data: bytes) -> list[memoryview]:
    raw = memoryview(zstandard.ZstdDecompressor().decompress(data))
    sizes = np.frombuffer(raw[8:8 + 8 * int.from_bytes(raw[:8], "little")], np.int64)
    at = 8 + 8 * len(sizes) + np.concatenate([[0], np.cumsum(sizes)])
    return [raw[start:end] for start, end in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)]


def _numbers(part: memoryview) -> np.ndarray:
    return np.cumsum(np.frombuffer(part, np.int64))


def _packets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents in packets: their ids, and their words joined by single spaces, one document a line."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        ids, at = batch.column(0).to_numpy(zero_copy_only=False), 0
        for part in slices(batch.column(1)):
            lines = [b" ".join(text.split()) for text in part.to_pylist()]
            data = _pack(ids[at:at + len(part)], b"\n".join([*lines, b""]))
            at += len(part)
            yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([data], pa.binary())], ["packet", "data"])
            number += 1


class _Packet:
    """The windows of a packet, cut into super-k-mers: runs of windows of one text that share their minimiser."""

    def __init__(self, data: bytes, window: int):
        ids, text = _unpack(data)
        self.ids, self.text = _numbers(ids), bytes(text)
        letters = np.frombuffer(self.text, np.uint8)
        line_ends = np.flatnonzero(letters == 10) + 1
        self.starts, self.ends = runs((letters != 32) & (letters != 10))
        self.row, self.counts = owners(self.starts, line_ends)
        gram = min(MINIMISER_WORDS, window)
        words = len(self.starts)
        self.first = np.zeros(0, np.int64)  # first word of each super-k-mer
        self.last = self.last_word = self.same = self.bucket_hash = self.first
        if words < window:
            return
        hashes = StretchHashes(letters)
        least = sliding_minimum(hashes.of(self.starts[:words - gram + 1], self.ends[gram - 1:]), window - gram + 1)
        whole = self.row[window - 1:] == self.row[:words - window + 1]
        breaks = np.ones(len(least) + 1, np.bool_)
        breaks[1:-1] = (least[1:] != least[:-1]) | (self.row[1:len(least)] != self.row[:len(least) - 1])
        first, end = np.flatnonzero(breaks[:-1]), np.flatnonzero(breaks[1:])
        # A run of windows ends with the last window that lies within its text.
        fits = np.concatenate([[0], np.cumsum(whole)])
        length = fits[end + 1] - fits[first]
        self.first, length = first[length > 0], length[length > 0]
        self.last = self.first + length - 1
        self.last_word = self.last + window - 1
        self.bucket_hash = least[self.first]
        keys = hashes.of(self.starts[self.first], self.ends[self.last_word])
        _, rank, self.same = np.unique(keys, return_index=True, return_inverse=True)
        # Equal hashes stand for equal strings only where the strings agree; others stay on their own.
        self.same = rank[self.same]
        for i in np.flatnonzero(self.same != np.arange(len(keys))).tolist():
            if self.string(i) != self.string(self.same[i]):
                self.same[i] = i

    def string(self, i: int) -> bytes:
        return self.text[self.starts[self.first[i]]:self.ends[self.last_word[i]]]

    def smallest_ids(self) -> np.ndarray:
        """For each super-k-mer, the smallest id in the packet of a document that has the same string."""
        least = np.full(len(self.first), np.iinfo(np.int64).max)
        np.minimum.at(least, self.same, self.ids[self.row[self.first]])
        return least[self.same]


def _super_kmers(window: int, buckets: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, data in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                packet = _Packet(data.as_py(), window)
                own = np.flatnonzero(packet.same == np.arange(len(packet.same)))
                bucket = (packet.bucket_hash[own] % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                own, bucket = own[order], bucket[order]
                least = packet.smallest_ids()[own]
                first = packet.first[own]
                strings = [packet.text[a:b] for a, b in zip(packet.starts[first].tolist(),
                                                            packet.ends[packet.last_word[own]].tolist(), strict=True)]
                cuts = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1)) if len(bucket) else np.zeros(1, np.int64)
                rows = [_pack(first[a:b], least[a:b], b"\n".join([*strings[a:b], b""]))
                        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number] * len(rows), pa.int64()), pa.array(bucket[cuts[:-1]], pa.int32()),
                     pa.array(rows, pa.binary())], ["packet", "bucket", "data"])
    return cut


def _earlier(window: int):
    """In one bucket: windows that a document with a smaller id than the packet's own holders has, by packet."""
    def search(rows: pa.Table) -> pa.Table:
        packets = rows.column("packet").to_numpy()
        parts = [_unpack(x.as_py()) for x in rows.column("data")]
        text = b"".join(x[2] for x in parts)
        letters = np.frombuffer(text, np.uint8)
        line_ends = np.flatnonzero(letters == 10) + 1
        starts, ends = runs((letters != 32) & (letters != 10))
        line, counts = owners(starts, line_ends)
        begin = np.flatnonzero(line[window - 1:] == line[:len(line) - window + 1])
        holder = np.concatenate([_numbers(x[1]) for x in parts])[line[begin]]
        hashes = StretchHashes(letters).of(starts[begin], ends[begin + window - 1])
        order = np.argsort(hashes)
        ranked = hashes[order]
        again = np.zeros(len(ranked) + 1, np.bool_)
        again[1:-1] = ranked[1:] == ranked[:-1]
        order = order[again[1:] | again[:-1]]
        # The texts of windows whose hashes agree decide; the first of equal texts has the smallest id.
        order = order[np.argsort(holder[order], kind="stable")]
        least: dict[bytes, int] = {}
        smallest = np.array([least.setdefault(text[a:b], i) for a, b, i in zip(
            starts[begin[order]].tolist(), ends[begin[order] + window - 1].tolist(), holder[order].tolist(),
            strict=True)], np.int64)
        found, smallest = order[smallest < holder[order]], smallest[smallest < holder[order]]
        # Word positions in the packet: the super-k-mer's first word and the window's place in it.
        first_word = np.cumsum(counts) - counts
        lines = line[begin[found]]
        place = np.concatenate([_numbers(x[0]) for x in parts])[lines] + begin[found] - first_word[lines]
        source = np.repeat(np.arange(len(parts)), [len(x[0]) // 8 for x in parts])[lines]
        order = np.lexsort((place, source))
        source, place, smallest = source[order], place[order], smallest[order]
        cuts = np.flatnonzero(np.diff(source, prepend=-1, append=-1)) if len(source) else np.zeros(1, np.int64)
        answers = [_pack(place[a:b], smallest[a:b])
                   for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)]
        return pa.table({"packet": pa.array(packets[source[cuts[:-1]]], pa.int64()),
                         "data": pa.array(answers, pa.binary())})
    return search


def _apply(window: int):
    """Remove the words of one packet's documents that repeated windows cover."""
    def remove(packets: pa.Table, answers: pa.Table) -> pa.Table:
        ids, words, removed, kept = [], [], [], []
        for data in packets.column("data"):
            packet = _Packet(data.as_py(), window)
            earliest = np.full(len(packet.starts), np.iinfo(np.int64).max)
            for answer in answers.column("data"):
                place, smallest = map(_numbers, _unpack(answer.as_py()))
                earliest[place] = smallest
            # Every window takes what is known of the window at the same place in its packet's first such string.
            length = packet.last - packet.first + 1
            begin = np.repeat(packet.first - (np.cumsum(length) - length), length) + np.arange(length.sum())
            model = begin + np.repeat(packet.first[packet.same] - packet.first, length)
            least = np.minimum(earliest[model], np.repeat(packet.smallest_ids(), length))
            begin = begin[least < packet.ids[packet.row[begin]]]
            depth = (np.bincount(begin, minlength=len(packet.starts) + 1)
                     - np.bincount(begin + window, minlength=len(packet.starts) + 1))
            gone = np.cumsum(depth[:-1]) > 0
            ids.append(packet.ids)
            words.append(packet.counts)
            removed.append(np.bincount(packet.row[gone], minlength=len(packet.ids)))
            kept += _kept_texts(packet, gone, removed[-1])
        return pa.table({"id": pa.array(np.concatenate(ids)), "n_words": pa.array(np.concatenate(words)),
                         "n_removed": pa.array(np.concatenate(removed)), "kept": pa.array(kept, pa.binary())})
    return remove


def _kept_texts(packet: _Packet, gone: np.ndarray, removed: np.ndarray) -> list[bytes]:
    breaks = ~gone
    starts, ends = runs(breaks)
    # Stretches of kept words, cut where a text ends.
    line_first = (np.cumsum(packet.counts) - packet.counts)[packet.counts > 0]
    cuts = line_first[breaks[line_first]] if len(line_first) else line_first
    starts = np.union1d(starts, cuts).astype(np.int64)
    ends = np.union1d(ends, cuts[(cuts > 0) & breaks[cuts - 1]]).astype(np.int64)
    pieces: list[list[bytes]] = [[] for _ in packet.ids]
    for a, b, row in zip(packet.starts[starts].tolist(), packet.ends[ends - 1].tolist(),
                         packet.row[starts].tolist(), strict=True):
        pieces[row].append(packet.text[a:b])
    return [b" ".join(x) for x in pieces]


def without_repeated_passages(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", window: int = 13
                              ) -> DataFrame:
    """Remove every word covered by a window that also starts in a document with a smaller id.

    Returns ``id``, ``n_words``, ``n_removed`` and ``kept``, the remaining words joined by single spaces.
    Words are runs between ASCII white space; a window is ``window`` consecutive
    words of one document, judged on the unchanged input.

    Documents travel in compressed packets of bounded size.  Consecutive windows with the same minimiser, the smallest
    hash of any three words in them, form one string, which is sent to the minimiser's bucket, once per packet however
    many copies the packet has.  There the windows are sorted, and the bucket answers each packet with the windows
    that an earlier document has.  A passage found in very many documents thus costs each packet one string.

    Null and empty texts have no words.  Rows without an id are left out.  Of rows that share an id none is
    smaller, so they keep what they share.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"),
                                                        F.col(text_col).cast("binary").alias("text"))
    packets = rows.mapInArrow(_packets, _PACKET).checkpoint()
    # Compressed text is about a third of its size, and super-k-mers overlap to about three times the text.
    size = packets.agg(F.sum(F.octet_length("data"))).first()[0] or 0
    buckets = max(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), 9 * size // BUCKET_BYTES)
    strings = packets.mapInArrow(_super_kmers(window, buckets), _STRINGS)
    answers = strings.groupBy("bucket").applyInArrow(_earlier(window), _PACKET)
    return packets.groupBy("packet").cogroup(answers.groupBy("packet")).applyInArrow(
        _apply(window), "id bigint, n_words bigint, n_removed bigint, kept binary")


def repeated_passages_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: words, words removed as repeats of earlier documents, and a digest of the text that is left."""
    found = without_repeated_passages(table(spark, sf_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
