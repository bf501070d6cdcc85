"""Token counts of a SentencePiece BPE vocabulary by merging, without producing tokens."""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.tokenizers import piece_model
from tradeflow.sources.tables import table

SPACE = "▁"
# Words whose counts a Python worker keeps.
CACHED_WORDS = 1 << 19
_WORD = re.compile(f"{SPACE}+[^{SPACE}]*")
# Texts on which the vocabulary must agree with the tokenizer library before it is used.
_PROBES = ["", " ", "a", " two  spaces ", "line\nbreak\tand <s> marks </s>", "éß ﬁ 日本 \U0001f600"]


class PieceCounter:
    """Counts the tokens of texts under the ranked pieces of a BPE vocabulary with byte fallback."""

    def __init__(self, ranks: dict[str, float]):
        self.ranks = ranks

    @classmethod
    def load(cls, model_file: str) -> PieceCounter:
        """Read a SentencePiece BPE model.

        Raises ``ValueError`` for a model that this way of counting can't follow: one of another kind, one that
        normalises its input, or one with pieces that go on beyond a space.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces = [k for k in range(model.get_piece_size())
                  if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k) or model.is_unused(k))]
        counter = cls({model.id_to_piece(k): -model.get_score(k) for k in pieces})
        letters = {letter for piece in counter.ranks for letter in piece}
        if (any(SPACE in piece.lstrip(SPACE) for piece in counter.ranks) or not letters <= counter.ranks.keys()
                or any(counter.tokens(text) != len(model.encode(text)) for text in _PROBES)):
            raise ValueError(f"not a plain BPE model with byte fallback: {model_file}")
        return counter

    def __getstate__(self):
        return {"ranks": self.ranks}

    @cached_property
    def _word_tokens(self):
        return lru_cache(CACHED_WORDS)(self.word_tokens)

    def tokens(self, text: str) -> int:
        """Tokens of a text.  No piece goes on beyond a space, so words merge independently."""
        if not text:
            return 0
        return sum(map(self._word_tokens, _WORD.findall(SPACE + text.replace(" ", SPACE))))

    def word_tokens(self, word: str) -> int:
        """Initial symbols less merges.

        Symbols form a linked list: each knows where it ends, which is where the next one starts, and where the
        previous one starts.  A heap yields the adjacent pair of the lowest rank, the leftmost of equals; entries whose
        symbols have merged with others meanwhile are passed over.
        """
        ranks, size = self.ranks, len(word)
        end = list(range(1, size + 1))
        before = list(range(-1, size))
        heap = [(ranks[pair], i, i + 1, i + 2) for i in range(size - 1) if (pair := word[i:i + 2]) in ranks]
        heapq.heapify(heap)
        # A character that no piece has becomes one symbol for each of its bytes.
        count = sum(1 if letter in ranks else len(letter.encode()) for letter in word)
        while heap:
            _, left, right, stop = heapq.heappop(heap)
            if end[left] != right or end[right] != stop:
                continue
            count -= 1
            end[left], end[right] = stop, -1
            before[stop] = left
            if stop < size and (pair := word[left:end[stop]]) in ranks:
                heapq.heappush(heap, (ranks[pair], left, stop, end[stop]))
            if (first := before[left]) >= 0 and (pair := word[first:stop]) in ranks:
                heapq.heappush(heap, (ranks[pair], first, left, stop))
        return count


def token_count(spark: SparkSession, model_file: str, text: str | Column) -> Column:
    """Number of tokens of a text column under a SentencePiece BPE model; null and empty texts have none."""
    shared = spark.sparkContext.broadcast(PieceCounter.load(model_file))

    @F.arrow_udf("bigint")
    def count(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array([shared.value.tokens(text.as_py() or "") for text in column], pa.int64())

    return count(text)


def token_counts_job(spark: SparkSession, sf_dir: str, model_file: str | None = None, limit: int = 4096) -> DataFrame:
    """Per document: bytes, tokens, and whether the tokens exceed a context of ``limit``.

    ``model_file`` defaults to the 32k piece vocabulary in the folder that TOKENIZER_DIR names.
    """
    docs = table(spark, sf_dir, "documents")
    tokens = token_count(spark, model_file or piece_model(), "text")
    return (docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                        tokens.alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
