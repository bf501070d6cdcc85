"""Chat formatting: render conversations with any template and locate each turn in the output."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Message = dict[str, str]
Template = Callable[[list[Message]], str]

_START, _END = "<|im_start|>", "<|im_end|>"
_TURN = re.compile(re.escape(_START) + r"(.*?)\n(.*?)" + re.escape(_END) + "\n", re.DOTALL)
# A private-use character that stands for a turn's text while its place in the output is sought.
_MARK = ""


def escape(text: str) -> str:
    """Break up control strings, reversibly: no escaped text holds ``<|``."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", lambda found: "\n" if found[1] == "n" else found[1], text, flags=re.DOTALL)


def marked_turns(messages: list[Message]) -> str:
    """The default template: every turn between a start and an end mark, role and text on lines of their own."""
    return "".join(f"{_START}{escape(m['role']).replace(chr(10), chr(92) + 'n')}\n{escape(m['text'])}{_END}\n"
                   for m in messages)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts read back from the output of ``marked_turns``."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def _common_start(a: str, b: str) -> int:
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return low


def locate_turns(messages: list[Message], template: Template) -> tuple[str, list[tuple[int, int]], list[int]]:
    """The rendered conversation, the span of each turn's text in it, and the turns that rewrite history.

    The template is a black box.  It renders the first turn, the first two, and so on; what an output adds to the one
    before is the new turn, which may stand before a closing part that is there without turns, too.  A turn whose output
    changes anything else rewrites history; then earlier spans no longer hold, and no spans are returned.
    The place of the text within its turn is found by rendering a mark in its stead.
    """
    frame = template([])
    before, spans, rewriting = frame, [], []
    for k, message in enumerate(messages):
        history = messages[:k]
        output = template([*history, message])
        same = _common_start(before, output)
        closing = before[same:]
        if not (output.endswith(closing) and frame.endswith(closing)) or len(output) < len(before):
            rewriting.append(k)
        marked = template([*history, {**message, "text": _MARK}])
        at = marked.rfind(_MARK, min(same, len(marked)))
        spans.append((at, len(output) - (len(marked) - at - 1)) if at >= 0 else (len(output), len(output)))
        before = output
    return before, [] if rewriting else spans, rewriting


def format_conversations(turns: DataFrame, template: Template = marked_turns, *, conversation_col: str = "conv_id",
                         turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
                         learn_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conversation``, ``formatted``, ``loss`` and ``rewriting``.

    ``loss`` lists the spans (code points, end exclusive) of the texts of ``learn_role``, which a model is trained to
    produce.  ``rewriting`` lists the turns at which the template changes what it rendered before; such a conversation
    has no loss spans.

    Turns are ordered by ``turn_col``; equal or null numbers by role and text, nulls first.  Null roles and texts are
    empty, repeated rows are turns of their own, and turns without a conversation id form one conversation.
    """
    columns = {"turn": turn_col, "role": role_col, "text": text_col}
    rows = turns.groupBy(F.col(conversation_col).alias("conversation")).agg(
        F.sort_array(F.collect_list(F.struct(*[F.col(v).alias(k) for k, v in columns.items()]))).alias("turns"))

    @F.arrow_udf("struct<formatted:string,loss:array<struct<start:int,end:int>>,rewriting:array<int>>")
    def render(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([("formatted", pa.string()), ("loss", pa.list_(pa.struct(
            [("start", pa.int32()), ("end", pa.int32())]))), ("rewriting", pa.list_(pa.int32()))])
        for column in columns:
            out = []
            for conversation in column:
                messages = [{"role": x["role"] or "", "text": x["text"] or ""} for x in conversation.as_py()]
                formatted, spans, rewriting = locate_turns(messages, template)
                loss = [{"start": a, "end": b} for (a, b), m in zip(spans, messages, strict=False)
                        if m["role"] == learn_role]
                out.append({"formatted": formatted, "loss": loss, "rewriting": rewriting})
            yield pa.array(out, kind)

    return rows.select("conversation", render("turns").alias("out")).select("conversation", "out.*")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and read turns and training texts back from the output.

    Per conversation: turns and their digest, characters and digest of the texts under the loss spans, and the length of
    the output.
    """
    @F.arrow_udf("struct<n_turns:bigint,turns_sha256:string,loss_chars:bigint,loss_sha256:string>")
    def read(pairs: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for formatted, loss in pairs:
            out = []
            for text, spans in zip(formatted.to_pylist(), loss.to_pylist(), strict=True):
                found = parse_turns(text)
                learnt = "".join(unescape(text[x["start"]:x["end"]]) for x in spans)
                whole = "".join(f"{role}\n{said}\n" for role, said in found)
                out.append((len(found), hashlib.sha256(whole.encode()).hexdigest(), len(learnt),
                            hashlib.sha256(learnt.encode()).hexdigest()))
            columns = list(zip(*out, strict=True)) or [[]] * 4
            yield pa.StructArray.from_arrays(
                [pa.array(x, kind) for x, kind in zip(columns, [pa.int64(), pa.string()] * 2, strict=True)],
                ["n_turns", "turns_sha256", "loss_chars", "loss_sha256"])

    return (format_conversations(turns)
            .select(F.col("conversation").alias("conv_id"), read("formatted", "loss").alias("x"),
                    F.length("formatted").cast("long").alias("formatted_chars"))
            .select("conv_id", "x.*", "formatted_chars"))
