"""Format conversations as training windows with a token budget.

Prefix sums of the turns' tokens choose how many whole turns fit into a window. Later
windows begin with the conversation's system turn and the last turns of the window before,
up to a limit; both are context and carry no loss, so every answer is a target once.

A conversation streams through its task in order. A task holds the system turn and the
turns of a few windows, however long a conversation is.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.llm.pieces import PieceEncoder, encoder, share_definition
from lendlake.llm.token_counts import CHUNK, count_tokens

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
WINDOWS = "conv_id long, window long, text string, n_context int, loss array<struct<start:int,end:int>>, n_tokens long"
_MARK = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")
_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    """Put a backslash into every ``<|``, so that no text can hold a mark; undone by ``unescape``."""
    return _MARK.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def _role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _marked(role: str, text: str) -> tuple[str, str]:
    """A turn up to its text, and the text."""
    return f"{OPEN}{_role(role)}\n", escape(text)


def _plain_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def read_turns(text: str) -> Iterator[tuple[str, str]]:
    """Role and text of every turn of a formatted window."""
    for m in _TURN.finditer(text):
        yield _plain_role(m[1]), unescape(m[2])


class _Conversation:
    """Cuts one conversation into windows as its turns arrive."""

    def __init__(self, conv_id: int | None, budget: int, history: int):
        self.conv_id, self.budget, self.history = conv_id, budget, history
        self.window, self.system, self.past = 0, [], []
        self.turns: list[tuple[str, str, int]] = []
        self.waiting = 0

    def add(self, turn: tuple[str, str, int]) -> Iterator[tuple]:
        self.turns.append(turn)
        self.waiting += turn[2]
        if self.waiting > 8 * self.budget:
            yield from self.cut(last=False)

    def cut(self, last: bool) -> Iterator[tuple]:
        """Windows of the waiting turns; what might still be joined by later turns stays, unless ``last``."""
        ends = np.cumsum([t[2] for t in self.turns])
        begin = 0
        while begin < len(self.turns):
            before = ends[begin - 1] if begin else 0
            context = self.system + self.past
            room = self.budget - sum(t[2] for t in context)
            end = int(np.searchsorted(ends, before + room, "right"))
            if end <= begin:  # the next turn needs the room of the history, or more than there is
                context = self.system
                end = max(begin + 1, int(np.searchsorted(ends, before + self.budget - sum(t[2] for t in context), "right")))
            if end == len(self.turns) and not last:
                break
            new = self.turns[begin:end]
            yield self.formatted(context, new)
            if self.window == 1 and new[0][0] == "system":
                self.system = new[:1]
            tail = np.cumsum([t[2] for t in reversed(new[len(self.system) if self.window == 1 else 0 :])])
            kept = int(np.searchsorted(tail, self.history, "right"))
            self.past = new[len(new) - kept :]
            begin = end
        self.turns = self.turns[begin:]
        self.waiting = sum(t[2] for t in self.turns)

    def formatted(self, context: list, new: list) -> tuple:
        out, at, loss = [], 0, []
        for i, (role, text, _) in enumerate(context + new):
            head, body = _marked(role, text)
            if role == "assistant" and i >= len(context):
                loss.append({"start": at + len(head), "end": at + len(head) + len(body)})
            out += head, body, CLOSE
            at += len(head) + len(body) + len(CLOSE)
        self.window += 1
        return self.conv_id, self.window - 1, "".join(out), len(context), loss, sum(t[2] for t in context + new)


def _turns(batches: Iterator[pa.RecordBatch], coder: PieceEncoder) -> Iterator[tuple]:
    """Turns with their tokens as they stand in a window, marks included."""
    for batch in batches:
        conv_id, roles, texts = (batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))
        marked = pa.array(["".join([*_marked(role, text), CLOSE]) for role, text in zip(roles, texts, strict=True)], pa.string())
        yield from zip(conv_id, roles, texts, count_tokens(marked, coder, CHUNK).tolist(), strict=True)


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 512) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)


def format_conversations(turns: DataFrame, tokenizer: str, budget: int = 2048, history: int = 512) -> DataFrame:
    """Windows of every conversation, in order: text, number of context turns at its start, loss spans.

    ``turns`` has one row per ``conv_id`` and ``turn`` with ``role`` and ``text``; null roles and texts are
    empty, rows of the same turn follow by role and text, a null ``conv_id`` is a conversation of its
    own. Loss spans are code points of the window's text and cover new assistant texts, nothing
    else. Later windows begin with the system turn, whatever its size. A turn that is too large for the budget,
    alone or beside the system turn, is the only new one of its window, whole. Other columns are ignored.
    A partition holds whole conversations, each window after the one before.
    """
    definition = share_definition(turns.sparkSession, tokenizer)
    schema = pa.schema([("conv_id", pa.int64()), ("window", pa.int64()), ("text", pa.string()), ("n_context", pa.int32()), ("loss", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), ("n_tokens", pa.int64())])

    def windows(rows: Iterator[tuple]) -> Iterator[tuple]:
        now = None
        for conv_id, role, text, tokens in rows:
            if now is None or now.conv_id != conv_id:
                if now is not None:
                    yield from now.cut(last=True)
                now = _Conversation(conv_id, budget, history)
            yield from now.add((role, text, tokens))
        if now is not None:
            yield from now.cut(last=True)

    def form(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(windows(_turns(batches, encoder(definition))), schema)

    blank = F.lit("")
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce(F.col("role").cast("string"), blank).alias("role"), F.coalesce(F.col("text").cast("string"), blank).alias("text"))
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(form, WINDOWS)


def digest_windows(windows: DataFrame) -> DataFrame:
    """One row per conversation, read back from the windows as ``format_conversations`` returns them.

    Digests cover the turns without context, and the text under the loss spans.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()), ("n_windows", pa.int64())])

    def conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        now = None
        for batch in batches:
            for conv_id, window, text, context, loss in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "window", "text", "n_context", "loss")), strict=True):
                if window == 0:
                    if now is not None:
                        yield now[0], now[1], now[2].hexdigest(), now[3], now[4].hexdigest(), now[5], now[6]
                    now = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0, 0]
                for i, (role, said) in enumerate(read_turns(text)):
                    if i >= context:
                        now[1] += 1
                        now[2].update(f"{role}\n{said}\n".encode())
                for span in loss:
                    target = unescape(text[span["start"] : span["end"]])
                    now[3] += len(target)
                    now[4].update(target.encode())
                now[5] += len(text)
                now[6] += 1
        if now is not None:
            yield now[0], now[1], now[2].hexdigest(), now[3], now[4].hexdigest(), now[5], now[6]

    kinds = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, n_windows long"
    return windows.mapInArrow(lambda batches: _batches(conversations(batches), schema), kinds)
