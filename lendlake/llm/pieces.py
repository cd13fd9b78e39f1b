"""Tokenize text by encoding each distinct piece once.

A byte-pair tokenizer never merges across its pre-token boundaries, and a boundary
always falls where white space follows other text. Cutting there and encoding every
distinct piece once gives the ids of the whole text.
"""

from __future__ import annotations

import os
from pathlib import Path
from weakref import WeakKeyDictionary

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession

#: Distinct pieces that a worker remembers before it starts anew; bounds its memory at about 200 MB.
REMEMBERED = 1 << 22
#: Pieces encoded in one go; the tokenizer's own result for a piece takes far more memory than its ids.
ENCODED = 1 << 13

#: Encoders by their shared definition. A worker lets go of a definition, and so of its encoder, once it gets work that does not use it.
_loaded: WeakKeyDictionary[Broadcast, PieceEncoder] = WeakKeyDictionary()


class PieceEncoder:
    """A tokenizer with the ids of the pieces it has met."""

    remembered = REMEMBERED

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.forget()

    def forget(self) -> None:
        self.keys, self.slots = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.used = np.zeros(1 << 16, np.uint32), 0
        self.begin, self.count = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def encode(self, pieces: list[str]) -> list[list[int]]:
        blocks = (pieces[i : i + ENCODED] for i in range(0, len(pieces), ENCODED))
        return [e.ids for block in blocks for e in self.tokenizer.encode_batch_fast(block, add_special_tokens=False)]

    def find(self, keys: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Slots of the pieces ``data[start:end]``, encoding those not met before."""
        if len(self.keys) > self.remembered:
            self.forget()
        wanted, first, back = np.unique(keys, return_index=True, return_inverse=True)
        at = np.searchsorted(self.keys, wanted)
        known = at < len(self.keys)
        known[known] = self.keys[at[known]] == wanted[known]
        if not known.all():
            new = first[~known]
            text = data.tobytes()
            self.remember(wanted[~known], at[~known], self.encode([text[a:b].decode("utf-8", "replace") for a, b in zip(start[new].tolist(), end[new].tolist(), strict=True)]))
            at = np.searchsorted(self.keys, wanted)
        return self.slots[at][back]

    def remember(self, keys: np.ndarray, at: np.ndarray, ids: list[list[int]]) -> None:
        count = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter((i for piece in ids for i in piece), np.uint32, int(count.sum()))
        if self.used + len(flat) > len(self.ids):
            self.ids = np.concatenate([self.ids[: self.used], np.zeros(self.used + 2 * len(flat), np.uint32)])
        self.ids[self.used : self.used + len(flat)] = flat
        self.slots = np.insert(self.slots, at, len(self.count) + np.arange(len(ids)))
        self.keys = np.insert(self.keys, at, keys)
        self.begin = np.concatenate([self.begin, self.used + np.cumsum(count) - count])
        self.count = np.concatenate([self.count, count])
        self.used += len(flat)


def share_definition(spark: SparkSession, path: str) -> Broadcast:
    """A tokenizer's file (a few megabytes), read where the job starts and sent to the executors."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def encoder(definition: Broadcast) -> PieceEncoder:
    """The worker's own encoder for a shared definition; later tasks of the worker that use the definition reuse it."""
    if definition not in _loaded:
        _loaded[definition] = PieceEncoder(definition.value)
    return _loaded[definition]
