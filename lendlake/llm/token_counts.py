"""Token counts of whole documents, huge ones by overlapping chunks.

A document longer than a chunk is encoded in overlapping chunks with offsets. Two
neighbouring chunks are spliced where both have a token boundary that no context can
move: white space after other text. If their overlap holds none, it is widened and the
chunk encoded again, up to the rest of the text. Memory follows the chunk.

Other documents are cut at the same boundaries and each distinct piece is encoded once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.llm.pieces import PieceEncoder, encoder, share_definition
from lendlake.llm.tables import read_text_table
from lendlake.llm.words import SPACE, keys_of, raw, row_groups

CHUNK, OVERLAP = 1 << 15, 1 << 8
STABLE = re.compile(r"(?<=\S)[ \t\n\r\x0b\x0c]")


def _encode(tokenizer, text: str, begin: int, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the tokens of ``text[begin:end]`` start and end in the text."""
    spans = np.array(tokenizer.encode(text[begin:end], add_special_tokens=False).offsets, np.int64).reshape(-1, 2)
    return spans[:, 0] + begin, spans[:, 1] + begin


def _splice(text: str, low: int, high: int, left: tuple, right: tuple) -> int | None:
    """The first stable position in ``low`` to ``high`` that cuts no token of either chunk."""
    for found in STABLE.finditer(text, low, high):
        at = found.start()
        if at > low and all((k := np.searchsorted(ends, at, "right")) == len(starts) or starts[k] >= at for starts, ends in (left, right)):
            return at
    return None


def count_long(tokenizer, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Number of tokens of a text, encoding about a chunk at a time."""
    total = counted = 0  # tokens before the last splice, and its position
    end = chunk
    left = _encode(tokenizer, text, 0, end)
    wide = overlap
    while end < len(text):
        begin = max(counted, end - wide)
        right = _encode(tokenizer, text, begin, end + chunk)
        at = _splice(text, begin, end, left, right)
        if at is not None:
            total += int(((left[0] >= counted) & (left[1] <= at)).sum())
            counted, left, end, wide = at, right, end + chunk, overlap
        elif begin > counted:
            wide *= 2
        else:  # no safe cut in all this text: it has to be encoded together with what follows
            end += end - counted
            left = _encode(tokenizer, text, counted, end)
    return total + int((left[0] >= counted).sum())


def piece_bounds(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Starts of pieces: each row's first byte, and white space after other text.

    A space after a character that may itself be white space beyond ASCII is left alone.
    """
    space = SPACE[data]
    solid = ~space & (data < 0x80)
    solid[1:] |= (data[1:] >= 0x80) & (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = space[1:] & solid[:-1]
    cut[offsets] = True
    return np.flatnonzero(cut[:-1])


def count_tokens(texts: pa.Array, coder: PieceEncoder, chunk: int) -> np.ndarray:
    data, offsets = raw(texts)
    size = np.diff(offsets)
    tokens = np.zeros(len(size), np.int64)
    for row in np.flatnonzero(size > chunk):
        tokens[row] = count_long(coder.tokenizer, data[offsets[row] : offsets[row + 1]].tobytes().decode(), chunk)
    for first, last in row_groups(offsets):
        if size[first] > chunk and last == first + 1:
            continue
        part, bounds = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        start = piece_bounds(part, bounds)
        row = np.searchsorted(bounds, start, "right") - 1
        end = np.append(start[1:], len(part))
        short = size[first + row] <= chunk
        start, end, row = start[short], end[short], row[short]
        slots = coder.find(keys_of(part, start, end, lower=False), part, start, end)
        tokens[first:last] += np.bincount(row, coder.count[slots], last - first).astype(np.int64)
    return tokens


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 512, chunk: int = CHUNK) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` of every row of ``docs``.

    ``tokenizer`` is the path of a byte-level BPE definition. No begin or end tokens are
    added; special strings inside a text count as the library treats them by default. A
    null or empty text has no tokens; repeated rows are counted each; other columns are ignored.
    """
    definition = share_definition(docs.sparkSession, tokenizer)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(definition)
        for batch in batches:
            tokens = count_tokens(batch.column("text"), coder, chunk)
            size = np.diff(raw(batch.column("text"))[1])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(size), pa.array(tokens)], names=["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    counted = rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Token counts of every document under the byte-level 50k vocabulary of ``TOKENIZER_DIR``."""
    return token_counts(read_text_table(spark, base, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
