"""Pack documents into training sequences along a space-filling curve.

Every document becomes a hashed word vector, projected to a few dimensions. The cell
it falls in has a place on a Hilbert curve, on which near places are near in space.
Documents are range-partitioned and sorted by that place and then laid end to end, so
a sequence holds neighbours. Only the last sequence of a partition is not full; it is
cut into sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.llm.pieces import encoder, share_definition
from lendlake.llm.tables import read_text_table
from lendlake.llm.words import Words, words

DIMENSIONS, BITS = 4, 12
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def hilbert_key(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place on the Hilbert curve of integer points, one row each, ``bits`` bits a coordinate."""
    x = cells.astype(np.int64).T.copy()
    top = 1 << (bits - 1)
    q = top
    while q > 1:  # undo the turns and mirrors of the cells around each point
        low = q - 1
        for i in range(len(x)):
            mirrored = (x[i] & q) > 0
            swap = np.where(mirrored, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(mirrored, low, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    q = top
    while q > 1:
        turn ^= np.where(x[-1] & q, q - 1, 0)
        q >>= 1
    x ^= turn
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for row in x:
            key = (key << 1) | ((row >> bit) & 1)
    return key


def curve_place(found: Words) -> np.ndarray:
    """Hilbert key of each row's mean word vector; a row without words has the middle cell's."""
    count = np.diff(found.splits)
    mean = np.zeros((len(count), DIMENSIONS))
    for i in range(DIMENSIONS):
        part = ((found.key >> np.uint64(16 * i)) & np.uint64(0xFFFF)).astype(np.float64) / 65535 - 0.5
        sums = np.concatenate([[0.0], np.cumsum(part)])
        mean[:, i] = (sums[found.splits[1:]] - sums[found.splits[:-1]]) / np.maximum(count, 1)
    spread = 1 / (1 + np.exp(-24 * mean))  # most means are small: use the whole range of cells
    return hilbert_key(np.minimum((spread * (1 << BITS)).astype(np.int64), (1 << BITS) - 1))


def _place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = [curve_place(found) for found in words(batch.column("text"))]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate([*keys, np.zeros(0, np.int64)]))], names=["doc_id", "text", "place"])


class _Packer:
    """Lays documents end to end and cuts them into sequences; holds one unfinished sequence."""

    def __init__(self, first: int, size: int):
        self.sequence, self.size = first, size
        self.ids = np.zeros(0, np.uint32)
        self.docs = [np.zeros(0, np.int64)] * 4  # doc_id, its validity, start and tokens of each piece held
        self.lengths = np.zeros(0, np.int64)

    def add(self, doc_id: np.ndarray, valid: np.ndarray, ids: np.ndarray, lengths: np.ndarray) -> pa.RecordBatch:
        self.ids = np.concatenate([self.ids, ids])
        self.docs = [np.concatenate(x) for x in zip(self.docs, (doc_id, valid, np.zeros_like(lengths), lengths), strict=True)]
        self.lengths = np.concatenate([self.lengths, lengths])
        full = len(self.ids) // self.size
        return self.cut(np.arange(1, full + 1) * self.size)

    def finish(self) -> pa.RecordBatch:
        left = len(self.ids)
        powers = [1 << b for b in range(left.bit_length() - 1, -1, -1) if left >> b & 1]
        return self.cut(np.cumsum(np.array(powers, np.int64)))

    def cut(self, ends: np.ndarray) -> pa.RecordBatch:
        """Pieces of the sequences that end at ``ends``; what lies behind stays."""
        total = int(ends[-1]) if len(ends) else 0
        doc_end = np.cumsum(self.lengths)
        doc_begin = doc_end - self.lengths
        edges = np.unique(np.concatenate([[0], doc_begin[doc_begin < total], ends])).astype(np.int64)
        begin, end = edges[:-1], edges[1:]
        doc = np.searchsorted(doc_end, begin, "right")
        sequence = np.searchsorted(ends, begin, "right")
        starts = np.concatenate([[0], ends]).astype(np.int64)
        doc_id, valid, start, tokens = (x[doc] for x in self.docs)
        flat = self.ids[:total].astype("<u4")
        binary = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(begin), [None, pa.py_buffer(edges * 4), pa.py_buffer(flat)]).cast(pa.binary())
        batch = pa.RecordBatch.from_arrays(
            [pa.array(doc_id, mask=valid == 0), pa.array(start + begin - doc_begin[doc]), pa.array(end - begin), binary, pa.array(tokens), pa.array(self.sequence + sequence), pa.array(begin - starts[sequence])],
            names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
        )
        self.sequence += len(ends)
        rest = int(np.searchsorted(doc_end, total, "right"))
        self.ids = self.ids[total:]
        self.docs = [x[rest:].copy() for x in self.docs]
        self.lengths = self.lengths[rest:].copy()
        if len(self.lengths):
            used = total - doc_begin[rest]
            self.docs[2][0] += used
            self.lengths[0] -= used
        return batch


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 2048, end_id: int = 1) -> DataFrame:
    """Pieces of every row of ``docs``, in sequences of at most ``size`` tokens.

    A document is its ids by ``tokenizer``, a word-level BPE definition that drops white
    space, then ``end_id``; a null or empty text is ``end_id`` alone. Each id lies in one
    piece: ``ids`` holds the piece's ids as little-endian 32-bit integers, ``start`` counts
    the document's ids before it, ``offset`` the sequence's. Repeated rows are packed
    each; a null ``doc_id`` stays null; other columns are ignored.
    """
    definition = share_definition(docs.sparkSession, tokenizer)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(definition)
        packer = _Packer(TaskContext.get().partitionId() << 40, size)
        for batch in batches:
            doc_id = batch.column("doc_id")
            valid = np.asarray(doc_id.is_valid()).astype(np.int64)
            number = np.asarray(doc_id.fill_null(0))
            for found in words(batch.column("text"), lower=False):
                slots = coder.find(found.key, found.data, found.start, found.end)
                count = coder.count[slots]
                ends = np.concatenate([[0], np.cumsum(count)])
                at = np.repeat(coder.begin[slots] - ends[:-1], count) + np.arange(ends[-1])
                ids = np.insert(coder.ids[at], ends[found.splits[1:]], end_id)
                yield packer.add(number[found.first : found.last], valid[found.first : found.last], ids, np.diff(ends[found.splits]) + 1)
        yield packer.finish()

    placed = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_place, "doc_id long, text string, place long")
    return placed.repartitionByRange("place", "doc_id").sortWithinPartitions("place", "doc_id").select("doc_id", "text").mapInArrow(pack, PIECES)


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document packed into sequences of 2048 tokens, each piece with a checksum of its ids."""
    pieces = pack_documents(read_text_table(spark, base, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
