"""Align the tokens of two tokenizers, and score each document by how common its links are.

Where tokens of both end at the same byte, a group of each side covers the same text. Tokens
whose bytes overlap are linked. An inverted index holds, for each pair of ids, a bitmap of the
documents that link it, compressed to the 16-bit numbers of its set bits, and planes of the
same kind that hold the binary digits of how many further links a document has.

A bitmap covers the documents of one chunk. A task fills it by joining those of its texts, and
as chunks share no document, the sizes of a pair's bitmaps add up to its count of documents.
The index then goes from pairs back to chunks: each posting adds its pair's count to its
document. So a pair that is in every document is as many rows as there are chunks.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.llm.pieces import PieceEncoder
from lendlake.llm.tables import read_text_table
from lendlake.llm.token_counts import piece_bounds
from lendlake.llm.words import keys_of, raw, row_groups
from lendlake.sources.sinks import fresh_folder

#: Postings and documents after which a chunk is closed; bounds a task's memory at about 100 MB.
CHUNK_POSTINGS, CHUNK_DOCUMENTS = 1 << 21, 1 << 16
#: Pieces that are encoded at once.
ENCODED = 1 << 12
INDEX = "doc_id long, place long, n_a long, n_b long, n_groups long, groups string, pair long, plane int, n_docs int, docs binary"
_SCHEMA = pa.schema([
    ("doc_id", pa.int64()), ("place", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
    ("groups", pa.string()), ("pair", pa.int64()), ("plane", pa.int32()), ("n_docs", pa.int32()), ("docs", pa.binary()),
])

_loaded: dict[int, tuple[TokenSide, TokenSide]] = {}


class TokenSide(PieceEncoder):
    """A tokenizer with the bytes of its tokens. A piece that its tokens do not give back has the id ``lost``."""

    remembered = 1 << 20

    def ready(self, vocabulary: list[bytes]) -> None:
        self.vocabulary, self.lost = vocabulary, len(vocabulary)
        self.size = np.array([*map(len, vocabulary), 0])
        self.forget()

    def encode(self, pieces: list[str]) -> list[list[int]]:
        found = (ids for i in range(0, len(pieces), ENCODED) for ids in self.ids_of(pieces[i : i + ENCODED]))
        return [ids if b"".join([self.vocabulary[i] for i in ids]) == piece.encode() else [self.lost] for ids, piece in zip(found, pieces, strict=True)]

    def cuts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Starts of pieces that can be encoded by themselves."""
        raise NotImplementedError

    def tokens(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Id, row and end of each token of the rows of ``data``."""
        start = self.cuts(data, bounds)
        end = np.append(start[1:], len(data))
        slots = self.find(keys_of(data, start, end, lower=False), data, start, end)
        count = self.count[slots]
        before = np.cumsum(count) - count
        ids = self.ids[np.repeat(self.begin[slots] - before, count) + np.arange(int(count.sum()))].astype(np.int64)
        ends = np.concatenate([[0], np.cumsum(self.size[ids])])
        return ids, np.repeat(np.searchsorted(bounds, start, "right") - 1, count), ends[1:] + np.repeat(start - ends[before], count)


class ByteTokens(TokenSide):
    """Byte-level byte-pair encoding; strings of special tokens are ordinary text."""

    def __init__(self, definition: bytes):
        super().__init__(definition.decode())
        self.tokenizer.encode_special_tokens = True
        # Printable bytes stand for themselves in the vocabulary, the others for characters from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        value = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
        words = (self.tokenizer.id_to_token(i) for i in range(self.tokenizer.get_vocab_size()))
        self.ready([bytes(value.get(c, 0) for c in word) for word in words])

    def ids_of(self, pieces: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    def cuts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return piece_bounds(data, bounds)


class SentenceTokens(TokenSide):
    """A sentence-piece model, which puts a space before a text and never merges text with a space after it."""

    def __init__(self, definition: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=definition)
        words = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        self.ready([bytes([int(w[3:5], 16)]) if self.model.is_byte(i) else w.replace("▁", " ").encode() for i, w in enumerate(words)])
        self.space = self.model.piece_to_id("▁")

    def ids_of(self, pieces: list[str]) -> list[list[int]]:
        """Ids of pieces that each begin with a space."""
        found = self.model.encode([p[1:] for p in pieces], num_threads=1)
        return [ids or [self.space] for ids in found]

    def cuts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        space = data == 0x20
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = space[1:] & ~space[:-1]
        cut[bounds] = True
        return np.flatnonzero(cut[:-1])


def _sides(definitions: Broadcast) -> tuple[TokenSide, TokenSide]:
    """The worker's own tokenizers; later tasks of the worker use them again."""
    one, two = definitions.value
    key = zlib.crc32(two, zlib.crc32(one))
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = (ByteTokens(one), SentenceTokens(two))
    return _loaded[key]


def _written(a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray, new_row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text of all groups as ``a1,a2|b1;a3|b2``, without a mark where a row begins, and where each group begins in it."""
    groups = len(new_row)
    many_a, many_b = np.bincount(group_a, minlength=groups), np.bincount(group_b, minlength=groups)
    first = np.cumsum(many_a + many_b) - many_a - many_b
    place_a = np.arange(len(a)) + (np.cumsum(many_b) - many_b)[group_a]
    place_b = np.arange(len(b)) + np.cumsum(many_a)[group_b]
    ids, mark = np.zeros(len(a) + len(b), np.int64), np.full(len(a) + len(b), ord(","), np.uint8)
    ids[place_a], ids[place_b] = a, b
    mark[first], mark[first + many_a] = ord(";"), ord("|")
    digits = len(str(int(ids.max(initial=0))))
    text = np.zeros((len(ids), digits + 1), np.uint8)
    shown = np.ones(text.shape, bool)
    text[:, 0] = mark
    for i in range(digits):
        power = 10 ** (digits - 1 - i)
        text[:, i + 1] = ids // power % 10 + 48
        shown[:, i + 1] = (ids >= power) | (power == 1)
    shown[first[new_row], 0] = False
    begins = np.concatenate([[0], np.cumsum(shown.sum(axis=1))])
    return text[shown], begins[np.append(first, len(ids))]


class _Chunk:
    """Postings of some documents, until they are written as bitmaps."""

    def __init__(self, number: int):
        self.number, self.rows, self.held = number, 0, 0
        self.postings: list[tuple[np.ndarray, ...]] = []

    def add(self, rows: int, row: np.ndarray, pair: np.ndarray, pairs: int) -> None:
        key, times = np.unique(row * pairs + pair, return_counts=True)
        self.postings.append((key % pairs, (key // pairs + self.rows).astype(np.uint16), times.astype(np.int32)))
        self.rows += rows
        self.held += len(key)

    def bitmaps(self) -> Iterator[pa.RecordBatch]:
        """The documents of each pair, then the planes of their further links."""
        if not self.held:
            return
        pair, doc, times = (np.concatenate(x) for x in zip(*self.postings, strict=True))
        order = np.argsort(pair, kind="stable")
        pair, doc, times = pair[order], doc[order], times[order]
        for plane in range(int(times.max() - 1).bit_length() + 1):
            some = np.full(len(pair), True) if plane == 0 else (times - 1) >> (plane - 1) & 1 == 1
            own, docs = pair[some], doc[some].astype("<u2")
            begin = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]])[: len(own)])
            bounds = np.append(begin, len(own))
            column = pa.Array.from_buffers(pa.binary(), len(begin), [None, pa.py_buffer((2 * bounds).astype(np.int32)), pa.py_buffer(docs)])
            yield _record(len(begin), place=pa.array(np.full(len(begin), self.number << 16)), pair=pa.array(own[begin]), plane=pa.array(np.full(len(begin), plane, np.int32)), n_docs=pa.array(np.diff(bounds).astype(np.int32)), docs=column)


def _record(rows: int, **columns: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([columns.get(f.name, pa.nulls(rows, f.type)) for f in _SCHEMA], schema=_SCHEMA)


def _link(texts: pa.Array, sides: tuple[TokenSide, TokenSide]) -> Iterator[tuple]:
    """By groups of rows: tokens of either side and groups of each row, the groups' text, and the row and pair of each link."""
    empty = pc.equal(pc.binary_length(texts), 0)
    data, offsets = raw(pc.if_else(empty, texts, pc.binary_join_element_wise(pa.scalar(" "), texts, "")))
    pairs = len(sides[1].vocabulary)
    for first, last in row_groups(offsets):
        part, bounds = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        found = [side.tokens(part, bounds) for side in sides]
        good = np.ones(last - first, bool)
        for side, (ids, row, _) in zip(sides, found, strict=True):
            good[row[ids == side.lost]] = False
        (a, row_a, end_a), (b, row_b, end_b) = ([x[good[row]] for x in (ids, row, end)] for ids, row, end in found)
        ends = np.zeros((2, len(part) + 1), bool)
        ends[0, end_a] = ends[1, end_b] = True
        link = np.flatnonzero(ends[0] | ends[1])  # one link ends wherever a token of either side does
        ends_a, ends_b = ends[0, link], ends[1, link]
        both = ends_a & ends_b
        group = np.cumsum(both) - both
        row = row_a[np.cumsum(ends_a) - ends_a]
        row_of_group = row[both]
        new_row = np.concatenate([[True], row_of_group[1:] != row_of_group[:-1]])[: len(row_of_group)]
        text, begins = _written(a, b, group[ends_a], group[ends_b], new_row)
        groups = np.bincount(row_of_group, minlength=last - first)
        bounds = begins[np.concatenate([[0], np.cumsum(groups)])]
        written = pa.StringArray.from_buffers(last - first, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(text))
        counts = [np.bincount(x, minlength=last - first) for x in (row_a, row_b)]
        yield first, last, (*counts, groups), written, row, a[np.cumsum(ends_a) - ends_a] * pairs + b[np.cumsum(ends_b) - ends_b]


def _build_index(docs: DataFrame, tokenizers: tuple[str, str], keep: Callable[[Column], Column]) -> DataFrame:
    """Documents (without ``pair``) and bitmaps, written to the shared folder, as both are read more than once."""
    spark = docs.sparkSession
    definitions = spark.sparkContext.broadcast(tuple(Path(p).read_bytes() for p in tokenizers))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = _sides(definitions)
        pairs = len(sides[0].vocabulary) * len(sides[1].vocabulary)
        chunk = _Chunk(TaskContext.get().partitionId() << 24)
        for batch in batches:
            for first, last, (n_a, n_b, n_groups), written, row, pair in _link(batch.column("text"), sides):
                for low in range(first, last, CHUNK_DOCUMENTS):
                    rows = min(last - low, CHUNK_DOCUMENTS)
                    if chunk.held > CHUNK_POSTINGS or chunk.rows + rows > CHUNK_DOCUMENTS:
                        yield from chunk.bitmaps()
                        chunk = _Chunk(chunk.number + 1)
                    part = slice(low - first, low - first + rows)
                    place = (chunk.number << 16) + chunk.rows + np.arange(rows)
                    yield _record(rows, doc_id=batch.column("doc_id").slice(low, rows), place=pa.array(place), n_a=pa.array(n_a[part]), n_b=pa.array(n_b[part]), n_groups=pa.array(n_groups[part]), groups=written.slice(low - first, rows))
                    own = slice(*np.searchsorted(row, [part.start, part.stop]))
                    chunk.add(rows, row[own] - part.start, pair[own], pairs)
        yield from chunk.bitmaps()

    path = fresh_folder(spark, "token-links")
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows.mapInArrow(build, INDEX).withColumn("groups", keep(F.col("groups"))).write.parquet(path)
    return spark.read.schema(INDEX).parquet(path)


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums over each document's postings; rows come by chunk."""
    chunk, sums = None, np.zeros((3, CHUNK_DOCUMENTS), np.int64)

    def finished() -> pa.RecordBatch:
        seen = np.flatnonzero(sums[0])
        return pa.RecordBatch.from_arrays([pa.array((chunk or 0) + seen), *(pa.array(x[seen]) for x in sums)], names=["place", "n_links", "n_best", "count_sum"])

    for batch in batches:
        places = np.asarray(batch.column("chunk"))
        edges = np.concatenate([[0], np.flatnonzero(places[1:] != places[:-1]) + 1, [len(places)]]) if len(places) else np.zeros(1, np.int64)
        for low, high in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
            if places[low] != chunk:
                yield finished()
                chunk = int(places[low])
                sums[:] = 0
            docs = batch.column("docs").slice(low, high - low)
            bounds = np.frombuffer(docs.buffers()[1], np.int32)[docs.offset : docs.offset + len(docs) + 1] // 2
            doc = np.frombuffer(docs.buffers()[2], "<u2")[bounds[0] : bounds[-1]]
            links, best, count = (np.asarray(batch.column(c))[low:high] for c in ("links", "best", "count"))
            for i, value in enumerate((links, links * best, links * count)):
                sums[i] += np.bincount(doc, np.repeat(value, np.diff(bounds)), CHUNK_DOCUMENTS).astype(np.int64)
    yield finished()


def link_tokens(docs: DataFrame, byte_tokenizer: str, sentence_tokenizer: str, keep: Callable[[Column], Column] = lambda groups: groups) -> DataFrame:
    """Token groups and link scores of every row of ``docs``.

    The arguments are the paths of a byte-level vocabulary (``a``) and of a sentence-piece model
    (``b``). ``groups`` lists the ids of each group, as ``a1,a2|b1;a3|b2``; ``keep`` can shorten that text
    before it is stored. ``n_links`` counts pairs of overlapping tokens, ``count_sum`` adds up
    in how many documents each link's pair of ids is linked, and ``n_best`` counts links whose pair is in as many
    as the most common one of the same id of ``a``.

    A text that is null or empty, or that the tokens of either side do not give back, has no tokens: its
    counts are 0 and ``groups`` is empty. Repeated rows count as documents of their own, a null
    ``doc_id`` stays null, and other columns are ignored.
    """
    index = _build_index(docs, (byte_tokenizer, sentence_tokenizer), keep)
    bitmaps = index.where("pair is not null")
    counts = bitmaps.where("plane = 0").groupBy("pair").agg(F.sum("n_docs").alias("count"))
    from sentencepiece import SentencePieceProcessor

    width = SentencePieceProcessor(model_file=sentence_tokenizer).get_piece_size()
    counts = counts.withColumn("a", F.expr(f"pair div {width}"))
    most = F.broadcast(counts.groupBy("a").agg(F.max("count").alias("most")))  # one row an id, so at most the vocabulary
    counts = counts.join(most, "a").select("pair", "count", (F.col("count") == F.col("most")).cast("long").alias("best"))
    links = F.expr("if(plane = 0, 1L, shiftleft(1L, plane - 1))")
    postings = bitmaps.select("pair", F.col("place").alias("chunk"), links.alias("links"), "docs").join(counts, "pair").drop("pair")
    scores = postings.repartition("chunk").sortWithinPartitions("chunk").mapInArrow(_add_up, "place long, n_links long, n_best long, count_sum long")
    found = index.where("pair is null").select("doc_id", "place", "n_a", "n_b", "n_groups", "groups").join(scores, "place", "left")
    return found.select("doc_id", "n_a", "n_b", "n_groups", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_links", "n_best", "count_sum")), "groups")


def document_token_links(spark: SparkSession, base: str) -> DataFrame:
    """Links between the byte-level and the sentence-piece tokens of every document, with a digest of the groups."""
    folder = os.environ["TOKENIZER_DIR"]
    docs = read_text_table(spark, base, "documents")
    digest = link_tokens(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"), lambda groups: F.when(groups == "", "").otherwise(F.sha2(groups, 256)))
    return digest.withColumnRenamed("groups", "groups_sha256")
