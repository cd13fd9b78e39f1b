"""Tell a text's language by how well labelled text of each language describes it.

A suffix automaton of some labelled text holds all its substrings. A document is parsed
into the longest phrases that the automaton knows. The fewer phrases a language needs,
the closer the document is to it.

The automata are small tables. Each task steps thousands of stretches of text through all
of them at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.llm.tables import read_text_table
from lendlake.llm.words import raw, row_groups

#: Labelled text per language: so many excerpts of different texts, of so many characters each.
EXCERPTS, EXCERPT_CHARS = 64, 512
#: Bytes of a text that are parsed as one stretch.
STRETCH = 1024
#: Bytes of text that a task parses at a time.
GROUP = 4 << 20
UNKNOWN = "und"

#: Lower-case ASCII letters and the bytes of other characters stay apart; all else counts as a space.
_SOUNDS = np.zeros(256, np.uint8)
_SOUNDS[97:123] = np.arange(97, 123)
_SOUNDS[128:] = np.arange(128, 256)


class LanguageModel(NamedTuple):
    languages: list[str]
    symbols: np.ndarray  # column of each byte in the table
    table: np.ndarray  # next position by position and symbol; complemented where a new phrase begins
    roots: np.ndarray  # first position of each language


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions by state of the smallest automaton of all substrings; state 0 is the start."""
    moves, link, length = [{}], [-1], [0]
    last = 0
    for c in text:
        state = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in moves[p]:
            moves[p][c] = state
            p = link[p]
        if p >= 0:
            q = moves[p][c]
            if length[q] > length[p] + 1:
                copy = len(moves)
                moves.append(dict(moves[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and moves[p].get(c) == q:
                    moves[p][c] = copy
                    p = link[p]
                link[q] = q = copy
            link[state] = q
        last = state
    return moves


def sounds(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of lower-cased texts with runs of non-letters as one zero, and row offsets."""
    data, offsets = raw(pc.utf8_lower(texts.cast(pa.large_string())))
    kept = _SOUNDS[data[offsets[0] : offsets[-1]]]
    offsets = offsets - offsets[0]
    stay = np.ones(len(kept), bool)
    stay[1:] = (kept[1:] > 0) | (kept[:-1] > 0)
    before = np.zeros(len(stay) + 1, np.uint32)
    np.cumsum(stay, out=before[1:])
    return kept[stay], before[offsets].astype(np.int64)


def build_model(samples: dict[str, str]) -> LanguageModel:
    """A model from labelled text by language."""
    languages = sorted(samples)
    texts = [sounds(pa.array([samples[x]]))[0] for x in languages]
    used = np.unique(np.concatenate([np.zeros(1, np.uint8), *texts]))
    symbols = np.full(256, len(used), np.int32)  # the last column: bytes that no sample has
    symbols[used] = np.arange(len(used))
    width, parts, roots, base = len(used) + 1, [], [], 0
    for text in texts:
        moves = suffix_automaton(text.tobytes())
        table = np.full((len(moves), width), -1, np.int64)
        rows = np.repeat(np.arange(len(moves)), [len(m) for m in moves])
        table[rows, symbols[np.fromiter((c for m in moves for c in m), np.int64, len(rows))]] = np.fromiter((s for m in moves for s in m.values()), np.int64, len(rows))
        restart = np.maximum(table[0], 0)
        table = np.where(table < 0, ~(restart * width + base), table * width + base)
        parts.append(table.astype(np.int32).ravel())
        roots.append(base)
        base += table.size
    return LanguageModel(languages, symbols, np.concatenate([*parts, np.zeros(0, np.int32)]), np.array(roots, np.int32))


def phrases(model: LanguageModel, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Number of phrases of each row by language."""
    size = np.diff(offsets)
    count = -(-size // STRETCH)
    row = np.repeat(np.arange(len(size)), count)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    begin = offsets[row] + nth * STRETCH
    length = np.minimum(offsets[row + 1] - begin, STRETCH)
    order = np.argsort(-length, kind="stable")
    begin, length, row = begin[order], length[order], row[order]
    symbols = model.symbols[data]
    at = np.repeat(model.roots[:, None], len(row), axis=1)
    found = np.ones(at.shape, np.int32)
    active = np.searchsorted(-length, -np.arange(length[0] if len(length) else 0), "left")
    for step, n in enumerate(active.tolist()):
        moved = model.table[at[:, :n] + symbols[begin[:n] + step]]
        fresh = moved >> 31
        found[:, :n] -= fresh
        at[:, :n] = moved ^ fresh
    return np.stack([np.bincount(row, f, len(size)) for f in found]) if len(found) else np.zeros((0, len(size)))


def _has_letter(texts: pa.Array) -> np.ndarray:
    plain = np.asarray(pc.match_substring_regex(texts, "[A-Za-z]").fill_null(False))
    rest = np.flatnonzero(~plain)
    plain = plain.copy()
    plain[rest] = [any(map(str.isalpha, t or "")) for t in texts.take(pa.array(rest)).to_pylist()]
    return plain


def learn_languages(labelled: DataFrame, excerpts: int = EXCERPTS, chars: int = EXCERPT_CHARS) -> LanguageModel:
    """A model from rows with ``text`` and ``lang``; rows where either is null are left out.

    Texts fall into ``excerpts`` buckets per language, and each bucket gives ``chars`` characters of
    one of its texts. So copies never crowd out other texts, and what reaches the driver is bounded.
    """
    mark = F.xxhash64("text")
    begin = F.pmod(mark, F.greatest(F.length("text") - chars, F.lit(1)).cast("long")).cast("int") + 1
    some = (
        labelled.where("text is not null and lang is not null")
        .select(F.col("lang").cast("string").alias("lang"), F.pmod(mark, F.lit(excerpts)).alias("bucket"), mark.alias("mark"), F.substring("text", begin, F.lit(chars)).alias("excerpt"))
        .groupBy("lang", "bucket")
        .agg(F.min_by("excerpt", "mark").alias("excerpt"))
        .groupBy("lang")
        .agg(F.array_join(F.array_sort(F.collect_list("excerpt")), "\n").alias("sample"))
    )
    return build_model({r.lang: r.sample for r in some.collect()})


def judge_texts(model: LanguageModel, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Place of each text's language in ``model.languages``, one past the end for none, and its score."""
    best, score = np.full(len(texts), len(model.languages)), np.zeros(len(texts))
    if model.languages:
        for first, last in row_groups(raw(texts)[1], GROUP):
            need = phrases(model, *sounds(texts.slice(first, last - first)))
            ranked = np.sort(need, axis=0)
            best[first:last] = need.argmin(axis=0)
            score[first:last] = 1 - ranked[0] / np.maximum(ranked[1], 1) if len(ranked) > 1 else 1.0
    silent = ~_has_letter(texts)
    best[silent], score[silent] = len(model.languages), 0.0
    return best, score


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every row of ``docs``, from its whole text alone.

    ``score`` (0 to 1) is how far the best language is ahead of the next. A text that is null or
    has no letter is ``und`` with score 0, as is any text if no language was learned. Ties go to
    the first language in alphabetical order, with score 0. Repeated rows are judged each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = LanguageModel(*shared.value)
        names = np.array([*known.languages, UNKNOWN], object)
        for batch in batches:
            best, score = judge_texts(known, batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score)], names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(judge, "doc_id long, lang_pred string, score double")


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Rows of ``docs`` whose text has a language, with all their columns; others go."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = LanguageModel(*shared.value)
        for batch in batches:
            for first, last in row_groups(raw(batch.column("text"))[1], GROUP):  # so that no second copy of a whole batch is held
                part = batch.slice(first, last - first)
                yield part.filter(pa.array(judge_texts(known, part.column("text"))[0] < len(known.languages)))

    return docs.mapInArrow(choose, docs.schema)


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training: a fifth of all, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document, learned from the documents that are not held out."""
    docs = read_text_table(spark, base, "documents")
    found = identify_language(docs, learn_languages(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
