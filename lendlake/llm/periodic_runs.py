"""Find stretches of text that repeat themselves, and collapse each to its first period.

A run is a stretch of words in which words one period apart are the same, as long as it can
be. On the table of all pairs of equal words, a run of period q is an unbroken diagonal: the
words that stand q after an equal one. Its match length grows by each such word, and where it
ends, it is a run if it is long enough.

Short lags have their whole diagonal counted word by word. A run's diagonal is at least as long
as its lag, so longer lags are followed in blocks of words: the earlier occurrences of each
block, within twice its length, extend the match length of their lag. Only the two ends of a
diagonal are then counted in smaller steps. So even a text that repeats one word throughout
takes time in proportion to its length and the logarithm of it, not to all its pairs of words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.llm.words import Words, mix, words

#: Lags below this are counted word by word.
SHORT_LAGS = 16
RUNS = "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, text string"


def _short_lag_runs(word: np.ndarray, least: int) -> Iterator[np.ndarray]:
    for lag in range(1, min(SHORT_LAGS, len(word))):
        same = np.zeros(len(word) - lag + 2, bool)
        same[1:-1] = word[lag:] == word[:-lag]
        begin, end = np.flatnonzero(same[1:] != same[:-1]).reshape(-1, 2).T
        long = end - begin >= max(lag, least - lag)
        yield np.stack([begin[long], end[long] + lag, np.full(int(long.sum()), lag)])


def _diagonals(alive: np.ndarray, key: np.ndarray, size: int, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where blocks of ``size`` words match earlier ones: begin, end and lag of each unbroken row of blocks.

    ``alive`` are the places whose ``size`` words, with these keys, occur again, in order of key and place.
    """
    group = np.cumsum(np.concatenate([[0], key[1:] != key[:-1]])) * (n + 1)
    block = alive % size == 0
    at, own = alive[block], group[block]
    place = group + alive
    low = np.searchsorted(place, own + np.maximum(at - 4 * size + 1, 0))
    count = np.searchsorted(place, own + np.maximum(at - 2 * size, -1), "right") - low
    at = np.repeat(at, count)
    earlier = alive[np.repeat(low - np.cumsum(count) + count, count) + np.arange(len(at))]
    followed = np.sort((at - earlier) * (n + 1) + at)
    begins = np.ones(len(followed), bool)
    begins[1:] = np.diff(followed) != size
    ends = np.append(begins[1:], True)[: len(begins)]
    return followed[begins] % (n + 1), followed[ends] % (n + 1) + size, followed[begins] // (n + 1)


def find_runs(key: np.ndarray, row: np.ndarray, least: int = 12) -> np.ndarray:
    """Start, end and smallest period of every run within a row, in order of start and period.

    ``key`` tells words apart, ``row`` says which text each belongs to. A run has at least
    ``least`` words and two periods.
    """
    n = len(key)
    levels = [mix(key + (row.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))]  # of 1, 2, 4... words from each place
    found = [np.zeros((3, 0), np.int64), *_short_lag_runs(levels[0], least)]
    alive, size = np.arange(n), 1
    while len(alive) and 2 * size <= n:
        now = levels[-1]
        longer = np.zeros_like(now)
        longer[: n - size] = now[size:]
        levels.append(mix(now * np.uint64(3) + longer))
        size *= 2
        if size < SHORT_LAGS // 2:
            continue
        alive = alive[alive + size <= n]
        again = levels[-1][alive]
        order = np.argsort(again, kind="stable")
        alive, again = alive[order], again[order]
        twice = np.zeros(len(alive) + 1, bool)
        twice[1:-1] = again[1:] == again[:-1]
        keep = twice[1:] | twice[:-1]
        alive, again = alive[keep], again[keep]
        if not len(alive):
            break
        begin, end, lag = _diagonals(alive, again, size, n)
        for step, level in zip((size >> i for i in range(1, len(levels))), reversed(levels[:-1]), strict=True):
            end += step * ((end + step <= n) & (level[np.minimum(end, n - 1)] == level[end - lag]))
            before = begin - step
            begin -= step * ((before >= lag) & (level[before] == level[np.maximum(before - lag, 0)]))
        long = end - begin >= np.maximum(lag, least - lag)
        found.append(np.stack([begin - lag, end, lag])[:, long])
        alive = np.sort(alive)
    runs = np.concatenate(found, axis=1)
    runs = runs[:, np.lexsort((runs[2], runs[1], runs[0]))]
    multiple = np.zeros(runs.shape[1], bool)  # the same stretch by a multiple of its period
    multiple[1:] = (runs[0, 1:] == runs[0, :-1]) & (runs[1, 1:] == runs[1, :-1])
    runs = runs[:, ~multiple]
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _collapsed(found: Words, runs: np.ndarray) -> pa.Array:
    """Each row's words, joined by one space, without those that a run repeats."""
    change = np.zeros(len(found.key) + 1, np.int64)
    np.add.at(change, runs[0] + runs[2], 1)
    np.add.at(change, runs[1], -1)
    kept = np.cumsum(change)[:-1] == 0
    size = found.end[kept] - found.start[kept] + 1
    ends = np.cumsum(size)
    total = int(ends[-1]) if len(ends) else 0
    source = np.repeat(found.start[kept] - (ends - size), size) + np.arange(total)
    text = found.data[np.minimum(source, max(len(found.data) - 1, 0))] if total else np.zeros(0, np.uint8)
    text[ends - 1] = 0x20
    last = np.zeros(total, bool)  # no space after a row's last word
    count = np.concatenate([[0], np.cumsum(kept)])[found.splits]
    last[ends[count[1:][np.diff(count) > 0] - 1] - 1] = True
    bounds = np.concatenate([[0], ends])[count] - np.concatenate([[0], np.cumsum(np.diff(count) > 0)])
    return pa.StringArray.from_buffers(len(count) - 1, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(text[~last]))


def collapse_runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` and the collapsed ``text`` of every row of ``docs``.

    A run has at least ``least`` words and two periods; its start counts words from 0, its period is the
    smallest, and no neighbouring word extends it. ``runs`` are in order of start and period. The collapsed
    text lacks every word that a run holds after its first period; the rest is joined by single spaces.
    Texts that are null, empty or without words have no runs and an empty text. Repeated rows are
    treated each, a null ``doc_id`` stays null, and other columns are ignored.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in words(batch.column("text"), lower=False):
                row = found.row
                runs = find_runs(found.key, row, least)
                of = row[runs[0]]
                parts = [pa.array(x) for x in (runs[0] - found.splits[of], runs[1] - runs[0], runs[2])]
                listed = pa.ListArray.from_arrays(pa.array(np.searchsorted(of, np.arange(len(found.splits))), pa.int32()), pa.StructArray.from_arrays(parts, ["start", "length", "period"]))
                doc_id = batch.column("doc_id").slice(found.first, found.last - found.first)
                yield pa.RecordBatch.from_arrays([doc_id, pa.array(np.diff(found.splits)), listed, _collapsed(found, runs)], names=["doc_id", "n_words", "runs", "text"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(collapse, RUNS)


def digest_runs(collapsed: DataFrame) -> DataFrame:
    """One row per document of ``collapse_runs``: number of runs, the longest one, and digests of all runs and of the text.

    Of equally long runs, the first counts, then that of the smaller period. Without a run, these four are null.
    """
    runs = F.col("runs")
    longest = F.array_max(F.transform(runs, lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    written = F.array_join(F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    found = collapsed.select("doc_id", F.size(runs).cast("long").alias("n_runs"), longest.alias("longest"), F.sha2(written, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
    length, period = F.col("longest.length"), -F.col("longest.period")
    exponent = F.expr("longest.length * 1000 div -longest.period")
    return found.select("doc_id", "n_runs", (-F.col("longest.start")).alias("start"), length.alias("length"), period.alias("period"), exponent.alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
