"""Vectorised word hashing over Arrow text columns, used inside Arrow tasks.

Words are runs of bytes other than ASCII white space. Each gets a 64-bit key that
depends only on its bytes, so keys agree between tasks and runs. Rows are taken in
groups of about a megabyte, which bounds the memory of a task whatever the size of
its Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

GROUP_BYTES = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: For matching beyond punctuation: every ASCII character but letters and digits separates words.
PUNCTUATION = np.arange(256) < 128
PUNCTUATION[[*range(48, 58), *range(65, 91), *range(97, 123)]] = False
_LOWER = np.arange(256)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit integers (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_STEP = 0x2545F4914F6CDD1D
_POWERS = np.cumprod(np.full(GROUP_BYTES, _STEP, np.uint64))
_INVERSES = np.cumprod(np.full(GROUP_BYTES, pow(_STEP, -1, 1 << 64), np.uint64))


class Words(NamedTuple):
    """The words of rows ``first`` to ``last`` (exclusive) of a column."""

    first: int
    last: int
    data: np.ndarray  # bytes of these rows
    bounds: np.ndarray  # where each row begins in data, and the end
    start: np.ndarray  # of each word in data
    end: np.ndarray
    key: np.ndarray
    splits: np.ndarray  # index of each row's first word, and the number of words

    @property
    def row(self) -> np.ndarray:
        return np.repeat(np.arange(self.last - self.first), np.diff(self.splits))


def raw(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and row offsets of a text column; a null row is empty."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = texts.buffers()[2] if len(texts) else None
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), offsets


def row_groups(offsets: np.ndarray, size: int = GROUP_BYTES) -> Iterator[tuple[int, int]]:
    """Runs of rows of about ``size`` bytes; a longer row stands alone."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, last
        first = last


def keys_of(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool) -> np.ndarray:
    """A key for each span of ``data``; spans are in order and do not overlap."""
    codes = _CODES[_LOWER] if lower else _CODES
    keys = np.zeros(len(start), np.uint64)
    done = 0
    while done < len(start):
        base = start[done]
        stop = max(done + 1, int(np.searchsorted(end, base + GROUP_BYTES - 1, "right")))
        a, b = start[done:stop] - base, end[done:stop] - base
        if b[-1] >= GROUP_BYTES:  # one very long word: chain the keys of its parts
            cuts = np.arange(base, end[done], GROUP_BYTES // 2)
            key = np.zeros(1, np.uint64)
            for part in keys_of(data, cuts, np.append(cuts[1:], end[done]), lower).reshape(-1, 1):
                key = mix((key + part) * np.uint64(_STEP) + np.uint64(1))
            keys[done] = key[0]
        else:
            sums = np.zeros(b[-1] + 1, np.uint64)
            np.cumsum(codes[data[base : base + b[-1]]] * _POWERS[: b[-1]], out=sums[1:])
            keys[done:stop] = mix((sums[b] - sums[a]) * _INVERSES[a])
        done = stop
    return keys


def words(texts: pa.Array, lower: bool = True, gaps: np.ndarray = SPACE, group: int = GROUP_BYTES) -> Iterator[Words]:
    """Every word of every row, in groups of rows of about ``group`` bytes.

    ``lower`` folds A-Z only; ``gaps`` tells which bytes separate words.
    """
    data, offsets = raw(texts)
    for first, last in row_groups(offsets, group):
        part = data[offsets[first] : offsets[last]]
        bounds = offsets[first : last + 1] - offsets[first]
        inside = np.zeros(len(part) + 2, bool)
        inside[1:-1] = ~gaps[part]
        begins = inside[1:] & ~inside[:-1]
        ends = ~inside[1:] & inside[:-1]
        cut = bounds[1:-1]
        cut = cut[inside[cut] & inside[cut + 1]]  # rows that meet without white space between
        begins[cut] = ends[cut] = True
        start, end = np.flatnonzero(begins), np.flatnonzero(ends)
        yield Words(first, last, part, bounds, start, end, keys_of(part, start, end, lower), np.searchsorted(start, bounds))


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all runs of ``size`` words within a row, and the row of each.

    A row with fewer words, but at least one, has its whole sequence as its only run.
    """
    count, row = np.diff(found.splits), found.row
    total = len(found.key)
    mixed = np.zeros(max(total - size + 1, 0), np.uint64)
    for i in range(size):
        mixed = mix(mixed + found.key[i : i + len(mixed)]) * np.uint64(_STEP)
    whole = row[: len(mixed)] == row[size - 1 :] if len(mixed) else np.zeros(0, bool)
    short = np.flatnonzero((count > 0) & (count < size))
    alone = np.zeros(len(short), np.uint64)
    for i in range(size - 1):
        more = count[short] > i
        at = np.minimum(found.splits[short] + i, max(total - 1, 0))
        alone = np.where(more, mix(alone + found.key[at] + np.uint64(7)) * np.uint64(_STEP), alone) if total else alone
    return np.concatenate([mixed[whole], alone]), np.concatenate([row[: len(mixed)][whole], short])
