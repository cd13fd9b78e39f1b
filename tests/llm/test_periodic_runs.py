"""Runs of repeated words against all lags of small made-up texts."""

from __future__ import annotations

import hashlib
import random
import re
import time

import numpy as np
from pyspark.sql import functions as F

from lendlake.llm.periodic_runs import collapse_runs, digest_runs, find_runs


def all_runs(words, least):
    """Every lag word by word; of equal stretches, the smallest period."""
    found = {}
    for lag in range(1, len(words)):
        begin = lag
        for i in range(lag, len(words) + 1):
            if i == len(words) or words[i] != words[i - lag]:
                if i - begin >= max(lag, least - lag):
                    found.setdefault((begin - lag, i), lag)
                begin = i + 1
    return sorted((start, end - start, lag) for (start, end), lag in found.items())


def odd_texts():
    rng = random.Random(7)
    texts = [None, "", " \n\t", "a", "a " * 12, "a " * 11, "a b " * 9 + "c", "é　x é　x\x0b" * 6, "A a " * 6]
    root = "a a b " * 9 + "a a "
    texts += [root * 2, ("a " * 40 + "b ") * 5, "a a b " * 30 + "b " + "a a b " * 30]
    for i in range(120):
        size, letters = rng.randrange(1, 150), "abcdefgh"[: rng.randrange(1, 8)]
        text = [rng.choice(letters) for _ in range(size)]
        for _ in range(i % 4):
            text += text[rng.randrange(len(text)) :] * rng.randrange(1, 5)
        texts.append(" ".join(text[:700]))
    return texts


def test_runs_equal_all_lags(spark):
    rows = [(i, t) for i, t in enumerate(odd_texts())] + [(None, "x y " * 20), (4, "a " * 12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"runs": F.lit(1), "row": F.lit(2), "n_words": F.lit(3)})
    collapsed = collapse_runs(docs)
    found = {r.doc_id: r for r in collapsed.collect()}
    digests = {r.doc_id: r for r in digest_runs(collapsed).collect()}
    assert collapsed.count() == len(rows)
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = all_runs(words, 12)
        repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
        kept = " ".join(w for i, w in enumerate(words) if i not in repeated)
        assert [tuple(r) for r in found[doc_id].runs] == runs and found[doc_id].text == kept
        digest = digests[doc_id]
        assert digest.runs_sha256 == hashlib.sha256("".join(f"{a},{b},{c}\n" for a, b, c in runs).encode()).hexdigest()
        assert digest.collapsed_sha256 == hashlib.sha256(kept.encode()).hexdigest()
        start, length, period = min(runs, key=lambda r: (-r[1], r[0], r[2])) if runs else (None, None, None)
        assert tuple(digest)[1:6] == (len(runs), start, length, period, runs and 1000 * length // period or None)


def test_no_documents(spark):
    assert digest_runs(collapse_runs(spark.createDataFrame([], "doc_id long, text string"))).count() == 0


def test_long_repetitive_texts_take_time_in_proportion():
    def seconds(n):
        key = np.zeros(n, np.uint64)
        key[n // 2] = 1
        begin = time.perf_counter()
        assert find_runs(key, np.zeros(n, np.int64)).shape[1] >= 2
        return time.perf_counter() - begin

    seconds(1 << 16)
    assert seconds(1 << 20) < 64 * max(seconds(1 << 16), 0.01)
