"""Similar groups among large documents, which are split into parts. All texts are made up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from lendlake.llm import ngram_join


def shingles(text, size):
    words = text.split()
    return frozenset(tuple(words[i : i + size]) for i in range(len(words) - size + 1))


@pytest.mark.parametrize("percent, size", [(80, 5), (90, 3)])
def test_large_copies_equal_brute_force(spark, percent, size):
    rng = random.Random(percent)
    rows = []
    for family in range(5):
        original = [f"w{rng.randrange(3000)}" for _ in range([480, 640, 900, 2500, 5000][family])]
        for copy in range(14):  # from hardly edited to edited too much, some cut short
            edited = [w if rng.random() > copy / 400 else f"new{rng.random()}" for w in original]
            rows.append((100 * family + copy, " ".join(edited[: len(edited) - rng.randrange(1 + len(edited) // 8)])))
    sets = {i: shingles(t, size) for i, t in rows}
    group = {i: i for i in sets}
    links = [(i, j) for i in sets for j in sets if i < j and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    for i, j in links * len(sets):
        group[i] = group[j] = min(group[i], group[j])
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({c: F.lit(1) for c in ("part", "list", "first_id", "id")})
    found = {r.doc_id: r.component_id for r in ngram_join.similar_groups(docs, percent, size).collect()}
    assert found == group and len(set(group.values())) > 12
    assert {r.doc_id for r in ngram_join.one_of_each(docs, percent=percent, size=size).collect()} == set(group.values())
