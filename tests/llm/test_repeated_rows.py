"""Rows that repeat an id in the similarity join. The texts are made up for the tests."""

from __future__ import annotations

from lendlake.llm import ngram_join


def test_repeated_rows_do_not_link_different_texts(spark):
    one, near, other = (" ".join(f"{w}{i}" for i in range(100)) for w in ("a", "a", "b"))
    docs = spark.createDataFrame([(1, one), (2, other), (3, near)] * 2, "doc_id long, text string")
    pairs = spark.createDataFrame([(1, 2), (1, 3)], "a long, b long")
    assert [tuple(r) for r in ngram_join._linked(pairs, docs, 3, 90).collect()] == [(1, 3)]


def test_one_row_of_each_group_stays(spark, monkeypatch):
    same, other = (" ".join(f"{w}{i}" for i in range(30)) for w in ("same", "other"))
    rows = [(1, same), (1, same), (2, same), (3, other), (4, None), (4, None), (5, other + " more"), (None, same), (None, same)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for few in (ngram_join.FEW_COPIES, 0):
        monkeypatch.setattr(ngram_join, "FEW_COPIES", few)
        assert sorted((r.doc_id or 0, r.text or "") for r in ngram_join.one_of_each(docs).collect()) == [(0, same), (0, same), (1, same), (3, other), (4, "")]
