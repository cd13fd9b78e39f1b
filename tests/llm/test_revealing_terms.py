"""Terms that give personal data away from a distance. Names and addresses are made up for the tests."""

from __future__ import annotations

from lendlake.llm import sanitise


def test_terms_go_wherever_they_stand(spark):
    far = "plain words " * 20
    rows = [(i, f"Zanzibar {far} joe@corp.example and Zanzibar {i}") for i in range(30)]
    rows += [(100, f"only Zanzibar here, {far}")] + [(200 + i, f"{far} and nothing {i}") for i in range(900)]
    clean = {r.doc_id: r.text for r in sanitise.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert not [i for i, text in clean.items() if "Zanzibar" in text]
    assert clean[0].count("plain words") == 20 and "[EMAIL]" in clean[0]
    assert clean[200] == rows[31][1]
