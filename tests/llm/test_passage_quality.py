"""The passage classifier on held-out labels, its gradient, and odd rows. Small texts are made up."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from lendlake.llm import passage_quality as quality
from lendlake.llm.words import words


def test_gradient_equals_differences():
    rng = np.random.default_rng(1)
    model = quality.AttentionModel(*(rng.standard_normal(s) for s in [(6, 4), (4, 3), (4, 3), (3,), (5,)]))
    vectors, begins, label = rng.standard_normal((9, 5)), np.array([0, 1, 5, 9]), np.array([1.0, 0.0, 1.0])

    def loss(model):
        score = quality._forward(model, vectors, begins)[-1]
        return -np.mean(label * np.log(score) + (1 - label) * np.log(1 - score))

    slopes = quality._gradient(model, vectors, begins, label)
    for i, slope in enumerate(slopes):
        for at in np.ndindex(slope.shape):
            moved = [x.copy() for x in model], [x.copy() for x in model]
            moved[0][i][at] += 1e-5
            moved[1][i][at] -= 1e-5
            assert abs((loss(quality.AttentionModel(*moved[0])) - loss(quality.AttentionModel(*moved[1]))) / 2e-5 - slope[at]) < 1e-6


def test_passages_say_what_was_said_before():
    [found] = words(pa.array(["a b c d " * 40, None, "x", "y z"]), lower=False)
    vectors, begins = quality.encode_passages(found)
    assert begins.tolist() == [0, 3, 4, 5, 6]
    assert np.allclose(vectors[:, -1], [60 / 64, 1, 30 / 64, 0, 0, 0])
    assert np.allclose(vectors[:, -2], [1, 1, 0.5, 0, 1 / 64, 2 / 64])


def test_held_out_labels(spark, data_dir):
    base = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{base}/labels.parquet")
    found = quality.document_quality_scores(spark, base).join(labels, "doc_id").where("held_out").toPandas()
    assert (found.predicted == found.quality).mean() > 0.97
    assert {zlib.crc32(str(i).encode()) % 3 for i in found.doc_id} == {1}


def test_odd_rows(spark):
    good, bad = "Some plain words here, and more of them. " * 9, "BUY!! NOW!! $$$ %%% " * 20
    rows = [(i, [good, bad][i % 2]) for i in range(60)] + [(100, None), (101, ""), (102, " \n"), (103, "𝒳"), (None, "x"), (3, bad)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({c: F.lit(1) for c in ("label", "score", "labelled_id", "quality")})
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(60)] + [(3, 0), (None, 1), (100, None)], "doc_id long, quality int")
    model = quality.learn_quality(docs, labels)
    found = quality.score_quality(docs, model).collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 and abs(sum(r.weights) - 1) < 1e-5 for r in found)
    assert all((r.score >= 0.5) == (r.doc_id % 2 == 0) for r in found if r.doc_id is not None and r.doc_id < 60)
    assert len({r.score for r in found if r.doc_id in (100, 101, 102)}) == 1


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.score_quality(docs, quality.learn_quality(docs, none)).count() == 1
    assert quality.score_quality(docs.limit(0), quality.learn_quality(docs.limit(0), none)).count() == 0
