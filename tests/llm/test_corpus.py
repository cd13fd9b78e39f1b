"""The whole way from documents to packed sequences, over given documents and some that are made up for the test."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline


def test_only_clean_documents_are_packed(spark, small, scratch):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    items = spark.read.parquet(f"{small}/benchmark.parquet")
    kept = corpus_pipeline.STAGES[0][1](spark, docs, small)
    (one, two), item = [r.text.split(" ") for r in kept.where("length(text) > 1500").dropDuplicates(["text"]).orderBy("doc_id").limit(2).collect()], items.orderBy(F.length("text").desc()).first().text
    copy, near, leak, private, nothing, blank = range(10**9, 10**9 + 6)
    rows = [
        (copy, " ".join(one)),
        (near, " ".join([*one, "and", "more"])),
        (leak, " ".join([*two[: len(two) // 3], item, *two[len(two) // 3 : len(two) // 2]])),
        (private, " ".join(["Write to joe.bloggs@corp.example now.", *two[len(two) // 2 :]])),
        (nothing, None), (blank, ""),
    ]
    made = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"lang": F.lit(None).cast("string"), "source": F.lit("test"), "n_chars": F.length("text").cast("long")})
    docs.unionByName(made).write.parquet(f"{scratch}/documents.parquet")
    items.write.parquet(f"{scratch}/benchmark.parquet")

    pieces = corpus_pipeline.run(spark, scratch).toPandas()
    found = set(pieces.doc_id)
    assert private in found and not found & {copy, near, leak, nothing, blank}
    assert len(found) > docs.count() / 2
    ids = np.frombuffer(b"".join(pieces[pieces.doc_id == private].sort_values("start").ids), "<u4")
    text = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json").decode(ids[:-1].tolist())
    assert "bloggs" not in text and "EMAIL" in text.upper()
