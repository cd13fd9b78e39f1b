"""What Python workers hold between and within tasks. The texts are made up for the tests."""

from __future__ import annotations

import os
import tracemalloc

import numpy as np
import pyarrow as pa

from lendlake.llm import language, ngram_join
from lendlake.llm.packing import pack_documents


def test_workers_let_go_of_an_encoder_with_its_last_use(spark):
    docs = spark.range(0, 64, 1, 8).selectExpr("id AS doc_id", "concat('some words of text ', id) AS text")
    definition = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert pack_documents(docs, definition).agg({"doc_tokens": "count"}).first()[0] >= 64

    def held(batches):
        from lendlake.llm import pieces

        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([len(pieces._loaded)] * batch.num_rows, pa.int64())], names=["encoders"])

    assert {r.encoders for r in docs.select("doc_id").mapInArrow(held, "encoders long").collect()} == {0}


def test_documents_stay_whatever_is_parsed_at_a_time(spark, monkeypatch):
    model = language.build_model({"a": "some words of one language", "b": "andere Worte einer Sprache"})
    rows = [(1, "some words"), (2, None), (3, ""), (4, "Worte " * 50), (5, "12 34"), (None, "one language"), (6, "words"), (6, "words"), (7, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    for size in (language.GROUP, 16):
        monkeypatch.setattr(language, "GROUP", size)
        assert [r.doc_id for r in language.with_language(docs, model).collect()] == [1, 4, None, 6, 6]


def test_parity_bits_of_many_short_texts_take_little_memory():
    texts = 20_000
    keys, part = np.arange(texts, dtype=np.uint64), np.arange(texts)
    tracemalloc.start()
    bits = ngram_join._parity(keys, part, texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 32 << 20
    set_bits = np.unpackbits(np.asarray(bits.flatten()).view(np.uint8)).reshape(texts, -1)
    assert (set_bits.sum(axis=1) == 1).all() and (set_bits.argmax(axis=1) == keys % 1024).all()
