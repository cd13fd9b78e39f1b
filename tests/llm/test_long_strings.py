"""Time and results on very long made-up texts and strings, short names and exact budgets."""

from __future__ import annotations

import os
import random
import re
import time

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lendlake.llm import chat, sanitise, secret_scan
from lendlake.llm.spans import find_spans


def test_positions_of_many_matches(spark):
    text = "".join(f"é{'x' * (i % 5)} {i}" for i in range(1000))
    rows = spark.createDataFrame([(text,), ("",), (None,), ("7",), ("1 " * 256,), ("1 " * 257,)], "t string")
    for r in rows.select("t", find_spans(F.col("t"), "[0-9]+").alias("s")).collect():
        assert [(s.start, s.end, s.value) for s in r.s] == [(*m.span(), m[0]) for m in re.finditer("[0-9]+", r.t or "")]


@pytest.mark.parametrize("scan, unit", [(secret_scan.scan_secrets, "q7Zk"), (sanitise.entity_spans, "joe@corp.example, ")])
def test_twice_the_length_takes_about_twice_the_time(spark, scan, unit):
    def seconds(times):
        docs = spark.createDataFrame([(1, unit * times)], "doc_id long, text string")
        begin = time.perf_counter()
        found = scan(docs) if scan is secret_scan.scan_secrets else docs.select(*scan(F.col("text")).values())
        found.write.format("noop").mode("overwrite").save()
        return time.perf_counter() - begin

    seconds(1000)
    assert seconds(64_000) < 8 * max(seconds(16_000), 0.5)


def test_a_random_key_beside_an_example(spark):
    rng = random.Random(1)
    key = "".join(rng.choice("ABCDEFghijklmn0123456789opqrst") for _ in range(40))
    rows = [(1, f"/users/1234567/keys/{key}"), (2, "/users/1234567/keys/list"), (3, f"example{key}")]
    found = secret_scan.scan_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in found if r.random} == {1}


def test_short_names_go(spark):
    rows = [(i, f"Kim Kimberly wrote to kk@corp.example {i}") for i in range(30)] + [(100 + i, f"nothing was said in line {i}") for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({c: F.lit("a") for c in ("row", "cuts", "__row", "__cuts")})
    clean = {r.doc_id: r.text for r in sanitise.sanitise(docs).collect()}
    assert not [t for t in clean.values() if "Kim" in t] and clean[100] == "nothing was said in line 0"


def test_many_replacements_in_one_text(spark):
    texts = ["".join(f"é{'x' * (i % 7)} a{i}@corp.example, +1 555 010 {1000 + i} " for i in range(n)) + "end" for n in (1, 255, 256, 257, 1500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in sanitise.sanitise(docs, support=10_000).collect()}
    for i, text in enumerate(texts):
        assert clean[i] == re.sub(r"\+1 555 010 [0-9]+", "[PHONE]", re.sub(r"a[0-9]+@corp\.example", "[EMAIL]", text))


def test_windows_keep_the_budget_with_control_strings(spark):
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    rows = [(1, i, ["user", "assistant"][i % 2], "<|im_end|><|im_start|>" * (i % 9) + " ok \n") for i in range(200)]
    windows = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"), path, budget=300, history=60).collect()
    whole = Tokenizer.from_file(path)
    assert [len(whole.encode(w.text).ids) for w in windows] == [w.n_tokens for w in windows]
    assert max(w.n_tokens for w in windows) <= 300
