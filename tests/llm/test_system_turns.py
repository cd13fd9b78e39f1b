"""Large system turns. The conversations are made up for the tests."""

from __future__ import annotations

import os

import pytest

from lendlake.llm import chat


@pytest.mark.parametrize("words", [150, 500])
def test_every_window_begins_with_the_system_turn(spark, words):
    system = "rule " * words
    rows = [(1, 0, "system", system)] + [(1, i, ["user", "assistant"][i % 2], f"text {i} " * 9) for i in range(1, 40)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    windows = chat.format_conversations(turns, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", budget=250, history=50).collect()
    read = [list(chat.read_turns(w.text)) for w in windows]
    assert len(read) > 2 and all(turns[0] == ("system", system) for turns in read)
    assert [t for w, turns in zip(windows, read, strict=True) for t in turns[w.n_context :]] == [r[2:] for r in rows]
