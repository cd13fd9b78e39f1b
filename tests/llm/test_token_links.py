"""Token groups, links and their counts against whole texts encoded by the libraries. All texts are made up."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lendlake.llm import token_links

BYTES, PIECES = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def whole_texts(rows):
    """Per row: counts of tokens and groups, the groups' text and the id pairs of all links."""
    one, two = Tokenizer.from_file(BYTES), SentencePieceProcessor(model_file=PIECES)
    one.encode_special_tokens = True
    by_char = {c: b for b, c in enumerate_bytes().items()}
    for _, text in rows:
        a = one.encode(" " + text, add_special_tokens=False).ids if text else []
        b = two.encode(text) if text else []
        bytes_a = [bytes(by_char[c] for c in one.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(p[3:5], 16)]) if two.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, map(two.id_to_piece, b), strict=True)]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            yield 0, 0, 0, "", []
            continue
        spans = [[], []]
        for side, tokens in enumerate((bytes_a, bytes_b)):
            at = 0
            for t in tokens:
                spans[side].append((at, at + len(t)))
                at += len(t)
        shared = sorted({e for _, e in spans[0]} & {e for _, e in spans[1]})
        groups, begin = [], 0
        for end in shared:
            groups.append("|".join(",".join(str(i) for i, (s, e) in zip(ids, own, strict=True) if begin <= s and e <= end) for ids, own in zip((a, b), spans, strict=True)))
            begin = end
        links = [(i, j) for i, (s, e) in zip(a, spans[0], strict=True) for j, (t, f) in zip(b, spans[1], strict=True) if s < f and t < e]
        yield len(a), len(b), len(groups), ";".join(groups), links


def enumerate_bytes():
    """The character of each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    found = {b: chr(b) for b in plain}
    return found | {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in found)}


def odd_rows():
    rng = random.Random(5)
    parts = ["the", "house", "<|endoftext|>", "<s>", "é", "　", "\n", "\t", "  ", "中文字", "12345", "...", "\x00", "a" * 40, "😀", "\r\n", "isn't", "ß", " ", "\xa0", "ﬁ"]
    rows = [(None, "x y"), (1, None), (2, ""), (3, " "), (4, "   \n  "), (5, "a▁b c"), (6, "x "), (7, "ends with   "), (8, "same text here"), (8, "same text here"), (9, "the " * 500)]
    return rows + [(20 + i, "".join(rng.choice(parts) + rng.choice(["", " ", " "]) for _ in range(rng.randrange(60)))) for i in range(150)]


@pytest.mark.parametrize("postings, documents", [(1 << 22, 1 << 16), (50, 16)])
def test_links_equal_whole_texts(spark, monkeypatch, postings, documents):
    monkeypatch.setattr(token_links, "CHUNK_POSTINGS", postings)
    monkeypatch.setattr(token_links, "CHUNK_DOCUMENTS", documents)
    rows = odd_rows()
    expected = list(whole_texts(rows))
    count = Counter(pair for *_, links in expected for pair in set(links))
    most = {}
    for (a, _), n in count.items():
        most[a] = max(most.get(a, 0), n)
    wanted = Counter()
    for (doc_id, _), (n_a, n_b, n_groups, groups, links) in zip(rows, expected, strict=True):
        wanted[doc_id, n_a, n_b, n_groups, len(links), sum(count[p] == most[p[0]] for p in links), sum(count[p] for p in links), groups] += 1
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({c: F.lit(1) for c in ("pair", "place", "docs", "groups")})
    assert Counter(map(tuple, token_links.link_tokens(docs, BYTES, PIECES).collect())) == wanted


def test_no_documents(spark):
    assert token_links.link_tokens(spark.createDataFrame([], "doc_id long, text string"), BYTES, PIECES).count() == 0
