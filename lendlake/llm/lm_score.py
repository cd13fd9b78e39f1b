"""Score documents by how much more a target model expects them than a background model.

Both are bigram models of the same order, smoothing and vocabulary. The target model
counts the words of good documents, the background model those of all documents. A
document's score is the mean over its words of the background loss less the target loss.

Words and word pairs fall into a fixed number of classes by their hash, so the models have
a known size however large the corpus is. Counts cover every word of every document. A
document's own words are taken out of the counts before it is scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.llm.tables import read_text_table
from lendlake.llm.words import Words, mix, words

#: Classes of words and of word pairs, as powers of two. The models take 12 bytes a class.
WORD_BITS, PAIR_BITS = 18, 20
#: How strongly a pair's estimate leans on the word alone.
PRIOR = 8.0


def _classes(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """Class of each word, and of each word with the one before it (or the text's start)."""
    word = (found.key >> np.uint64(64 - WORD_BITS)).astype(np.int64)
    before = np.zeros(len(found.key), np.uint64)
    before[1:] = found.key[:-1]
    first = found.splits[:-1][np.diff(found.splits) > 0]
    before[first] = 1
    pair = (mix(before * np.uint64(3) + found.key) >> np.uint64(64 - PAIR_BITS)).astype(np.int64)
    return word, pair


def _own(row: np.ndarray, classes: np.ndarray, bits: int) -> np.ndarray:
    """How often each item's class occurs in its own row."""
    _, back, count = np.unique((row << bits) | classes, return_inverse=True, return_counts=True)
    return count[back]


def count_classes(docs: DataFrame) -> DataFrame:
    """``class`` and ``count``: words of each class in all rows of ``docs``.

    Word classes come first, then those of pairs. Each task adds up its rows before the shuffle.
    """
    size = (1 << WORD_BITS) + (1 << PAIR_BITS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(size, np.int64)
        for batch in batches:
            for found in words(batch.column("text")):
                word, pair = _classes(found)
                sums += np.bincount(np.concatenate([word, pair + (1 << WORD_BITS)]), minlength=size)
        seen = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(sums[seen])], names=["class", "count"])

    return docs.select("text").mapInArrow(count, "class long, count long").groupBy("class").agg(F.sum("count").alias("count"))


def score_documents(docs: DataFrame, target: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, both losses in bits per word and ``score`` for every row of ``docs``.

    ``docs`` has ``doc_id`` and ``text``, ``target`` the ``doc_id`` of each document of the target model. Texts without
    words have null losses and score; repeated rows count and are scored each; other columns are ignored.

    Texts are scored both as part of the target model and as not; which holds is looked up afterwards, so
    only the short scores are joined with all ids.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ids = target.select(F.col("doc_id").cast("long").alias("target_id")).where("target_id is not null").distinct().hint("merge")
    table = np.zeros((2, (1 << WORD_BITS) + (1 << PAIR_BITS)), np.float32)
    for i, own in enumerate((rows.join(ids, F.col("doc_id") == F.col("target_id"), "left_semi"), rows)):
        counts = count_classes(own).toArrow()
        table[i, np.asarray(counts["class"])] = np.asarray(counts["count"])
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def losses(found: Words, model: np.ndarray, own: tuple[np.ndarray, np.ndarray] | None) -> np.ndarray:
        """Loss of each word; ``own`` tells how often its document holds it and its pair, if that is in the model."""
        word, pair = _classes(found)
        left_word, left_pair = model[word], model[(1 << WORD_BITS) + pair]
        if own is not None:
            left_word, left_pair = (np.maximum(left - mine, 0) for left, mine in zip((left_word, left_pair), own, strict=True))
        total = model[: 1 << WORD_BITS].sum(dtype=np.float64)
        alone = (left_word + 0.5) / (total + 0.5 * (1 << WORD_BITS))
        before = np.zeros(len(word))
        before[1:] = left_word[:-1]
        before[found.splits[:-1][np.diff(found.splits) > 0]] = 0
        return -np.log2((np.minimum(left_pair, before) + PRIOR * alone) / (before + PRIOR))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        good, every = shared.value
        for batch in batches:
            parts = [np.zeros((4, 0))]
            for found in words(batch.column("text")):
                n, row = np.diff(found.splits), found.row
                word, pair = _classes(found)
                own = _own(row, word, WORD_BITS), _own(row, pair, PAIR_BITS)
                each = losses(found, good, own), losses(found, good, None), losses(found, every, own)
                parts.append(np.stack([n, *(np.bincount(row, x, len(n)) / np.maximum(n, 1) for x in each)]))
            n, *means = np.concatenate(parts, axis=1)
            columns = [pa.array(x, mask=n == 0) for x in means]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n.astype(np.int64)), *columns], names=["doc_id", "n_words", "inside", "outside", "background_loss"])

    scored = rows.mapInArrow(score, "doc_id long, n_words long, inside double, outside double, background_loss double")
    known = scored.join(ids, F.col("doc_id") == F.col("target_id"), "left")
    loss = F.when(F.col("target_id").isNotNull(), F.col("inside")).otherwise(F.col("outside"))
    return known.select("doc_id", "n_words", loss.alias("target_loss"), "background_loss", (F.col("background_loss") - loss).alias("score"))


def good_documents(labels: DataFrame) -> DataFrame:
    """``doc_id`` of the documents labelled as of good quality and not toxic."""
    known = labels.groupBy("doc_id").agg((F.min("quality") > 0).alias("good"), (F.max("toxic") > 0).alias("bad"))
    return known.where("good and not coalesce(bad, false)").select("doc_id")


def document_scores(spark: SparkSession, base: str) -> DataFrame:
    """Cross-entropy difference of every document, with the well-labelled documents as target."""
    return score_documents(read_text_table(spark, base, "documents"), good_documents(read_text_table(spark, base, "labels")))
