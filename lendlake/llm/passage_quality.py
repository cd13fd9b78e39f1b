"""Judge a document's quality by its telling passages, learned from labels of whole documents.

A document is a bag of passages of some dozens of words. Each is encoded by how often its kinds
of characters follow each other, and by how much of it was said before in the document; a small
hidden layer turns that into a vector. Gated attention gives every passage a weight, and the
weighted mean of the vectors is scored. So a label of the whole document teaches the model
which passages tell it, and one bad stretch of a long text isn't lost in the mean.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.llm.tables import read_text_table
from lendlake.llm.words import Words, shingles, words

#: Words of a passage.
PASSAGE = 64
#: Labelled documents that a model is fitted on, at most, and passages that such a document may have.
SAMPLE, SAMPLE_PASSAGES = 4096, 512

# Kinds of characters by byte: white space, digits, capitals, small letters and bytes beyond ASCII are
# one kind each, as are sentence marks; all other signs have kinds of their own, by their code.
_KINDS = 16
_KIND = np.array([6 + b % 10 for b in range(256)])
_KIND[[*range(9, 14), 32]] = 0
_KIND[48:58], _KIND[65:91], _KIND[97:123], _KIND[128:] = 1, 2, 3, 4
_KIND[[ord(c) for c in ".,;:'\"()?-"]] = 5
FEATURES = _KINDS * _KINDS + 2


class AttentionModel(NamedTuple):
    """Weights of the passage layer, of the two gates of the attention, of the attention and of the score."""

    layer: np.ndarray
    tanh_gate: np.ndarray
    open_gate: np.ndarray
    attention: np.ndarray
    score: np.ndarray


def encode_passages(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """A vector of each passage, and where each row's begin; a row without words has one empty passage."""
    n = np.diff(found.splits)
    count = np.maximum(-(-n // PASSAGE), 1)
    begins = np.concatenate([[0], np.cumsum(count)])
    passage = begins[found.row] + (np.arange(len(found.key)) - found.splits[found.row]) // PASSAGE
    vectors = np.zeros((begins[-1], FEATURES), np.float32)
    if len(found.key):
        kind = _KIND[found.data]
        following = kind[:-1] * _KINDS + kind[1:]
        begun = np.zeros(len(following) + 1, np.int64)
        begun[found.start] = 1
        of = passage[np.maximum(np.cumsum(begun)[:-1] - 1, 0)]
        seen = np.bincount(of * _KINDS**2 + following, minlength=begins[-1] * _KINDS**2).reshape(-1, _KINDS**2)
        vectors[:, : _KINDS**2] = np.sqrt(seen / np.maximum(seen.sum(axis=1, keepdims=True), 1))
        vectors[:, -2] = np.bincount(passage, minlength=begins[-1]) / PASSAGE
        keys, row = shingles(found, 3)
        order = np.lexsort((np.arange(len(keys)), keys, row))
        again = np.zeros(len(keys), bool)
        again[order[1:]] = (keys[order[1:]] == keys[order[:-1]]) & (row[order[1:]] == row[order[:-1]])
        whole = np.flatnonzero(np.arange(len(found.key)) + 2 < found.splits[found.row + 1])  # shorter rows have nothing to repeat
        vectors[:, -1] = np.bincount(passage[whole], again[: len(whole)], begins[-1]) / PASSAGE
    return vectors, begins


def _forward(model: AttentionModel, vectors: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, ...]:
    """Passage vectors, both gates, weights, document vectors and scores."""
    hidden = np.tanh(vectors @ model.layer[:-1] + model.layer[-1])
    side, gate = np.tanh(hidden @ model.tanh_gate), 1 / (1 + np.exp(-(hidden @ model.open_gate)))
    raised = (side * gate) @ model.attention
    row = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
    weight = np.exp(raised - np.maximum.reduceat(raised, begins[:-1])[row])
    weight /= np.add.reduceat(weight, begins[:-1])[row]
    document = np.add.reduceat(weight[:, None] * hidden, begins[:-1], axis=0)
    return hidden, side, gate, weight, document, 1 / (1 + np.exp(-(document @ model.score[:-1] + model.score[-1])))


def _gradient(model: AttentionModel, vectors: np.ndarray, begins: np.ndarray, label: np.ndarray) -> AttentionModel:
    """Gradient of the mean log loss."""
    hidden, side, gate, weight, document, score = _forward(model, vectors, begins)
    row = np.repeat(np.arange(len(label)), np.diff(begins))
    wrong = (score - label) / len(label)
    to_document = wrong[:, None] * model.score[:-1]
    to_weight = (to_document[row] * hidden).sum(axis=1)
    to_raised = weight * (to_weight - np.add.reduceat(weight * to_weight, begins[:-1])[row])
    to_side = to_raised[:, None] * model.attention * gate * (1 - side**2)
    to_gate = to_raised[:, None] * model.attention * side * gate * (1 - gate)
    to_hidden = (weight[:, None] * to_document[row] + to_side @ model.tanh_gate.T + to_gate @ model.open_gate.T) * (1 - hidden**2)
    return AttentionModel(
        np.vstack([vectors.T @ to_hidden, to_hidden.sum(axis=0)]), hidden.T @ to_side, hidden.T @ to_gate,
        (side * gate).T @ to_raised, np.append(document.T @ wrong, wrong.sum()),
    )


def fit_attention(vectors: np.ndarray, begins: np.ndarray, label: np.ndarray, epochs: int = 40, batch: int = 64, hidden: int = 24, gates: int = 12) -> AttentionModel:
    """Fit a model to labels (0 or 1) of documents whose passages begin at ``begins`` (Adam, fixed seed)."""
    rng = np.random.default_rng(0)
    shapes = [(vectors.shape[1] + 1, hidden), (hidden, gates), (hidden, gates), (gates,), (hidden + 1,)]
    now = [(rng.standard_normal(s) / np.sqrt(s[0])).astype(np.float32) for s in shapes]
    mean, square = [np.zeros_like(x) for x in now], [np.zeros_like(x) for x in now]
    step = 0
    for epoch in range(epochs if len(label) else 0):
        order = rng.permutation(len(label))
        for docs in np.array_split(order, -(-len(order) // batch)):
            step += 1
            size = np.diff(begins)[docs]
            starts = np.concatenate([[0], np.cumsum(size)])
            rows = np.repeat(begins[docs] - starts[:-1], size) + np.arange(starts[-1])
            rate = 0.01 * (1 - epoch / epochs)
            for i, slope in enumerate(_gradient(AttentionModel(*now), vectors[rows], starts, label[docs])):
                slope = slope + 1e-4 * now[i]
                mean[i] = 0.9 * mean[i] + 0.1 * slope
                square[i] = 0.99 * square[i] + 0.01 * slope**2
                now[i] = now[i] - rate * (mean[i] / (1 - 0.9**step)) / (np.sqrt(square[i] / (1 - 0.99**step)) + 1e-7)
    return AttentionModel(*(x.astype(np.float32) for x in now))


def learn_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> AttentionModel:
    """A model from the texts of ``docs`` (``doc_id``, ``text``) and the ``quality`` of ``labels``.

    At most ``sample`` labelled documents are used, chosen by a hash of their id, and of those the ones of up to
    ``SAMPLE_PASSAGES`` passages. Null labels and ids are left out, and of labels that repeat an id, the lowest counts. Without any
    label, the model's scores mean nothing.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in words(batch.column("text"), lower=False):
                vectors, begins = encode_passages(found)
                many = np.diff(begins)
                kept = np.flatnonzero(many <= SAMPLE_PASSAGES)
                packed = [vectors[begins[i] : begins[i + 1]].tobytes() for i in kept]
                rows = pa.array(kept + found.first)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(rows), batch.column("label").take(rows), pa.array(packed, pa.binary())], names=["doc_id", "label", "vectors"])

    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min((F.col("quality") > 0).cast("int")).alias("label"))
    some = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).select(F.col("doc_id").alias("labelled_id"), "label")
    texts = docs.select("doc_id", "text").join(F.broadcast(some), F.col("doc_id") == F.col("labelled_id"))
    rows = texts.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), "label").mapInArrow(encode, "doc_id long, label int, vectors binary").toPandas()
    rows = rows.sort_values(["doc_id", "vectors"])
    bags = [np.frombuffer(v, np.float32).reshape(-1, FEATURES) for v in rows["vectors"]]
    begins = np.concatenate([[0], np.cumsum([len(b) for b in bags])]).astype(np.int64)
    return fit_attention(np.concatenate([np.zeros((0, FEATURES), np.float32), *bags]), begins, rows["label"].to_numpy(np.float32))


def score_quality(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and the ``weights`` of all passages of every row of ``docs``.

    A text that is null, empty or without words is scored as one empty passage. Repeated rows are scored
    each, a null ``doc_id`` stays null, and other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = AttentionModel(*shared.value)
        for batch in batches:
            for found in words(batch.column("text"), lower=False):
                vectors, begins = encode_passages(found)
                *_, weight, _, score = _forward(known, vectors, begins)
                weights = pa.ListArray.from_arrays(pa.array(begins, pa.int32()), pa.array(weight.astype(np.float32)))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(found.first, found.last - found.first), pa.array(score.astype(np.float64)), weights], names=["doc_id", "score", "weights"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(judge, "doc_id long, score double, weights array<float>")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: a third of all, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Quality of every document, learned from the labelled documents that are not held out."""
    docs = read_text_table(spark, base, "documents")
    model = learn_quality(docs, read_text_table(spark, base, "labels").where(~held_out()))
    found = score_quality(docs, model)
    return found.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
