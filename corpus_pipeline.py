"""From raw documents to packed training sequences.

Documents without a recognisable language go, one of each group of near copies stays,
documents that hold benchmark passages go, personal data is taken out of the rest, and
what remains is packed. Each stage reads what the one before has written.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lendlake.llm.decontaminate import without_benchmark_passages
from lendlake.llm.language import learn_languages, with_language
from lendlake.llm.ngram_join import one_of_each
from lendlake.llm.packing import pack_documents
from lendlake.llm.sanitise import sanitise
from lendlake.llm.tables import read_text_table
from lendlake.sources.sinks import fresh_folder


def keep_languages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents whose text is null or has no recognisable language."""
    return with_language(docs, learn_languages(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return one_of_each(docs, percent=80, size=5)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return without_benchmark_passages(docs, read_text_table(spark, base, "benchmark"))


def remove_personal_data(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Replace personal data and the terms that give it away."""
    return sanitise(docs)


def pack(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Lay the documents out in sequences of 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", keep_languages),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", remove_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents of folder ``base``; their outputs lie in the shared folder."""
    docs = read_text_table(spark, base, "documents")
    folder = fresh_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, base).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
