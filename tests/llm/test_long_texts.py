"""Statistics of very long texts. The texts are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from lendlake.llm import outliers


def test_repeats_beyond_a_million_words(spark):
    text = " ".join(map(str, range(1_100_000))) + " 0 1 2"
    docs = spark.createDataFrame([(text,)], "text string").select(F.split("text", " ").alias("words"))
    assert docs.select(outliers.repeated_words(F.col("words")).alias("n")).first().n == 6
