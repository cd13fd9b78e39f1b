"""Readers for the text tables: documents, benchmark, labels and conversations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendlake.sources.tables import table_path



def read_text_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Text table ``name`` of folder ``base``, with its columns by name."""
    return spark.read.parquet(table_path(base, name))
