"""Readers for the source tables.

A source folder holds one Parquet file (or folder) per table, named
``<table>.parquet``. Reads use the declared schema, so Spark prunes columns and
pushes filters into the scan without sampling the files first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendlake.sources.schemas import SCHEMAS


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read source table ``name`` from folder ``base`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


class Sources:
    """Lazy accessor for the source tables of one folder: ``Sources(spark, base).loan``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)
