"""Means and ratios are rounded half-up once, from their exact values."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from lendlake.functions.columns import mean, ratio


def test_mean_just_below_half_a_cent(spark):
    amount = F.when(F.col("id") == 0, F.lit("9.995")).otherwise(F.lit("10.005")).cast("decimal(15,3)")
    found = spark.range(40_000).select(amount.alias("x")).agg(mean("x", 2, 19).alias("m"), mean(-F.col("x"), 2, 19).alias("n")).first()
    assert (found.m, found.n) == (Decimal("10.00"), Decimal("-10.00"))


def test_ratio_edges(spark):
    rows = [("1234499997", "100000000"), ("12345", "1000"), ("-12345", "1000"), ("1", "0"), ("1", None), ("-1", "-8")]
    pairs = spark.createDataFrame(rows, "a string, b string").select(*(F.col(c).cast("decimal(20,0)") for c in "ab"))
    found = [r[0] for r in pairs.select(ratio("a", "b", 2)).collect()]
    assert found == [Decimal("12.34"), Decimal("12.35"), Decimal("-12.35"), None, None, Decimal("0.13")]
    assert pairs.where("b = 0").select(ratio("a", "b", 2, zero=0)).first()[0] == 0
