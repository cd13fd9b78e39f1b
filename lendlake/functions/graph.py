"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.sources.sinks import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest id) for every id of ``edges`` (``a``, ``b``).

    Every step links the neighbours of each id to the smallest of them: first the larger
    neighbours, then the smaller ones. The links end as one star per component, after a number of
    steps that grows with the logarithm of its size. Steps go on until no link changes. Null ends
    and loops are left out.
    """
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    links = cut_lineage(links)
    before = None
    while (now := _mark(links)) != before:
        before = now
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = cut_lineage(larger.where("a > b").distinct())
        smallest = links.groupBy("a").agg(F.min("b").alias("least"))
        smaller = links.join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        own = smallest.select("a", F.col("least").alias("b"))
        links = cut_lineage(smaller.unionAll(own).where("a > b").distinct())
    roots = links.select(F.col("b").alias("id")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionAll(roots.select("id", F.col("id").alias("component")))


def _mark(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long")), F.sum(F.hash("b", "a").cast("long"))).first())
