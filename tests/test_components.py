"""Connected components of long chains, and request totals with late events."""

from __future__ import annotations

from pyspark.sql import functions as F

from lendlake.functions.columns import date_key
from lendlake.functions.graph import connected_components
from lendlake.streaming.jobs import request_totals_stream


def test_long_chain_is_one_component(spark):
    edges = [(i, i + 1) for i in range(150)] + [(500, 501), (501, 500), (7, 7), (None, 3)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(151)}, 500: 500, 501: 500}


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_date_keys_from_text(spark):
    rows = spark.createDataFrame([("2025-03-04", None), ("soon", "2024-12-31 10:00:00"), ("", "never"), (None, None)], "a string, b string")
    assert [r[0] for r in rows.select(date_key("a", "b")).collect()] == [20250304, 20241231, 19700101, 19700101]


def test_totals_count_late_events(spark, odd, scratch):
    events = spark.read.parquet(f"{odd}/request_events.parquet")
    events.repartition(4).write.parquet(f"{scratch}/in/request_events.parquet")
    totals = request_totals_stream(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/marks", max_files=1)
    hits = events.dropDuplicates(["event_id"]).where(F.col("outcome") == "hit").count()
    assert totals.agg(F.max("hits")).first()[0] == hits
