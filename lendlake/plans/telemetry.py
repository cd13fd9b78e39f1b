"""Telemetry jobs over the request event table, batch and streaming."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lendlake.operators import telemetry as tm
from lendlake.plans.common import sources, unique_events
from lendlake.sources.sinks import fresh_folder
from lendlake.streaming import jobs

# End of the hourly statistics window.
HOURLY_AS_OF = dt.datetime(2026, 1, 1)


def hourly_request_stats(spark: SparkSession, base: str, as_of=HOURLY_AS_OF, hours: int = 24) -> DataFrame:
    start = as_of - dt.timedelta(hours=hours)
    return tm.hourly_stats(unique_events(sources(spark, base), str(start), str(as_of)), as_of, hours)


def latency_stats(spark: SparkSession, base: str) -> DataFrame:
    return tm.latency_stats(unique_events(sources(spark, base)))


def request_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per-minute counters computed in batch (the streaming job's batch counterpart)."""
    return tm.request_counts(unique_events(sources(spark, base)))


def approx_latency_percentiles(spark: SparkSession, base: str) -> DataFrame:
    return tm.latency_percentiles(unique_events(sources(spark, base)))


def approx_distinct_users(spark: SparkSession, base: str) -> DataFrame:
    return tm.distinct_users(unique_events(sources(spark, base)))


def request_metrics_stream(spark: SparkSession, base: str) -> DataFrame:
    """Stream the request events through the per-minute counters into a table and read it back."""
    out = fresh_folder(spark, "request_metrics")
    return jobs.request_metrics_stream(spark, base, f"{out}/table",
                                       f"{out}/checkpoint")


def request_totals(spark: SparkSession, base: str) -> DataFrame:
    """Stream the request events into running totals and return the final totals."""
    out = fresh_folder(spark, "request_totals")
    return jobs.request_totals_stream(spark, base, f"{out}/table",
                                      f"{out}/checkpoint")
