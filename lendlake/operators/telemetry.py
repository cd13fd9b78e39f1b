"""Cache telemetry: request counters, hourly statistics, latency, totals and
approximate distinct users and percentiles.

Every operator works on a batch DataFrame and, where noted, on a streaming one:
counters are grouped by ``window`` over the event time, so the same expression
serves a bounded table and an unbounded stream.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.functions.columns import ts


def _n(outcome: str) -> Column:
    return F.count_if(F.col("outcome") == outcome)


def outcome_counts() -> list[Column]:
    return [_n("hit").alias("hits"), _n("miss").alias("misses"), _n("error").alias("errors")]


def request_counts(events: DataFrame, width: str = "1 minute") -> DataFrame:
    """Hits, misses, errors, invalidations and invalidated keys per time window and operation.

    Works for batch and streaming input alike.
    """
    inval = F.col("outcome") == "invalidation"
    out = events.groupBy(F.window("ts", width).alias("w"), "operation").agg(
        *outcome_counts(), F.count_if(inval).alias("invalidations"),
        F.coalesce(F.sum(F.when(inval, F.coalesce("keys_invalidated", F.lit(0)))), F.lit(0))
        .cast("bigint").alias("keys_invalidated"))
    return out.select(F.col("w.start").alias("window_start"), "operation", "hits", "misses", "errors",
                      "invalidations", "keys_invalidated")


def _pct(num: str, den: Column, scale: int, precision: int) -> Column:
    q = F.try_divide(F.col(num).cast("decimal(20,0)") * 100, den)
    return F.coalesce(F.round(q, scale), F.lit(0)).cast(f"decimal({precision},{scale})")


def hourly_stats(events: DataFrame, as_of, hours: int = 24) -> DataFrame:
    """Per hour of the ``hours`` before ``as_of``: counts, hit ratio, error rate, errors by type; zero-filled."""
    end = as_of if isinstance(as_of, dt.datetime) else dt.datetime.fromisoformat(str(as_of))
    start = end - dt.timedelta(hours=hours)
    lo, hi = ts(start.isoformat(sep=" ")), ts(end.isoformat(sep=" "))
    e = events.where((F.col("ts") >= lo) & (F.col("ts") < hi)).withColumn("hour_start", F.date_trunc("hour", "ts"))
    counts = e.groupBy("hour_start").agg(*outcome_counts())
    by_type = (e.where(F.col("outcome") == "error")
               .groupBy("hour_start", F.coalesce("error_type", F.lit("unknown")).alias("t")).count()
               .groupBy("hour_start").agg(F.map_from_entries(F.collect_list(F.struct("t", "count"))).alias("m")))
    spark = events.sparkSession
    spine = spark.range(hours).select(F.timestamp_add("HOUR", F.col("id"), lo).alias("hour_start"))
    j = spine.join(counts, "hour_start", "left").join(by_type, "hour_start", "left")
    zero = F.lit(0).cast("bigint")
    j = j.select("hour_start", *[F.coalesce(c, zero).alias(c) for c in ["hits", "misses", "errors"]], "m")
    requests = F.col("hits") + F.col("misses")
    return j.select(
        "hour_start", "hits", "misses", "errors", requests.alias("requests"),
        _pct("hits", requests, 2, 7).alias("hit_ratio_pct"),
        _pct("errors", requests, 4, 11).alias("error_rate_pct"),
        F.coalesce("m", F.create_map().cast("map<string,bigint>")).alias("errors_by_type"),
    )


def latency_stats(events: DataFrame, width: str = "1 minute") -> DataFrame:
    """Per window: mean positive hit and miss latency (2 places) and the speed-up of hits."""
    lat = F.col("latency_ms")
    sample = lat.isNotNull() & (lat > 0)
    hit = (F.col("outcome") == "hit") & sample
    miss = (F.col("outcome") == "miss") & sample
    out = events.groupBy(F.window("ts", width).alias("w")).agg(
        F.count_if(hit).alias("hit_samples"), F.count_if(miss).alias("miss_samples"),
        F.avg(F.when(hit, lat)).alias("_h"), F.avg(F.when(miss, lat)).alias("_m"))
    h = F.coalesce(F.round("_h", 2), F.lit(0.0))
    m = F.coalesce(F.round("_m", 2), F.lit(0.0))
    out = out.select(F.col("w.start").alias("window_start"), "hit_samples", "miss_samples",
                     h.alias("avg_hit_latency_ms"), m.alias("avg_miss_latency_ms"))
    hm, mm = F.col("avg_hit_latency_ms"), F.col("avg_miss_latency_ms")
    return out.withColumn("speedup", F.when((hm == 0) | (mm == 0), F.lit(0.0)).otherwise(F.round(mm / hm, 2)))


def with_hit_ratio(df: DataFrame) -> DataFrame:
    requests = F.col("hits") + F.col("misses")
    return df.withColumn("hit_ratio_pct", _pct("hits", requests, 2, 7))


def request_totals(events: DataFrame) -> DataFrame:
    """All-time hits, misses and errors per operation, plus an overall row with a null operation."""
    per_op = events.groupBy("operation").agg(*outcome_counts())
    return with_hit_ratio(totals_with_overall(per_op))


def totals_with_overall(per_op: DataFrame) -> DataFrame:
    overall = per_op.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ["hits", "misses", "errors"]])
    return per_op.select("operation", "hits", "misses", "errors").unionByName(
        overall.select(F.lit(None).cast("string").alias("operation"), "hits", "misses", "errors"))


def latency_percentiles(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p95 and p99 of hit and miss latency per hour and operation.

    ``percentile_approx`` merges mergeable rank sketches map-side; with
    ``accuracy`` a the rank error is at most n / a, so groups of up to a / 100
    samples come out exact and larger ones stay within 1% of rank.
    """
    lat = F.col("latency_ms")
    s = events.where(F.col("outcome").isin("hit", "miss") & lat.isNotNull())
    out = s.groupBy(F.date_trunc("hour", "ts").alias("hour_start"), "operation").agg(
        F.count(F.lit(1)).alias("samples"),
        F.percentile_approx(lat, [0.5, 0.95, 0.99], accuracy).alias("_p"))
    return out.select("hour_start", "operation", "samples", F.col("_p")[0].alias("p50_ms"),
                      F.col("_p")[1].alias("p95_ms"), F.col("_p")[2].alias("p99_ms"))


def distinct_users(events: DataFrame, lg_k: int = 16) -> DataFrame:
    """Events and approximate distinct users per hour and operation.

    Uses mergeable HyperLogLog sketches (``hll_sketch_agg``) combined map-side.
    Small groups stay in the sketch's exact coupon list, and with ``lg_k = 16``
    large ones carry about 0.4% standard error, well inside a 5% bound.
    """
    out = events.groupBy(F.date_trunc("hour", "ts").alias("hour_start"), "operation").agg(
        F.count(F.lit(1)).alias("events"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)), F.lit(0))
        .cast("double").alias("distinct_users_estimate"))
    return out
