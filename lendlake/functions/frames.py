"""Frame-level helpers: current versions, repeats, ranking.

Current-version selection uses a hash aggregate (``max_by``) rather than a
window: the aggregate combines map-side before the shuffle, so a key that holds
a large share of the rows still sends only one partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _as_list(x) -> list[str]:
    return [x] if isinstance(x, str) else list(x)


def latest_rows(df: DataFrame, key="id", order="updated_at", cols: Sequence[str] | None = None) -> DataFrame:
    """Per ``key`` the row with the greatest ``order`` value (ties must be identical copies).

    ``cols`` limits the carried columns so the scan reads only what is needed.
    """
    keys = _as_list(key)
    orders = _as_list(order)
    carried = [c for c in (cols or df.columns) if c not in keys]
    ordering = F.struct(*orders) if len(orders) > 1 else F.col(orders[0])
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*carried), ordering).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in carried])


def earliest_rows(df: DataFrame, key="id", order="updated_at", cols: Sequence[str] | None = None) -> DataFrame:
    """Per ``key`` the row with the smallest ``order`` value."""
    keys = _as_list(key)
    orders = _as_list(order)
    carried = [c for c in (cols or df.columns) if c not in keys]
    ordering = F.struct(*orders) if len(orders) > 1 else F.col(orders[0])
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*carried), ordering).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in carried])


def distinct_rows(df: DataFrame, key=None) -> DataFrame:
    """Drop exact repeats; with ``key`` keep one row per key (rows sharing a key are copies)."""
    return df.dropDuplicates(_as_list(key)) if key else df.dropDuplicates()


def top_per_group(df: DataFrame, group, order: Sequence, k: int, rank_col: str = "rank") -> DataFrame:
    """First ``k`` rows per group by ``order``, numbered from 1.

    The ``row_number() <= k`` filter lets Spark insert a partial per-group limit
    before the shuffle, so hot groups ship at most ``k`` rows per task.
    """
    w = Window.partitionBy(*_as_list(group)).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def running_sum(df: DataFrame, key: str, order: Sequence[str], value: str, out: str, chunk: Column | None = None,
                totals: bool = False) -> DataFrame:
    """Running sum of ``value`` per ``key`` in ``order``, nulls last.

    Rows are cut into chunks, by the hour of the first order column unless ``chunk`` gives another
    value that rises with it: a window sums within each chunk and a second, much smaller window adds
    the totals of the key's earlier chunks. A key with a large share of the rows is thereby spread over
    as many tasks as it has chunks instead of one. ``totals`` adds the key's ``total`` and its number of ``rows``.
    """
    hour = F.coalesce(F.date_trunc("hour", F.col(order[0])), F.lit("9999-12-31").cast("timestamp")) if chunk is None else chunk
    d = df.withColumn("_chunk", hour)
    inside = Window.partitionBy(key, "_chunk").orderBy(*[F.col(c).asc_nulls_last() for c in order]).rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("_local", F.sum(value).over(inside))
    sums = d.groupBy(F.col(key).alias("_key"), F.col("_chunk").alias("_of")).agg(F.sum(value).alias("_sum"), F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy("_key").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("_key")
    more = [F.sum("_sum").over(whole).alias("total"), F.sum("_rows").over(whole).alias("rows")] if totals else []
    sums = sums.select("_key", "_of", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset"), *more)
    joined = d.join(sums, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_chunk") == F.col("_of")))
    return joined.withColumn(out, F.col("_offset") + F.col("_local")).drop("_chunk", "_local", "_offset", "_key", "_of")
