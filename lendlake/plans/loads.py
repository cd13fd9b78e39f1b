"""Load jobs: incremental extracts, high-water marks, staging, full and
incremental warehouse runs, the streaming loan load, and run analytics."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.plans import load_runs as pl
from lendlake.plans.common import AS_OF, sources
from lendlake.sources.schemas import USER_ACCOUNT
from lendlake.sources.sinks import StagingTable, VersionedTable, fresh_folder, read_staged, stage_csv
from lendlake.streaming import jobs

EXTRACT_COLUMNS = ["id", "updated_at", "borrower_id", "principal_amount", "interest_rate", "term_months",
                   "status", "created_at"]


def incremental_extract(spark: SparkSession, base: str, mark: str | None = "2025-06-30 00:00:00") -> DataFrame:
    """Loan rows changed strictly after ``mark`` (all rows without a mark), projected for the load.

    The filter and the projection reach the Parquet scan as a pushed filter and
    a pruned read schema.
    """
    loans = sources(spark, base).loan
    if mark is not None:
        loans = loans.where(F.col("updated_at") > F.lit(mark).cast("timestamp_ntz"))
    return loans.select(*EXTRACT_COLUMNS)


# Marks from which the watermark job advances, per table: (column, old mark).
OLD_MARKS = {
    "user_account": ("updated_at", "2025-12-01 00:00:00"),
    "loan": ("updated_at", "2026-06-01 00:00:00"),
    "repayment_schedule": ("created_at", "1970-01-01 00:00:00"),
    "transaction_ledger": ("created_at", "1970-01-01 00:00:00"),
}


def stage_batches(batches: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write the batches of a load to ``folder``; returns them as stored."""
    for name, batch in batches.items():
        batch.write.parquet(f"{folder}/{name}")
    return {name: batch.sparkSession.read.parquet(f"{folder}/{name}") for name, batch in batches.items()}


def load_past_marks(spark: SparkSession, base: str, marks: dict, load: Callable[[dict[str, DataFrame]], dict[str, DataFrame]], table: VersionedTable) -> DataFrame:
    """Hand the rows above each table's mark to ``load``, and store the new marks once it has succeeded.

    ``load`` returns the rows that it has taken in; the new marks are theirs. An empty batch keeps the old mark, and a
    load that fails leaves the stored marks as they were.
    """
    src = sources(spark, base)
    old = spark.createDataFrame(
        [(t, c, dt.datetime.fromisoformat(m)) for t, (c, m) in marks.items()], pl.MARKS_SCHEMA)
    batches = {t: getattr(src, t).where(F.col(c) > F.lit(m).cast("timestamp_ntz")) for t, (c, m) in marks.items()}
    table.publish(pl.advance_marks(old, load(batches), {t: c for t, (c, _) in marks.items()}))
    return table.read()


def watermark_advance(spark: SparkSession, base: str, old_marks: dict | None = None) -> DataFrame:
    """Stage the rows above the old marks, then advance the marks."""
    folder = fresh_folder(spark, "batches")
    return load_past_marks(spark, base, old_marks or OLD_MARKS, lambda batches: stage_batches(batches, folder), VersionedTable(spark, f"{folder}/marks"))


def csv_stage_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Write every user row to a headerless CSV bulk file and read it back with the declared schema."""
    path = fresh_folder(spark, "users_csv")
    stage_csv(sources(spark, base).user_account, path)
    return read_staged(spark, path, USER_ACCOUNT)


def staged_batch_write(spark: SparkSession, base: str, split: str = "2025-07-01 00:00:00") -> DataFrame:
    """Stage loans as two runs split at ``split``, clear run 1, restage it, and read the staging table."""
    loans = sources(spark, base).loan.select("id", "updated_at", "status", "principal_amount")
    cut = F.lit(split).cast("timestamp_ntz")
    staging = StagingTable(spark, fresh_folder(spark, "loan_staging"))
    first, second = loans.where(F.col("updated_at") < cut), loans.where(F.col("updated_at") >= cut)
    staging.stage(first, 1)
    staging.stage(second, 2)
    staging.clear(1)
    staging.stage(first, 1)
    return staging.read().select("run_id", "id", "updated_at", "status", "principal_amount")


def warehouse_full_load(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """A full run against an empty warehouse; returns the fact table it published."""
    result = pl.run_warehouse_load(spark, base, fresh_folder(spark, "warehouse"), "full", as_of)
    if result["status"] != "success":
        raise RuntimeError(result["error"])
    return pl.facts_of(result)


def warehouse_incremental_load(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Incremental run from empty marks that is stopped before loading facts, then rerun;
    returns the committed marks."""
    root = fresh_folder(spark, "warehouse")
    stopped = pl.run_warehouse_load(spark, base, root, "incremental", as_of, fail_at="load_facts")
    if stopped["status"] != "failed":
        raise RuntimeError("the rehearsed stop did not stop the run")
    result = pl.run_warehouse_load(spark, base, root, "incremental", as_of)
    if result["status"] != "success":
        raise RuntimeError(result["error"])
    return result["warehouse"].read("marks")


def warehouse_runs(spark: SparkSession, base: str, as_of=AS_OF) -> pl.Warehouse:
    """A full run, a dry run and an incremental run on one warehouse, for the run analytics."""
    root = fresh_folder(spark, "warehouse")
    pl.run_warehouse_load(spark, base, root, "full", as_of)
    pl.run_warehouse_load(spark, base, root, "full", as_of, dry_run=True)
    result = pl.run_warehouse_load(spark, base, root, "incremental", as_of)
    return result["warehouse"]


def run_metrics(spark: SparkSession, base: str) -> DataFrame:
    w = warehouse_runs(spark, base)
    return pl.run_metrics(w.read("run_log"), w.read("step_log"))


def slowest_steps(spark: SparkSession, base: str) -> DataFrame:
    w = warehouse_runs(spark, base)
    return pl.slowest_steps(w.read("run_log"), w.read("step_log"))


def loan_stream_load(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Stream the loan change feed into the fact table, then restart the stream (which adds nothing)."""
    src = sources(spark, base)
    out = fresh_folder(spark, "loan_stream")
    args = (spark, base, src.user_account.select("id"), src.market_rates, as_of,
            f"{out}/facts", f"{out}/errors", f"{out}/checkpoint")
    jobs.loan_stream_load(*args)
    return jobs.loan_stream_load(*args)

