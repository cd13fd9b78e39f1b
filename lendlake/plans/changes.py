"""Change jobs: audit history and change capture, ledger checks, bulk deletes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlake.functions.columns import PENDING_APPLICATION_STATUSES, as_date, clean, ts
from lendlake.functions.frames import distinct_rows
from lendlake.operators import changes as ch
from lendlake.plans.common import AS_OF, current_loans, current_users, sources, unique_applications, unique_ledger
from lendlake.sources.sinks import fresh_folder

# Cut-off of the "before" snapshot of change capture.
CAPTURE_CUTOFF = "2025-06-30 23:59:59.999999"


def latest_audit_change(spark: SparkSession, base: str) -> DataFrame:
    return ch.latest_change(sources(spark, base).audit_log)


def ledger_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    return ch.reconcile_ledger(unique_ledger(sources(spark, base)))


def wallet_ledger_drift(spark: SparkSession, base: str) -> DataFrame:
    src = sources(spark, base)
    return ch.wallet_drift(unique_ledger(src), src.wallet_account)


def audit_change_capture(spark: SparkSession, base: str, cutoff: str = CAPTURE_CUTOFF) -> DataFrame:
    """Audit rows from the snapshots before and after ``cutoff``, appended to an audit table."""
    src = sources(spark, base)
    user_cols = ["id", "updated_at", "email", "full_name", "role", "credit_score"]
    loan_cols = ["id", "updated_at", "borrower_id", "status", "outstanding_balance"]
    rows = ch.audit_changes(
        ch.snapshot_at(src.user_account, cutoff, user_cols), current_users(src, user_cols),
        ch.snapshot_at(src.loan, cutoff, loan_cols), current_loans(src, loan_cols))
    out = fresh_folder(spark, "audit_capture")
    rows.write.mode("append").parquet(out)
    return spark.read.parquet(out)


def cascading_delete(spark: SparkSession, base: str) -> DataFrame:
    """Delete inactive users under the foreign-key rules; write new versions of every affected table."""
    src = sources(spark, base)
    result = ch.cascading_delete(
        current_users(src), src.wallet_account, src.transaction_ledger, current_loans(src),
        unique_applications(src), src.audit_log)
    out = fresh_folder(spark, "cascading_delete")
    for name, df in result.items():
        if name != "report":
            df.write.parquet(f"{out}/{name}")
    return result["report"]


def apply_field_patches(spark: SparkSession, base: str) -> DataFrame:
    """Replay the user change extract as field patches on each user's first version.

    Every later version supplies only the fields that differ from the version
    before it; applying the patches in order must give each user's latest version.
    Applications get the approve and reject decisions recorded in the audit
    trail as status patches; only the first applies, and only to an application
    that is still pending.
    """
    src = sources(spark, base)
    fields = ["email", "full_name", "role", "phone", "address", "credit_score", "is_active", "region_code"]
    users = src.user_account.dropDuplicates(["id", "updated_at"])
    w = Window.partitionBy("id").orderBy("updated_at")
    prev = users.select("id", "updated_at", *fields, *[F.lag(f).over(w).alias(f"_prev_{f}") for f in fields],
                        F.row_number().over(w).alias("_n"))
    patches = prev.where(F.col("_n") > 1).select(
        "id", F.col("updated_at").alias("patched_at"),
        F.explode(F.array(*[F.when(~F.col(f).eqNullSafe(F.col(f"_prev_{f}")),
                                   F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("value")))
                            for f in fields])).alias("p")).where(F.col("p").isNotNull()).select(
        "id", "patched_at", "p.field", "p.value")
    first = users.groupBy("id").agg(F.min_by(F.struct(*fields, "updated_at"), "updated_at").alias("_r")).select(
        "id", "_r.*")
    patched = ch.apply_patches(first, patches, "id", fields)
    user_rows = patched.select(F.lit("user_account").alias("table_name"), F.col("id").alias("record_id"),
                               F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("values"))
    apps = unique_applications(src)
    decisions = src.audit_log.where(F.col("action").isin("APPROVE", "REJECT") & F.col("record_id").isNotNull())
    app_patches = decisions.select(
        F.col("record_id").alias("id"), F.lit("status").alias("field"),
        F.when(F.col("action") == "APPROVE", "approved").otherwise("rejected").alias("value"),
        F.struct("created_at", "id").alias("patched_at"))
    pending = clean("status").isin(PENDING_APPLICATION_STATUSES)
    patched_apps = ch.apply_patches(apps, app_patches, "id", ["status"], guard=pending, pick="first")
    app_rows = patched_apps.select(F.lit("loan_application").alias("table_name"), F.col("id").alias("record_id"),
                                   F.to_json(F.struct("status"), {"ignoreNullFields": "false"}).alias("values"))
    return user_rows.unionByName(app_rows)


def wallet_balance_history(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """End-of-day balance of every wallet for every day from its first ledger entry on."""
    next_day = as_date(as_of) + dt.timedelta(days=1)
    rows = sources(spark, base).transaction_ledger.where(F.col("created_at") < ts(str(next_day)))
    return ch.daily_balances(distinct_rows(rows.select("id", "wallet_id", "created_at", "balance_after"), "id"), as_of)
