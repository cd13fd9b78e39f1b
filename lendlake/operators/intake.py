"""Intake of requests in bulk: each gets an outcome, and the first rule it breaks as the reason."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.functions.columns import json_object
from lendlake.operators.quality import first_broken, validate_application_requests, validate_offer_requests


def _known(rows: DataFrame, column: str, parents: DataFrame, parent: str = "id") -> DataFrame:
    """``rows`` with ``_known``: whether ``column`` is a ``parent`` value of ``parents``."""
    ids = parents.select(F.col(parent).alias("_parent")).where("_parent IS NOT NULL").distinct()
    return rows.join(ids, rows[column] == ids["_parent"], "left").withColumn(
        "_known", F.col("_parent").isNotNull()).drop("_parent")


def _outcome(reason: Column) -> list[Column]:
    return [reason.isNull().alias("accepted"), reason.alias("reject_reason")]


def rate_users(reviews: DataFrame, users: DataFrame) -> DataFrame:
    """Ratings of one to five stars with a comment of at most 1,000 characters, by a known user."""
    rows = _known(reviews.dropDuplicates(["review_id"]), "reviewer_id", users)
    reason = first_broken([
        (F.col("rating").isNull() | ~F.col("rating").between(1, 5), "INVALID_RATING"),
        (F.length("comment") > 1000, "TEXT_TOO_LONG"),
        (~F.col("_known"), "USER_NOT_FOUND"),
    ])
    return rows.select("review_id", "reviewer_id", *_outcome(reason), "rating", "comment", "created_at")


def submit_identity(submissions: DataFrame, users: DataFrame) -> DataFrame:
    """Identity records: one per known user, the earliest complete one. Of the number only a SHA-256 digest is kept."""
    rows = _known(submissions.dropDuplicates(["id"]), "user_id", users)
    missing = F.col("document_type").isNull() | F.col("document_number").isNull()
    order = F.struct("created_at", "id")
    first = rows.where(~missing & F.col("_known")).groupBy(F.col("user_id").alias("_user")).agg(F.min(order).alias("_first"))
    rows = rows.join(first, rows["user_id"] == first["_user"], "left")
    reason = first_broken([
        (missing, "MISSING_FIELD"),
        (~F.col("_known"), "USER_NOT_FOUND"),
        (F.col("id") != F.col("_first.id"), "ALREADY_SUBMITTED"),
    ])
    return rows.select(
        "id", "user_id", "document_type", *_outcome(reason),
        F.when(reason.isNull(), F.sha2("document_number", 256)).alias("document_hash"),
        F.when(reason.isNull(), F.lit("pending")).alias("status"))


def submit_applications_and_offers(apps: DataFrame, offers: DataFrame, users: DataFrame) -> DataFrame:
    """Loan applications by known users, and offers on the applications accepted here."""
    def outcomes(kind: str, rows: DataFrame, checked: DataFrame, key: str, parent: str, parents: DataFrame, unknown: str) -> DataFrame:
        rows = _known(rows.select(key, parent).dropDuplicates([key]), parent, parents).join(checked, key)
        reason = F.coalesce("error_code", F.when(~F.col("_known"), F.lit(unknown)))
        return rows.select(
            F.lit(kind).alias("request_type"), F.col(key).alias("request_id"), F.col(parent).alias("parent_id"),
            *_outcome(reason), F.when(reason.isNull(), F.lit("pending")).alias("status"))

    taken = outcomes("application", apps, validate_application_requests(apps), "id", "applicant_id", users, "USER_NOT_FOUND")
    accepted = taken.where("accepted").select(F.col("request_id").alias("id"))
    return taken.unionByName(outcomes(
        "offer", offers, validate_offer_requests(offers), "offer_id", "app_id", accepted, "APPLICATION_NOT_FOUND"))


def wallet_changes(ledger: DataFrame, wallets: DataFrame) -> DataFrame:
    """Ledger entries that changed their wallet's balance, with the wallet's owner."""
    before, after = F.col("balance_before"), F.col("balance_after")
    changed = ledger.where(before.isNull() | ~before.eqNullSafe(after))
    owners = wallets.select(F.col("id").alias("wallet_id"), "user_id").dropDuplicates(["wallet_id"])
    return changed.select("id", "wallet_id", "balance_before", "balance_after", "created_at").join(
        owners, "wallet_id", "left").select(
        F.col("id").alias("ledger_id"), F.col("wallet_id").alias("record_id"), "user_id",
        before.alias("old_balance"), after.alias("new_balance"), "created_at")


def wallet_audit_rows(changes: DataFrame) -> DataFrame:
    """Audit log rows of wallet balance changes."""
    return changes.select(
        "user_id", F.lit("UPDATE").alias("action"), F.lit("wallet_account").alias("table_name"), "record_id",
        json_object(balance="old_balance").alias("old_values"), json_object(balance="new_balance").alias("new_values"),
        "created_at")
