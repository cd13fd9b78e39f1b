"""Intake jobs: requests in bulk, with the accepted ones stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendlake.operators import intake
from lendlake.operators.quality import validate_payment_requests
from lendlake.plans.common import current_loans, sources, unique_ledger
from lendlake.sources.sinks import VersionedTable, fresh_folder


def _store(rows: DataFrame, name: str) -> None:
    VersionedTable(rows.sparkSession, fresh_folder(rows.sparkSession, name)).publish(rows, append=True)


def rating_intake(spark: SparkSession, base: str) -> DataFrame:
    """Take in ratings and store the accepted ones."""
    src = sources(spark, base)
    found = intake.rate_users(src.rating_review, src.user_account)
    _store(found.where("accepted").drop("accepted", "reject_reason"), "ratings")
    return found.select("review_id", "reviewer_id", "accepted", "reject_reason")


def kyc_intake(spark: SparkSession, base: str) -> DataFrame:
    """Take in identity records and store the accepted ones, without their document numbers."""
    src = sources(spark, base)
    found = intake.submit_identity(src.kyc_data, src.user_account)
    _store(found.where("accepted").drop("accepted", "reject_reason"), "identity_records")
    return found


def application_offer_intake(spark: SparkSession, base: str) -> DataFrame:
    """Take in loan applications and the offers on them, and store the accepted ones as pending."""
    src = sources(spark, base)
    found = intake.submit_applications_and_offers(src.loan_application, src.loan_offer, src.user_account)
    _store(found.where("accepted").drop("accepted", "reject_reason"), "pending_requests")
    return found


def payment_request_validation(spark: SparkSession, base: str) -> DataFrame:
    """Check payments as requests, before the loan's state and the wallet's funds are looked at."""
    src = sources(spark, base)
    return validate_payment_requests(src.repayment, current_loans(src, ["id", "updated_at", "borrower_id"]), src.wallet_account)


def wallet_audit_capture(spark: SparkSession, base: str) -> DataFrame:
    """Write an audit row for each ledger entry that changed a balance."""
    src = sources(spark, base)
    found = intake.wallet_changes(unique_ledger(src), src.wallet_account)
    _store(intake.wallet_audit_rows(found), "audit_log")
    return found
