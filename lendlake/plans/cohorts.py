"""Customer jobs: the lending funnel, retention, applicants' track records and linked identities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendlake.operators import cohorts as co
from lendlake.plans.common import AS_OF, current_loans, sources, unique_applications


def lending_funnel(spark: SparkSession, base: str) -> DataFrame:
    """How far each month's applications got."""
    src = sources(spark, base)
    return co.lending_funnel(unique_applications(src), src.loan_offer, current_loans(src, ["id", "updated_at", "application_id", "status"]))


def signup_retention(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Share of new users whose wallets are still in use, by cohort and month."""
    src = sources(spark, base)
    return co.signup_retention(src.user_account, src.wallet_account, src.transaction_ledger, as_of)


def applicant_track_record(spark: SparkSession, base: str) -> DataFrame:
    """Repayment record of every applicant as of the application."""
    src = sources(spark, base)
    loans = current_loans(src, ["id", "updated_at", "borrower_id", "created_at"])
    return co.track_records(unique_applications(src), loans, src.repayment_schedule)


def linked_identities(spark: SparkSession, base: str) -> DataFrame:
    """Accounts that probably belong to one person."""
    src = sources(spark, base)
    return co.linked_identities(src.user_account, src.kyc_data)
