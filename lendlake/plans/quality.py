"""Data-quality jobs: validation with quarantine, first-error tagging, constraint
checks, duplicate detection and scorecards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.frames import distinct_rows
from lendlake.operators import quality as q
from lendlake.plans.common import current_loans, current_users, sources, unique_applications
from lendlake.sources.schemas import SOURCE_TABLES
from lendlake.sources.sinks import fresh_folder


def user_validation(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct user row with all failing user rules."""
    return q.error_summary(q.validate_users(sources(spark, base).user_account))


def loan_validation(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct loan row with all failing loan rules, borrower existence included."""
    src = sources(spark, base)
    return q.error_summary(q.validate_loans(src.loan, src.user_account.select("id")))


def validation_errors(spark: SparkSession, base: str, run_id: int | None = None,
                      correlation_id: str | None = None) -> DataFrame:
    """One error row per failed rule over users and loans."""
    src = sources(spark, base)
    users = q.validate_users(src.user_account)
    loans = q.validate_loans(src.loan, src.user_account.select("id"))
    return q.error_rows(users, "user_account", run_id, correlation_id).unionByName(
        q.error_rows(loans, "loan", run_id, correlation_id))


def source_validation_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Validate users and loans, quarantine rejected rows as JSON and log one error row per failure.

    The quarantine table and the error log are written to a fresh folder under
    the shared checkpoint folder; the returned rows are the error log read back.
    """
    src = sources(spark, base)
    users = q.validate_users(src.user_account)
    loans = q.validate_loans(src.loan, src.user_account.select("id"))
    out = fresh_folder(spark, "quarantine")
    run_id = 1
    correlation = f"run-{run_id}"
    q.rejected_rows(users, "user_account").unionByName(q.rejected_rows(loans, "loan")).write.parquet(
        f"{out}/rejected_rows")
    errors = q.error_rows(users, "user_account", run_id, correlation).unionByName(
        q.error_rows(loans, "loan", run_id, correlation))
    errors.write.mode("append").parquet(f"{out}/error_log")
    return spark.read.parquet(f"{out}/error_log").select(
        "source_table", "source_record_id", "record_updated_at", "field_name", "error_code", "severity")


def error_code_breakdown(spark: SparkSession, base: str) -> DataFrame:
    """Error rows per table and code, with the number of distinct rows carrying each."""
    return q.error_breakdown(validation_errors(spark, base))


def staged_user_first_error(spark: SparkSession, base: str) -> DataFrame:
    return q.staged_user_first_error(sources(spark, base).user_account)


def staged_loan_first_error(spark: SparkSession, base: str) -> DataFrame:
    src = sources(spark, base)
    return q.staged_loan_first_error(src.loan, src.user_account.select("id"))


def staged_validation_counts(spark: SparkSession, base: str) -> DataFrame:
    """Valid and invalid counts of the staged users and loans, as reported for a run."""
    users = q.first_error_counts(staged_user_first_error(spark, base)).withColumn("table_name", F.lit("user_account"))
    loans = q.first_error_counts(staged_loan_first_error(spark, base)).withColumn("table_name", F.lit("loan"))
    return users.unionByName(loans)


def loan_reject_explanations(spark: SparkSession, base: str) -> DataFrame:
    src = sources(spark, base)
    return q.loan_reject_explanations(src.loan, src.user_account.select("id"))


def user_normalization(spark: SparkSession, base: str) -> DataFrame:
    return q.normalize_users(sources(spark, base).user_account)


def application_request_validation(spark: SparkSession, base: str) -> DataFrame:
    return q.validate_application_requests(sources(spark, base).loan_application)


def offer_request_validation(spark: SparkSession, base: str) -> DataFrame:
    return q.validate_offer_requests(sources(spark, base).loan_offer)


def constraint_violations(spark: SparkSession, base: str) -> DataFrame:
    """Check and unique rules of the source schema over current rows."""
    src = sources(spark, base)
    return q.constraint_violations(
        current_users(src, ["id", "updated_at", "credit_score", "role", "email"]),
        distinct_rows(src.wallet_account, "id"),
        unique_applications(src),
        current_loans(src, ["id", "updated_at", "principal_amount", "interest_rate", "term_months",
                            "outstanding_balance", "status"]),
        distinct_rows(src.transaction_ledger, "id"),
        distinct_rows(src.repayment_schedule, "id"),
    )


def duplicate_keys(spark: SparkSession, base: str) -> DataFrame:
    src = sources(spark, base)
    return q.duplicate_keys({
        "user_account": (src.user_account, "id"),
        "loan": (src.loan, "id"),
        "loan_application": (src.loan_application, "id"),
        "repayment": (src.repayment, "pay_id"),
        "transaction_ledger": (src.transaction_ledger, "id"),
        "request_events": (src.request_events, "event_id"),
    })


def duplicate_flags(spark: SparkSession, base: str) -> DataFrame:
    return q.flag_duplicates(sources(spark, base).loan, "id", "updated_at")


def quality_scorecard(spark: SparkSession, base: str) -> DataFrame:
    src = sources(spark, base)
    return q.quality_scorecard(
        current_loans(src, ["id", "updated_at", "borrower_id", "principal_amount", "interest_rate", "term_months"]),
        current_users(src, ["id", "updated_at", "email"]),
        src.wallet_account,
    )


def table_row_counts(spark: SparkSession, base: str) -> DataFrame:
    src = sources(spark, base)
    return q.table_row_counts({name: getattr(src, name) for name in SOURCE_TABLES})
