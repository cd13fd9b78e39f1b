"""Shared pieces of the jobs: the default as-of date and current-row readers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.columns import ts
from lendlake.functions.frames import distinct_rows, latest_rows
from lendlake.sources.tables import Sources

# Business as-of date of the jobs unless a caller passes another one.
AS_OF = dt.date(2025, 12, 31)

LOAN_COLS = [
    "id", "application_id", "borrower_id", "lender_id", "principal_amount", "interest_rate", "term_months",
    "monthly_payment", "outstanding_balance", "status", "disbursed_at", "maturity_date", "created_at",
    "updated_at", "offer_id", "product_code", "currency_code", "fees_percent", "origination_fee",
]


def sources(spark: SparkSession, base: str) -> Sources:
    return Sources(spark, base)


def current_loans(src: Sources, cols: list[str] | None = None) -> DataFrame:
    """Latest version of each loan (by ``updated_at``)."""
    return latest_rows(src.loan, "id", "updated_at", cols)


def current_users(src: Sources, cols: list[str] | None = None) -> DataFrame:
    """Latest version of each user (by ``updated_at``)."""
    return latest_rows(src.user_account, "id", "updated_at", cols)


def unique_applications(src: Sources) -> DataFrame:
    return distinct_rows(src.loan_application, "id")


def _between(df: DataFrame, column: str, start: str | None, end: str | None) -> DataFrame:
    if start is not None:
        df = df.where(F.col(column) >= ts(start))
    return df if end is None else df.where(F.col(column) <= ts(end))


# Repeated rows are exact copies, so rows outside the wanted times (both ends inclusive) go
# before repeats are looked for.

def unique_repayments(src: Sources, start: str | None = None, end: str | None = None) -> DataFrame:
    return distinct_rows(_between(src.repayment, "created_at", start, end), "pay_id")


def unique_ledger(src: Sources, start: str | None = None, end: str | None = None) -> DataFrame:
    return distinct_rows(_between(src.transaction_ledger, "created_at", start, end), "id")


def unique_events(src: Sources, start: str | None = None, end: str | None = None) -> DataFrame:
    return distinct_rows(_between(src.request_events, "ts", start, end), "event_id")
