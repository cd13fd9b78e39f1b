"""Report jobs: dashboards, revenue, delinquency, listings and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.columns import USER_ROLES, clean
from lendlake.operators import reports as rp
from lendlake.plans.common import (
    AS_OF,
    current_loans,
    current_users,
    sources,
    unique_applications,
    unique_ledger,
    unique_repayments,
)

# Revenue window of the yearly reports: the 365 days up to the as-of instant, both ends inclusive.
REVENUE_START = "2025-01-01 00:00:00"
REVENUE_END = "2026-01-01 00:00:00"


def portfolio_dashboard(spark: SparkSession, base: str) -> DataFrame:
    src = sources(spark, base)
    return rp.portfolio_dashboard(
        current_users(src, ["id", "updated_at", "role"]), src.wallet_account,
        current_loans(src, ["id", "updated_at", "lender_id", "borrower_id", "principal_amount",
                            "outstanding_balance", "status"]))


def lender_portfolio(spark: SparkSession, base: str) -> DataFrame:
    src = sources(spark, base)
    loans = current_loans(src, ["id", "updated_at", "offer_id", "lender_id", "status"])
    return rp.lender_portfolio(loans, src.loan_offer, unique_repayments(src))


def top_lenders_by_return(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    return rp.top_lenders(lender_portfolio(spark, base), k)


def admin_dashboard(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    src = sources(spark, base)
    return rp.admin_dashboard(
        current_users(src, ["id", "updated_at"]),
        current_loans(src, ["id", "updated_at", "status", "offer_id"]),
        unique_applications(src), src.loan_offer, unique_repayments(src, rp.period_bounds("month", as_of)[0]), as_of)


def platform_metrics(spark: SparkSession, base: str, period: str = "quarter", as_of=AS_OF) -> DataFrame:
    src = sources(spark, base)
    start, end = rp.period_bounds(period, as_of)
    return rp.platform_metrics(
        current_users(src, ["id", "updated_at", "created_at", "is_active"]),
        current_loans(src, ["id", "updated_at", "status", "offer_id", "created_at", "principal_amount"]),
        src.loan_offer, unique_repayments(src, start, end), start, end)


def revenue_totals(spark: SparkSession, base: str, start=REVENUE_START, end=REVENUE_END) -> DataFrame:
    src = sources(spark, base)
    loans = current_loans(src, ["id", "updated_at", "offer_id", "product_code", "borrower_id"])
    return rp.revenue_totals(unique_repayments(src, start, end), loans, src.loan_offer, start, end)


def revenue_breakdown(spark: SparkSession, base: str, start=REVENUE_START) -> DataFrame:
    src = sources(spark, base)
    loans = current_loans(src, ["id", "updated_at", "offer_id", "product_code", "borrower_id"])
    return rp.revenue_breakdown(unique_repayments(src, start), loans, src.loan_offer, start)


def revenue_by_month_product_region(spark: SparkSession, base: str) -> DataFrame:
    src = sources(spark, base)
    loans = current_loans(src, ["id", "updated_at", "offer_id", "product_code", "borrower_id"])
    users = current_users(src, ["id", "updated_at", "region_code"])
    return rp.revenue_by_month_product_region(unique_repayments(src), loans, src.loan_offer, users)


def delinquency_report(spark: SparkSession, base: str, as_of=AS_OF, min_days: int | None = None) -> DataFrame:
    src = sources(spark, base)
    return rp.delinquency(
        current_loans(src, ["id", "updated_at", "status", "borrower_id", "principal_amount", "outstanding_balance"]),
        src.repayment_schedule, src.repayment, current_users(src, ["id", "updated_at", "full_name"]),
        as_of, min_days)


def delinquency_by_region_tier(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    src = sources(spark, base)
    report = delinquency_report(spark, base, as_of)
    return rp.delinquency_by_region_tier(report, current_users(src, ["id", "updated_at", "region_code", "credit_score"]))


def analytics_summary(spark: SparkSession, base: str) -> DataFrame:
    return rp.analytics_summary(current_loans(sources(spark, base),
                                              ["id", "updated_at", "borrower_id", "principal_amount",
                                               "status", "interest_rate"]))


def distribution_counts(spark: SparkSession, base: str) -> DataFrame:
    src = sources(spark, base)
    return rp.distribution_counts(current_users(src, ["id", "updated_at", "role"]), src.audit_log, src.wallet_account)


def safe_user_profiles(spark: SparkSession, base: str) -> DataFrame:
    return rp.safe_user_profiles(current_users(sources(spark, base), [
        "id", "updated_at", "email", "full_name", "role", "phone", "address", "credit_score", "is_active",
        "created_at"]))


def wallet_balances(spark: SparkSession, base: str) -> DataFrame:
    return rp.wallet_balances(sources(spark, base).wallet_account)


def party_loans(spark: SparkSession, base: str, side: str | None = None, status: str | None = None) -> DataFrame:
    loans = current_loans(sources(spark, base), ["id", "updated_at", "borrower_id", "lender_id", "status",
                                                 "principal_amount"])
    return rp.party_loans(loans, side, status)


def approval_queue(spark: SparkSession, base: str) -> DataFrame:
    return rp.approval_queue(unique_applications(sources(spark, base)))


def audit_search(spark: SparkSession, base: str, action="UPDATE", table="loan", actor=None, record=None,
                 since="2025-07-01 00:00:00") -> DataFrame:
    return rp.audit_search(sources(spark, base).audit_log, action, table, actor, record, since)


def installments_due(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    return rp.installments_due(sources(spark, base).repayment_schedule, as_of)


def loans_with_offer_terms(spark: SparkSession, base: str) -> DataFrame:
    src = sources(spark, base)
    return rp.loans_with_offer_terms(current_loans(src, ["id", "updated_at", "offer_id"]), src.loan_offer)


def active_loans_view(spark: SparkSession, base: str) -> DataFrame:
    src = sources(spark, base)
    return rp.active_loans_view(
        current_loans(src, ["id", "updated_at", "status", "borrower_id", "lender_id", "principal_amount",
                            "interest_rate", "outstanding_balance", "created_at"]),
        current_users(src, ["id", "updated_at", "full_name", "email"]))


def transaction_monitor(spark: SparkSession, base: str, types=("withdrawal", "transfer"),
                        min_amount="-100000.00", max_amount="-1000.00",
                        date_from="2025-01-01", date_to="2025-12-31") -> DataFrame:
    src = sources(spark, base)
    ledger = unique_ledger(src, date_from and f"{date_from} 00:00:00", date_to and f"{date_to} 23:59:59.999999")
    return rp.transaction_monitor(ledger, src.wallet_account,
                                  current_users(src, ["id", "updated_at", "full_name"]),
                                  types, min_amount, max_amount, date_from, date_to)


def loan_listing_page(spark: SparkSession, base: str, page: int = 3, size: int = 50) -> DataFrame:
    src = sources(spark, base)
    return rp.loan_listing_page(
        current_loans(src, ["id", "updated_at", "status", "borrower_id", "principal_amount", "created_at"]),
        current_users(src, ["id", "updated_at", "email"]), page, size)


def application_details(spark: SparkSession, base: str) -> DataFrame:
    src = sources(spark, base)
    return rp.application_details(unique_applications(src), src.loan_offer)


def borrower_payment_history(spark: SparkSession, base: str) -> DataFrame:
    src = sources(spark, base)
    return rp.payment_history(unique_repayments(src),
                              current_loans(src, ["id", "updated_at", "borrower_id", "lender_id"]))


def most_recent_ledger(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    return rp.most_recent_ledger(unique_ledger(sources(spark, base)), k)


def cohort_default_rates(spark: SparkSession, base: str) -> DataFrame:
    src = sources(spark, base)
    return rp.cohort_default_rates(
        current_loans(src, ["id", "updated_at", "created_at", "borrower_id", "status"]),
        current_users(src, ["id", "updated_at", "credit_score"]))


def daily_cash_flows(spark: SparkSession, base: str) -> DataFrame:
    return rp.daily_cash_flows(sources(spark, base).transaction_ledger.dropDuplicates(["id"]))


def user_role_flags(spark: SparkSession, base: str) -> DataFrame:
    """Roles per user from the user-role pairs of every user version (a user may have held several)."""
    users = sources(spark, base).user_account
    bridge = users.select(F.col("id").alias("user_id"), clean("role").alias("role")).where(
        F.col("user_id").isNotNull() & F.col("role").isin(USER_ROLES)).distinct()
    return rp.user_role_flags(bridge)
