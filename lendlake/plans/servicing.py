"""Loan servicing jobs: payments against installments, balance audits, returns and roll rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.columns import clean
from lendlake.functions.frames import distinct_rows
from lendlake.operators import servicing as sv
from lendlake.operators.market import enrich_loans
from lendlake.plans.common import AS_OF, current_loans, current_users, sources
from lendlake.sources.sinks import cut_lineage, fresh_folder
from lendlake.sources.tables import Sources


def completed_payments(src: Sources) -> DataFrame:
    """Completed payments of positive amounts, repeated rows once."""
    rows = src.repayment.where((F.col("status") == "completed") & (F.col("amount") > 0))
    return distinct_rows(rows.select("pay_id", "loan_id", "amount", "created_at"), "pay_id")


def repayment_allocation(spark: SparkSession, base: str) -> DataFrame:
    """Put every payment on its loan's installments, oldest first; write installments and what is left of payments."""
    src = sources(spark, base)
    payments = completed_payments(src)
    allocated = cut_lineage(sv.allocate_repayments(payments, src.repayment_schedule))
    out = fresh_folder(spark, "repayment_allocation")
    sv.installment_states(src.repayment_schedule, allocated).write.parquet(f"{out}/repayment_schedule")
    sv.unallocated_rests(payments, allocated).write.parquet(f"{out}/unallocated")
    return allocated


def loan_balance_audit(spark: SparkSession, base: str) -> DataFrame:
    """Balance of every paid-out loan as its payments leave it, against the stored one."""
    src = sources(spark, base)
    loans = current_loans(src, ["id", "updated_at", "status", "principal_amount", "outstanding_balance", "disbursed_at"])
    payments = completed_payments(src)
    allocated = sv.allocate_repayments(payments, src.repayment_schedule)
    return sv.audit_balances(loans.where("disbursed_at is not null and principal_amount is not null"), payments, allocated)


def loan_realized_return(spark: SparkSession, base: str) -> DataFrame:
    """Yearly return that each settled loan earned, from the dates and amounts of its payments."""
    src = sources(spark, base)
    loans = current_loans(src, ["id", "updated_at", "lender_id", "status", "principal_amount", "disbursed_at"])
    return sv.realized_returns(loans, completed_payments(src).where("created_at is not null"))


def delinquency_roll_rates(spark: SparkSession, base: str, first="2023-01-31", last="2025-12-31") -> DataFrame:
    """Monthly moves of loans between delinquency buckets."""
    return sv.roll_rates(sources(spark, base).repayment_schedule, first, last)


def loan_book_valuation(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Active loans at market rates: open installments discounted at the benchmark rate plus the loan's credit spread."""
    src = sources(spark, base)
    loans = current_loans(src, ["id", "updated_at", "status", "currency_code", "product_code", "borrower_id", "interest_rate"])
    active = loans.where(clean("status") == "active")
    rates = enrich_loans(active, current_users(src, ["id", "updated_at", "credit_score"]), src.loan_product, src.market_rates, as_of)
    rate = (F.col("benchmark_rate") + F.col("spread_bps") / F.lit(100).cast("decimal(3,0)")).cast("decimal(12,4)")
    rates = rates.select("loan_id", rate.alias("discount_rate"))
    priced = active.select(F.col("id").alias("loan_id"), "currency_code").join(rates, "loan_id")
    return sv.value_loans(priced, src.repayment_schedule, as_of)
