"""Report operators over current loans, users, wallets, offers and payments.

Per-loan and per-user pieces are aggregated before they are joined (payments
per loan before the lender roll-up, installments per loan before delinquency),
so each join sees at most one row per key on its aggregated side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendlake.functions.columns import (
    PENDING_APPLICATION_STATUSES,
    as_date,
    clean,
    credit_rating,
    credit_tier,
    mean,
    money,
    ratio,
    ts,
)
from lendlake.functions.frames import top_per_group


def _status(c="status"):
    return clean(c)


def _sum0(c, precision=25):
    return F.coalesce(F.sum(c), F.lit(0)).cast(f"decimal({precision},2)")


# ---------------------------------------------------------------- dashboards

def portfolio_dashboard(users: DataFrame, wallets: DataFrame, loans: DataFrame) -> DataFrame:
    """Per user and wallet: lending and borrowing totals with portfolio-at-risk and debt ratios."""
    st = _status()
    active = st == "active"
    lent = loans.where(F.col("lender_id").isNotNull()).groupBy(F.col("lender_id").alias("_lid")).agg(
        F.count(F.lit(1)).alias("loans_funded"),
        F.sum("principal_amount").alias("_lent"),
        F.count_if(active).alias("active_investments"),
        F.sum(F.when(active, F.col("outstanding_balance"))).alias("_recv"),
    )
    borrowed = loans.where(F.col("borrower_id").isNotNull()).groupBy(F.col("borrower_id").alias("_bid")).agg(
        F.count(F.lit(1)).alias("loans_taken"),
        F.sum("principal_amount").alias("_borrowed"),
        F.count_if(active).alias("active_loans"),
        F.sum(F.when(active, F.col("outstanding_balance"))).alias("_owed"),
    )
    w = wallets.select(F.col("user_id").alias("_wuid"), F.col("id").alias("wallet_id"),
                       F.col("balance").alias("wallet_balance"))
    u = users.select(F.col("id").alias("user_id"), clean("role").alias("role"))
    j = (u.join(w, u["user_id"] == w["_wuid"], "left")
         .join(lent, u["user_id"] == lent["_lid"], "left")
         .join(borrowed, u["user_id"] == borrowed["_bid"], "left"))
    zero = F.lit(0).cast("bigint")
    amount_lent = F.coalesce("_lent", F.lit(0)).cast("decimal(25,2)")
    receivables = F.coalesce("_recv", F.lit(0)).cast("decimal(25,2)")
    owed = F.coalesce("_owed", F.lit(0)).cast("decimal(25,2)")
    par = F.round(F.try_divide(receivables * 100, amount_lent), 2)
    dtw = F.round(F.try_divide(owed * 100, F.col("wallet_balance")), 2)
    return j.select(
        "user_id", "wallet_id", "role", "wallet_balance",
        F.coalesce("loans_funded", zero).alias("loans_funded"), amount_lent.alias("total_amount_lent"),
        F.coalesce("active_investments", zero).alias("active_investments"),
        receivables.alias("outstanding_receivables"),
        F.coalesce("loans_taken", zero).alias("loans_taken"),
        F.coalesce("_borrowed", F.lit(0)).cast("decimal(25,2)").alias("total_amount_borrowed"),
        F.coalesce("active_loans", zero).alias("active_loans"),
        owed.alias("total_amount_owed"),
        F.when(F.col("role") == "lender", par).cast("decimal(12,2)").alias("portfolio_at_risk_pct"),
        F.when(F.col("role") == "borrower", dtw).cast("decimal(12,2)").alias("debt_to_wallet_ratio"),
    )


def loans_with_offers(loans: DataFrame, offers: DataFrame) -> DataFrame:
    """Loans joined to their offer (inner): offer principal, APR, fees and lender."""
    o = offers.select(F.col("offer_id").alias("_oid"), F.col("principal_amount").alias("offer_principal"),
                      "interest_rate_apr", F.col("fees_percent").alias("offer_fees_percent"),
                      F.col("term_months").alias("offer_term_months"), "repayment_type",
                      F.col("currency_code").alias("offer_currency_code"))
    return loans.join(o, loans["offer_id"] == o["_oid"], "inner").drop("_oid")


def payments_per_loan(repayments: DataFrame) -> DataFrame:
    return repayments.groupBy("loan_id").agg(F.sum("amount").alias("paid"))


def lender_portfolio(loans: DataFrame, offers: DataFrame, repayments: DataFrame) -> DataFrame:
    """Per lender: invested, active count, interest earned from payments, default rate, return."""
    lo = loans_with_offers(loans.where(F.col("lender_id").isNotNull()), offers)
    paid = payments_per_loan(repayments)
    lo = lo.join(paid, lo["id"] == paid["loan_id"], "left")
    st = _status()
    earned = F.round(F.sum(F.coalesce(F.col("paid"), F.lit(0)) * F.col("interest_rate_apr") / 100), 2)
    out = lo.groupBy("lender_id").agg(
        F.sum("offer_principal").cast("decimal(28,2)").alias("total_invested"),
        F.count_if(st == "active").alias("active_loans"),
        earned.cast("decimal(28,2)").alias("total_earned"),
        F.count_if(st == "defaulted").alias("_defaulted"),
        F.count(F.lit(1)).alias("_loans"),
        F.coalesce(F.sum(F.when(st == "active", F.col("offer_principal"))), F.lit(0))
        .cast("decimal(28,2)").alias("pending_payments"),
    )
    return out.select(
        "lender_id", "total_invested", "active_loans", "total_earned",
        ratio("_defaulted", "_loans", 4, zero=0).alias("default_rate"),
        ratio(F.col("total_earned") * 100, "total_invested", 2, 14, zero=0).alias("average_return"),
        "pending_payments",
    )


def top_lenders(portfolio: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` lenders with the highest average return (a top-k sort, not a full ordering)."""
    order = [F.col("average_return").desc(), F.col("total_invested").desc(), F.col("lender_id").asc()]
    top = portfolio.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "lender_id", "average_return", "total_invested", "total_earned")


def _revenue(amount="amount", rate="interest_rate_apr"):
    return F.col(amount) * F.col(rate) / 100


def payments_with_offer_rate(repayments: DataFrame, loans: DataFrame, offers: DataFrame) -> DataFrame:
    """Each payment with its loan's offer APR and fee percent (null when the loan or offer is unknown)."""
    o = offers.select(F.col("offer_id").alias("_oid"), "interest_rate_apr",
                      F.col("fees_percent").alias("offer_fees_percent"))
    lo = loans.select(F.col("id").alias("_lid"), "offer_id", "product_code", "borrower_id")
    lo = lo.join(o, lo["offer_id"] == o["_oid"], "left")
    return repayments.join(lo, repayments["loan_id"] == lo["_lid"], "left").drop("_lid", "_oid")


def admin_dashboard(users, loans, apps, offers, repayments, as_of) -> DataFrame:
    """One-row operations summary as of a date."""
    d = as_date(as_of)
    month_start = ts(f"{d.year:04d}-{d.month:02d}-01 00:00:00")
    st = _status()
    u = users.agg(F.count_distinct("id").alias("total_users"))
    lo = loans.agg(
        F.count_if(st == "active").alias("active_loans"),
        F.count(F.lit(1)).alias("_loans"),
        F.count_if(st == "defaulted").alias("_defaulted"),
    )
    a = apps.agg(F.count_if(clean("status").isin(PENDING_APPLICATION_STATUSES)).alias("pending_applications"))
    vol = loans_with_offers(loans, offers).agg(_sum0("offer_principal", 28).alias("total_loan_volume"))
    lo_ids = loans_with_offers(loans, offers).select(F.col("id").alias("_lid"), "interest_rate_apr")
    rev = (repayments.where(F.col("created_at") >= month_start)
           .join(lo_ids, repayments["loan_id"] == lo_ids["_lid"], "inner")
           .agg(F.round(F.coalesce(F.sum(_revenue()), F.lit(0)), 2).cast("decimal(28,2)").alias("revenue_this_month")))
    one = u.crossJoin(lo).crossJoin(a).crossJoin(vol).crossJoin(rev)
    return one.select(
        "total_users", "active_loans", "pending_applications", "total_loan_volume", "revenue_this_month",
        ratio("_defaulted", "_loans", 4, zero=0).alias("default_rate"),
    )


def platform_metrics(users, loans, offers, repayments, start, end) -> DataFrame:
    """Period metrics within inclusive ``[start, end]`` plus all-time default rate and active users."""
    lo_start, lo_end = ts(start), ts(end)
    in_period = F.col("created_at").between(lo_start, lo_end)
    st = _status()
    lo = loans.agg(
        F.count_if(in_period).alias("originations"),
        F.sum(F.when(in_period, F.col("principal_amount"))).alias("_vol"),
        mean(F.when(in_period, F.col("principal_amount")), 2, 19).alias("_avg"),
        F.count(F.lit(1)).alias("_loans"),
        F.count_if(st == "defaulted").alias("_defaulted"),
    )
    rated = loans_with_offers(loans, offers).select(F.col("id").alias("_lid"), "interest_rate_apr")
    rev = (repayments.where(in_period).join(rated, repayments["loan_id"] == rated["_lid"], "inner")
           .agg(F.round(F.coalesce(F.sum(_revenue()), F.lit(0)), 2).cast("decimal(28,2)").alias("revenue")))
    u = users.agg(F.count_if(in_period).alias("new_users"), F.count_if(F.col("is_active")).alias("active_users"))
    one = lo.crossJoin(rev).crossJoin(u)
    return one.select(
        lo_start.alias("period_start"), lo_end.alias("period_end"), "originations",
        F.coalesce("_vol", F.lit(0)).cast("decimal(25,2)").alias("volume"),
        F.coalesce("_avg", F.lit(0).cast("decimal(19,2)")).alias("avg_loan_size"),
        "revenue", "new_users",
        ratio("_defaulted", "_loans", 4, zero=0).alias("default_rate"), "active_users",
    )


def period_bounds(period: str, as_of) -> tuple[str, str]:
    """Inclusive bounds of a reporting period ending on ``as_of``: month, quarter, or the last 30 days."""
    d = as_date(as_of)
    if period == "month":
        start = dt.date(d.year, d.month, 1)
    elif period == "quarter":
        start = dt.date(d.year, 3 * ((d.month - 1) // 3) + 1, 1)
    else:
        start = d - dt.timedelta(days=30)
    return f"{start} 00:00:00", f"{d} 23:59:59.999999"


def revenue_totals(repayments, loans, offers, start, end) -> DataFrame:
    """Interest, fee and total revenue of payments created within inclusive ``[start, end]``."""
    p = payments_with_offer_rate(repayments.where(F.col("created_at").between(ts(start), ts(end))), loans, offers)
    interest = F.coalesce(_revenue(), F.lit(0))
    fee = F.coalesce(F.col("amount") * F.coalesce("offer_fees_percent", F.lit(0)) / 100, F.lit(0))
    sums = p.agg(F.sum(interest).alias("_i"), F.sum(fee).alias("_f"))
    return sums.select(
        money(F.coalesce("_i", F.lit(0)), 28).alias("interest_revenue"),
        money(F.coalesce("_f", F.lit(0)), 28).alias("fee_revenue"),
        money(F.coalesce("_i", F.lit(0)) + F.coalesce("_f", F.lit(0)), 28).alias("total_revenue"),
    )


def revenue_breakdown(repayments, loans, offers, start, buckets: int = 12, days: int = 30) -> DataFrame:
    """Interest revenue in consecutive half-open ``days``-long buckets from ``start``, zero-filled."""
    spark = repayments.sparkSession
    t0 = ts(start)
    secs = F.timestamp_diff("SECOND", t0, F.col("created_at"))
    inside = (F.col("created_at") >= t0) & (F.col("created_at") < F.timestamp_add("DAY", F.lit(buckets * days), t0))
    p = payments_with_offer_rate(repayments.where(inside), loans, offers).withColumn(
        "bucket", F.floor(secs / F.lit(days * 86400)).cast("int"))
    p = p.where(F.col("bucket").between(0, buckets - 1))
    per = p.groupBy("bucket").agg(F.sum(F.coalesce(_revenue(), F.lit(0))).alias("_rev"))
    spine = spark.range(buckets).select(F.col("id").cast("int").alias("bucket"))
    start_ts = F.timestamp_add("DAY", F.col("bucket") * days, t0)
    return spine.join(per, "bucket", "left").select(
        "bucket", F.date_format(start_ts, "yyyy-MM").alias("period"), start_ts.alias("bucket_start"),
        money(F.coalesce("_rev", F.lit(0)), 28).alias("revenue"),
    )


def revenue_by_month_product_region(repayments, loans, offers, users) -> DataFrame:
    """Interest revenue per calendar month, loan product and borrower region."""
    p = payments_with_offer_rate(repayments.where(F.col("created_at").isNotNull()), loans, offers)
    p = p.where(F.col("interest_rate_apr").isNotNull())
    u = users.select(F.col("id").alias("_uid"), "region_code")
    p = p.join(u, p["borrower_id"] == u["_uid"], "left")
    return p.groupBy(F.date_format("created_at", "yyyy-MM").alias("month"), "product_code", "region_code").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("amount").cast("decimal(28,2)").alias("paid"),
        money(F.sum(_revenue()), 28).alias("revenue"),
    )


# ---------------------------------------------------------------- delinquency

def delinquency(loans, schedule, repayments, users, as_of, min_days: int | None = None) -> DataFrame:
    """Active loans with past-due unpaid installments, days past due and risk level."""
    d = F.lit(as_date(as_of))
    due = (schedule.where(clean("status").isin("pending", "partial", "overdue", "late") & (F.col("due_date") < d))
           .groupBy("loan_id").agg(F.min("due_date").alias("oldest_due_date")))
    last_pay = repayments.groupBy(F.col("loan_id").alias("_plid")).agg(F.max("created_at").alias("last_payment_at"))
    lo = loans.where(_status() == "active").select(
        F.col("id").alias("loan_id"), "borrower_id", "principal_amount", "outstanding_balance")
    u = users.select(F.col("id").alias("_uid"), F.col("full_name").alias("_name"))
    j = (lo.join(due, "loan_id", "inner")
         .join(last_pay, lo["loan_id"] == last_pay["_plid"], "left")
         .join(u, lo["borrower_id"] == u["_uid"], "left"))
    days = F.datediff(d, F.col("oldest_due_date")).cast("int")
    out = j.select(
        "loan_id", "borrower_id", F.coalesce("_name", F.lit("Unknown")).alias("borrower_name"),
        "principal_amount", "outstanding_balance", "oldest_due_date", days.alias("days_past_due"),
        "last_payment_at",
        F.when(days >= 90, "high").when(days >= 30, "medium").otherwise("low").alias("risk_level"),
    )
    if min_days is not None:
        out = out.where(F.col("days_past_due") >= min_days)
    return out


def delinquency_by_region_tier(report: DataFrame, users: DataFrame) -> DataFrame:
    u = users.select(F.col("id").alias("_uid"), "region_code", "credit_score")
    j = report.join(u, report["borrower_id"] == u["_uid"], "left")
    return j.groupBy("region_code", credit_tier("credit_score").alias("credit_tier"), "risk_level").agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum("outstanding_balance").cast("decimal(25,2)").alias("total_outstanding"),
        F.max("days_past_due").cast("int").alias("max_days_past_due"),
    )


# ---------------------------------------------------------------- summaries

def analytics_summary(loans: DataFrame) -> DataFrame:
    st = _status()
    return loans.agg(
        F.count_distinct("id").alias("total_loans"),
        F.count_distinct("borrower_id").alias("total_borrowers"),
        F.coalesce(F.sum("principal_amount"), F.lit(0)).cast("decimal(25,2)").alias("total_principal"),
        F.count_if(st == "active").alias("active_loans"),
        F.count_if(st == "defaulted").alias("defaulted_loans"),
        F.coalesce(mean("interest_rate", 2, 9), F.lit(0).cast("decimal(9,2)")).alias("avg_interest_rate"),
    )


def distribution_counts(users: DataFrame, audit: DataFrame, wallets: DataFrame) -> DataFrame:
    roles = users.groupBy(clean("role").alias("value")).count().withColumn("dimension", F.lit("role"))
    actions = audit.groupBy(F.col("action").alias("value")).count().withColumn("dimension", F.lit("audit_action"))
    b = F.col("balance")
    band = F.when(b < 1000, "under_1000").when(b < 5000, "under_5000").otherwise("5000_plus")
    bands = wallets.groupBy(band.alias("value")).count().withColumn("dimension", F.lit("balance_band"))
    return roles.unionByName(actions).unionByName(bands).select("dimension", "value", "count")


def safe_user_profiles(users: DataFrame) -> DataFrame:
    return users.select(
        "id", "email", "full_name", "role", "phone", F.substring("address", 1, 20).alias("address_preview"),
        credit_rating("credit_score").alias("credit_rating"), "is_active", "created_at",
    )


def wallet_balances(wallets: DataFrame) -> DataFrame:
    hold = F.coalesce("hold_balance", F.lit(0)).cast("decimal(15,2)")
    return wallets.select(
        F.col("id").alias("wallet_id"), "user_id", "currency", "status",
        F.col("balance").alias("available_balance"), hold.alias("hold_balance"),
        (F.col("balance") + hold).cast("decimal(16,2)").alias("total_balance"),
    )


def party_loans(loans: DataFrame, side: str | None = None, status: str | None = None) -> DataFrame:
    st = _status()
    cols = [F.col("id").alias("loan_id"), st.alias("status"), "principal_amount"]
    as_b = loans.where(F.col("borrower_id").isNotNull()).select(
        F.col("borrower_id").alias("user_id"), *cols, F.lit("borrower").alias("side"))
    as_l = loans.where(F.col("lender_id").isNotNull()).select(
        F.col("lender_id").alias("user_id"), *cols, F.lit("lender").alias("side"))
    out = as_l if side == "lender" else as_b.unionByName(as_l)
    if status is not None:
        out = out.where(F.col("status") == status)
    return out.select("user_id", "loan_id", "side", "status", "principal_amount")


def approval_queue(apps: DataFrame) -> DataFrame:
    return apps.where(clean("status").isin(PENDING_APPLICATION_STATUSES)).select(
        "id", "applicant_id", "amount", "term_months", "created_at", F.lit("pending").alias("queue_status"))


def audit_search(audit: DataFrame, action=None, table=None, actor=None, record=None, since=None) -> DataFrame:
    a = audit
    if action is not None:
        a = a.where(F.col("action") == action)
    if table is not None:
        a = a.where(F.col("table_name") == table)
    if actor is not None:
        a = a.where(F.col("user_id") == actor)
    if record is not None:
        a = a.where(F.col("record_id") == record)
    if since is not None:
        a = a.where(F.col("created_at") >= ts(since))
    status = "struct<status:string>"
    return a.select(
        "id", "user_id", "record_id", "created_at",
        F.from_json("old_values", status)["status"].alias("old_status"),
        F.from_json("new_values", status)["status"].alias("new_status"),
        "old_values", "new_values",
    )


def installments_due(schedule: DataFrame, as_of) -> DataFrame:
    return schedule.where((clean("status") == "pending") & (F.col("due_date") <= F.lit(as_date(as_of)))).select(
        "id", "loan_id", "installment_number", "due_date", "total_amount")


def loans_with_offer_terms(loans: DataFrame, offers: DataFrame) -> DataFrame:
    j = loans_with_offers(loans, offers)
    return j.select(
        F.col("id").alias("loan_id"), "offer_id", F.col("offer_principal").alias("principal_amount"),
        "interest_rate_apr", F.col("offer_term_months").alias("term_months"), "repayment_type",
        F.col("offer_currency_code").alias("currency_code"), F.col("offer_fees_percent").alias("fees_percent"),
    )


def active_loans_view(loans: DataFrame, users: DataFrame) -> DataFrame:
    b = users.select(F.col("id").alias("_bid"), F.col("full_name").alias("borrower_name"),
                     F.col("email").alias("borrower_email"))
    lu = users.select(F.col("id").alias("_lid"), F.col("full_name").alias("lender_name"))
    lo = loans.where(_status() == "active")
    j = lo.join(b, lo["borrower_id"] == b["_bid"], "inner").join(lu, lo["lender_id"] == lu["_lid"], "left")
    return j.select(F.col("id").alias("loan_id"), "borrower_id", "borrower_name", "borrower_email", "lender_id",
                    "lender_name", "principal_amount", "interest_rate", "outstanding_balance", "created_at")


def transaction_monitor(ledger, wallets, users, types=None, min_amount=None, max_amount=None,
                        date_from=None, date_to=None) -> DataFrame:
    led = ledger
    if types:
        led = led.where(F.col("transaction_type").isin(list(types)))
    if min_amount is not None:
        led = led.where(F.col("amount") >= F.lit(min_amount).cast("decimal(15,2)"))
    if max_amount is not None:
        led = led.where(F.col("amount") <= F.lit(max_amount).cast("decimal(15,2)"))
    if date_from is not None:
        led = led.where(F.to_date("created_at") >= F.lit(as_date(date_from)))
    if date_to is not None:
        led = led.where(F.to_date("created_at") <= F.lit(as_date(date_to)))
    w = wallets.select(F.col("id").alias("_wid"), F.col("user_id").alias("_owner"))
    u = users.select(F.col("id").alias("_uid"), F.col("full_name").alias("_name"))
    j = led.join(w, led["wallet_id"] == w["_wid"], "left").join(u, F.col("_owner") == u["_uid"], "left")
    known = F.col("_uid").isNotNull()
    return j.select(
        "id", "wallet_id", "transaction_type", "amount", "created_at",
        F.when(known, F.col("_uid")).otherwise(F.lit(0)).cast("bigint").alias("owner_id"),
        F.when(known, F.col("_name")).otherwise(F.lit("Unknown")).alias("owner_name"),
    )


def paginate(df: DataFrame, order: list, page: int, size: int) -> DataFrame:
    """One page of ``df`` in ``order`` (which must end with a unique key) plus totals and flags."""
    total = df.agg(F.count(F.lit(1)).alias("total_count"))
    offset = (page - 1) * size
    rows = df.orderBy(*order).offset(offset).limit(size) if offset else df.orderBy(*order).limit(size)
    w = Window.orderBy(*order)
    rows = rows.withColumn("page_row", F.row_number().over(w).cast("int"))
    pages = F.ceil(F.col("total_count") / F.lit(size)).cast("bigint")
    return rows.crossJoin(total).withColumn("total_pages", pages).withColumn(
        "has_next", F.lit(page) < F.col("total_pages")).withColumn("has_prev", F.lit(page > 1))


def loan_listing_page(loans: DataFrame, users: DataFrame, page: int = 3, size: int = 50) -> DataFrame:
    b = users.select(F.col("id").alias("_bid"), F.col("email").alias("borrower_email"))
    lo = loans.where(_status() == "active")
    j = lo.join(b, lo["borrower_id"] == b["_bid"], "inner").select(
        F.col("id").alias("loan_id"), "borrower_id", "borrower_email", "principal_amount", "created_at")
    out = paginate(j, [F.col("created_at").desc_nulls_last(), F.col("loan_id").desc()], page, size)
    return out.select("loan_id", "page_row", "borrower_id", "borrower_email", "principal_amount", "created_at",
                      "total_count", "total_pages", "has_next", "has_prev")


def application_details(apps: DataFrame, offers: DataFrame) -> DataFrame:
    accepted = clean("status") == "accepted"
    per_app = offers.groupBy(F.col("app_id").alias("_aid")).agg(
        F.count(F.lit(1)).alias("offer_count"),
        F.min("interest_rate_apr").alias("min_apr"),
        F.min(F.when(accepted, F.col("offer_id"))).alias("accepted_offer_id"),
        F.sort_array(F.collect_list("offer_id")).alias("offer_ids"),
    )
    j = apps.join(per_app, apps["id"] == per_app["_aid"], "left")
    return j.select(
        F.col("id").alias("application_id"), "applicant_id", clean("status").alias("status"),
        F.coalesce("offer_count", F.lit(0)).cast("bigint").alias("offer_count"), "min_apr", "accepted_offer_id",
        F.coalesce("offer_ids", F.array().cast("array<bigint>")).alias("offer_ids"),
    )


def payment_history(repayments: DataFrame, loans: DataFrame) -> DataFrame:
    """Every user's repayments on loans they are party to (borrower or lender), once per payment."""
    parties = (loans.select(F.col("id").alias("_lid"), F.col("borrower_id").alias("user_id"))
               .unionByName(loans.select(F.col("id").alias("_lid"), F.col("lender_id").alias("user_id")))
               .where(F.col("user_id").isNotNull()).distinct())
    j = repayments.join(parties, repayments["loan_id"] == parties["_lid"], "inner")
    return j.select("user_id", "pay_id", "loan_id", "amount", "created_at", "status")


def most_recent_ledger(ledger: DataFrame, k: int = 10) -> DataFrame:
    ranked = top_per_group(ledger, "wallet_id", [F.col("created_at").desc(), F.col("id").desc()], k)
    return ranked.select("wallet_id", F.col("rank").cast("int"), "id", "created_at", "transaction_type", "amount")


def cohort_default_rates(loans: DataFrame, users: DataFrame) -> DataFrame:
    u = users.select(F.col("id").alias("_uid"), F.col("credit_score").alias("_score"))
    lo = loans.where(F.col("created_at").isNotNull())
    j = lo.join(u, lo["borrower_id"] == u["_uid"], "left")
    st = _status()
    out = j.groupBy(F.date_format("created_at", "yyyy-MM").alias("cohort_month"),
                    credit_tier("_score").alias("credit_tier")).agg(
        F.count(F.lit(1)).alias("loans"),
        F.count_if(st.isin("paid_off", "defaulted")).alias("settled"),
        F.count_if(st == "defaulted").alias("defaulted"),
    )
    return out.withColumn("default_rate", ratio("defaulted", "settled", 4))


def daily_cash_flows(ledger: DataFrame) -> DataFrame:
    a = F.col("amount")
    out = ledger.groupBy(F.to_date("created_at").alias("flow_date"), "transaction_type").agg(
        F.count(F.lit(1)).alias("entries"),
        F.coalesce(F.sum(F.when(a > 0, a)), F.lit(0)).cast("decimal(25,2)").alias("inflow"),
        F.coalesce(F.sum(F.when(a < 0, a)), F.lit(0)).cast("decimal(25,2)").alias("outflow"),
    )
    return out.withColumn("net", (F.col("inflow") + F.col("outflow")).cast("decimal(26,2)"))


def user_role_flags(bridge: DataFrame) -> DataFrame:
    """Role names per user with admin, lender and borrower flags, from ``(user_id, role)`` pairs."""
    per = bridge.groupBy("user_id").agg(F.sort_array(F.collect_set("role")).alias("roles"))
    return per.select(
        "user_id", "roles",
        F.array_contains("roles", "admin").alias("is_admin"),
        F.array_contains("roles", "lender").alias("is_lender"),
        F.array_contains("roles", "borrower").alias("is_borrower"),
    )
