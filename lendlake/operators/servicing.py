"""Loan servicing: payments against installments, balances, delinquency over time, and returns.

A loan may hold a large share of all payments. Its payments are therefore never brought
together in one task: running sums are taken in chunks, and sums of money are cut into pieces
that are matched piece by piece.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlake.functions.columns import as_date, clean, ratio
from lendlake.functions.frames import running_sum

# Payments of a loan that are matched with its installments in one piece, about.
PIECE_PAYMENTS = 1000
_MONEY = "decimal(28,2)"


# ---------------------------------------------------------------- payments against installments

def _shared(begin: Column, end: Column, other_begin: Column, other_end: Column) -> Column:
    """Length that two intervals have in common."""
    return F.greatest(F.least(end, other_end) - F.greatest(begin, other_begin), F.lit(0)).cast(_MONEY)


def _piece(position: Column) -> Column:
    return F.call_function("div", position, F.col("width"))


def allocate_repayments(payments: DataFrame, installments: DataFrame) -> DataFrame:
    """Money that each payment puts on each installment, split into interest and principal.

    ``payments`` (``pay_id``, ``loan_id``, positive ``amount``, ``created_at``) are taken in time order, those
    without a time last. They fill the loan's ``installments`` in order: interest first, then principal,
    before the next installment gets anything.

    Laid end to end, payments and installments are intervals on the same line of money, and each pair that
    overlaps gives one row. The line of a loan is cut into pieces of about ``PIECE_PAYMENTS`` payments; an interval is
    sent to every piece that it touches, and a pair is reported where its overlap begins.
    """
    paid = running_sum(payments.select("pay_id", "loan_id", F.col("amount").cast(_MONEY).alias("amount"), "created_at"),
                       "loan_id", ["created_at", "pay_id"], "amount", "paid_to", totals=True)
    pieces = F.ceil(F.col("rows") / PIECE_PAYMENTS)
    width = (F.ceil(F.col("total") * 100 / pieces).cast("decimal(38,0)") / 100).cast("decimal(38,2)")
    paid = paid.select("pay_id", "loan_id", (F.col("paid_to") - F.col("amount")).alias("paid_from"), "paid_to", "total", width.alias("width"))
    lines = paid.groupBy("loan_id").agg(F.first("total").alias("total"), F.first("width").alias("width"))

    interest, principal = (F.greatest(c, F.lit(0)).cast(_MONEY) for c in ("interest_amount", "principal_amount"))
    due = installments.select(F.col("id").alias("schedule_id"), "loan_id", "installment_number", interest.alias("interest"), principal.alias("principal"))
    so_far = Window.partitionBy("loan_id").orderBy("installment_number", "schedule_id").rowsBetween(Window.unboundedPreceding, 0)
    due = due.withColumn("due_to", F.sum(F.col("interest") + F.col("principal")).over(so_far))
    due = due.select("schedule_id", "loan_id", "installment_number", (F.col("due_to") - F.col("interest") - F.col("principal")).alias("due_from"),
                     (F.col("due_to") - F.col("principal")).alias("principal_from"), "due_to")
    due = due.join(lines, "loan_id").where((F.col("due_from") < F.col("due_to")) & (F.col("due_from") < F.col("total")))

    cent = F.lit("0.01").cast("decimal(3,2)")
    last = F.least(F.col("due_to"), F.col("total")) - cent
    paid = paid.withColumn("piece", F.explode(F.sequence(_piece(F.col("paid_from")), _piece(F.col("paid_to") - cent)))).drop("total", "width")
    due = due.withColumn("piece", F.explode(F.sequence(_piece(F.col("due_from")), _piece(last)))).drop("total")
    pairs = paid.join(due, ["loan_id", "piece"]).where(
        (F.col("paid_from") < F.col("due_to")) & (F.col("due_from") < F.col("paid_to"))
        & (F.col("piece") == _piece(F.greatest("paid_from", "due_from"))))
    span = (F.col("paid_from"), F.col("paid_to"))
    return pairs.select(
        "pay_id", "schedule_id", "loan_id", "installment_number",
        _shared(*span, F.col("due_from"), F.col("principal_from")).cast("decimal(18,2)").alias("to_interest"),
        _shared(*span, F.col("principal_from"), F.col("due_to")).cast("decimal(18,2)").alias("to_principal"))


def installment_states(installments: DataFrame, allocated: DataFrame) -> DataFrame:
    """Every installment with its new ``paid_amount`` and ``status``: paid, partial or, without money, as it was."""
    got = allocated.groupBy("schedule_id").agg(F.sum(F.col("to_interest") + F.col("to_principal")).alias("_got"))
    due = F.greatest("interest_amount", F.lit(0)) + F.greatest("principal_amount", F.lit(0))
    joined = installments.join(got, F.col("id") == F.col("schedule_id"), "left")
    status = F.when(F.col("_got") >= due, "paid").when(F.col("_got") > 0, "partial").otherwise(F.col("status"))
    paid = F.coalesce("_got", F.lit(0)).cast("decimal(15,2)")
    return joined.withColumn("status", status).withColumn("paid_amount", paid).select(*installments.columns)


def unallocated_rests(payments: DataFrame, allocated: DataFrame) -> DataFrame:
    """``pay_id``, ``loan_id``, ``amount`` and the ``unallocated`` rest of every payment."""
    used = allocated.groupBy("pay_id").agg(F.sum(F.col("to_interest") + F.col("to_principal")).alias("_used"))
    rest = F.col("amount") - F.coalesce("_used", F.lit(0))
    return payments.join(used, "pay_id", "left").select("pay_id", "loan_id", "amount", rest.cast("decimal(18,2)").alias("unallocated"))


def audit_balances(loans: DataFrame, payments: DataFrame, allocated: DataFrame) -> DataFrame:
    """Each loan's balance as its payments leave it, next to the stored one."""
    total = payments.groupBy("loan_id").agg(F.sum("amount").alias("_total"))
    parts = allocated.groupBy("loan_id").agg(F.sum("to_principal").alias("_principal"), F.sum("to_interest").alias("_interest"))
    joined = loans.join(total.join(parts, "loan_id", "left"), F.col("id") == F.col("loan_id"), "left")
    paid, principal, interest = (F.coalesce(c, F.lit(0)).cast(_MONEY) for c in ("_total", "_principal", "_interest"))
    expected = (F.col("principal_amount") - principal).cast(_MONEY)
    return joined.select(
        F.col("id").alias("loan_id"), clean("status").alias("status"), "principal_amount", paid.alias("total_repaid"),
        principal.alias("repaid_principal"), interest.alias("repaid_interest"),
        (paid - principal - interest).cast(_MONEY).alias("unallocated"), expected.alias("expected_balance"),
        "outstanding_balance", (F.col("outstanding_balance") - expected).cast(_MONEY).alias("drift"))


# ---------------------------------------------------------------- returns

def realized_returns(loans: DataFrame, payments: DataFrame, highest: float = 1000.0, steps: int = 40) -> DataFrame:
    """Yearly return that each settled loan earned: the rate at which its payments were worth its principal.

    Payments of one day count together, so a loan has at most one amount for each day. With
    ``y = ln(1 + rate)``, the logarithm of the payments' present value falls with ``y`` and is convex. Newton steps
    therefore reach the root from any start without passing it again. A loan without payments returns -1, and a
    return above ``highest`` is null.
    """
    settled = loans.select("id", "lender_id", clean("status").alias("status"), "principal_amount", F.to_date("disbursed_at").alias("_from"))
    settled = settled.where(F.col("status").isin("paid_off", "defaulted") & (F.col("principal_amount") > 0) & F.col("_from").isNotNull())
    daily = payments.groupBy("loan_id", F.to_date("created_at").alias("_day")).agg(F.sum("amount").alias("_amount"))
    flows = daily.groupBy("loan_id").agg(F.sum("_amount").alias("_repaid"), F.collect_list(F.struct("_day", "_amount")).alias("_flows"))
    joined = settled.join(flows, F.col("id") == F.col("loan_id"), "left").drop("loan_id")
    years = F.transform("_flows", lambda f: F.struct(
        (F.greatest(F.datediff(f["_day"], F.col("_from")), F.lit(1)) / 365.0).alias("t"), f["_amount"].cast("double").alias("a")))
    joined = joined.withColumn("_flows", F.array_sort(years))

    def step(y: Column, _: Column) -> Column:
        near = F.when(y < 0, F.element_at("_flows", -1)["t"]).otherwise(F.element_at("_flows", 1)["t"])  # keeps exponents from overflowing
        nothing = F.struct(F.lit(0.0).alias("worth"), F.lit(0.0).alias("time"))

        def add(total: Column, f: Column) -> Column:
            value = f["a"] * F.exp(-y * (f["t"] - near))
            return F.struct((total["worth"] + value).alias("worth"), (total["time"] + value * f["t"]).alias("time"))

        def moved(total: Column) -> Column:
            excess = F.ln(total["worth"] / F.col("principal_amount").cast("double")) - y * near
            return y + excess * total["worth"] / total["time"]

        return F.aggregate("_flows", nothing, add, moved)

    rate = F.expm1(F.aggregate(F.sequence(F.lit(1), F.lit(steps)), F.lit(0.0), step))
    found = F.when(F.col("_flows").isNull(), F.lit(-1.0)).when(rate <= highest, rate)
    return joined.select(F.col("id").alias("loan_id"), "lender_id", "status", "principal_amount",
                         F.coalesce("_repaid", F.lit(0)).cast(_MONEY).alias("total_repaid"), found.alias("realized_return"))


def value_loans(loans: DataFrame, installments: DataFrame, as_of) -> DataFrame:
    """Open amounts of each loan, and what they are worth now at its ``discount_rate`` (percent a year)."""
    left = F.greatest(F.col("total_amount") - F.coalesce("paid_amount", F.lit(0)), F.lit(0))
    open_ = installments.where(F.coalesce(clean("status"), F.lit("")) != "paid")
    due = open_.groupBy("loan_id", F.greatest(F.datediff("due_date", F.lit(as_date(as_of))), F.lit(0)).alias("days")).agg(F.sum(left).alias("left"))
    worth = F.col("left").cast("double") / F.pow(1 + F.col("discount_rate").cast("double") / 100, F.col("days") / 365.0)
    joined = loans.join(due, "loan_id", "left").groupBy(*loans.columns).agg(F.sum("left").alias("_left"), F.sum(worth).alias("_worth"))
    return joined.select(*loans.columns, F.coalesce("_left", F.lit(0)).cast(_MONEY).alias("remaining_amount"), F.coalesce("_worth", F.lit(0.0)).alias("present_value"))


# ---------------------------------------------------------------- delinquency over time

def _month(day: Column) -> Column:
    """Number of a date's month, counted from year 0."""
    return F.year(day) * 12 + F.month(day) - 1


def delinquency_states(installments: DataFrame, first: dt.date | str, last: dt.date | str) -> DataFrame:
    """``loan_id`` and ``states``: its delinquency bucket at each month end from ``first`` to ``last``, null before it exists.

    An installment makes a loan late from the month end after its due date to the last one before it is
    paid. Only those months are made into rows, so an installment paid in time makes none.
    """
    begin, end = (as_date(d).year * 12 + as_date(d).month - 1 for d in (first, last))
    paid = F.when(clean("status") == "paid", F.to_date("paid_at"))
    rows = installments.select("loan_id", "due_date", F.to_date("created_at").alias("made"), paid.alias("paid"))
    loans = rows.groupBy("loan_id").agg(
        _month(F.min("made")).alias("_made"), F.when(F.count("paid") == F.count(F.lit(1)), _month(F.max("paid"))).alias("_closed"))
    late_from = F.greatest(_month(F.date_add("due_date", 1)), F.lit(begin))
    late_to = F.least(F.coalesce(_month(F.col("paid")) - 1, F.lit(end)), F.lit(end))
    late = rows.where(late_from <= late_to).select("loan_id", "due_date", F.explode(F.sequence(late_from, late_to)).alias("month"))
    late = late.groupBy("loan_id", "month").agg(F.min("due_date").alias("oldest"))
    late = late.groupBy("loan_id").agg(F.map_from_entries(F.collect_list(F.struct("month", "oldest"))).alias("_late"))

    def state(month: Column) -> Column:
        day = F.last_day(F.make_date(F.floor(month / 12).cast("int"), (month % 12 + 1).cast("int"), F.lit(1)))
        days = F.datediff(day, F.try_element_at("_late", month))
        return (F.when(month < F.col("_made"), F.lit(None)).when(month >= F.col("_closed"), "CLOSED")
                .when(days >= 90, "DPD_90").when(days >= 60, "DPD_60").when(days >= 30, "DPD_30").otherwise("CURRENT"))

    return loans.join(late, "loan_id", "left").select("loan_id", F.transform(F.sequence(F.lit(begin), F.lit(end)), state).alias("states"))


def roll_rates(installments: DataFrame, first: dt.date | str, last: dt.date | str) -> DataFrame:
    """How many loans move between delinquency buckets from each month end to the next, and their share of the first bucket."""
    start = F.lit(as_date(first).replace(day=1))
    states = F.col("states")
    moves = F.transform(F.slice(states, 2, F.size(states) - 1), lambda to, i: F.struct(
        F.last_day(F.add_months(start, i + 1)).alias("month_end"), F.get(states, i).alias("from_bucket"), to.alias("to_bucket")))
    rows = delinquency_states(installments, first, last).select(F.inline(moves)).where("from_bucket <> 'CLOSED'")
    counts = rows.groupBy("month_end", "from_bucket", "to_bucket").agg(F.count(F.lit(1)).alias("loans"))
    return counts.withColumn("roll_rate", ratio("loans", F.sum("loans").over(Window.partitionBy("month_end", "from_bucket")), 4))
