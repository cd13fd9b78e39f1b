"""Customers over time: how far applications got, who stays, what applicants had repaid, and who is who."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.functions.columns import as_date, clean, ratio
from lendlake.functions.frames import running_sum
from lendlake.functions.graph import connected_components


def _month(c) -> Column:
    return F.date_format(c, "yyyy-MM")


def exact_medians(df: DataFrame, key: str, value: str, width: int) -> DataFrame:
    """``key`` and the exact ``median`` of an integer column, null values left out.

    Equal values are counted first. The counts are added up in chunks of ``width`` values, so a key with most of the rows is
    spread over many tasks, and the one or two values in the middle are picked.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    placed = running_sum(counts, key, [value], "_n", "_to", chunk=F.floor(F.col(value) / width), totals=True)
    low, high = F.floor((F.col("total") + 1) / 2), F.floor(F.col("total") / 2) + 1
    middle = placed.where((F.col("_to") >= low) & (F.col("_to") - F.col("_n") < high))
    return middle.groupBy(key).agg(((F.min(value) + F.max(value)) / 2).alias("median"))


def lending_funnel(apps: DataFrame, offers: DataFrame, loans: DataFrame) -> DataFrame:
    """Per month of application: how many had an offer, were approved, funded, paid off or defaulted, and the median time to a decision."""
    offered = offers.select(F.col("app_id").alias("_app")).distinct().withColumn("_offered", F.lit(1))
    status = clean("status")
    made = loans.where("application_id is not null").groupBy(F.col("application_id").alias("_funded")).agg(
        F.max((status == "paid_off").cast("int")).alias("_paid"), F.max((status == "defaulted").cast("int")).alias("_lost"))
    rows = apps.select("id", _month("created_at").alias("month"), (status == "approved").alias("_approved"),
                       F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col("reviewed_at")).alias("_took"))
    joined = rows.join(offered, F.col("id") == F.col("_app"), "left").join(made, F.col("id") == F.col("_funded"), "left")
    counts = joined.groupBy("month").agg(
        F.count(F.lit(1)).alias("applications"), F.count("_offered").alias("with_offer"), F.count_if("_approved").alias("approved"),
        F.count("_funded").alias("funded"), F.count_if(F.col("_paid") == 1).alias("paid_off"), F.count_if(F.col("_lost") == 1).alias("defaulted"))
    hour = 3_600_000_000
    medians = exact_medians(rows, "month", "_took", width=hour)
    return counts.join(medians, "month", "left").select(
        *counts.columns, ratio("approved", "applications", 4).alias("approval_rate"), (F.col("median") / hour).alias("median_decision_hours"))


def signup_retention(users: DataFrame, wallets: DataFrame, ledger: DataFrame, as_of) -> DataFrame:
    """Share of each month's new users whose wallets have ledger entries in every month from then on."""
    last = F.trunc(F.lit(as_date(as_of)), "month")
    joined = users.groupBy("id").agg(F.trunc(F.min("created_at"), "month").alias("cohort")).where(F.col("cohort") <= last)
    sizes = joined.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    months = sizes.withColumn("month", F.explode(F.sequence(F.col("cohort"), last, F.expr("interval 1 month"))))
    used = ledger.select("wallet_id", F.trunc("created_at", "month").alias("month")).distinct()
    owners = wallets.select(F.col("id").alias("wallet_id"), "user_id")
    active = used.join(owners, "wallet_id").select("user_id", "month").distinct().join(joined, F.col("user_id") == F.col("id"))
    active = active.groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("_active"))
    return months.join(active, ["cohort", "month"], "left").select(
        _month("cohort").alias("cohort_month"), F.months_between("month", "cohort").cast("int").alias("months_since"), "cohort_size",
        F.coalesce("_active", F.lit(0)).alias("active_users"), ratio(F.coalesce("_active", F.lit(0)), "cohort_size", 4).alias("retention_rate"))


def track_records(apps: DataFrame, loans: DataFrame, installments: DataFrame) -> DataFrame:
    """What each applicant had repaid, and how late, when they applied; nothing later counts.

    An application meets the earlier installments of its own applicant only.
    """
    asked = apps.select(F.col("id").alias("application_id"), "applicant_id", F.col("created_at").alias("asked_at"))
    own = loans.select(F.col("id").alias("loan_id"), F.col("borrower_id").alias("applicant_id"), F.col("created_at").alias("lent_at"))
    earlier = asked.join(own, "applicant_id").where("lent_at < asked_at")
    paid = F.when(clean("status") == "paid", F.col("paid_at"))
    due = earlier.join(installments.select("loan_id", "due_date", paid.alias("paid_at")), "loan_id").where(F.col("due_date") < F.to_date("asked_at"))
    on_time = F.coalesce(F.to_date("paid_at") <= F.col("due_date"), F.lit(False))
    late = ~on_time & F.coalesce(F.col("paid_at") < F.col("asked_at"), F.lit(False))
    days = F.when(on_time, 0).otherwise(F.datediff(F.when(late, F.to_date("paid_at")).otherwise(F.to_date("asked_at")), "due_date"))
    records = due.groupBy("application_id").agg(
        F.count(F.lit(1)).alias("installments_due"), F.count_if(on_time).alias("paid_on_time"), F.count_if(late).alias("paid_late"),
        F.count_if(~on_time & ~late).alias("missed"), F.max(days).alias("worst_days_late"))
    lent = earlier.groupBy("application_id").agg(F.count(F.lit(1)).alias("prior_loans"))
    joined = asked.join(lent, "application_id", "left").join(records, "application_id", "left")
    counts = ["prior_loans", "installments_due", "paid_on_time", "paid_late", "missed", "worst_days_late"]
    return joined.select("application_id", "applicant_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts])


def linked_identities(users: DataFrame, documents: DataFrame) -> DataFrame:
    """Groups of users connected by a shared email, phone or identity document, with what each user shares.

    Users of one value are linked to the smallest of them, not to each other, so a value that many share adds one link for each.
    """
    known = users.select(F.col("id").alias("user_id")).distinct()
    number = F.upper(F.regexp_replace("document_number", "[^A-Za-z0-9]", ""))
    values = users.select(F.col("id").alias("user_id"), F.inline(F.array(
        F.struct(F.lit("email").alias("kind"), clean("email").alias("value")),
        F.struct(F.lit("phone").alias("kind"), F.regexp_replace("phone", "[^0-9]", "").alias("value")))))
    values = values.unionByName(documents.select("user_id", F.lit("document").alias("kind"), number.alias("value")).join(known, "user_id", "left_semi"))
    values = values.where("value <> ''").distinct()
    shared = values.groupBy("kind", "value").agg(F.min("user_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    links = values.join(shared, ["kind", "value"])
    groups = connected_components(links.select(F.col("user_id").alias("a"), F.col("first").alias("b")))
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    kinds = links.groupBy("user_id").agg(F.array_sort(F.collect_set("kind")).alias("shared"))
    return groups.join(sizes, "component").join(kinds, F.col("id") == F.col("user_id")).select("user_id", F.col("component").alias("group_id"), "group_size", "shared")
