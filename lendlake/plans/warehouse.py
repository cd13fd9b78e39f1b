"""Warehouse jobs: facts, dimensions, snapshots and star-schema roll-ups.

Each job reads the source tables from a folder and returns a DataFrame. Jobs
that store data write under the session's shared checkpoint folder and return
what they read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.columns import as_date
from lendlake.operators import warehouse as wh
from lendlake.plans.common import AS_OF, current_loans, current_users, sources
from lendlake.sources.sinks import VersionedTable, cut_lineage, fresh_folder, quarter_part

# Buckets by user or loan id of tables that are merged into; a load writes only those that it touches.
BUCKETS = 32


def bucket(key: str) -> Column:
    return F.pmod(F.hash(F.col(key).cast("bigint")), F.lit(BUCKETS))


def part_numbers(rows: DataFrame, part: Column) -> set[int]:
    """Numbers of the parts that some rows belong to: a handful, whatever the number of rows."""
    return {r[0] for r in rows.select(part.cast("int")).distinct().collect()}


def fact_rows(spark: SparkSession, base: str, as_of=AS_OF, keep_source_version: bool = False) -> DataFrame:
    """Origination facts of every valid loan (not stored)."""
    src = sources(spark, base)
    return wh.loan_facts(src.loan, src.user_account.select("id"), src.market_rates, as_of, keep_source_version)


def fact_changes(facts: DataFrame, table: VersionedTable) -> tuple[DataFrame, DataFrame, set[int]]:
    """What ``facts`` change in a stored fact table: the changes, the rows to write, and the quarters that these replace.

    Each loan keeps one fact, that of its earliest source row. A quarter is only written again if one of
    its facts gives way; new facts are added to theirs.
    """
    stored = table.read()
    if stored is None:
        return facts, facts, set()
    changes = cut_lineage(wh.earlier_facts(facts, stored))
    replaced = part_numbers(changes.where("replaced is not null"), quarter_part(F.col("replaced.date_key")))
    rows = changes.select(*facts.columns)
    rest = table.read_parts(lambda part: part in replaced)
    if rest is not None:
        rows = rows.unionByName(rest.join(changes, wh.FACT_KEY, "left_anti").select(*facts.columns))
    return changes, rows, replaced


def merge_facts(facts: DataFrame, table: VersionedTable) -> DataFrame:
    """Load facts, with the time of their source rows, into a fact table by quarter; returns the changes.

    Loading the same facts again changes nothing, and a later source row never replaces the fact of an earlier one.
    """
    changes, rows, replaced = fact_changes(facts, table)
    table.point_to(table.write_parts(rows, quarter_part(F.col("date_key")), replaced))
    return changes


def loan_fact_load(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Load origination facts into a fact table by quarter; loading again adds nothing."""
    table = VersionedTable(spark, fresh_folder(spark, "loan_facts"))
    merge_facts(fact_rows(spark, base, as_of, keep_source_version=True), table)
    return table.read().select(*wh.FACT_COLUMNS)


def restate_facts(spark: SparkSession, base: str, table: VersionedTable, as_of=AS_OF) -> DataFrame:
    """Load all loans but the earliest valid row of those with several, then these late rows; returns the changes of the second load."""
    src = sources(spark, base)
    users = src.user_account.select("id")
    valid = wh.fact_valid(src.loan.dropDuplicates(["id", "updated_at"]), users)
    late = valid.groupBy("id").agg(F.min("updated_at").alias("updated_at"), F.count(F.lit(1)).alias("_rows")).where("_rows > 1").drop("_rows")
    late = cut_lineage(late)
    for how in ("left_anti", "left_semi"):
        batch = src.loan.join(late, ["id", "updated_at"], how)
        changes = merge_facts(wh.loan_facts(batch, users, src.market_rates, as_of, keep_source_version=True), table)
    return changes


def loan_fact_restatement(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Facts that an earlier version of their loan replaces when it arrives late: source time, status and balance before and after."""
    changes = restate_facts(spark, base, VersionedTable(spark, fresh_folder(spark, "restated_facts")), as_of)
    pairs = [("updated_at", "source_updated_at"), ("status_code", "status_code"), ("outstanding_balance", "outstanding_balance")]
    both = [c for name, column in pairs for c in (F.col(f"replaced.{column}").alias(f"old_{name}"), F.col(column).alias(f"new_{name}"))]
    return changes.where("replaced is not null").select("loan_id", *both)


def loan_interest_measures(spark: SparkSession, base: str) -> DataFrame:
    """Simple interest, total repayable and date key of every current loan."""
    src = sources(spark, base)
    loans = current_loans(src, ["id", "updated_at", "principal_amount", "interest_rate", "term_months",
                                "created_at", "disbursed_at"])
    return wh.loan_measures(loans)


def loans_by_status(spark: SparkSession, base: str) -> DataFrame:
    """Origination count, principal and mean rate per status name."""
    return wh.loans_by_status(fact_rows(spark, base))


def monthly_origination_volume(spark: SparkSession, base: str, year: int | None = None) -> DataFrame:
    """Origination count and volume per calendar year and month."""
    return wh.monthly_volume(fact_rows(spark, base), year)


def fact_partitioned_write(spark: SparkSession, base: str) -> DataFrame:
    """Write facts by year and quarter and read them back with their range partition."""
    table = VersionedTable(spark, fresh_folder(spark, "fact_partitions"))
    merge_facts(fact_rows(spark, base, keep_source_version=True), table)
    return table.read().select(
        "loan_id", "date_key", wh.partition_name().alias("partition_name"), "principal_amount")


def user_dimension_rows(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Accepted current users as dimension rows effective on the load date."""
    src = sources(spark, base)
    return wh.user_dimension_rows(current_users(src), as_of)


def user_dimension_versions(spark: SparkSession, base: str) -> DataFrame:
    """Type-2 user dimension built from the whole user change extract."""
    return wh.user_versions(sources(spark, base).user_account)


def user_history(batch: DataFrame, rows: VersionedTable) -> tuple[DataFrame, set[int]]:
    """Source rows from which the history of the users in ``batch`` follows, and the buckets that hold them.

    ``rows`` stores all source rows by bucket. So a row that arrives late finds its place in the history, as in a load of
    all rows at once, and a batch costs as much as the buckets that it touches.
    """
    new = batch.where(wh.scd2_valid_source()).select(*wh.VERSION_SOURCE_COLUMNS)
    touched = part_numbers(new, bucket("id"))
    stored = rows.read_parts(lambda part: part in touched)
    known = new if stored is None else stored.unionByName(new)
    return known.dropDuplicates(["id", "updated_at"]), touched


def merge_user_changes(batch: DataFrame, rows: VersionedTable, dim: VersionedTable) -> None:
    """Merge user changes into a stored type-2 dimension and the source rows behind it."""
    known, touched = user_history(batch, rows)
    rows.point_to(rows.write_parts(known, bucket("id"), touched))
    versions = wh.user_versions(rows.read_parts(lambda part: part in touched) or known)
    dim.point_to(dim.write_parts(versions, bucket("user_id"), touched))


def user_dimension_scd2(spark: SparkSession, base: str) -> DataFrame:
    """Type-2 user dimension, stored by bucket; loading the extract again changes nothing."""
    users = sources(spark, base).user_account
    folder = fresh_folder(spark, "user_dim")
    rows, dim = VersionedTable(spark, f"{folder}/rows"), VersionedTable(spark, f"{folder}/versions")
    for _ in range(2):
        merge_user_changes(users, rows, dim)
    return dim.read().drop("user_key")


def user_dimension_as_of(spark: SparkSession, base: str, as_of="2025-06-30") -> DataFrame:
    """Each user's version in force on a date."""
    day = F.lit(str(as_of)).cast("date")
    return user_dimension_scd2(spark, base).where((F.col("effective_date") <= day) & (F.col("expiry_date") > day))


def user_dimension_scd1(spark: SparkSession, base: str, split="2025-01-01") -> DataFrame:
    """Type-1 user dimension after two staged loads split at ``split``."""
    users = sources(spark, base).user_account
    cut = F.lit(split).cast("timestamp_ntz")
    dim, _ = wh.scd1_load(None, users.where(F.col("updated_at") < cut))
    dim, _ = wh.scd1_load(dim, users.where(F.col("updated_at") >= cut))
    return dim


def scd1_load_counts(spark: SparkSession, base: str, split="2025-01-01") -> DataFrame:
    """Inserted, updated and rejected counts of each of the two type-1 loads."""
    users = sources(spark, base).user_account
    cut = F.lit(split).cast("timestamp_ntz")
    dim, c1 = wh.scd1_load(None, users.where(F.col("updated_at") < cut))
    _, c2 = wh.scd1_load(dim, users.where(F.col("updated_at") >= cut))
    return c1.withColumn("load", F.lit(1)).unionByName(c2.withColumn("load", F.lit(2)))


def product_dimension(products: DataFrame, as_of) -> DataFrame:
    rows = wh.product_dimension_rows(products, as_of)
    return rows.withColumn("product_key", wh.surrogate_key("product_code"))


def product_dimension_upsert(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Upsert the product dimension twice into a versioned table; the second upsert changes nothing."""
    products = sources(spark, base).loan_product
    table = VersionedTable(spark, fresh_folder(spark, "product_dim"))
    rows = product_dimension(products, as_of)
    table.publish(wh.upsert_dimension(None, rows, "product_code", wh.PRODUCT_UPDATE_COLS))
    merged = wh.upsert_dimension(table.read(), rows, "product_code", wh.PRODUCT_UPDATE_COLS)
    table.publish(merged.transform(cut_lineage))
    return table.read().drop("product_key")


def fact_key_resolution(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Surrogate keys of each fact's borrower, product, currency and status."""
    src = sources(spark, base)
    facts = fact_rows(spark, base, as_of)
    user_dim = wh.user_versions(src.user_account)
    product_dim = product_dimension(src.loan_product, as_of)
    return wh.resolve_keys(facts, user_dim, product_dim)


def volume_by_category_and_tier(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Star-schema roll-up: volume by product category and borrower tier per quarter."""
    src = sources(spark, base)
    facts = fact_rows(spark, base, as_of)
    users = wh.user_versions(src.user_account).where("is_current").select(
        F.col("user_id").alias("_u"), F.col("credit_tier").alias("_tier"))
    cats = src.loan_product.select(F.col("product_code").alias("_p"), F.col("category").alias("_cat"))
    year, quarter = wh.fact_period()
    joined = (facts.join(cats, F.col("product_code") == F.col("_p"), "left")
              .join(users, F.col("borrower_id") == F.col("_u"), "left"))
    return joined.groupBy(
        year.cast("int").alias("year"), quarter.cast("int").alias("quarter"),
        F.coalesce("_cat", F.lit("unknown")).alias("product_category"),
        F.coalesce("_tier", F.lit("unknown")).alias("credit_tier"),
    ).agg(
        F.count(F.lit(1)).alias("loan_count"),
        F.sum("principal_amount").cast("decimal(25,2)").alias("total_principal"),
        F.sum("amount_usd").cast("decimal(25,2)").alias("total_amount_usd"),
    )


def origination_tier_as_of(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Each fact with the borrower's credit tier in force on its origination date (type-2 as-of join)
    next to the borrower's current tier."""
    src = sources(spark, base)
    facts = fact_rows(spark, base, as_of).withColumn("origination_date", wh.date_key_date())
    dim = wh.user_versions(src.user_account)
    at_date = wh.dimension_as_of(facts, dim, "borrower_id", "user_id", "origination_date", ["credit_tier"])
    current = dim.where("is_current").select(F.col("user_id").alias("_u"), F.col("credit_tier").alias("current_tier"))
    return at_date.join(current, at_date["borrower_id"] == current["_u"], "left").select(
        "loan_id", "borrower_id", "origination_date",
        F.coalesce("dim_credit_tier", F.lit("unknown")).alias("tier_at_origination"),
        F.coalesce("current_tier", F.lit("unknown")).alias("current_tier"), "principal_amount")


def snapshot_row(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    src = sources(spark, base)
    loans = current_loans(src, ["id", "updated_at", "status", "principal_amount", "outstanding_balance",
                                "interest_rate"])
    users = current_users(src, ["id", "updated_at", "role", "credit_score"])
    return wh.portfolio_snapshot(loans, users, as_of)


def replace_snapshot_row(table: VersionedTable, row: DataFrame) -> DataFrame:
    """Replace the stored snapshot row(s) for the date keys in ``row``; other dates are kept."""
    stored = table.read()
    if stored is None:
        combined = row
    else:
        combined = stored.join(row.select("date_key"), "date_key", "left_anti").unionByName(row)
    table.publish(combined.transform(cut_lineage))
    return table.read()


def daily_portfolio_snapshot(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Compute the as-of snapshot row and replace that date's row in a stored snapshot table."""
    table = VersionedTable(spark, fresh_folder(spark, "snapshots"))
    row = snapshot_row(spark, base, as_of)
    replace_snapshot_row(table, row)
    stored = replace_snapshot_row(table, row)
    k = int(as_date(as_of).strftime("%Y%m%d"))
    return stored.where(F.col("date_key") == k).select(*wh.SNAPSHOT_COLUMNS)


def month_ends(start: dt.date, end: dt.date) -> list[dt.date]:
    out = []
    y, m = start.year, start.month
    while True:
        nxt = dt.date(y + (m == 12), m % 12 + 1, 1)
        d = nxt - dt.timedelta(days=1)
        if d > end:
            return out
        out.append(d)
        y, m = nxt.year, nxt.month


def portfolio_snapshot_history(spark: SparkSession, base: str, start="2023-01-31", end="2025-12-31") -> DataFrame:
    """Snapshot of every month end, as the change extracts stood on that date (versions with
    ``updated_at`` before the next day, latest per id), stored one row per date in a
    snapshot table that replaces any earlier row of the same date."""
    src = sources(spark, base)
    dates = month_ends(as_date(start), as_date(end))
    cal = spark.createDataFrame([(d,) for d in dates], "d date")
    loans = src.loan.select("id", "updated_at", "status", "principal_amount", "outstanding_balance", "interest_rate")
    users = src.user_account.select("id", "updated_at", "role", "credit_score")
    rows = wh.snapshot_history(loans, users, cal).select(*wh.SNAPSHOT_COLUMNS)
    table = VersionedTable(spark, fresh_folder(spark, "snapshot_history"))
    return replace_snapshot_row(table, rows).select(*wh.SNAPSHOT_COLUMNS)


def store_snapshot_days(spark: SparkSession, base: str, table: VersionedTable, start="2023-01-01", end=AS_OF) -> DataFrame:
    """Add the snapshots of all calendar days from ``start`` to ``end`` that ``table`` lacks; stored days never change."""
    src = sources(spark, base)
    first, last = (F.lit(as_date(d)) for d in (start, end))
    days = spark.range(1).select(F.explode(F.sequence(first, last)).alias("d"))
    loans = src.loan.select("id", "updated_at", "status", "principal_amount", "outstanding_balance", "interest_rate")
    users = src.user_account.select("id", "updated_at", "role", "credit_score")
    rows = wh.snapshot_history(loans, users, days, period=lambda day: day).select(*wh.SNAPSHOT_COLUMNS)
    stored = table.read()
    if stored is not None:
        rows = rows.join(stored.select("date_key"), "date_key", "left_anti").select(*wh.SNAPSHOT_COLUMNS)
    table.publish(rows.coalesce(1), append=True)  # one row a day
    return table.read()


def snapshot_trend(spark: SparkSession, base: str, since: int = 20251101, as_of=AS_OF) -> DataFrame:
    """Stored daily snapshots from date key ``since`` to the as-of date."""
    stored = store_snapshot_days(spark, base, VersionedTable(spark, fresh_folder(spark, "daily_snapshots")), end=as_of)
    return wh.snapshot_trend(stored, since).select("date_key", "total_loans", "active_loans", "total_principal", "default_rate", "avg_loan_size")


def loan_date_dimension(spark: SparkSession, base: str) -> DataFrame:
    """Date dimension spanning the loans' creation dates (first to last day seen)."""
    span = sources(spark, base).loan.agg(F.min(F.to_date("created_at")).alias("s"),
                                         F.max(F.to_date("created_at")).alias("e"))
    return wh.date_dimension_between(span)

