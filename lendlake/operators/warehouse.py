"""Warehouse operators: dimensions, facts, snapshots and date parts.

Facts are keyed by ``(loan_id, transaction_type)`` and built from the earliest
valid version of each loan, so reloading the same or a later extract never
produces a second row. Dimension surrogate keys are hashes of the natural key
and the effective date: stable across reruns and computed without a global
ordering.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlake.functions.columns import (
    LOAN_STATUSES,
    OPEN_END_DATE,
    STATUS_NAMES,
    USER_ROLES,
    as_date,
    clean,
    credit_tier,
    date_key,
    mean,
    ratio,
    term_category,
)
from lendlake.functions.frames import earliest_rows
from lendlake.operators.market import fx_snapshot, usd_amount, with_fx_rate
from lendlake.operators.quality import with_parent_flag

# Fixed status keys of the status dimension, in key order from 1.
STATUS_KEYS = {s: i + 1 for i, s in enumerate(LOAN_STATUSES)}
# Currencies of the currency dimension, in key order from 1.
CURRENCIES = ["USD", "EUR", "GBP", "CAD", "MXN", "JPY", "INR", "BRL"]
UNKNOWN_KEY = -1

FACT_COLUMNS = [
    "loan_id", "application_id", "borrower_id", "product_code", "currency_code", "status_code",
    "date_key", "transaction_type", "principal_amount", "interest_amount", "total_amount", "fx_rate",
    "amount_usd", "interest_rate", "term_months", "outstanding_balance",
]


def surrogate_key(*cols) -> Column:
    """Stable 64-bit key from natural-key columns; never equal to the unknown member's -1."""
    h = F.xxhash64(*cols)
    return F.when(h == UNKNOWN_KEY, F.lit(0)).otherwise(h).cast("bigint")


# ---------------------------------------------------------------- measures and facts

def simple_interest(principal="principal_amount", rate="interest_rate", term="term_months") -> Column:
    """``principal * rate * term / 1200`` in exact decimal arithmetic, rounded half-up to cents."""
    p, r, n = F.col(principal), F.col(rate), F.col(term)
    return F.round(p * r * n.cast("decimal(10,0)") / F.lit(1200), 2).cast("decimal(15,2)")


def loan_measures(loans: DataFrame) -> DataFrame:
    """Interest, total repayable, date key and transaction type for each loan row."""
    interest = simple_interest()
    return loans.select(
        F.col("id").alias("loan_id"), "principal_amount",
        interest.alias("interest_amount"),
        (F.col("principal_amount") + interest).cast("decimal(15,2)").alias("total_amount"),
        date_key("created_at", "disbursed_at").alias("date_key"),
        F.lit("origination").alias("transaction_type"),
    )


def fact_valid(loans: DataFrame, users: DataFrame) -> DataFrame:
    """Loan rows that pass the fact-load rules (nulls, borrower exists, positive amounts, rate, status)."""
    flagged = with_parent_flag(loans, "borrower_id", users, "id", "_borrower_known")
    ok = (
        F.col("id").isNotNull() & F.col("borrower_id").isNotNull() & F.col("principal_amount").isNotNull()
        & F.col("interest_rate").isNotNull() & F.col("term_months").isNotNull() & F.col("_borrower_known")
        & (F.col("principal_amount") > 0) & F.col("interest_rate").between(0, 100) & (F.col("term_months") > 0)
        & clean("status").isin(LOAN_STATUSES)
    )
    return flagged.where(ok).drop("_borrower_known")


_FACT_SOURCE_COLS = [
    "id", "updated_at", "application_id", "borrower_id", "product_code", "currency_code", "status",
    "created_at", "disbursed_at", "principal_amount", "interest_rate", "term_months", "outstanding_balance",
]


FACT_KEY = ["loan_id", "transaction_type"]


def earlier_facts(facts: DataFrame, stored: DataFrame) -> DataFrame:
    """Those ``facts`` that are not stored yet or come from an earlier source row than the stored one.

    ``replaced`` holds the stored fact's date key, status, balance and source time, or null.
    """
    met = stored.join(facts.select(*FACT_KEY), FACT_KEY, "left_semi")  # few rows when a batch is small
    old = met.select(*FACT_KEY, F.struct("source_updated_at", "date_key", "status_code", "outstanding_balance").alias("replaced"))
    both = facts.join(old, FACT_KEY, "left")
    return both.where(F.col("replaced").isNull() | (F.col("source_updated_at") < F.col("replaced.source_updated_at")))


def loan_facts(loans: DataFrame, users: DataFrame, rates: DataFrame, as_of, keep_source_version: bool = False) -> DataFrame:
    """Origination facts: one per loan id, from its valid row with the earliest ``updated_at``."""
    valid = fact_valid(loans.select(*_FACT_SOURCE_COLS), users)
    first = earliest_rows(valid, "id", "updated_at")
    facts = with_fx_rate(first, fx_snapshot(rates, as_of))
    interest = simple_interest()
    out = facts.select(
        F.col("id").alias("loan_id"), "application_id", "borrower_id", "product_code", "currency_code",
        clean("status").alias("status_code"),
        date_key("created_at", "disbursed_at").alias("date_key"),
        F.lit("origination").alias("transaction_type"),
        "principal_amount",
        interest.alias("interest_amount"),
        (F.col("principal_amount") + interest).cast("decimal(15,2)").alias("total_amount"),
        "fx_rate",
        usd_amount().alias("amount_usd"),
        "interest_rate", "term_months", "outstanding_balance",
        F.col("updated_at").alias("source_updated_at"),
    )
    return out if keep_source_version else out.drop("source_updated_at")


def fact_period(date_key_col="date_key") -> tuple[Column, Column]:
    """Year and quarter of a date key."""
    d = date_key_date(date_key_col)
    return F.year(d).alias("year"), F.quarter(d).alias("quarter")


def date_key_date(date_key_col="date_key") -> Column:
    """The date of a ``yyyyMMdd`` key."""
    return F.to_date(F.col(date_key_col).cast("string"), "yyyyMMdd")


def partition_name(date_key_col="date_key") -> Column:
    """Date-range partition of a fact: before_2025, 2025_q1..2025_q4, after_2025."""
    k = F.col(date_key_col)
    q = F.quarter(F.to_date(k.cast("string"), "yyyyMMdd"))
    return (
        F.when(k < 20250101, "before_2025")
        .when(k >= 20260101, "after_2025")
        .otherwise(F.concat(F.lit("2025_q"), q.cast("string")))
    )


def status_keys(facts: DataFrame) -> DataFrame:
    mapping = F.create_map(*[F.lit(x) for kv in STATUS_KEYS.items() for x in kv])
    return facts.withColumn("status_key", F.element_at(mapping, F.col("status_code")).cast("int"))


def loans_by_status(facts: DataFrame) -> DataFrame:
    """Origination count, principal and mean rate per status name."""
    names = F.create_map(*[F.lit(x) for kv in STATUS_NAMES.items() for x in kv])
    return facts.groupBy(F.element_at(names, F.col("status_code")).alias("status_name")).agg(
        F.count(F.lit(1)).alias("loan_count"),
        F.sum("principal_amount").cast("decimal(25,2)").alias("total_principal"),
        mean("interest_rate", 2, 9).alias("avg_interest_rate"),
    )


def monthly_volume(facts: DataFrame, year: int | None = None) -> DataFrame:
    """Origination count, principal and USD volume per calendar year and month of the date key."""
    k = F.col("date_key")
    out = facts.select(
        (k / 10000).cast("int").alias("year"), ((k / 100) % 100).cast("int").alias("month"),
        "principal_amount", "amount_usd",
    )
    if year is not None:
        out = out.where(F.col("year") == year)
    return out.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("loan_count"),
        F.sum("principal_amount").cast("decimal(25,2)").alias("total_principal"),
        F.sum("amount_usd").cast("decimal(25,2)").alias("total_amount_usd"),
    )


def resolve_keys(facts: DataFrame, user_dim: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Natural keys to surrogate keys on current dimension rows; unmatched keys go to -1."""
    users = user_dim.where("is_current").select(F.col("user_id").alias("_u"), F.col("user_key").alias("_uk"))
    prods = product_dim.where("is_current").select(F.col("product_code").alias("_p"), F.col("product_key").alias("_pk"))
    spark = facts.sparkSession
    curr = spark.createDataFrame([(c, i + 1) for i, c in enumerate(CURRENCIES)], "_c string, _ck bigint")
    out = (
        status_keys(facts)
        .join(users, F.col("borrower_id") == F.col("_u"), "left")
        .join(prods, F.col("product_code") == F.col("_p"), "left")
        .join(F.broadcast(curr), F.col("currency_code") == F.col("_c"), "left")
    )
    return out.select(
        "loan_id",
        F.coalesce("_uk", F.lit(UNKNOWN_KEY)).cast("bigint").alias("user_key"),
        F.coalesce("_pk", F.lit(UNKNOWN_KEY)).cast("bigint").alias("product_key"),
        F.coalesce("_ck", F.lit(UNKNOWN_KEY)).cast("bigint").alias("currency_key"),
        "status_key",
        F.col("_uk").isNotNull().alias("user_matched"),
        F.col("_pk").isNotNull().alias("product_matched"),
        F.col("_ck").isNotNull().alias("currency_matched"),
    )


# ---------------------------------------------------------------- user dimension

def _clean_users(users: DataFrame) -> DataFrame:
    return users.withColumn("email", clean("email")).withColumn("role", clean("role"))


def user_dimension_rows(users: DataFrame, as_of) -> DataFrame:
    """Accepted current users shaped as dimension rows effective ``as_of``."""
    u = _clean_users(users)
    ok = (
        F.col("id").isNotNull() & F.col("email").isNotNull() & F.col("role").isin(USER_ROLES)
        & (F.col("credit_score").isNull() | F.col("credit_score").between(300, 850))
    )
    return u.where(ok).select(
        F.col("id").alias("user_id"), "email", "full_name", "role", "credit_score",
        credit_tier("credit_score").alias("credit_tier"), F.lit(None).cast("string").alias("region_code"),
        "is_active", F.lit(as_date(as_of)).alias("effective_date"), F.lit(OPEN_END_DATE).alias("expiry_date"),
        F.lit(True).alias("is_current"),
    )


def scd2_valid_source() -> Column:
    """Whether a source row may open a version of its user."""
    return (
        F.col("id").isNotNull() & F.col("email").isNotNull() & clean("role").isin(USER_ROLES)
        & (F.col("credit_score").isNull() | F.col("credit_score").between(300, 850))
    )


_DIM_COLS = ["email", "full_name", "role", "credit_score", "region_code", "is_active"]
# Source columns from which versions are built.
VERSION_SOURCE_COLUMNS = ["id", "updated_at", *_DIM_COLS]


def user_versions(users: DataFrame) -> DataFrame:
    """Type-2 versions from a user change extract.

    Applying valid rows in ``updated_at`` order, the open version always carries
    the tracked values (email, role, score) of the previous valid row, so a row
    starts or rewrites a version exactly when its tracked values differ from the
    previous valid row's. Several changes on one day collapse into that day's
    version, which takes the last change's values; each version expires when the
    next one starts.
    """
    u = _clean_users(users.select(*VERSION_SOURCE_COLUMNS)).where(scd2_valid_source()).dropDuplicates(["id", "updated_at"])
    tracked = F.struct("email", "role", F.coalesce("credit_score", F.lit(0)).alias("s"))
    w = Window.partitionBy("id").orderBy("updated_at")
    changes = u.withColumn("_t", tracked).withColumn("_prev", F.lag("_t").over(w)).where(
        F.col("_prev").isNull() | (F.col("_t") != F.col("_prev")))
    per_day = changes.groupBy("id", F.to_date("updated_at").alias("effective_date")).agg(
        F.max_by(F.struct(*_DIM_COLS), "updated_at").alias("_v"))
    wd = Window.partitionBy("id").orderBy("effective_date")
    nxt = F.lead("effective_date").over(wd)
    out = per_day.select(
        F.col("id").alias("user_id"), "effective_date",
        F.coalesce(nxt, F.lit(OPEN_END_DATE)).alias("expiry_date"),
        nxt.isNull().alias("is_current"),
        *[F.col(f"_v.{c}").alias(c) for c in _DIM_COLS],
    )
    return out.select(
        "user_id", "effective_date", "expiry_date", "is_current", "email", "full_name", "role",
        "credit_score", credit_tier("credit_score").alias("credit_tier"), "region_code", "is_active",
        surrogate_key("user_id", "effective_date").alias("user_key"),
    )


def scd1_load(dim: DataFrame | None, staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Type-1 merge of one staged load: overwrite existing users, insert new ones.

    A user's latest valid row counts, even if a later one of the load is invalid; a user without a valid row is rejected.
    Returns the new dimension and a one-row frame of inserted, updated and rejected counts.
    """
    email = F.col("email")
    valid = (
        F.col("id").isNotNull() & email.isNotNull() & (email != "")
        & (F.col("role").isNull() | F.col("role").isin(USER_ROLES))
        & (F.col("credit_score").isNull() | F.col("credit_score").between(300, 850))
    )
    checked = _clean_users(staged).withColumn("_valid", F.coalesce(valid, F.lit(False)))
    carried = F.struct(*[c for c in checked.columns if c != "id"])
    flagged = checked.groupBy("id").agg(F.max_by(carried, F.struct("_valid", "updated_at")).alias("_r")).select("id", "_r.*")
    rows = flagged.where("_valid").select(
        F.col("id").alias("user_id"), "email", "full_name", "role", "credit_score",
        credit_tier("credit_score").alias("credit_tier"), "region_code", "is_active",
    )
    if dim is None:
        dim = rows.limit(0)
    existing = dim.select("user_id").withColumn("_exists", F.lit(True))
    counted = flagged.join(existing, flagged["id"] == existing["user_id"], "left")
    counts = counted.agg(
        F.count_if(F.col("_valid") & F.col("_exists").isNull()).alias("inserted"),
        F.count_if(F.col("_valid") & F.col("_exists").isNotNull()).alias("updated"),
        F.count_if(~F.col("_valid")).alias("rejected"),
    )
    merged = dim.join(rows.select("user_id"), "user_id", "left_anti").unionByName(rows)
    return merged, counts


# ---------------------------------------------------------------- product dimension

PRODUCT_UPDATE_COLS = ["product_name", "category", "min_amount", "max_amount", "base_interest_rate"]


def product_dimension_rows(products: DataFrame, as_of) -> DataFrame:
    return products.select(
        "product_code", "product_name", "category", term_category("max_term_months").alias("term_category"),
        F.col("min_amount").cast("decimal(15,2)"), F.col("max_amount").cast("decimal(15,2)"),
        F.col("base_interest_rate").cast("decimal(5,2)"), F.lit("standard").alias("risk_tier"),
        F.lit(as_date(as_of)).alias("effective_date"), F.lit(OPEN_END_DATE).alias("expiry_date"),
        F.lit(True).alias("is_current"),
    )


def upsert_dimension(dim: DataFrame | None, rows: DataFrame, key: str, update_cols: list[str]) -> DataFrame:
    """Insert new natural keys; on a match overwrite only ``update_cols`` and keep the rest."""
    if dim is None:
        return rows
    r = rows.select(*[F.col(c).alias(f"_new_{c}") for c in rows.columns])
    joined = dim.join(r, dim[key] == r[f"_new_{key}"], "full_outer")
    stored = F.col(key).isNotNull()
    incoming = F.col(f"_new_{key}").isNotNull()
    cols = []
    for c in dim.columns:
        new = F.col(f"_new_{c}")
        if c == key:
            cols.append(F.coalesce(F.col(c), new).alias(c))
        elif c in update_cols:
            cols.append(F.when(incoming, new).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.when(stored, F.col(c)).otherwise(new).alias(c))
    return joined.select(*cols)


# ---------------------------------------------------------------- portfolio snapshot

SNAPSHOT_COLUMNS = [
    "date_key", "total_users", "total_borrowers", "total_lenders", "total_loans", "active_loans",
    "defaulted_loans", "paid_off_loans", "total_principal", "total_outstanding", "total_repaid",
    "default_rate", "avg_loan_size", "avg_interest_rate", "avg_credit_score",
]


def _loan_parts(loans: DataFrame) -> list[Column]:
    """Additive per-loan parts of the snapshot measures (sums of these give the measures)."""
    status = clean("status")
    active = status == "active"
    out = F.when(active, F.col("outstanding_balance"))

    def flag(c):
        return F.when(c, 1).otherwise(0).cast("bigint")

    return [
        F.lit(1).cast("bigint").alias("n_loans"), flag(active).alias("n_active"),
        flag(status == "defaulted").alias("n_defaulted"), flag(status == "paid_off").alias("n_paid_off"),
        F.coalesce("principal_amount", F.lit(0)).cast("decimal(25,2)").alias("principal_sum"),
        flag(F.col("principal_amount").isNotNull()).alias("principal_n"),
        F.coalesce(out, F.lit(0)).cast("decimal(25,2)").alias("out_sum"), flag(out.isNotNull()).alias("out_n"),
        F.coalesce("interest_rate", F.lit(0)).cast("decimal(25,2)").alias("rate_sum"),
        flag(F.col("interest_rate").isNotNull()).alias("rate_n"),
    ]


def _user_parts(users: DataFrame) -> list[Column]:
    role = clean("role")

    def flag(c):
        return F.when(c, 1).otherwise(0).cast("bigint")

    return [
        F.lit(1).cast("bigint").alias("n_users"), flag(role == "borrower").alias("n_borrowers"),
        flag(role == "lender").alias("n_lenders"),
        F.coalesce("credit_score", F.lit(0)).cast("decimal(38,0)").alias("score_sum"),
        flag(F.col("credit_score").isNotNull()).alias("score_n"),
    ]


LOAN_PARTS = ["n_loans", "n_active", "n_defaulted", "n_paid_off", "principal_sum", "principal_n", "out_sum",
              "out_n", "rate_sum", "rate_n"]
USER_PARTS = ["n_users", "n_borrowers", "n_lenders", "score_sum", "score_n"]


def snapshot_from_parts(parts: DataFrame) -> DataFrame:
    """Snapshot columns from summed parts (``date_key`` plus the loan and user part sums)."""
    z = F.lit(0).cast("bigint")
    n = {c: F.coalesce(F.col(c), z) for c in LOAN_PARTS + USER_PARTS if c.startswith("n_") or c.endswith("_n")}
    principal = F.when(n["principal_n"] > 0, F.col("principal_sum")).cast("decimal(25,2)")
    outstanding = F.when(n["out_n"] > 0, F.col("out_sum")).cast("decimal(25,2)")
    repaid = F.when(principal.isNull() & outstanding.isNull(), F.lit(None)).otherwise(
        F.coalesce(principal, F.lit(0)) - F.coalesce(outstanding, F.lit(0)))

    def avg(total, count, scale, precision):
        return ratio(total, n[count], scale, precision)

    return parts.select(
        "date_key", n["n_users"].alias("total_users"), n["n_borrowers"].alias("total_borrowers"),
        n["n_lenders"].alias("total_lenders"), n["n_loans"].alias("total_loans"), n["n_active"].alias("active_loans"),
        n["n_defaulted"].alias("defaulted_loans"), n["n_paid_off"].alias("paid_off_loans"),
        principal.alias("total_principal"), outstanding.alias("total_outstanding"),
        repaid.cast("decimal(25,2)").alias("total_repaid"),
        ratio(n["n_defaulted"], n["n_loans"], 4).alias("default_rate"),
        avg("principal_sum", "principal_n", 2, 19).alias("avg_loan_size"),
        avg("rate_sum", "rate_n", 2, 9).alias("avg_interest_rate"),
        avg("score_sum", "score_n", 1, 8).alias("avg_credit_score"),
    )


def _sum_parts(df: DataFrame, keys: list[str], names: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in names])


def portfolio_snapshot(loans: DataFrame, users: DataFrame, as_of) -> DataFrame:
    """The one-row portfolio snapshot for ``as_of`` over current loans and users."""
    k = int(as_date(as_of).strftime("%Y%m%d"))
    lo = loans.select(*_loan_parts(loans)).agg(*[F.sum(c).alias(c) for c in LOAN_PARTS])
    us = users.select(*_user_parts(users)).agg(*[F.sum(c).alias(c) for c in USER_PARTS])
    return snapshot_from_parts(lo.crossJoin(us).withColumn("date_key", F.lit(k)))


def snapshot_history(loan_versions: DataFrame, user_versions: DataFrame, dates: DataFrame,
                     period: Callable[[Column], Column] = F.last_day) -> DataFrame:
    """Snapshots of many dates from change extracts, without expanding versions over dates.

    ``dates`` holds the wanted dates in column ``d``, and ``period`` gives the first of them on or after
    a day: month ends by default. A version is in force at date D when its day is on or before D and the
    next version's day is after D. Each version adds its parts at the first date on or after its day and
    takes them away at the first one on or after the next version's day; a prefix sum over the
    (few) dates then gives every snapshot.
    """
    def deltas(versions, parts_fn, names):
        nxt = F.lead("updated_at").over(Window.partitionBy("id").orderBy("updated_at"))
        v = versions.dropDuplicates(["id", "updated_at"]).withColumn("_next", nxt)
        parts = parts_fn(v)
        add = v.select(period(F.to_date("updated_at")).alias("m"), *parts)
        gone = v.where(F.col("_next").isNotNull()).select(
            period(F.to_date("_next")).alias("m"), *[(-p).alias(name) for p, name in zip(parts, names)])
        return _sum_parts(add.unionByName(gone), ["m"], names)

    lo = deltas(loan_versions, _loan_parts, LOAN_PARTS)
    us = deltas(user_versions, _user_parts, USER_PARTS)
    months = (lo.select("m").unionByName(us.select("m")).unionByName(dates.select(F.col("d").alias("m")))
              .distinct())
    j = months.join(lo, "m", "left").join(us, "m", "left")
    running = Window.orderBy("m").rowsBetween(Window.unboundedPreceding, 0)
    cum = j.select("m", *[F.sum(F.coalesce(c, F.lit(0))).over(running).alias(c) for c in LOAN_PARTS + USER_PARTS])
    wanted = cum.join(dates, cum["m"] == dates["d"], "left_semi")
    return snapshot_from_parts(wanted.withColumn("date_key", F.date_format("m", "yyyyMMdd").cast("int")))


def dimension_as_of(facts: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, date_col: str,
                    cols: list[str]) -> DataFrame:
    """Point-in-time join: each fact gets the type-2 version in force on its date.

    Versions are half-open ``[effective_date, expiry_date)``, so at most one
    matches; the join is an equi join on the natural key with a range filter, so
    it partitions by key like any other join. Facts without a version keep nulls.
    """
    d = dim.select(F.col(dim_key).alias("_k"), F.col("effective_date").alias("_from"),
                   F.col("expiry_date").alias("_to"), *[F.col(c).alias(f"dim_{c}") for c in cols])
    cond = ((facts[fact_key] == d["_k"]) & (F.col(date_col) >= F.col("_from")) & (F.col(date_col) < F.col("_to")))
    return facts.join(d, cond, "left").drop("_k", "_from", "_to")


def snapshot_trend(snapshots: DataFrame, since: int | None = None, last: int | None = None) -> DataFrame:
    """Stored snapshots from date key ``since`` onward, or the latest ``last`` of them, oldest first."""
    out = snapshots
    if since is not None:
        out = out.where(F.col("date_key") >= since)
    if last is not None:
        out = out.orderBy(F.col("date_key").desc()).limit(last)
    return out.orderBy("date_key")


# ---------------------------------------------------------------- date dimension

def date_dimension(spark, start, end) -> DataFrame:
    """One row per day from ``start`` to ``end``."""
    span = spark.range(1).select(F.lit(as_date(start)).alias("s"), F.lit(as_date(end)).alias("e"))
    return date_dimension_between(span)


def date_dimension_between(span: DataFrame) -> DataFrame:
    """One row per day between the ``s`` and ``e`` dates of a one-row frame, with calendar parts,
    a Sunday-based week number, and weekend and period-end flags; fiscal periods are calendar periods."""
    days = span.where(F.col("s").isNotNull()).select(F.explode(F.sequence("s", "e")).alias("d"))
    d = F.col("d")
    return days.select(
        F.date_format(d, "yyyyMMdd").cast("int").alias("date_key"), d.alias("full_date"),
        F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"), F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "EEEE").alias("day_name"), F.dayofweek(d).alias("day_of_week"),
        F.floor((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast("int").alias("week_of_year"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
        (d == F.last_day(d)).alias("is_month_end"),
        ((d == F.last_day(d)) & (F.month(d) % 3 == 0)).alias("is_quarter_end"),
        F.year(d).alias("fiscal_year"), F.quarter(d).alias("fiscal_quarter"),
    )


def earliest_fact(facts: DataFrame) -> DataFrame:
    """One fact per loan: the one built from the earliest source version (``source_updated_at``)."""
    cols = [c for c in facts.columns if c != "loan_id"]
    return facts.groupBy("loan_id").agg(F.min_by(F.struct(*cols), "source_updated_at").alias("_f")).select(
        "loan_id", *[F.col(f"_f.{c}").alias(c) for c in cols])
