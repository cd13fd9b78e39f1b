"""Data-quality operators: rule sets, first-error tagging, constraint checks, scorecards.

Each rule set is one projection over the rows, so validating a table costs a
single pass plus, where a rule needs a parent table, one join to the parent's
distinct keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.functions.columns import LOAN_STATUSES, USER_ROLES, clean

# Check constraints of the source schema, per table: (rule name, predicate that must hold).
LEDGER_TYPES = ["deposit", "withdrawal", "loan_disbursement", "loan_repayment", "fee", "interest", "transfer"]
WALLET_STATUSES = ["active", "frozen", "closed"]
APPLICATION_STATUSES = ["pending", "approved", "rejected", "withdrawn"]
LOAN_TABLE_STATUSES = ["active", "paid_off", "defaulted", "cancelled"]
INSTALLMENT_STATUSES = ["pending", "paid", "overdue", "partial"]

_ERR = "struct<field_name:string,error_code:string>"


def _err(cond: Column, field: str, code: str) -> Column:
    return F.when(cond, F.struct(F.lit(field).alias("field_name"), F.lit(code).alias("error_code")))


def _collect(errors: list[Column]) -> Column:
    return F.array_compact(F.array(*errors)).cast(f"array<{_ERR}>")


def with_parent_flag(df: DataFrame, fk: str, parent: DataFrame, parent_key: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: ``fk`` is not null and occurs among ``parent``'s keys."""
    keys = parent.select(F.col(parent_key).alias("_pk")).where(F.col("_pk").isNotNull()).distinct()
    keys = keys.withColumn(flag, F.lit(True))
    out = df.join(keys, df[fk] == keys["_pk"], "left").drop("_pk")
    return out.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


# ---------------------------------------------------------------- rule builders

def not_null(*fields: str) -> list[Column]:
    """One NULL_VALUE error per null field."""
    return [_err(F.col(f).isNull(), f, "NULL_VALUE") for f in fields]


def in_range(field: str, lo, hi) -> list[Column]:
    """Inclusive bounds; null passes; a value that is not numeric gives INVALID_TYPE."""
    raw = F.col(field)
    num = F.expr(f"try_cast(`{field}` AS DECIMAL(38,6))")
    return [
        _err(raw.isNotNull() & num.isNull(), field, "INVALID_TYPE"),
        _err(num.isNotNull() & ~num.between(lo, hi), field, "OUT_OF_RANGE"),
    ]


def in_domain(field: str, allowed: list[str], normalise: bool = True) -> list[Column]:
    """Null passes; otherwise the (trimmed, lower-cased) value must be allowed, else INVALID_ENUM."""
    value = clean(field) if normalise else F.col(field)
    return [_err(value.isNotNull() & ~value.isin(allowed), field, "INVALID_ENUM")]


def references(field: str, known_flag: str) -> list[Column]:
    """Null passes; a value missing from the parent (``known_flag`` false) gives INVALID_FK."""
    return [_err(F.col(field).isNotNull() & ~F.col(known_flag), field, "INVALID_FK")]


# Columns that tell the versions of a source row apart; rows that agree in them are copies.
VERSION = ["id", "updated_at"]


# ---------------------------------------------------------------- all-errors rule sets

def user_error_list(users: DataFrame) -> Column:
    """All failing user rules, in rule order: nulls, role domain, score range."""
    score = F.col("credit_score")
    return _collect(not_null("id", "email", "role") + in_domain("role", USER_ROLES) + [
        _err(score.isNotNull() & ~score.between(300, 850), "credit_score", "OUT_OF_RANGE"),
    ])


def loan_error_list(borrower_known: str = "_borrower_known") -> Column:
    """All failing loan rules: nulls, borrower reference, status domain, rate range."""
    rate = F.col("interest_rate")
    return _collect(
        not_null("id", "borrower_id", "principal_amount", "interest_rate", "term_months")
        + references("borrower_id", borrower_known)
        + in_domain("status", LOAN_STATUSES)
        + [_err(rate.isNotNull() & ~rate.between(0, 100), "interest_rate", "OUT_OF_RANGE")]
    )


def validate_users(users: DataFrame) -> DataFrame:
    """Each distinct user row with every failing rule; rows continue whatever their errors."""
    rows = users.dropDuplicates(VERSION).withColumn("errors", user_error_list(users))
    return rows


def validate_loans(loans: DataFrame, users: DataFrame) -> DataFrame:
    """Each distinct loan row with every failing rule; the borrower must exist among all users."""
    rows = with_parent_flag(loans.dropDuplicates(VERSION), "borrower_id", users, "id", "_borrower_known")
    return rows.withColumn("errors", loan_error_list()).drop("_borrower_known")


def error_summary(validated: DataFrame) -> DataFrame:
    """``id, updated_at, is_valid, error_count, error_codes`` from a validated frame."""
    return validated.select(
        "id", "updated_at",
        (F.size("errors") == 0).alias("is_valid"),
        F.size("errors").cast("int").alias("error_count"),
        F.transform("errors", lambda e: e["error_code"]).alias("error_codes"),
    )


def error_rows(validated: DataFrame, source_table: str, run_id: int | None = None,
               correlation_id: str | None = None) -> DataFrame:
    """One row per failed rule: the quarantine's error log."""
    out = validated.select(
        F.lit(source_table).alias("source_table"),
        F.col("id").cast("string").alias("source_record_id"),
        F.col("updated_at").alias("record_updated_at"),
        F.inline("errors"),
    ).withColumn("severity", F.lit("ERROR"))
    if run_id is not None:
        out = out.withColumn("run_id", F.lit(run_id).cast("bigint"))
    if correlation_id is not None:
        out = out.withColumn("correlation_id", F.lit(correlation_id))
    return out


def rejected_rows(validated: DataFrame, source_table: str) -> DataFrame:
    """Rejected rows with their values as JSON, for the quarantine table."""
    value_cols = [c for c in validated.columns if c != "errors"]
    return validated.where(F.size("errors") > 0).select(
        F.lit(source_table).alias("source_table"),
        F.col("id").cast("string").alias("source_record_id"),
        F.col("updated_at").alias("record_updated_at"),
        F.to_json(F.struct(*value_cols), {"ignoreNullFields": "false"}).alias("record_json"),
        F.transform("errors", lambda e: e["error_code"]).alias("error_codes"),
    )


# ---------------------------------------------------------------- first-error rule sets

def first_broken(checks: list[tuple[Column, str]]) -> Column:
    expr = None
    for cond, code in checks:
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr.otherwise(F.lit(None).cast("string"))


def staged_user_first_error(users: DataFrame) -> DataFrame:
    """First failing staging rule per distinct user row."""
    role = clean("role")
    score = F.col("credit_score")
    err = first_broken([
        (F.col("id").isNull(), "NULL_USER_ID"),
        (F.col("email").isNull() | (F.trim("email") == ""), "NULL_EMAIL"),
        (role.isNotNull() & ~role.isin(USER_ROLES), "INVALID_ROLE"),
        (score.isNotNull() & ~score.between(300, 850), "INVALID_CREDIT_SCORE"),
    ])
    rows = users.select("id", "updated_at", "email", "role", "credit_score").dropDuplicates()
    return rows.select("id", "updated_at", err.isNull().alias("is_valid"), err.alias("validation_error"))


def _loan_first_error(null_rate_fails: bool, codes: dict[str, str]) -> Column:
    status = clean("status")
    rate = F.col("interest_rate")
    principal = F.col("principal_amount")
    term = F.col("term_months")
    rate_bad = ~rate.between(0, 100)
    if null_rate_fails:
        rate_bad = rate.isNull() | rate_bad
    else:
        rate_bad = rate.isNotNull() & rate_bad
    return first_broken([
        (F.col("id").isNull(), codes["id"]),
        (F.col("borrower_id").isNull(), "NULL_BORROWER"),
        (~F.col("_borrower_known"), codes["fk"]),
        (principal.isNull() | (principal <= 0), "INVALID_PRINCIPAL"),
        (rate_bad, "INVALID_RATE"),
        (term.isNull() | (term <= 0), "INVALID_TERM"),
        (status.isNull() | ~status.isin(LOAN_STATUSES), "INVALID_STATUS"),
    ])


# Readable reasons for each loan reject code.
REJECT_MESSAGES = {
    "INVALID_LOAN_ID": "Loan id is missing.",
    "NULL_BORROWER": "Borrower id is missing.",
    "INVALID_BORROWER": "Borrower does not exist among users.",
    "INVALID_PRINCIPAL": "Principal amount must be greater than zero.",
    "INVALID_RATE": "Interest rate must be between 0 and 100.",
    "INVALID_TERM": "Term in months must be greater than zero.",
    "INVALID_STATUS": "Loan status is missing or not a recognised status.",
}


def staged_loan_first_error(loans: DataFrame, users: DataFrame) -> DataFrame:
    """First failing staging rule per distinct loan row; a null rate passes."""
    rows = with_parent_flag(loans.dropDuplicates(VERSION), "borrower_id", users, "id", "_borrower_known")
    err = _loan_first_error(False, {"id": "NULL_LOAN_ID", "fk": "INVALID_BORROWER_FK"})
    return rows.select("id", "updated_at", err.isNull().alias("is_valid"), err.alias("validation_error"))


def loan_reject_explanations(loans: DataFrame, users: DataFrame) -> DataFrame:
    """First reject reason per distinct loan row with a readable message; a null rate fails."""
    rows = with_parent_flag(loans.dropDuplicates(VERSION), "borrower_id", users, "id", "_borrower_known")
    err = _loan_first_error(True, {"id": "INVALID_LOAN_ID", "fk": "INVALID_BORROWER"})
    messages = F.create_map(*[F.lit(x) for kv in REJECT_MESSAGES.items() for x in kv])
    return rows.select("id", "updated_at", err.alias("error_code")).select(
        "id", "updated_at", F.col("error_code").isNull().alias("is_valid"), "error_code",
        F.element_at(messages, F.col("error_code")).alias("error_message"),
    )


def first_error_counts(tagged: DataFrame) -> DataFrame:
    """Valid and invalid row counts of a first-error tagging, for the run log."""
    return tagged.agg(
        F.count_if(F.col("is_valid")).alias("valid_rows"),
        F.count_if(~F.col("is_valid")).alias("invalid_rows"),
    )


# ---------------------------------------------------------------- intake and request rules

def normalize_users(users: DataFrame) -> DataFrame:
    """Intake rules: email must look like ``x@yy.zz`` (SQL LIKE '%_@__%.__%'), score 300..850."""
    rows = users.dropDuplicates(VERSION)
    email = F.col("email")
    score = F.col("credit_score")
    reason = first_broken([
        (email.isNotNull() & ~email.like("%_@__%.__%"), "INVALID_EMAIL"),
        (score.isNotNull() & ~score.between(300, 850), "INVALID_CREDIT_SCORE"),
    ])
    return rows.select(
        "id", "updated_at", F.lower("email").alias("email"), F.lower("role").alias("role"),
        reason.isNull().alias("is_valid"), reason.alias("reject_reason"),
    )


def validate_application_requests(apps: DataFrame) -> DataFrame:
    """Applications as requests: amount > 0, term 1..360, purpose up to 500 characters."""
    rows = apps.dropDuplicates(["id"])
    code = first_broken([
        (F.col("amount") <= 0, "INVALID_AMOUNT"),
        (~F.col("term_months").between(1, 360), "INVALID_TERM"),
        (F.length("purpose") > 500, "TEXT_TOO_LONG"),
    ])
    return rows.select("id", code.isNull().alias("is_valid"), code.alias("error_code"))


def validate_payment_requests(payments: DataFrame, loans: DataFrame, wallets: DataFrame) -> DataFrame:
    """Payments as requests: a positive amount, a known loan, and a wallet of the loan's borrower.

    ``loans`` has one row per loan.
    """
    known = loans.select(F.col("id").alias("_loan"), F.col("borrower_id").alias("_borrower"))
    owned = wallets.select(F.col("id").alias("_wallet"), F.col("user_id").alias("_owner")).distinct()
    rows = payments.select("pay_id", "loan_id", "from_account_id", "amount").dropDuplicates(["pay_id"])
    rows = rows.join(known, F.col("loan_id") == F.col("_loan"), "left").join(
        owned, (F.col("from_account_id") == F.col("_wallet")) & (F.col("_borrower") == F.col("_owner")), "left")
    code = first_broken([
        (F.col("amount").isNull() | (F.col("amount") <= 0), "INVALID_AMOUNT"),
        (F.col("_loan").isNull(), "LOAN_NOT_FOUND"),
        (F.col("_wallet").isNull(), "WALLET_NOT_FOUND"),
    ])
    return rows.select("pay_id", code.isNull().alias("is_valid"), code.alias("error_code"))


def validate_offer_requests(offers: DataFrame) -> DataFrame:
    """Offers as requests: principal >= 25, APR 0..100, term 1..360, conditions up to 2,000 characters."""
    code = first_broken([
        (F.col("principal_amount") < 25, "INVALID_PRINCIPAL"),
        (~F.col("interest_rate_apr").between(0, 100), "INVALID_APR"),
        (~F.col("term_months").between(1, 360), "INVALID_TERM"),
        (F.length("conditions_text") > 2000, "TEXT_TOO_LONG"),
    ])
    return offers.dropDuplicates(["offer_id"]).select(
        "offer_id", code.isNull().alias("is_valid"), code.alias("error_code"))


# ---------------------------------------------------------------- constraints and keys

def _broken(df: DataFrame, table: str, id_col: str, rules: list[tuple[str, Column]]) -> DataFrame:
    """Rows breaking a check; a rule evaluating to null passes."""
    broken = F.array_compact(F.array(*[
        F.when(~F.coalesce(rule, F.lit(True)), F.lit(name)) for name, rule in rules
    ]))
    return df.select(
        F.lit(table).alias("table_name"), F.col(id_col).alias("record_id"),
        F.explode(broken).alias("rule_name"),
    )


def _shared(df: DataFrame, table: str, id_col: str, value_col: str, rule: str) -> DataFrame:
    """Rows whose ``value_col`` is shared with another id (unique-key violations)."""
    vals = df.where(F.col(value_col).isNotNull()).select(id_col, value_col)
    shared = vals.groupBy(value_col).agg(F.count_distinct(id_col).alias("_ids")).where("_ids > 1")
    return vals.join(shared.select(value_col), value_col, "left_semi").select(
        F.lit(table).alias("table_name"), F.col(id_col).alias("record_id"), F.lit(rule).alias("rule_name"),
    ).distinct()


def constraint_violations(users, wallets, apps, loans, ledger, schedule) -> DataFrame:
    """One row per (table, record, rule) broken; users and loans must be current rows."""
    parts = [
        _broken(users, "user_account", "id", [
            ("chk_credit_score", F.col("credit_score").between(300, 850)),
            ("chk_role", F.col("role").isin(USER_ROLES)),
        ]),
        _shared(users, "user_account", "id", "email", "uq_email"),
        _broken(wallets, "wallet_account", "id", [
            ("chk_balance_positive", F.col("balance") >= 0),
            ("chk_wallet_status", F.col("status").isin(WALLET_STATUSES)),
        ]),
        _shared(wallets, "wallet_account", "id", "account_number", "uq_account_number"),
        _broken(apps, "loan_application", "id", [
            ("chk_loan_amount", F.col("amount") > 0),
            ("chk_term_months", F.col("term_months") > 0),
            ("chk_interest_rate", F.col("interest_rate").between(0, 100)),
            ("chk_app_status", F.col("status").isin(APPLICATION_STATUSES)),
        ]),
        _broken(loans, "loan", "id", [
            ("chk_principal_positive", F.col("principal_amount") > 0),
            ("chk_loan_interest_rate", F.col("interest_rate").between(0, 100)),
            ("chk_loan_term", F.col("term_months") > 0),
            ("chk_outstanding_balance", F.col("outstanding_balance") >= 0),
            ("chk_loan_status", F.col("status").isin(LOAN_TABLE_STATUSES)),
        ]),
        _broken(ledger, "transaction_ledger", "id", [
            ("chk_trans_type", F.col("transaction_type").isin(LEDGER_TYPES)),
        ]),
        _shared(ledger, "transaction_ledger", "id", "reference_number", "uq_reference_number"),
        _broken(schedule, "repayment_schedule", "id", [
            ("chk_principal_nonnegative", F.col("principal_amount") >= 0),
            ("chk_interest_nonnegative", F.col("interest_amount") >= 0),
            ("chk_paid_amount_nonnegative", F.col("paid_amount") >= 0),
            ("chk_repay_status", F.col("status").isin(INSTALLMENT_STATUSES)),
        ]),
    ]
    return reduce(DataFrame.unionByName, parts).distinct()


def duplicate_keys(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Keys occurring more than once per table, counting every row; null keys ignored."""
    parts = [
        df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("key_value")).count()
        .where("count > 1")
        .select(F.lit(name).alias("table_name"), "key_value", F.col("count").alias("occurrences"))
        for name, (df, key) in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def flag_duplicates(df: DataFrame, key: str = "id", order: str = "updated_at") -> DataFrame:
    """Number each row within its key by ``order``; every occurrence after the first is a DUPLICATE.

    Rows equal in key and order are copies, so they are counted per version first
    (an aggregate that combines map-side) and numbered back out with a sequence;
    the window then only sees one row per distinct version.
    """
    from pyspark.sql import Window

    versions = df.groupBy(key, order).agg(F.count(F.lit(1)).alias("_copies"))
    w = Window.partitionBy(key).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    versions = versions.withColumn("_before", F.coalesce(F.sum("_copies").over(w), F.lit(0)))
    out = versions.select(
        key, order,
        F.explode(F.sequence(F.col("_before") + 1, F.col("_before") + F.col("_copies"))).alias("occurrence"),
    ).withColumn("occurrence", F.col("occurrence").cast("int"))
    return out.select(
        key, order, "occurrence", (F.col("occurrence") > 1).alias("is_duplicate"),
        F.when(F.col("occurrence") > 1, F.lit("DUPLICATE")).alias("error_code"),
    )


def quality_scorecard(loans: DataFrame, users: DataFrame, wallets: DataFrame) -> DataFrame:
    """Violation count per check over current loans and users, and wallets."""
    flagged = with_parent_flag(loans, "borrower_id", users, "id", "_known")
    loan_counts = flagged.agg(
        F.count_if(F.col("borrower_id").isNull()).alias("loan.borrower_id nulls"),
        F.count_if(F.col("principal_amount").isNull()).alias("loan.principal nulls"),
        F.count_if(F.col("interest_rate") > 100).alias("interest_rate > 100"),
        F.count_if(F.col("principal_amount") <= 0).alias("principal <= 0"),
        F.count_if(F.col("term_months") <= 0).alias("term_months <= 0"),
        F.count_if(~F.col("_known")).alias("orphan loans (no user)"),
    )
    user_counts = users.agg(F.count_if(F.col("email").isNull()).alias("user.email nulls"))
    owned = with_parent_flag(wallets, "user_id", users, "id", "_owner")
    wallet_counts = owned.agg(F.count_if(F.col("_owner")).alias("wallets with valid owner"))
    one = loan_counts.crossJoin(user_counts).crossJoin(wallet_counts)
    order = ["loan.borrower_id nulls", "loan.principal nulls", "user.email nulls", "interest_rate > 100",
             "principal <= 0", "term_months <= 0", "orphan loans (no user)", "wallets with valid owner"]
    return one.unpivot([], [F.col(f"`{c}`") for c in order], "check_item", "violation_count")


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Labelled raw row counts, one row per table."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
             for n, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def error_breakdown(errors: DataFrame) -> DataFrame:
    """Occurrences and distinct records per (table, error code)."""
    return errors.groupBy("source_table", "error_code").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_distinct(F.struct("source_record_id", "record_updated_at")).alias("records"),
    )
