"""Change operators: audit history, change capture, ledger reconciliation,
field patches and rule-driven bulk deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendlake.functions.columns import as_date, json_object
from lendlake.functions.frames import latest_rows, running_sum, top_per_group
from lendlake.sources.sinks import cut_lineage


def latest_change(audit: DataFrame) -> DataFrame:
    """Most recent UPDATE per audited record, with the update before it.

    Only the last two rows per record are kept (``row_number() <= 2`` lets Spark
    limit each group before the shuffle), then pivoted into one row.
    """
    upd = audit.where((F.col("action") == "UPDATE") & F.col("table_name").isNotNull() & F.col("record_id").isNotNull())
    last_two = top_per_group(upd, ["table_name", "record_id"], [F.col("created_at").desc(), F.col("id").desc()], 2, "_rn")
    latest = F.col("_rn") == 1
    prev = F.col("_rn") == 2
    return last_two.groupBy("table_name", "record_id").agg(
        F.max(F.when(latest, F.col("id"))).alias("audit_id"),
        F.max(F.when(latest, F.col("created_at"))).alias("created_at"),
        F.max(F.when(latest, F.col("old_values"))).alias("old_values"),
        F.max(F.when(latest, F.col("new_values"))).alias("new_values"),
        F.max(F.when(prev, F.col("id"))).alias("previous_audit_id"),
        F.max(F.when(prev, F.col("new_values"))).alias("previous_new_values"),
    )


def reconcile_ledger(ledger: DataFrame) -> DataFrame:
    """Running balance per wallet in (created_at, id) order, with row and chain checks.

    The running total uses the chunked prefix sum; the previous row of a chunk's
    first row is the last row of the wallet's preceding chunk, found from per-chunk
    aggregates, so no window spans a whole wallet's rows.
    """
    order = ["created_at", "id"]
    led = running_sum(ledger, "wallet_id", order, "amount", "running_total")
    led = led.withColumn("_chunk", F.date_trunc("hour", "created_at"))
    inside = Window.partitionBy("wallet_id", "_chunk").orderBy(*order)
    led = led.withColumn("_prev_after", F.lag("balance_after").over(inside)).withColumn(
        "_pos", F.row_number().over(inside))
    chunks = led.groupBy("wallet_id", "_chunk").agg(
        F.max_by("balance_after", F.struct(*order)).alias("_last_after"))
    chunk_order = Window.partitionBy("wallet_id").orderBy("_chunk")
    chunks = chunks.withColumn("_prev_chunk_after", F.lag("_last_after").over(chunk_order)).drop("_last_after")
    j = led.join(chunks, ["wallet_id", "_chunk"], "inner")
    prev_after = F.when(F.col("_pos") == 1, F.col("_prev_chunk_after")).otherwise(F.col("_prev_after"))
    before = F.col("balance_before")
    mismatch = before.isNotNull() & (F.col("balance_after") != before + F.col("amount"))
    chain = before.isNotNull() & prev_after.isNotNull() & (before != prev_after)
    return j.select(
        "id", "wallet_id", "created_at", "amount", F.col("running_total").cast("decimal(25,2)").alias("running_total"),
        F.coalesce(mismatch, F.lit(False)).alias("row_mismatch"), F.coalesce(chain, F.lit(False)).alias("chain_break"),
    )


def daily_balances(ledger: DataFrame, until) -> DataFrame:
    """End-of-day balance and number of entries of each wallet, from its first entry to ``until``, without gaps.

    Entries are first reduced to one row per wallet and day, within each task and then over all, so a busy wallet is
    no more than its days. Each of these rows is then repeated up to the day before the next one.
    """
    days = ledger.groupBy("wallet_id", F.to_date("created_at").alias("_day")).agg(
        F.max_by("balance_after", F.struct("created_at", "id")).alias("balance"), F.count(F.lit(1)).alias("_entries"))
    following = F.lead("_day").over(Window.partitionBy("wallet_id").orderBy("_day"))
    spans = days.withColumn("_until", F.coalesce(F.date_sub(following, 1), F.lit(as_date(until))))
    filled = spans.select("wallet_id", "balance", "_entries", F.posexplode(F.sequence("_day", "_until")).alias("_nth", "balance_date"))
    return filled.select("wallet_id", "balance_date", "balance", F.when(F.col("_nth") == 0, F.col("_entries")).otherwise(0).alias("entries"))


def wallet_drift(ledger: DataFrame, wallets: DataFrame) -> DataFrame:
    """Each wallet's stored balance against the closing balance of its ledger."""
    closing = ledger.groupBy("wallet_id").agg(
        F.count(F.lit(1)).alias("ledger_rows"),
        F.max_by("balance_after", F.struct("created_at", "id")).alias("ledger_balance"))
    w = wallets.select(F.col("id").alias("_wid"), F.col("balance").alias("wallet_balance"))
    j = closing.join(w, closing["wallet_id"] == w["_wid"], "left")
    drift = (F.col("wallet_balance") - F.col("ledger_balance")).cast("decimal(16,2)")
    return j.select("wallet_id", "ledger_rows", "ledger_balance", "wallet_balance", drift.alias("drift"),
                    F.coalesce(drift != 0, F.lit(False)).alias("has_drift"))


def snapshot_at(df: DataFrame, until, cols: list[str]) -> DataFrame:
    """Latest row per id with ``updated_at <= until``."""
    return latest_rows(df.where(F.col("updated_at") <= F.lit(until).cast("timestamp_ntz")), "id", "updated_at", cols)


def audit_changes(users_before, users_after, loans_before, loans_after) -> DataFrame:
    """Audit rows derived from two snapshots: new users, and loan status or balance changes."""
    new_users = users_after.join(users_before.select("id"), "id", "left_anti").select(
        F.lit("INSERT").alias("action"), F.lit("user").alias("table_name"), F.col("id").alias("record_id"),
        F.col("id").alias("user_id"), F.lit(None).cast("string").alias("old_values"),
        json_object("email", "full_name", "role", "credit_score").alias("new_values"))
    b = loans_before.select(F.col("id"), F.col("status").alias("_os"), F.col("outstanding_balance").alias("_ob"))
    a = loans_after.select("id", "borrower_id", "status", "outstanding_balance")
    j = a.join(b, "id", "inner").where(
        ~F.col("status").eqNullSafe(F.col("_os")) | ~F.col("outstanding_balance").eqNullSafe(F.col("_ob")))
    changed = j.select(
        F.lit("UPDATE").alias("action"), F.lit("loan").alias("table_name"), F.col("id").alias("record_id"),
        F.col("borrower_id").alias("user_id"),
        json_object(status="_os", outstanding_balance="_ob").alias("old_values"),
        json_object("status", "outstanding_balance").alias("new_values"))
    return new_users.unionByName(changed)


def cascading_delete(users, wallets, ledger, loans, apps, audit) -> dict[str, DataFrame]:
    """Delete inactive users under the foreign-key rules.

    Applicant and borrower links restrict (the delete is blocked); wallets and
    their ledger rows cascade; lender, reviewer and audit actor links are set to
    null. Returns the per-user report and the new version of every affected table.
    """
    requested = users.where(~F.col("is_active")).select(F.col("id").alias("user_id"))
    blockers = (apps.select(F.col("applicant_id").alias("user_id"))
                .unionByName(loans.select(F.col("borrower_id").alias("user_id")))
                .where(F.col("user_id").isNotNull()).distinct().withColumn("_blocked", F.lit(True)))
    decided = cut_lineage(requested.join(blockers, "user_id", "left").withColumn(
        "_blocked", F.coalesce("_blocked", F.lit(False))))  # every output below starts from these users
    deleted = decided.where(~F.col("_blocked")).select("user_id")

    gone_wallets = wallets.join(deleted, wallets["user_id"] == deleted["user_id"], "left_semi")
    gone_ledger = ledger.join(gone_wallets.select(F.col("id").alias("_wid")),
                              ledger["wallet_id"] == F.col("_wid"), "left_semi")

    def count_by(df, col, name):
        return df.groupBy(F.col(col).alias("user_id")).agg(F.count(F.lit(1)).alias(name))

    wallet_counts = count_by(gone_wallets, "user_id", "wallets_deleted")
    ledger_counts = (gone_ledger.select("id", "wallet_id").distinct()
                     .join(gone_wallets.select(F.col("id").alias("wallet_id"), "user_id"), "wallet_id")
                     .groupBy("user_id").agg(F.count(F.lit(1)).alias("ledger_rows_deleted")))
    loan_counts = count_by(loans.join(deleted, loans["lender_id"] == deleted["user_id"], "left_semi"),
                           "lender_id", "loans_nulled")
    app_counts = count_by(apps.join(deleted, apps["reviewed_by"] == deleted["user_id"], "left_semi"),
                          "reviewed_by", "applications_nulled")
    audit_counts = count_by(audit.join(deleted, audit["user_id"] == deleted["user_id"], "left_semi"),
                            "user_id", "audit_rows_nulled")
    report = decided
    for part in (wallet_counts, ledger_counts, loan_counts, app_counts, audit_counts):
        report = report.join(part, "user_id", "left")
    zero = F.lit(0).cast("bigint")
    counts = ["wallets_deleted", "ledger_rows_deleted", "loans_nulled", "applications_nulled", "audit_rows_nulled"]
    report = report.select(
        "user_id", F.when(F.col("_blocked"), "blocked").otherwise("deleted").alias("outcome"),
        *[F.when(F.col("_blocked"), zero).otherwise(F.coalesce(c, zero)).alias(c) for c in counts])

    def nullify(df, col):
        hit = df[col].isNotNull() & F.col("_del").isNotNull()
        d = deleted.select(F.col("user_id").alias("_del"))
        return df.join(d, df[col] == d["_del"], "left").withColumn(
            col, F.when(hit, F.lit(None)).otherwise(F.col(col)).cast(df.schema[col].dataType)).drop("_del")

    return {
        "report": report,
        "user_account": users.join(deleted.select(F.col("user_id").alias("id")), "id", "left_anti"),
        "wallet_account": wallets.join(gone_wallets.select("id"), "id", "left_anti"),
        "transaction_ledger": ledger.join(gone_ledger.select("id").distinct(), "id", "left_anti"),
        "loan": nullify(loans, "lender_id"),
        "loan_application": nullify(apps, "reviewed_by"),
        "audit_log": nullify(audit, "user_id"),
    }


def apply_patches(base: DataFrame, patches: DataFrame, key: str, fields: list[str],
                  guard=None, pick: str = "latest") -> DataFrame:
    """Overwrite only supplied fields; a supplied null overwrites too.

    ``patches`` holds ``key, field, value (string), patched_at``; per (key, field)
    the latest patch wins, or the first with ``pick="first"``. A ``guard`` column
    expression over the base row, if given, must hold for any patch to apply.
    """
    chooser = F.max_by if pick == "latest" else F.min_by
    chosen = patches.groupBy(key, "field").agg(chooser(F.struct("value"), "patched_at").alias("v"))
    wide = chosen.groupBy(key).pivot("field", fields).agg(F.first("v"))
    renamed = wide.select(F.col(key).alias("_pk"), *[F.col(f).alias(f"_p_{f}") for f in fields])
    j = base.join(renamed, base[key] == renamed["_pk"], "left")
    allowed = F.col("_pk").isNotNull() if guard is None else (F.col("_pk").isNotNull() & guard)
    out = j
    for f in fields:
        typ = base.schema[f].dataType
        supplied = F.col(f"_p_{f}").isNotNull()
        out = out.withColumn(f, F.when(allowed & supplied, F.col(f"_p_{f}.value").cast(typ)).otherwise(F.col(f)))
    return out.drop("_pk", *[f"_p_{f}" for f in fields])
