"""The warehouse load run: extract, validate and quarantine, load dimensions,
facts and the daily snapshot, log the run, and advance high-water marks.

Every warehouse table is a versioned table. A run writes all new versions
first and only then points the tables at them, and it commits the marks last,
so a run that fails at any step leaves the previous warehouse and marks as
they were. A dry run computes everything and writes nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.frames import latest_rows
from lendlake.operators import quality as q
from lendlake.operators import warehouse as wh
from lendlake.plans import warehouse as wp
from lendlake.plans.common import AS_OF
from lendlake.sources.sinks import TableSet, quarter_part
from lendlake.sources.tables import Sources

# Source tables read incrementally, with the timestamp column their marks follow.
MARK_COLUMNS = {
    "user_account": "updated_at",
    "loan": "updated_at",
    "repayment_schedule": "created_at",
    "transaction_ledger": "created_at",
}
EPOCH = dt.datetime(1970, 1, 1)

MARKS_SCHEMA = "table_name string, column_name string, watermark_value timestamp_ntz"
RUN_SCHEMA = ("run_id string, mode string, status string, started_at timestamp_ntz, finished_at timestamp_ntz, "
              "rows_extracted bigint, rows_transformed bigint, rows_loaded bigint, rows_rejected bigint, "
              "error_message string")
STEP_SCHEMA = ("run_id string, step_name string, status string, started_at timestamp_ntz, "
               "finished_at timestamp_ntz, rows_in bigint, rows_out bigint, rows_rejected bigint")


class StepFailure(RuntimeError):
    """Raised to stop a run at a named step (used to rehearse recovery)."""


class Warehouse(TableSet):
    """The warehouse tables under one root folder."""

    TABLES = ["user_rows", "user_dim", "product_dim", "facts", "snapshots", "loans_current", "users_current",
              "parked_loans", "marks", "error_log", "run_log", "step_log"]

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, self.TABLES)

    def marks(self) -> DataFrame:
        stored = self.read("marks")
        if stored is not None:
            return stored
        rows = [(t, c, EPOCH) for t, c in MARK_COLUMNS.items()]
        return self.spark.createDataFrame(rows, MARKS_SCHEMA)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def extract(src: Sources, marks: DataFrame | None) -> dict[str, DataFrame]:
    """Source rows to load: rows strictly above each table's mark, or everything without marks."""
    out = {name: getattr(src, name) for name in ["user_account", "loan", "repayment_schedule",
                                                 "transaction_ledger", "loan_product", "market_rates"]}
    if marks is not None:
        m = {r["table_name"]: r["watermark_value"] for r in marks.collect()}
        for name, col in MARK_COLUMNS.items():
            mark = m.get(name, EPOCH)
            out[name] = out[name].where(F.col(col) > F.lit(mark.isoformat(sep=" ")).cast("timestamp_ntz"))
    return out


def advance_marks(old: DataFrame, batches: dict[str, DataFrame], columns: dict[str, str] | None = None) -> DataFrame:
    """New mark per table: the batch maximum, or the old mark when the batch is empty."""
    columns = columns or MARK_COLUMNS
    parts = [batches[t].agg(F.max(c).alias("_max"), F.count(F.lit(1)).alias("rows_read"))
             .select(F.lit(t).alias("table_name"), "_max", "rows_read") for t, c in columns.items()]
    new = parts[0]
    for p in parts[1:]:
        new = new.unionByName(p)
    j = old.join(new, "table_name", "left")
    return j.select("table_name", "column_name",
                    F.coalesce(F.greatest("_max", "watermark_value"), F.col("watermark_value")).alias("watermark_value"),
                    F.coalesce("rows_read", F.lit(0)).alias("rows_read"))


def run_warehouse_load(spark: SparkSession, base: str, root: str, mode: str = "full", as_of=AS_OF,
                 dry_run: bool = False, fail_at: str | None = None) -> dict:
    """One load run against the warehouse at ``root``; returns the run's summary and frames.

    ``mode`` is ``full`` (read everything) or ``incremental`` (read rows above
    the stored marks). ``fail_at`` names a step at which the run stops with an
    error, to rehearse recovery.
    """
    wh_ = Warehouse(spark, root)
    src = Sources(spark, base)
    run_id = uuid.uuid4().hex[:12]
    started = _now()
    steps: list[tuple] = []
    staged: dict[str, str] = {}

    def step(name: str, fn):
        t0 = _now()
        try:
            if fail_at == name:
                raise StepFailure(name)
            counts = fn()
        except Exception:
            steps.append((run_id, name, "failed", t0, _now(), 0, 0, 0))
            raise
        steps.append((run_id, name, "success", t0, _now(), *counts))

    def stage(table: str, df: DataFrame, part=None, replaced=(), append: bool = False):
        """Write a new, unpublished version of ``table`` (nothing in a dry run); returns the
        number of rows written. With ``part``, only the parts ``replaced`` are written again; ``append``
        adds the rows to the current version."""
        if dry_run:
            staged[table] = None
            return df.count()
        tbl = wh_.tables[table]
        before = set(tbl.folders())
        staged[table] = tbl.write_version(df, append=append) if part is None else tbl.write_parts(df, part, replaced)
        # Parquet row counts come from file footers, so this does not rescan the data.
        written = [f for f in tbl.folders(staged[table]) if f not in before]
        return wh_.spark.read.parquet(*written).count() if written else 0

    def staged_frame(table: str) -> DataFrame | None:
        name = staged.get(table)
        return wh_.tables[table].read_version(name) if name else None

    old_marks = wh_.marks()
    batch = extract(src, old_marks if mode == "incremental" else None)
    state: dict = {}
    cached: list[DataFrame] = []

    try:
        def do_extract():
            parts = [batch[t].agg(F.count(F.lit(1)).alias("n")) for t in MARK_COLUMNS]
            counts = parts[0]
            for part in parts[1:]:
                counts = counts.unionByName(part)
            state["extracted"] = sum(r["n"] for r in counts.collect())
            return state["extracted"], state["extracted"], 0
        step("extract", do_extract)

        def do_validate():
            known = wh_.read("users_current") if mode == "incremental" else None
            ids = batch["user_account"].select("id")
            if known is not None:
                ids = ids.unionByName(known.select("id"))
            ids = ids.where("id is not null").distinct()
            state["user_ids"] = ids
            users = q.validate_users(batch["user_account"]).persist()
            loans = q.validate_loans(batch["loan"], ids).persist()
            cached.extend([users, loans])
            errors = q.error_rows(users, "user_account").unionByName(q.error_rows(loans, "loan")).withColumn(
                "run_id", F.lit(run_id))
            old = wh_.read("error_log")
            if old is not None:
                # An error already logged by an earlier run is not logged again.
                identity = ["source_table", "source_record_id", "record_updated_at", "field_name", "error_code"]
                logged = old.select(*[F.col(c).alias(f"_{c}") for c in identity])
                same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in identity]
                errors = errors.join(logged, same, "left_anti")
            stage("error_log", errors, append=True)
            state["accepted_users"] = users.where(F.size("errors") == 0).drop("errors")
            stats = [df.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.size("errors") > 0).alias("bad")).first()
                     for df in (users, loans)]
            state["users_accepted"] = stats[0]["n"] - stats[0]["bad"]
            rejected = stats[0]["bad"] + stats[1]["bad"]
            state["rejected"] = rejected
            n = stats[0]["n"] + stats[1]["n"]
            return n, n - rejected, rejected
        step("validate", do_validate)

        def do_user_dim():
            known, touched = wp.user_history(state["accepted_users"], wh_.tables["user_rows"])
            stage("user_rows", known, wp.bucket("id"), touched)
            if not dry_run:
                known = wh_.tables["user_rows"].read_parts(lambda part: part in touched, staged["user_rows"]) or known
            rows = stage("user_dim", wh.user_versions(known), wp.bucket("user_id"), touched)
            return state["users_accepted"], rows, 0
        step("load_user_dim", do_user_dim)

        def do_product_dim():
            rows = wh.product_dimension_rows(batch["loan_product"], as_of).withColumn(
                "product_key", wh.surrogate_key("product_code"))
            out = wh.upsert_dimension(wh_.read("product_dim"), rows, "product_code", wh.PRODUCT_UPDATE_COLS)
            n = stage("product_dim", out)
            return n, n, 0
        step("load_product_dim", do_product_dim)

        def do_facts():
            # Loan rows whose borrower has not arrived yet are parked and retried on later runs.
            parked = wh_.read("parked_loans") if mode == "incremental" else None
            loans_in = batch["loan"] if parked is None else batch["loan"].unionByName(parked)
            facts = wh.loan_facts(loans_in, state["user_ids"], batch["market_rates"], as_of, keep_source_version=True).persist()
            cached.append(facts)
            n_in = facts.count()
            changes, rows, replaced = wp.fact_changes(facts, wh_.tables["facts"])
            stored = wh_.read("facts")
            state["facts"] = changes.select(*wh.FACT_COLUMNS)
            if stored is not None:
                state["facts"] = stored.join(changes, wh.FACT_KEY, "left_anti").select(*wh.FACT_COLUMNS).unionByName(state["facts"])
            stage("facts", rows, quarter_part(F.col("date_key")), replaced)
            n_new = n_in if stored is None else changes.count()
            state["loaded"] = n_new
            # The row of a loan that is loaded already may turn out to be its earliest, so it waits too.
            waiting = loans_in.where(F.col("borrower_id").isNotNull()).join(
                state["user_ids"].select(F.col("id").alias("borrower_id")), "borrower_id", "left_anti")
            stage("parked_loans", waiting.select(*batch["loan"].columns).dropDuplicates(["id", "updated_at"]))
            return n_in, n_new, 0
        step("load_facts", do_facts)

        def do_snapshot():
            def merge_current(name, df, cols):
                rows = df.select(*cols)
                touched = wp.part_numbers(rows, wp.bucket("id"))
                old = wh_.tables[name].read_parts(lambda part: part in touched)
                if old is not None:
                    rows = rows.unionByName(old.select(*cols))
                current = latest_rows(rows, "id", "updated_at")
                stage(name, current, wp.bucket("id"), touched)
                if not dry_run:
                    return staged_frame(name)
                rest = wh_.tables[name].read_parts(lambda part: part not in touched)
                return current if rest is None else current.unionByName(rest.select(*current.columns))

            loans = merge_current("loans_current", batch["loan"],
                                  ["id", "updated_at", "status", "principal_amount", "outstanding_balance",
                                   "interest_rate"])
            users = merge_current("users_current", batch["user_account"], ["id", "updated_at", "role", "credit_score"])
            snap = wh.portfolio_snapshot(loans, users, as_of)
            old = wh_.read("snapshots")
            out = snap if old is None else old.join(snap.select("date_key"), "date_key", "left_anti").unionByName(snap)
            stage("snapshots", out)
            return 1, 1, 0
        step("refresh_snapshot", do_snapshot)
        status, error = "success", None
    except Exception as exc:
        status, error = "failed", f"{type(exc).__name__}: {exc}"
    finally:
        for df in cached:
            df.unpersist()

    finished = _now()
    run_row = spark.createDataFrame([(
        run_id, mode, status, started, finished, state.get("extracted", 0),
        state.get("extracted", 0) - state.get("rejected", 0), state.get("loaded", 0), state.get("rejected", 0),
        error)], RUN_SCHEMA)
    step_rows = spark.createDataFrame(steps, STEP_SCHEMA) if steps else spark.createDataFrame([], STEP_SCHEMA)
    if not dry_run:
        new = dict(staged) if status == "success" else {}
        if new:
            new["marks"] = wh_.tables["marks"].write_version(advance_marks(old_marks, batch).drop("rows_read"))
        # Run and step logs record failed runs too.
        for table, rows in (("run_log", run_row), ("step_log", step_rows)):
            new[table] = wh_.tables[table].write_version(rows, append=True)
        wh_.switch(new)
    return {"run_id": run_id, "status": status, "error": error, "warehouse": wh_,
            "dry_facts": state.get("facts") if dry_run else None}


def facts_of(result: dict) -> DataFrame:
    """Facts after a run; after a dry run, those that the warehouse would hold."""
    if result["dry_facts"] is not None:
        return result["dry_facts"]
    return result["warehouse"].read("facts").select(*wh.FACT_COLUMNS)


def run_metrics(runs: DataFrame, steps: DataFrame) -> DataFrame:
    """Per run and step: rows extracted, transformed, loaded and rejected, duration, rows per second, error rate."""
    dur = (F.unix_micros(F.col("finished_at").cast("timestamp")) - F.unix_micros(F.col("started_at").cast("timestamp"))) / 1e6
    per_step = steps.select(
        "run_id", "step_name", "status", F.col("rows_in").alias("rows_extracted"),
        (F.col("rows_in") - F.col("rows_rejected")).alias("rows_transformed"), F.col("rows_out").alias("rows_loaded"), "rows_rejected",
        F.round(dur, 3).alias("duration_sec"),
        F.round(F.try_divide(F.col("rows_in"), dur), 2).alias("rows_per_sec"),
        F.round(F.try_divide(F.col("rows_rejected"), F.col("rows_in")), 4).alias("error_rate"))
    per_run = runs.select(
        "run_id", F.lit(None).cast("string").alias("step_name"), "status",
        "rows_extracted", "rows_transformed", "rows_loaded", "rows_rejected", F.round(dur, 3).alias("duration_sec"),
        F.round(F.try_divide(F.col("rows_extracted"), dur), 1).alias("rows_per_sec"),
        F.round(F.try_divide(F.col("rows_rejected"), F.col("rows_extracted")), 4).alias("error_rate"))
    return per_run.unionByName(per_step)


def slowest_steps(runs: DataFrame, steps: DataFrame, last_n: int = 10) -> DataFrame:
    """Mean step duration over the latest ``last_n`` runs, slowest first."""
    latest = runs.orderBy(F.col("started_at").desc(), F.col("run_id").desc()).limit(last_n).select("run_id")
    dur = (F.unix_micros(F.col("finished_at").cast("timestamp")) - F.unix_micros(F.col("started_at").cast("timestamp"))) / 1e6
    s = steps.join(latest, "run_id", "left_semi")
    return s.groupBy("step_name").agg(F.count(F.lit(1)).alias("runs"), F.round(F.avg(dur), 3).alias("avg_duration_sec"),
                                      F.round(F.max(dur), 3).alias("max_duration_sec")).orderBy(
        F.col("avg_duration_sec").desc(), "step_name")

