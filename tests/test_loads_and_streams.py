"""Loads and streams: reruns, stops, restarts and replays leave the same warehouse."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from compare import assert_same, duck
from pyspark.sql import Window
from pyspark.sql import functions as F

from lendlake.operators import warehouse as wh
from lendlake.plans import activity_sql, load_runs, loads, warehouse, warehouse_sql
from lendlake.sources.schemas import LOAN, REQUEST_EVENTS, USER_ACCOUNT
from lendlake.sources.sinks import StagingTable, VersionedTable, read_staged, stage_csv
from lendlake.sources.tables import read_table
from lendlake.streaming import jobs


def test_loan_stream_restarts_and_replays_add_nothing(spark, small, scratch):
    src_dir = f"{scratch}/src"
    os.makedirs(src_dir)
    # arrival in reverse time order, so earlier versions arrive after later ones
    df = read_table(spark, small, "loan")
    ordered = df.withColumn("_k", F.ntile(4).over(
        Window.orderBy(F.col("updated_at").desc())))
    for i in range(1, 5):
        ordered.where(F.col("_k") == i).drop("_k").coalesce(1).write.parquet(f"{scratch}/p{i}")
    os.makedirs(f"{src_dir}/loan.parquet")
    n = 0
    for i in range(1, 5):
        for f in sorted(os.listdir(f"{scratch}/p{i}")):
            if f.endswith(".parquet"):
                os.link(f"{scratch}/p{i}/{f}", f"{src_dir}/loan.parquet/{n:03d}.parquet")
                n += 1
    users = read_table(spark, small, "user_account").select("id")
    rates = read_table(spark, small, "market_rates")
    args = (spark, src_dir, users, rates, dt.date(2025, 12, 31), f"{scratch}/facts", f"{scratch}/errors",
            f"{scratch}/ckpt")
    jobs.loan_stream_load(*args, max_files=1)
    again = jobs.loan_stream_load(*args, max_files=1)
    assert_same(again, duck(small), warehouse_sql.LOAN_FACTS_SQL)
    # a lost checkpoint replays every batch into the same table: still no second row per loan
    replay = jobs.loan_stream_load(*args[:-1], f"{scratch}/ckpt2", max_files=2)
    assert_same(replay, duck(small), warehouse_sql.LOAN_FACTS_SQL)
    assert spark.read.parquet(f"{scratch}/errors").count() > 0


def test_request_stream_in_batches_equals_batch_counts(spark, small, scratch):
    src_dir = f"{scratch}/src"
    os.makedirs(f"{src_dir}/request_events.parquet")
    # five files in arrival (row) order; late events stay within the lateness bound
    events = pq.read_table(f"{small}/request_events.parquet")
    step = -(-events.num_rows // 5)
    for i in range(5):
        pq.write_table(events.slice(i * step, step), f"{src_dir}/request_events.parquet/{i:03d}.parquet")
    out = jobs.request_metrics_stream(spark, src_dir, f"{scratch}/t", f"{scratch}/c", max_files=1)
    assert_same(out, duck(small), activity_sql.REQUEST_COUNTS_SQL)
    closed = VersionedTable(spark, f"{scratch}/t").read()
    assert closed.groupBy("window_start", "operation").count().where("count > 1").count() == 0
    last = events["ts"].to_pandas().max()
    assert last - dt.timedelta(hours=4) < closed.agg(F.max("window_start")).first()[0] <= last - dt.timedelta(hours=3)
    totals = jobs.request_totals_stream(spark, src_dir, f"{scratch}/tt", f"{scratch}/tc", max_files=2)
    assert_same(totals, duck(small), activity_sql.REQUEST_TOTALS_SQL)


def _sliced_source(spark, base, folder, until):
    """The source tables as they stood at ``until`` (rows stamped later are not there yet)."""
    os.makedirs(folder, exist_ok=True)
    stamp = {"user_account": "updated_at", "loan": "updated_at", "repayment_schedule": "created_at",
             "transaction_ledger": "created_at"}
    for name in ["user_account", "loan", "repayment_schedule", "transaction_ledger", "loan_product", "market_rates"]:
        df = read_table(spark, base, name)
        if name in stamp and until is not None:
            df = df.where(F.col(stamp[name]) <= F.lit(until).cast("timestamp_ntz"))
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_incremental_runs_with_a_stop_equal_one_full_run(spark, small, scratch):
    root = f"{scratch}/warehouse"
    cuts = ["2024-06-30 00:00:00", "2025-06-30 00:00:00", None]
    for i, cut in enumerate(cuts):
        folder = _sliced_source(spark, small, f"{scratch}/slice{i}", cut)
        if i == 1:
            marks_before = load_runs.Warehouse(spark, root).read("marks").collect()
            stopped = load_runs.run_warehouse_load(spark, folder, root, "incremental", fail_at="load_facts")
            assert stopped["status"] == "failed"
            failed = load_runs.Warehouse(spark, root).read("step_log").where("status = 'failed'").collect()
            assert [r.step_name for r in failed] == ["load_facts"]
            assert marks_before == load_runs.Warehouse(spark, root).read("marks").collect()
        result = load_runs.run_warehouse_load(spark, folder, root, "incremental")
        assert result["status"] == "success", result["error"]
    facts = load_runs.facts_of(result)
    assert_same(facts, duck(small), warehouse_sql.LOAN_FACTS_SQL)
    assert facts.groupBy("loan_id").count().where("count > 1").count() == 0
    assert_same(result["warehouse"].read("marks"), duck(small), activity_sql.WAREHOUSE_MARKS_SQL)
    full_root = f"{scratch}/full"
    load_runs.run_warehouse_load(spark, small, full_root, "full")
    full = load_runs.Warehouse(spark, full_root)
    inc = result["warehouse"]
    for table in ["user_dim", "product_dim"]:
        assert sorted(map(tuple, full.read(table).collect())) == sorted(map(tuple, inc.read(table).collect()))
    runs = inc.read("run_log").collect()
    assert sorted(r.status for r in runs) == ["failed", "success", "success", "success"]


def test_dry_run_writes_nothing_and_second_full_run_changes_nothing(spark, small, scratch):
    root = f"{scratch}/wh"
    dry = load_runs.run_warehouse_load(spark, small, root, "full", dry_run=True)
    assert dry["status"] == "success"
    assert not os.path.exists(root)
    assert_same(load_runs.facts_of(dry), duck(small), warehouse_sql.LOAN_FACTS_SQL)
    load_runs.run_warehouse_load(spark, small, root, "full")
    w = load_runs.Warehouse(spark, root)
    before = {t: sorted(map(tuple, w.read(t).collect())) for t in ["facts", "user_dim", "product_dim", "snapshots",
                                                                 "error_log", "marks"]}
    load_runs.run_warehouse_load(spark, small, root, "full")
    after = {t: sorted(map(tuple, w.read(t).collect())) for t in before}
    assert before == after
    errors = w.read("error_log")
    assert errors.where("source_table = 'loan'").count() > 0


def test_csv_stage_keeps_awkward_values(spark, scratch):
    # Made-up user rows with separators, quotes, line breaks, edge spaces, Unicode, empty and null text.
    t = dt.datetime(2025, 3, 4, 5, 6, 7, 123456)
    rows = [
        (1, 'a,b@x.io', 'h"1"', "Zoë, \"Z\"", "borrower", " 555 ", "line1\nline2", 700, True, t, t, "MX"),
        (2, "", None, "", None, "", "", None, False, t, t, None),
        (3, "  padded  ", "x" * 5000, "名前", "LENDER", None, "\r\n,\"", 850, None, t, t, ""),
        (4, "\ue001", "\ue000", "\\N", "\\", "\\\n\\n", "\n\\\\\r", None, None, t, t, "\\\\N"),
    ]
    df = spark.createDataFrame(rows, USER_ACCOUNT)
    stage_csv(df, f"{scratch}/csv")
    back = read_staged(spark, f"{scratch}/csv", USER_ACCOUNT)
    assert sorted(map(tuple, back.collect()), key=lambda r: r[0]) == sorted(map(tuple, df.collect()), key=lambda r: r[0])


def test_schemas_are_declared(spark, small):
    assert read_table(spark, small, "loan").schema == LOAN
    assert read_table(spark, small, "request_events").schema == REQUEST_EVENTS


def test_appends_and_compaction_keep_rows(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/t")
    table.publish(spark.range(3).selectExpr("id", "id % 2 AS part"), ["part"], append=True)
    table.publish(spark.range(3, 5).selectExpr("id", "id % 2 AS part"), ["part"], append=True)
    table.publish(spark.range(0).selectExpr("id", "id % 2 AS part"), ["part"], append=True)
    assert sorted(r.id for r in table.read().collect()) == [0, 1, 2, 3, 4]
    assert len(table.folders()) == 3
    table.compact(["part"])
    assert len(table.folders()) == 1
    assert sorted(r.id for r in table.read().collect()) == [0, 1, 2, 3, 4]


def test_any_process_restages_and_clears_a_run(spark, scratch):
    staging = StagingTable(spark, f"{scratch}/staging")
    staging.stage(spark.range(3), 1)
    staging.stage(spark.range(5), 2)
    StagingTable(spark, f"{scratch}/staging").stage(spark.range(0), 1)
    assert staging.read().groupBy("run_id").count().collect() == [(2, 5)]
    StagingTable(spark, f"{scratch}/staging").clear(2)
    assert staging.read().count() == 0


def test_late_user_rows_find_their_place_in_the_history(spark, scratch):
    # Made-up changes of one user: a role that comes and goes again, and a late change on a day that has a version.
    def row(day, hour, role, score=700):
        return (1, "a@x.io", "h", "A", role, None, "", score, True, dt.datetime(2025, 1, 1), dt.datetime(2025, day, 1, hour), None)

    rows = [row(1, 9, "borrower"), row(3, 9, "admin"), row(5, 9, "borrower"), row(6, 12, "borrower", 650), row(6, 17, "borrower", 700), row(7, 9, "borrower")]
    want = sorted(map(tuple, wh.user_versions(spark.createDataFrame(rows, USER_ACCOUNT)).collect()))
    for n, late in enumerate([(1,), (3,), (1, 3), (0, 4)]):
        stored, dim = (VersionedTable(spark, f"{scratch}/{n}/{name}") for name in ("rows", "dim"))
        for batch in ([r for i, r in enumerate(rows) if i not in late], [rows[i] for i in late]):
            warehouse.merge_user_changes(spark.createDataFrame(batch, USER_ACCOUNT), stored, dim)
        assert sorted(map(tuple, dim.read().collect())) == want


def test_a_fact_gives_way_when_an_earlier_row_becomes_loadable(spark, small, scratch):
    # Made-up versions of one loan; the borrower of the earlier one arrives a run later.
    def user(i, day):
        return (i, f"u{i}@x.io", "h", "U", "borrower", None, "", 700, True, dt.datetime(2025, 1, 1), dt.datetime(2025, day, 1), None)

    def loan(borrower, amount, day):
        at = dt.datetime(2025, day, 1)
        return (1, 1, borrower, 9, Decimal(amount), Decimal(5), 12, Decimal(1), Decimal(1), "active", at, None, at, at, 1, "P", "USD", Decimal(0), Decimal(0))

    loans = spark.createDataFrame([loan(2, 111, 2), loan(1, 222, 3)], LOAN)
    for n, users in enumerate([[user(1, 1)], [user(1, 1), user(2, 6)]]):
        folder = f"{scratch}/{n}"
        for name in ["repayment_schedule", "transaction_ledger", "loan_product", "market_rates"]:
            read_table(spark, small, name).limit(5).write.parquet(f"{folder}/{name}.parquet")
        loans.write.parquet(f"{folder}/loan.parquet")
        spark.createDataFrame(users, USER_ACCOUNT).write.parquet(f"{folder}/user_account.parquet")
        result = load_runs.run_warehouse_load(spark, folder, f"{scratch}/warehouse", "incremental")
        assert result["status"] == "success", result["error"]
        assert [r.principal_amount for r in load_runs.facts_of(result).collect()] == [[222, 111][n]]


def test_marks_stay_when_their_load_fails(spark, small, scratch):
    table = VersionedTable(spark, f"{scratch}/marks")
    marks = {"loan": ("updated_at", "2025-06-30 00:00:00")}

    def fail(batches):
        raise OSError("made-up stop")

    with pytest.raises(OSError):
        loads.load_past_marks(spark, small, marks, fail, table)
    assert table.read() is None
    [mark] = loads.load_past_marks(spark, small, marks, lambda batches: batches, table).collect()
    assert mark.watermark_value > dt.datetime(2025, 6, 30) and mark.rows_read > 0
