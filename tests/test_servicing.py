"""Payments against installments, payouts, returns and restated facts on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lendlake.functions.columns import date_key
from lendlake.operators import changes as ch
from lendlake.operators import servicing as sv
from lendlake.operators import warehouse as wh
from lendlake.plans import warehouse
from lendlake.sources.sinks import VersionedTable, read_facts

DAY = dt.datetime(2025, 1, 1)
INSTALLMENTS = "id long, loan_id long, installment_number int, interest_amount decimal(15,2), principal_amount decimal(15,2), status string, paid_amount decimal(15,2)"
PAYMENTS = "pay_id long, loan_id long, amount decimal(18,2), created_at timestamp_ntz"


def allocated_one_by_one(payments, installments):
    """Every payment in order puts its money on what is still open."""
    open_parts = {}
    for i in sorted(installments, key=lambda i: (i[2], i[0])):
        open_parts.setdefault(i[1], []).append([i[0], i[2], max(i[3], 0), max(i[4], 0)])
    found = {}
    for pay_id, loan_id, amount, _ in sorted(payments, key=lambda p: (p[3] is None, p[3] or DAY, p[0])):
        for part in open_parts.get(loan_id, []):
            interest = min(amount, part[2])
            principal = min(amount - interest, part[3])
            part[2], part[3], amount = part[2] - interest, part[3] - principal, amount - interest - principal
            if interest + principal:
                found[pay_id, part[0]] = (loan_id, part[1], interest, principal)
    return found


@pytest.mark.parametrize("piece", [1000, 3])
def test_allocation_equals_one_payment_at_a_time(spark, monkeypatch, piece):
    monkeypatch.setattr(sv, "PIECE_PAYMENTS", piece)
    rng = random.Random(piece)

    def money(top):
        return Decimal(rng.randrange(-top // 9, top)) / 100

    installments = [(100 * loan + i, loan, i, money(900), money(9000), "pending", None) for loan in range(4) for i in range(1, 13)]
    # Loan 0 holds most payments; loan 9 has no installments.
    payments = [(i, rng.choice([0, 0, 0, 0, 1, 2, 9]), abs(money(900)) + Decimal("0.01"), None if i % 17 == 0 else DAY + dt.timedelta(minutes=rng.randrange(9000))) for i in range(400)]
    due, paid = spark.createDataFrame(installments, INSTALLMENTS), spark.createDataFrame(payments, PAYMENTS)
    allocated = sv.allocate_repayments(paid, due)
    want = allocated_one_by_one(payments, installments)
    assert {(r.pay_id, r.schedule_id): tuple(r)[2:] for r in allocated.collect()} == want and allocated.count() == len(want)
    rests = {r.pay_id: r.unallocated for r in sv.unallocated_rests(paid, allocated).collect()}
    assert all(rests[i] == amount - sum(v[2] + v[3] for (p, _), v in want.items() if p == i) for i, _, amount, _ in payments)
    full = {i[0]: max(i[3], 0) + max(i[4], 0) for i in installments}
    for r in sv.installment_states(due, allocated).collect():
        assert r.status == ("pending" if not r.paid_amount else "paid" if r.paid_amount == full[r.id] else "partial")


def test_returns_equal_bisection(spark):
    rng = random.Random(3)
    loans = [(i, 5, rng.choice(["paid_off", " Defaulted "]), Decimal(1000), DAY) for i in range(60)]
    loans += [(70, 5, "active", Decimal(1), DAY), (71, 5, "paid_off", Decimal(0), DAY), (72, 5, "paid_off", Decimal(1), None), (73, None, "paid_off", Decimal(5), DAY)]
    payments = [(1000 * i + k, i, Decimal(rng.randrange(1, 10 ** rng.randrange(3, 8))) / 100, DAY + dt.timedelta(days=rng.randrange(-3, 4000))) for i in range(60) for k in range(rng.randrange(1, 40))]
    payments += [(1, 80, Decimal(1), DAY)]
    found = {r.loan_id: r for r in sv.realized_returns(spark.createDataFrame(
        loans, "id long, lender_id long, status string, principal_amount decimal(15,2), disbursed_at timestamp_ntz"), spark.createDataFrame(payments, PAYMENTS)).collect()}
    assert set(found) == {*range(60), 73} and found[73].realized_return == -1 and found[73].total_repaid == 0
    for i in range(60):
        flows = [(float(a), max((t - DAY).days, 1) / 365) for _, loan, a, t in payments if loan == i]
        low, high = -1 + 1e-12, 1001.0

        def worth(rate, flows=flows):
            return sum(a * (1 + rate) ** -t for a, t in flows) if rate > -1 else float("inf")

        if worth(1000) > 1000:
            assert found[i].realized_return is None
            continue
        for _ in range(200):
            middle = (low + high) / 2
            low, high = (middle, high) if worth(middle) > 1000 else (low, middle)
        assert abs(found[i].realized_return - low) < 1e-6 * max(1, abs(low))


def test_balances_fill_gaps(spark):
    rows = [(1, 7, DAY, Decimal(5)), (2, 7, DAY, Decimal(6)), (3, 7, DAY + dt.timedelta(days=3), Decimal(1)), (4, 8, DAY + dt.timedelta(days=4), Decimal(2))]
    ledger = spark.createDataFrame(rows, "id long, wallet_id long, created_at timestamp_ntz, balance_after decimal(15,2)")
    found = ch.daily_balances(ledger, "2025-01-05").orderBy("wallet_id", "balance_date").collect()
    assert [(r.wallet_id, r.balance_date.day, int(r.balance), r.entries) for r in found] == [(7, 1, 6, 2), (7, 2, 6, 0), (7, 3, 6, 0), (7, 4, 1, 1), (7, 5, 1, 0), (8, 5, 2, 1)]


def test_late_facts_replace_later_ones_only(spark, small, odd, scratch):
    for name, base in (("small", small), ("odd", odd)):
        table = VersionedTable(spark, f"{scratch}/{name}")
        changes = warehouse.restate_facts(spark, base, table)
        assert changes.where("source_updated_at >= replaced.source_updated_at").count() == 0
        whole = warehouse.fact_rows(spark, base, keep_source_version=True)
        assert sorted(map(str, table.read().select(*whole.columns).collect())) == sorted(map(str, whole.collect()))
        later = whole.withColumn("source_updated_at", F.col("source_updated_at") + F.expr("interval 1 day")).withColumn("interest_rate", F.lit(99))
        for again in (whole, later):
            assert warehouse.merge_facts(again, table).count() == 0
        assert table.read().count() == whole.count()


def test_facts_are_read_by_quarter(spark, small, scratch):
    table = VersionedTable(spark, f"{scratch}/facts")
    facts = warehouse.fact_rows(spark, small, keep_source_version=True)
    warehouse.merge_facts(facts, table)
    part = read_facts(table, 20250401, 20250715)
    assert {f.split("/part=")[1].split("/")[0] for f in part.inputFiles()} <= {"20252", "20253"}
    assert {r.loan_id for r in part.collect()} == {r.loan_id for r in facts.collect() if 20250401 <= r.date_key <= 20250715}
    assert read_facts(table, 19000101, 19001231).count() == 0


def test_users_in_any_order_give_the_same_history(spark, small, scratch):
    from lendlake.plans.common import sources

    users = sources(spark, small).user_account
    want = sorted(map(str, wh.user_versions(users).collect()))
    rows, dim = VersionedTable(spark, f"{scratch}/rows"), VersionedTable(spark, f"{scratch}/dim")
    for third in (2, 0, 1):
        warehouse.merge_user_changes(users.where(F.pmod(F.hash("id", "updated_at"), F.lit(3)) == third), rows, dim)
    assert sorted(map(str, dim.read().select(*wh.user_versions(users).columns).collect())) == want


def test_only_touched_parts_are_written(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/parts")
    table.point_to(table.write_parts(spark.range(12), F.col("id") % 3))
    before = set(table.folders())
    table.point_to(table.write_parts(spark.range(100, 102), F.lit(1), {1}))
    assert len(before & set(table.folders())) == 2
    assert sorted(r.id for r in table.read().collect()) == [0, 2, 3, 5, 6, 8, 9, 11, 100, 101]
    table.point_to(table.write_parts(spark.range(0), F.lit(1), {0, 1, 2}))
    assert table.read().count() == 0 and table.read().columns == ["id"]
    table.point_to(table.write_parts(spark.range(2), F.lit(5)))
    assert table.read().count() == 2


def test_date_keys_of_text(spark):
    texts = {"2025-03-01": 20250301, "2025-03-01T23:30:00-05:00": 20250301, "2025-03-01 00:10:00.5Z": 20250301, "20250301": 20250301,
             "2025": 19700101, "2025-03": 19700101, "2025-02-30": 19700101, "": 19700101, "01/03/2025": 19700101, "2025-03-01x": 19700101,
             "2025-03-01T25:00": 19700101, " 2025-03-01": 19700101, None: 19700101, "0000-00-00": 19700101}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", date_key("t").alias("k")).collect()
    assert {r.t: r.k for r in rows} == texts
    typed = spark.createDataFrame([(DAY, DAY.date(), None)], "a timestamp_ntz, b date, c timestamp_ntz")
    assert typed.select(date_key("c", "a"), date_key("b"), date_key("c")).first()[:] == (20250101, 20250101, 19700101)
