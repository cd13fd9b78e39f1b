"""Payments, schedules and type-2 history against plain-Python re-implementations."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
from pyspark.sql import functions as F
from lendlake.operators import warehouse as wh
from lendlake.plans import warehouse
from lendlake.plans.common import sources
from lendlake.sources.sinks import VersionedTable

CENT = Decimal("0.01")


def _sequential_payments(payments: pd.DataFrame, loans: pd.DataFrame, wallets: pd.DataFrame, with_interest: bool):
    """Apply payments one by one in (created_at, pay_id) order, exactly as the rules read."""
    loan_state = {r.id: [r.outstanding_balance, (r.status or "").strip().lower() if r.status else None, r.interest_rate]
                  for r in loans.itertuples()}
    wallet_state = {r.id: r.balance for r in wallets.itertuples()}
    out = {}
    for p in payments.sort_values(["created_at", "pay_id"]).itertuples():
        loan = loan_state.get(p.loan_id)
        amount = Decimal(p.amount)
        if loan is None or loan[1] != "active":
            out[p.pay_id] = (False, "LOAN_NOT_ACTIVE", None, None)
            continue
        wallet = wallet_state.get(p.from_account_id)
        if wallet is None or wallet < amount:
            out[p.pay_id] = (False, "INSUFFICIENT_FUNDS", None, None)
            continue
        bal = loan[0] if loan[0] is not None else Decimal(0)
        if with_interest:
            rate = loan[2] if loan[2] is not None else Decimal(0)
            interest = (bal * rate / Decimal(1200)).quantize(CENT, rounding=ROUND_HALF_UP)
            principal = max(Decimal(0), amount - interest)
        else:
            principal = amount
        if principal > bal:
            out[p.pay_id] = (False, "OVERPAYMENT", None, None)
            continue
        loan[0] = bal - principal
        if loan[0] == 0:
            loan[1] = "paid_off"
        wallet_state[p.from_account_id] = wallet - amount
        out[p.pay_id] = (True, None, loan[0], wallet_state[p.from_account_id])
    return out


def _sequential_schedule(p: Decimal, rate: Decimal, n: int, m: Decimal):
    bal, rows = p, []
    for k in range(1, n + 1):
        interest = (bal * rate / Decimal(1200)).quantize(CENT, rounding=ROUND_HALF_UP)
        principal = bal if k == n else m - interest
        bal = bal - principal
        rows.append((k, principal, interest, bal))
    return rows


def _sequential_scd2(users: pd.DataFrame):
    """Versions by applying valid rows in order, literally as the type-2 rules read."""
    rows = users.drop_duplicates().copy()
    rows["email"] = rows["email"].str.strip().str.lower()
    rows["role"] = rows["role"].str.strip().str.lower()
    ok = (rows["id"].notna() & rows["email"].notna() & rows["role"].isin(["borrower", "lender", "admin"])
          & (rows["credit_score"].isna() | rows["credit_score"].between(300, 850)))
    versions = {}
    for uid, g in rows[ok].sort_values("updated_at").groupby("id"):
        out = []
        for r in g.itertuples():
            day = r.updated_at.date()
            key = (r.email, r.role, 0 if pd.isna(r.credit_score) else int(r.credit_score))
            if not out:
                out.append([day, key, r])
            elif key != out[-1][1]:
                if out[-1][0] == day:
                    out[-1][1], out[-1][2] = key, r
                else:
                    out.append([day, key, r])
        versions[uid] = out
    result = set()
    for uid, vs in versions.items():
        for i, (day, key, r) in enumerate(vs):
            expiry = vs[i + 1][0] if i + 1 < len(vs) else dt.date(9999, 12, 31)
            result.add((int(uid), day, expiry, i + 1 == len(vs), r.email, r.full_name, r.role))
    return result


def _merged_history(spark, folder, batches):
    """The user dimension after merging ``batches`` one after the other."""
    rows, dim = VersionedTable(spark, f"{folder}/rows"), VersionedTable(spark, f"{folder}/versions")
    for batch in batches:
        warehouse.merge_user_changes(batch, rows, dim)
    return dim.read()


def test_user_versions_match_plain_python_and_rerun_changes_nothing(spark, small, odd, scratch):
    for base in (small, odd):
        users = sources(spark, base).user_account
        got = warehouse.user_dimension_scd2(spark, base).collect()
        got_set = {(r.user_id, r.effective_date, r.expiry_date, r.is_current, r.email, r.full_name, r.role) for r in got}
        assert got_set == _sequential_scd2(users.toPandas())
        assert len(got) == len(got_set)
        current = [r.user_id for r in got if r.is_current]
        assert len(current) == len(set(current))
        merged = _merged_history(spark, f"{scratch}/{len(got)}", [users, users]).drop("user_key")
        assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, got))


def test_merge_of_later_user_rows_equals_one_load(spark, small, scratch):
    users = sources(spark, small).user_account
    cut = F.lit("2025-01-01").cast("timestamp_ntz")
    merged = _merged_history(spark, scratch, [users.where(F.col("updated_at") < cut), users.where(F.col("updated_at") >= cut)])
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, wh.user_versions(users).collect()))
