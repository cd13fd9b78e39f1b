"""Jobs whose output is approximate, hashed or open: checked against exact brute force,
round trips and invariants."""

from __future__ import annotations

import json
import math
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
from compare import duck
from pyspark.sql import functions as F

from lendlake.plans import changes, loads, models, quality, reports, telemetry, warehouse
from lendlake.plans.common import sources, unique_events


def _events(spark, base) -> pd.DataFrame:
    return unique_events(sources(spark, base)).toPandas()


def test_latency_percentiles_within_rank_error(spark, small):
    got = telemetry.approx_latency_percentiles(spark, small).toPandas()
    ev = _events(spark, small)
    ev = ev[ev["outcome"].isin(["hit", "miss"]) & ev["latency_ms"].notna()]
    ev["hour_start"] = ev["ts"].dt.floor("h")
    groups = {k: sorted(g["latency_ms"]) for k, g in ev.groupby(["hour_start", "operation"])}
    assert len(got) == len(groups)
    for r in got.itertuples():
        xs = groups[(r.hour_start, r.operation)]
        n = len(xs)
        assert r.samples == n

        def at(q):
            return xs[min(max(math.ceil(q * n), 1), n) - 1]

        for q, v in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            if n <= 100:
                assert v == at(q)
            else:
                assert at(q - 0.01) <= v <= at(q + 0.01)


def test_distinct_users_within_five_percent(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    got = telemetry.approx_distinct_users(spark, base).toPandas()
    ev = _events(spark, base)
    ev["hour_start"] = ev["ts"].dt.floor("h")
    exact = ev.groupby(["hour_start", "operation"]).agg(events=("event_id", "size"), users=("user_id", "nunique"))
    merged = got.merge(exact.reset_index(), on=["hour_start", "operation"])
    assert len(merged) == len(got) == len(exact)
    assert (merged["events_x"] == merged["events_y"]).all()
    assert (abs(merged["distinct_users_estimate"] - merged["users"]) <= 0.05 * merged["users"]).all()


def _half_up(x: float) -> float:
    return float(Decimal(repr(float(x))).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def test_latency_means_and_speedup(spark, small):
    got = telemetry.latency_stats(spark, small).toPandas().set_index("window_start")
    ev = _events(spark, small)
    ev["m"] = ev["ts"].dt.floor("min")
    for minute, g in ev.groupby("m"):
        row = got.loc[minute]
        ok = g["latency_ms"].notna() & (g["latency_ms"] > 0)
        hits = g[ok & (g["outcome"] == "hit")]["latency_ms"]
        misses = g[ok & (g["outcome"] == "miss")]["latency_ms"]
        assert row.hit_samples == len(hits) and row.miss_samples == len(misses)
        assert abs(row.avg_hit_latency_ms - _half_up(hits.mean() if len(hits) else 0)) < 1e-9
        assert abs(row.avg_miss_latency_ms - _half_up(misses.mean() if len(misses) else 0)) < 1e-9
        if row.avg_hit_latency_ms == 0 or row.avg_miss_latency_ms == 0:
            assert row.speedup == 0
    assert len(got) == ev["m"].nunique()


def test_default_model_beats_chance_on_held_out_loans(spark, data_dir):
    base = f"{data_dir}/sf0.1"
    report = models.default_model_auc(spark, base).first()
    assert report.defaulted >= 20 and report.paid_off >= 20
    assert report.auc >= 0.70
    scores = models.default_probability_model(spark, base)
    [active] = duck(base).execute("""
        SELECT count(*) FROM (SELECT max_by(status, updated_at) AS status FROM loan WHERE id IS NOT NULL GROUP BY id)
        WHERE lower(trim(status)) = 'active'""").fetchone()
    assert scores.count() == active  # loans without a borrower too
    assert scores.where("default_probability < 0 OR default_probability > 1").count() == 0


def test_field_patches_replay_to_latest_versions(spark, odd):
    out = changes.apply_field_patches(spark, odd).where("table_name = 'user_account'")
    fields = ["email", "full_name", "role", "phone", "address", "credit_score", "is_active", "region_code"]
    latest = (sources(spark, odd).user_account
              .groupBy("id").agg(F.max_by(F.struct(*fields), "updated_at").alias("r")).select("id", "r.*"))
    want = {r.id: json.loads(json.dumps(r.asDict(), default=str)) for r in latest.collect()}
    for r in out.collect():
        got = json.loads(r["values"])
        expect = {k: v for k, v in want[r.record_id].items() if k != "id"}
        assert got == expect, r.record_id


def test_audit_capture_rows(spark, small):
    rows = changes.audit_change_capture(spark, small).collect()
    con = duck(small)
    new_users = {r[0] for r in con.execute("""
        SELECT id FROM user_account GROUP BY id
        HAVING min(updated_at) > TIMESTAMP '2025-06-30 23:59:59.999999'""").fetchall()}
    assert {r.record_id for r in rows if r.table_name == "user"} == new_users
    for r in rows:
        new = json.loads(r.new_values)
        if r.table_name == "loan":
            old = json.loads(r.old_values)
            assert set(old) == set(new) == {"status", "outstanding_balance"}
            assert old != new
        else:
            assert r.old_values is None and set(new) == {"email", "full_name", "role", "credit_score"}


def test_fact_keys_resolve_to_current_members(spark, small):
    keys = warehouse.fact_key_resolution(spark, small)
    facts = warehouse.fact_rows(spark, small)
    assert keys.count() == facts.count()
    assert keys.where("user_matched AND user_key = -1").count() == 0
    assert keys.where("NOT product_matched AND product_key <> -1").count() == 0
    again = warehouse.fact_key_resolution(spark, small)
    assert sorted(map(tuple, keys.collect())) == sorted(map(tuple, again.collect()))
    unknown_products = facts.where("product_code IS NULL OR product_code = 'PERS_GOLD'").count()
    assert keys.where("product_key = -1").count() == unknown_products


def test_volume_by_category_and_tier_totals(spark, small):
    cube = warehouse.volume_by_category_and_tier(spark, small)
    facts = warehouse.fact_rows(spark, small)
    assert cube.agg(F.sum("loan_count")).first()[0] == facts.count()
    assert cube.agg(F.sum("total_principal")).first()[0] == facts.agg(F.sum("principal_amount")).first()[0]


def test_run_logs_and_role_flags(spark, small):
    metrics = loads.run_metrics(spark, small)
    assert metrics.where("step_name IS NULL").count() == 2  # the dry run logs nothing
    steps = loads.slowest_steps(spark, small).collect()
    assert {s.step_name for s in steps} >= {"extract", "validate", "load_facts"}
    flags = reports.user_role_flags(spark, small)
    assert flags.where("is_admin AND NOT array_contains(roles, 'admin')").count() == 0


def test_date_dimension_and_counts(spark, small):
    days = warehouse.loan_date_dimension(spark, small)
    assert days.count() == days.select("date_key").distinct().count()
    assert days.where("is_quarter_end AND NOT is_month_end").count() == 0
    counts = quality.staged_validation_counts(spark, small).collect()
    assert {c.table_name for c in counts} == {"user_account", "loan"}
    loads_ = warehouse.scd1_load_counts(spark, small).collect()
    assert sum(r.inserted for r in loads_) == warehouse.user_dimension_scd1(spark, small).count()


def test_rule_builders_and_views(spark, small):
    from lendlake.functions.columns import safe_decimal
    from lendlake.operators import quality as q
    from lendlake.plans.views import register_views

    # Made-up values: a number, a non-number and a null.
    df = spark.createDataFrame([("5",), ("abc",), (None,), ("500",)], "v string")
    errs = df.select(q._collect(q.in_range("v", 0, 100)).alias("e"), safe_decimal("v").alias("d")).collect()
    assert [[x.error_code for x in r.e] for r in errs] == [[], ["INVALID_TYPE"], [], ["OUT_OF_RANGE"]]
    assert [str(r.d) for r in errs] == ["5.00", "0.00", "0.00", "500.00"]
    names = register_views(spark, small)
    assert spark.sql("SELECT count(*) FROM fact_loan f JOIN dim_date d ON f.date_key = d.date_key").first()[0] > 0
    assert set(names) >= {"active_loans", "portfolio_dashboard", "safe_user_profile"}
