"""Expected-result SQL of the change, telemetry, lending and load jobs (DuckDB dialect,
source tables as views)."""

from lendlake.plans.sql_parts import clean, div_half_up, from_units, latest, units
from lendlake.plans.warehouse_sql import LOAN_FACTS_SQL

_LEDGER = "(SELECT DISTINCT ON (id) * FROM transaction_ledger)"
_EVENTS = "(SELECT DISTINCT ON (event_id) * FROM request_events)"
_APPS = "(SELECT DISTINCT ON (id) * FROM loan_application)"

LATEST_AUDIT_CHANGE_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY table_name, record_id ORDER BY created_at DESC, id DESC) AS n
  FROM audit_log WHERE action = 'UPDATE' AND table_name IS NOT NULL AND record_id IS NOT NULL
)
SELECT a.table_name, a.record_id, a.id AS audit_id, a.created_at, a.old_values, a.new_values,
  b.id AS previous_audit_id, b.new_values AS previous_new_values
FROM r a LEFT JOIN r b ON b.table_name = a.table_name AND b.record_id = a.record_id AND b.n = 2
WHERE a.n = 1
"""

LEDGER_RECONCILIATION_SQL = f"""
SELECT id, wallet_id, created_at, amount,
  CAST(sum(amount) OVER w AS DECIMAL(25,2)) AS running_total,
  coalesce(balance_before IS NOT NULL AND balance_after <> balance_before + amount, FALSE) AS row_mismatch,
  coalesce(balance_before IS NOT NULL AND lag(balance_after) OVER w2 IS NOT NULL
           AND balance_before <> lag(balance_after) OVER w2, FALSE) AS chain_break
FROM {_LEDGER}
WINDOW w AS (PARTITION BY wallet_id ORDER BY created_at, id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
       w2 AS (PARTITION BY wallet_id ORDER BY created_at, id)
"""

WALLET_LEDGER_DRIFT_SQL = f"""
WITH c AS (SELECT wallet_id, count(*) AS ledger_rows, arg_max(balance_after, (created_at, id)) AS ledger_balance
           FROM {_LEDGER} GROUP BY 1)
SELECT c.wallet_id, c.ledger_rows, c.ledger_balance, w.balance AS wallet_balance,
  CAST(w.balance - c.ledger_balance AS DECIMAL(16,2)) AS drift,
  coalesce(w.balance - c.ledger_balance <> 0, FALSE) AS has_drift
FROM c LEFT JOIN wallet_account w ON w.id = c.wallet_id
"""

CASCADING_DELETE_SQL = f"""
WITH u AS {latest('user_account')}, l AS {latest('loan')},
req AS (SELECT id AS user_id FROM u WHERE NOT is_active),
blk AS (SELECT DISTINCT applicant_id AS user_id FROM loan_application WHERE applicant_id IS NOT NULL
        UNION SELECT DISTINCT borrower_id FROM l WHERE borrower_id IS NOT NULL),
d AS (SELECT r.user_id, b.user_id IS NOT NULL AS blocked FROM req r LEFT JOIN blk b USING (user_id))
SELECT d.user_id, CASE WHEN blocked THEN 'blocked' ELSE 'deleted' END AS outcome,
  CASE WHEN blocked THEN 0 ELSE (SELECT count(*) FROM wallet_account w WHERE w.user_id = d.user_id) END AS wallets_deleted,
  CASE WHEN blocked THEN 0 ELSE (SELECT count(DISTINCT t.id) FROM transaction_ledger t JOIN wallet_account w
    ON w.id = t.wallet_id WHERE w.user_id = d.user_id) END AS ledger_rows_deleted,
  CASE WHEN blocked THEN 0 ELSE (SELECT count(*) FROM l WHERE l.lender_id = d.user_id) END AS loans_nulled,
  CASE WHEN blocked THEN 0 ELSE (SELECT count(*) FROM {_APPS} a WHERE a.reviewed_by = d.user_id) END
    AS applications_nulled,
  CASE WHEN blocked THEN 0 ELSE (SELECT count(*) FROM audit_log a WHERE a.user_id = d.user_id) END AS audit_rows_nulled
FROM d
"""

HOURLY_REQUEST_STATS_SQL = f"""
WITH h AS (SELECT TIMESTAMP '2025-12-31 00:00:00' + INTERVAL (i) HOUR AS hour_start FROM range(24) t(i)),
e AS (SELECT date_trunc('hour', ts) AS hour_start, * FROM {_EVENTS}
      WHERE ts >= TIMESTAMP '2025-12-31 00:00:00' AND ts < TIMESTAMP '2026-01-01 00:00:00'),
c AS (SELECT hour_start, count(*) FILTER (WHERE outcome = 'hit') AS hits, count(*) FILTER (WHERE outcome = 'miss') AS misses,
        count(*) FILTER (WHERE outcome = 'error') AS errors FROM e GROUP BY 1),
t AS (SELECT hour_start, map_from_entries(list((k, n))) AS m FROM (
        SELECT hour_start, coalesce(error_type, 'unknown') AS k, count(*) AS n FROM e WHERE outcome = 'error' GROUP BY 1, 2)
      GROUP BY 1),
j AS (SELECT h.hour_start, coalesce(hits, 0) AS hits, coalesce(misses, 0) AS misses, coalesce(errors, 0) AS errors, t.m
      FROM h LEFT JOIN c USING (hour_start) LEFT JOIN t USING (hour_start))
SELECT hour_start, hits, misses, errors, hits + misses AS requests,
  CASE WHEN hits + misses = 0 THEN CAST(0 AS DECIMAL(7,2))
       ELSE {from_units(div_half_up('hits * 10000', 'hits + misses'), 2, 7)} END AS hit_ratio_pct,
  CASE WHEN hits + misses = 0 THEN CAST(0 AS DECIMAL(11,4))
       ELSE {from_units(div_half_up('errors * 1000000', 'hits + misses'), 4, 11)} END AS error_rate_pct,
  coalesce(m, MAP {{}}) AS errors_by_type
FROM j
"""

REQUEST_COUNTS_SQL = f"""
SELECT date_trunc('minute', ts) AS window_start, operation,
  count(*) FILTER (WHERE outcome = 'hit') AS hits, count(*) FILTER (WHERE outcome = 'miss') AS misses,
  count(*) FILTER (WHERE outcome = 'error') AS errors, count(*) FILTER (WHERE outcome = 'invalidation') AS invalidations,
  CAST(coalesce(sum(coalesce(keys_invalidated, 0)) FILTER (WHERE outcome = 'invalidation'), 0) AS BIGINT)
    AS keys_invalidated
FROM {_EVENTS} GROUP BY 1, 2
"""

REQUEST_TOTALS_SQL = f"""
WITH g AS (
  SELECT operation, count(*) FILTER (WHERE outcome = 'hit') AS hits, count(*) FILTER (WHERE outcome = 'miss') AS misses,
    count(*) FILTER (WHERE outcome = 'error') AS errors FROM {_EVENTS} GROUP BY ROLLUP (operation)
)
SELECT operation, hits, misses, errors,
  CASE WHEN hits + misses = 0 THEN CAST(0 AS DECIMAL(7,2))
       ELSE {from_units(div_half_up('hits * 10000', 'hits + misses'), 2, 7)} END AS hit_ratio_pct
FROM g
"""

PRICE_APPLICATIONS_SQL = f"""
SELECT a.id AS application_id, a.applicant_id, u.credit_score,
  CAST(CASE WHEN u.id IS NULL THEN NULL WHEN u.credit_score >= 750 THEN 5 WHEN u.credit_score >= 650 THEN 8
            WHEN u.credit_score >= 550 THEN 12 ELSE 15 END AS DECIMAL(5,2)) AS quoted_rate,
  CASE WHEN u.id IS NOT NULL THEN 'pending' END AS status,
  CASE WHEN u.id IS NULL THEN 'APPLICANT_NOT_FOUND' END AS reject_reason
FROM {_APPS} a LEFT JOIN {latest('user_account')} u ON u.id = a.applicant_id
"""

APPLICATION_RISK_SCORES_SQL = f"""
WITH act AS (SELECT borrower_id, count(*) AS n, sum(coalesce(outstanding_balance, 0)) AS debt
             FROM {latest('loan')} WHERE {clean('status')} = 'active' GROUP BY 1),
s AS (
  SELECT a.id AS application_id, a.applicant_id,
    CASE WHEN u.credit_score >= 750 THEN 10 WHEN u.credit_score >= 650 THEN 20 WHEN u.credit_score >= 550 THEN 30
         ELSE 40 END AS score_points,
    CASE WHEN coalesce(act.n, 0) = 0 THEN 5 WHEN act.n <= 2 THEN 15 ELSE 30 END AS loan_points,
    CASE WHEN coalesce(act.debt, 0) = 0 THEN 5 WHEN a.amount <> 0 AND act.debt < 2 * a.amount THEN 15
         ELSE 30 END AS debt_points
  FROM {_APPS} a LEFT JOIN {latest('user_account')} u ON u.id = a.applicant_id
  LEFT JOIN act ON act.borrower_id = a.applicant_id
)
SELECT application_id, applicant_id, CAST(score_points AS INTEGER) AS score_points,
  CAST(loan_points AS INTEGER) AS loan_points, CAST(debt_points AS INTEGER) AS debt_points,
  CAST(score_points + loan_points + debt_points AS INTEGER) AS risk_score,
  CASE WHEN score_points + loan_points + debt_points <= 30 THEN 'Low Risk'
       WHEN score_points + loan_points + debt_points <= 60 THEN 'Medium Risk' ELSE 'High Risk' END AS risk_level
FROM s
"""

ONBOARD_USERS_SQL = """
WITH r AS (SELECT id, lower(trim(email)) AS email, created_at FROM user_account
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at) = 1),
w AS (SELECT email, arg_min(id, (created_at, id)) AS first_id FROM r WHERE email IS NOT NULL AND email <> '' GROUP BY 1)
SELECT r.id, r.email,
  r.email IS NOT NULL AND r.email <> '' AND w.first_id = r.id AS accepted,
  CASE WHEN r.email IS NULL OR r.email = '' THEN 'MISSING_EMAIL' WHEN w.first_id <> r.id THEN 'DUPLICATE_EMAIL' END
    AS reject_reason
FROM r LEFT JOIN w USING (email)
"""

MONTHLY_PAYMENT_SQL = f"""
SELECT id AS loan_id, principal_amount, interest_rate, term_months,
  CAST(CASE WHEN principal_amount IS NULL OR term_months IS NULL OR interest_rate IS NULL
                 OR principal_amount <= 0 OR term_months <= 0 THEN NULL
            WHEN interest_rate = 0 THEN {from_units(div_half_up(units('principal_amount', 2), 'term_months'), 2, 15)}
            ELSE round(CAST(principal_amount AS DOUBLE) * (interest_rate / 1200.0) * pow(1 + interest_rate / 1200.0, term_months)
                       / (pow(1 + interest_rate / 1200.0, term_months) - 1), 2) END AS DECIMAL(15,2)) AS monthly_payment
FROM {latest('loan')}
"""

ACCEPT_OFFERS_SQL = f"""
WITH w AS (SELECT id, applicant_id FROM {_APPS} WHERE {clean('status')} IN ('pending', 'submitted', 'under_review')),
best AS (SELECT * FROM loan_offer WHERE {clean('status')} = 'pending'
         QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY interest_rate_apr, offer_id) = 1),
funded AS (SELECT DISTINCT application_id FROM loan WHERE application_id IS NOT NULL)
SELECT w.id AS application_id, b.offer_id, w.applicant_id AS borrower_id, b.lender_id,
  CAST(b.principal_amount AS DECIMAL(18,2)) AS principal_amount,
  CAST(round(b.interest_rate_apr, 2) AS DECIMAL(5,2)) AS interest_rate, b.term_months,
  CAST(coalesce(b.fees_flat, 0) AS DECIMAL(18,2)) AS origination_fee,
  CASE WHEN f.application_id IS NULL THEN 'active' END AS status,
  CASE WHEN f.application_id IS NULL THEN CAST(DATE '2025-12-31' + to_months(b.term_months) AS DATE) END AS maturity_date,
  CASE WHEN f.application_id IS NOT NULL THEN 'ALREADY_FUNDED' END AS reject_reason
FROM w JOIN best b ON b.app_id = w.id LEFT JOIN funded f ON f.application_id = w.id
"""

DECIDE_APPLICATIONS_SQL = f"""
WITH d AS (SELECT id AS audit_id, record_id AS application_id, action AS decision, created_at,
             CASE WHEN json_valid(new_values) THEN json_extract_string(new_values, '$.notes') END AS notes,
             row_number() OVER (PARTITION BY record_id ORDER BY created_at, id) AS n
           FROM audit_log WHERE action IN ('APPROVE', 'REJECT') AND record_id IS NOT NULL),
a AS (SELECT id, {clean('status')} AS status FROM {_APPS}),
f AS (SELECT d.application_id, a.status IN ('pending', 'submitted', 'under_review') AS pend,
        CASE WHEN d.decision = 'APPROVE' THEN 'approved' ELSE 'rejected' END AS target, a.status, a.id AS aid
      FROM d LEFT JOIN a ON a.id = d.application_id WHERE d.n = 1)
SELECT d.audit_id, d.application_id, d.decision, coalesce(d.n = 1 AND f.pend, FALSE) AS applied,
  CASE WHEN f.aid IS NULL THEN NULL WHEN d.n = 1 THEN f.status WHEN f.pend THEN f.target ELSE f.status END AS old_status,
  CASE WHEN f.aid IS NULL THEN NULL WHEN d.n = 1 AND f.pend THEN f.target WHEN d.n = 1 THEN f.status
       WHEN f.pend THEN f.target ELSE f.status END AS new_status,
  d.notes
FROM d JOIN f USING (application_id)
"""

POST_TRANSFERS_SQL = """
WITH r AS (
  SELECT id AS audit_id, created_at, TRY_CAST(json_extract(old_values, '$.from_wallet') AS BIGINT) AS from_wallet,
    TRY_CAST(json_extract(old_values, '$.to_wallet') AS BIGINT) AS to_wallet,
    TRY_CAST(json_extract(old_values, '$.amount') AS DECIMAL(15,2)) AS amount
  FROM audit_log WHERE action = 'TRANSFER' AND json_valid(old_values)
),
v AS (SELECT r.*, s.balance AS bal, (s.id IS NOT NULL AND t.id IS NOT NULL) AS found
      FROM r LEFT JOIN wallet_account s ON s.id = r.from_wallet LEFT JOIN wallet_account t ON t.id = r.to_wallet
      WHERE from_wallet IS NOT NULL AND to_wallet IS NOT NULL AND amount IS NOT NULL),
c AS (SELECT *, sum(amount) OVER (PARTITION BY from_wallet ORDER BY created_at, audit_id) AS cum FROM v WHERE found),
f AS (SELECT *, bool_or(cum > bal) OVER (PARTITION BY from_wallet ORDER BY created_at, audit_id) AS failed FROM c)
SELECT audit_id, from_wallet, to_wallet, amount, CASE WHEN failed THEN 'TRANSFER_FAILED' ELSE 'TRANSFER' END AS status,
  CASE WHEN failed THEN 'INSUFFICIENT_FUNDS' END AS reason,
  CAST(CASE WHEN failed THEN cum - bal END AS DECIMAL(25,2)) AS deficit
FROM f
UNION ALL
SELECT audit_id, from_wallet, to_wallet, amount, 'TRANSFER_FAILED', 'WALLET_NOT_FOUND', CAST(NULL AS DECIMAL(25,2))
FROM v WHERE NOT found
"""

INCREMENTAL_EXTRACT_SQL = """
SELECT id, updated_at, borrower_id, principal_amount, interest_rate, term_months, status, created_at FROM loan
WHERE updated_at > TIMESTAMP '2025-06-30 00:00:00'
"""

WATERMARK_ADVANCE_SQL = """
SELECT 'user_account' AS table_name, 'updated_at' AS column_name,
  coalesce(max(updated_at), TIMESTAMP '2025-12-01 00:00:00') AS watermark_value, count(*) AS rows_read
FROM user_account WHERE updated_at > TIMESTAMP '2025-12-01 00:00:00'
UNION ALL SELECT 'loan', 'updated_at', coalesce(max(updated_at), TIMESTAMP '2026-06-01 00:00:00'), count(*)
FROM loan WHERE updated_at > TIMESTAMP '2026-06-01 00:00:00'
UNION ALL SELECT 'repayment_schedule', 'created_at', coalesce(max(created_at), TIMESTAMP '1970-01-01 00:00:00'), count(*)
FROM repayment_schedule WHERE created_at > TIMESTAMP '1970-01-01 00:00:00'
UNION ALL SELECT 'transaction_ledger', 'created_at', coalesce(max(created_at), TIMESTAMP '1970-01-01 00:00:00'), count(*)
FROM transaction_ledger WHERE created_at > TIMESTAMP '1970-01-01 00:00:00'
"""

WAREHOUSE_MARKS_SQL = """
SELECT 'user_account' AS table_name, 'updated_at' AS column_name, max(updated_at) AS watermark_value FROM user_account
UNION ALL SELECT 'loan', 'updated_at', max(updated_at) FROM loan
UNION ALL SELECT 'repayment_schedule', 'created_at', max(created_at) FROM repayment_schedule
UNION ALL SELECT 'transaction_ledger', 'created_at', max(created_at) FROM transaction_ledger
"""

STAGED_BATCH_SQL = """
SELECT CAST(CASE WHEN updated_at < TIMESTAMP '2025-07-01 00:00:00' THEN 1 ELSE 2 END AS BIGINT) AS run_id,
  id, updated_at, status, principal_amount FROM loan
"""

CSV_STAGE_ROUNDTRIP_SQL = "SELECT * FROM user_account"

PRODUCT_DIMENSION_SQL = """
SELECT product_code, product_name, category,
  CASE WHEN max_term_months IS NULL THEN 'unknown' WHEN max_term_months <= 6 THEN 'short'
       WHEN max_term_months <= 24 THEN 'medium' ELSE 'long' END AS term_category,
  min_amount, max_amount, base_interest_rate, 'standard' AS risk_tier, DATE '2025-12-31' AS effective_date,
  DATE '9999-12-31' AS expiry_date, TRUE AS is_current
FROM loan_product
"""

FACT_TABLE_SQL = LOAN_FACTS_SQL

_TIER = ("CASE WHEN credit_score IS NULL THEN 'NO_SCORE' WHEN credit_score >= 750 THEN 'Excellent' "
         "WHEN credit_score >= 650 THEN 'Good' WHEN credit_score >= 550 THEN 'Fair' ELSE 'Poor' END")

# Two type-1 loads split at 2025-01-01: each keeps the latest row per id and merges it when valid.
USER_DIMENSION_SCD1_SQL = f"""
WITH v AS (SELECT *, lower(trim(email)) AS e, lower(trim(role)) AS r,
             CASE WHEN updated_at < TIMESTAMP '2025-01-01 00:00:00' THEN 1 ELSE 2 END AS load FROM user_account),
l AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY id, load ORDER BY updated_at DESC) = 1),
ok AS (SELECT * FROM l WHERE id IS NOT NULL AND e IS NOT NULL AND e <> ''
         AND (r IS NULL OR r IN ('borrower', 'lender', 'admin'))
         AND (credit_score IS NULL OR credit_score BETWEEN 300 AND 850)),
pick AS (SELECT * FROM ok QUALIFY row_number() OVER (PARTITION BY id ORDER BY load DESC) = 1)
SELECT id AS user_id, e AS email, full_name, r AS role, credit_score, {_TIER} AS credit_tier, region_code, is_active
FROM pick
"""

# Star roll-up: the current type-2 row carries the tracked values of the user's latest valid row.
VOLUME_BY_CATEGORY_AND_TIER_SQL = f"""
WITH cur AS (
  SELECT id, credit_score FROM user_account
  WHERE id IS NOT NULL AND email IS NOT NULL AND lower(trim(role)) IN ('borrower', 'lender', 'admin')
    AND (credit_score IS NULL OR credit_score BETWEEN 300 AND 850)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
),
f AS ({LOAN_FACTS_SQL})
SELECT CAST(year(strptime(CAST(f.date_key AS VARCHAR), '%Y%m%d')) AS INTEGER) AS year,
  CAST(quarter(strptime(CAST(f.date_key AS VARCHAR), '%Y%m%d')) AS INTEGER) AS quarter,
  coalesce(p.category, 'unknown') AS product_category,
  coalesce(CASE WHEN cur.id IS NULL THEN NULL ELSE {_TIER.replace('credit_score', 'cur.credit_score')} END, 'unknown')
    AS credit_tier,
  count(*) AS loan_count, CAST(sum(f.principal_amount) AS DECIMAL(25,2)) AS total_principal,
  CAST(sum(f.amount_usd) AS DECIMAL(25,2)) AS total_amount_usd
FROM f LEFT JOIN loan_product p ON p.product_code = f.product_code LEFT JOIN cur ON cur.id = f.borrower_id
GROUP BY 1, 2, 3, 4
"""

# Type-2 as-of join: the tier of the version whose [effective, expiry) holds the origination date.
ORIGINATION_TIER_AS_OF_SQL = f"""
WITH f AS (SELECT *, CAST(strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE) AS origination_date
           FROM ({LOAN_FACTS_SQL})),
v AS (
  SELECT id, lower(trim(email)) AS e, lower(trim(role)) AS r, credit_score, updated_at FROM (SELECT DISTINCT * FROM user_account)
  WHERE id IS NOT NULL AND email IS NOT NULL AND lower(trim(role)) IN ('borrower', 'lender', 'admin')
    AND (credit_score IS NULL OR credit_score BETWEEN 300 AND 850)
),
c AS (SELECT *, lag((e, r, coalesce(credit_score, 0))) OVER (PARTITION BY id ORDER BY updated_at) AS prev FROM v),
ch AS (SELECT id, CAST(updated_at AS DATE) AS d, arg_max(credit_score, updated_at) AS s FROM c
       WHERE prev IS NULL OR prev <> (e, r, coalesce(credit_score, 0)) GROUP BY 1, 2),
ver AS (SELECT id, d AS eff, coalesce(lead(d) OVER (PARTITION BY id ORDER BY d), DATE '9999-12-31') AS exp, s,
          lead(d) OVER (PARTITION BY id ORDER BY d) IS NULL AS cur FROM ch)
SELECT f.loan_id, f.borrower_id, f.origination_date,
  CASE WHEN a.id IS NULL THEN 'unknown' ELSE {_TIER.replace('credit_score', 'a.s')} END AS tier_at_origination,
  CASE WHEN k.id IS NULL THEN 'unknown' ELSE {_TIER.replace('credit_score', 'k.s')} END AS current_tier,
  f.principal_amount
FROM f LEFT JOIN ver a ON a.id = f.borrower_id AND f.origination_date >= a.eff AND f.origination_date < a.exp
LEFT JOIN ver k ON k.id = f.borrower_id AND k.cur
"""

WALLET_INTAKE_SQL = """
WITH codes AS (SELECT DISTINCT code FROM market_rates WHERE series = 'fx' AND base_currency = 'USD'
               UNION SELECT 'USD'),
r AS (SELECT w.*, w.user_id IN (SELECT id FROM user_account WHERE id IS NOT NULL) AS owner_ok,
             w.currency IN (SELECT code FROM codes) AS code_ok FROM wallet_account w),
win AS (SELECT user_id, currency, arg_min(id, (created_at, id)) AS first_id FROM r
        WHERE owner_ok AND code_ok GROUP BY 1, 2)
SELECT r.id AS wallet_id, r.user_id, r.currency,
  coalesce(owner_ok, FALSE) AND coalesce(code_ok, FALSE) AND win.first_id = r.id AS accepted,
  CASE WHEN NOT coalesce(owner_ok, FALSE) THEN 'USER_NOT_FOUND' WHEN NOT coalesce(code_ok, FALSE) THEN 'UNKNOWN_CURRENCY'
       WHEN win.first_id <> r.id THEN 'DUPLICATE_WALLET' END AS reject_reason,
  CASE WHEN coalesce(owner_ok, FALSE) AND coalesce(code_ok, FALSE) AND win.first_id = r.id
       THEN CAST(0 AS DECIMAL(15,2)) END AS opening_balance
FROM r LEFT JOIN win ON win.user_id = r.user_id AND win.currency = r.currency
"""
