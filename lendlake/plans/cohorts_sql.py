"""Expected-result SQL of the customer jobs and of the loan book's value (DuckDB dialect, source tables as views)."""

from lendlake.plans.market_sql import LOAN_ENRICHMENT_SQL
from lendlake.plans.sql_parts import clean, latest, ratio

_APPS = "(SELECT DISTINCT ON (id) * FROM loan_application)"

LENDING_FUNNEL_SQL = f"""
WITH a AS (
  SELECT strftime(created_at, '%Y-%m') AS month, {clean('status')} = 'approved' AS approved, reviewed_at,
    epoch_us(reviewed_at) - epoch_us(created_at) AS took, id IN (SELECT app_id FROM loan_offer) AS offered,
    (SELECT list({clean('l.status')}) FROM {latest('loan')} l WHERE l.application_id = a.id) AS s,
    EXISTS (SELECT 1 FROM {latest('loan')} l WHERE l.application_id = a.id) AS funded FROM {_APPS} a
)
SELECT month, count(*) AS applications, count(*) FILTER (WHERE offered) AS with_offer, count(*) FILTER (WHERE approved) AS approved,
  count(*) FILTER (WHERE funded) AS funded, count(*) FILTER (WHERE list_contains(s, 'paid_off')) AS paid_off,
  count(*) FILTER (WHERE list_contains(s, 'defaulted')) AS defaulted,
  {ratio('count(*) FILTER (WHERE approved)', 'count(*)', 4)} AS approval_rate, median(CAST(took AS DOUBLE)) / 3600000000 AS median_decision_hours
FROM a GROUP BY month
"""

SIGNUP_RETENTION_SQL = f"""
WITH u AS (SELECT id, date_trunc('month', min(created_at)) AS c FROM user_account GROUP BY id HAVING c < TIMESTAMP '2026-01-01'),
m AS (SELECT c, n, CAST(unnest(generate_series(c, TIMESTAMP '2025-12-01', INTERVAL 1 MONTH)) AS TIMESTAMP) AS m
      FROM (SELECT c, count(*) AS n FROM u GROUP BY c)),
t AS (SELECT DISTINCT w.user_id, date_trunc('month', l.created_at) AS m FROM transaction_ledger l JOIN wallet_account w ON w.id = l.wallet_id),
k AS (SELECT m.c, m.m, n, (SELECT count(*) FROM t JOIN u ON u.id = t.user_id WHERE u.c = m.c AND t.m = m.m) AS active FROM m)
SELECT strftime(c, '%Y-%m') AS cohort_month, datediff('month', c, m) AS months_since, n AS cohort_size, active AS active_users,
  {ratio('active', 'n', 4)} AS retention_rate FROM k
"""

APPLICANT_TRACK_RECORD_SQL = f"""
WITH p AS (SELECT a.id, a.applicant_id, a.created_at AS t, l.id AS loan_id FROM {_APPS} a JOIN {latest('loan')} l
           ON l.borrower_id = a.applicant_id AND l.created_at < a.created_at),
i AS (SELECT p.*, due_date, CAST(t AS DATE) AS day, CASE WHEN {clean('status')} = 'paid' THEN paid_at END AS paid
      FROM p JOIN repayment_schedule s USING (loan_id) WHERE due_date < CAST(t AS DATE)),
k AS (SELECT *, CASE WHEN CAST(paid AS DATE) <= due_date THEN 'on_time' WHEN paid < t THEN 'late' ELSE 'missed' END AS k FROM i),
r AS (SELECT id, count(*) AS n, count(*) FILTER (WHERE k = 'on_time') AS o, count(*) FILTER (WHERE k = 'late') AS l,
        count(*) FILTER (WHERE k = 'missed') AS m,
        max(CASE k WHEN 'on_time' THEN 0 WHEN 'late' THEN CAST(paid AS DATE) - due_date ELSE day - due_date END) AS w FROM k GROUP BY id)
SELECT a.id AS application_id, applicant_id, (SELECT count(*) FROM p WHERE p.id = a.id) AS prior_loans, coalesce(n, 0) AS installments_due,
  coalesce(o, 0) AS paid_on_time, coalesce(l, 0) AS paid_late, coalesce(m, 0) AS missed, coalesce(w, 0) AS worst_days_late
FROM {_APPS} a LEFT JOIN r ON r.id = a.id
"""

# Reachable users by repeated steps over shared values.
LINKED_IDENTITIES_SQL = f"""
WITH RECURSIVE v AS (
  SELECT id, 'email' AS k, {clean('email')} AS v FROM user_account UNION SELECT id, 'phone', regexp_replace(phone, '[^0-9]', '', 'g') FROM user_account
  UNION SELECT user_id, 'document', upper(regexp_replace(document_number, '[^A-Za-z0-9]', '', 'g')) FROM kyc_data
    WHERE user_id IN (SELECT id FROM user_account)
),
e AS (SELECT DISTINCT a.id AS a, b.id AS b, a.k FROM v a JOIN v b ON a.k = b.k AND a.v = b.v AND a.id <> b.id WHERE a.v <> ''),
r AS (SELECT a, b FROM e UNION SELECT r.a, e.b FROM r JOIN e ON e.a = r.b),
g AS (SELECT a AS user_id, least(min(b), a) AS group_id FROM r GROUP BY a)
SELECT user_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size, (SELECT list(DISTINCT k ORDER BY k) FROM e WHERE a = user_id) AS shared FROM g
"""

LOAN_BOOK_VALUATION_SQL = f"""
WITH i AS (SELECT loan_id, greatest(total_amount - coalesce(paid_amount, 0), 0) AS o, greatest(due_date - DATE '2025-12-31', 0) AS d
           FROM repayment_schedule WHERE coalesce({clean('status')}, '') <> 'paid')
SELECT l.id AS loan_id, l.currency_code, CAST(benchmark_rate + spread_bps / 100.0 AS DECIMAL(12,4)) AS discount_rate,
  coalesce((SELECT sum(o) FROM i WHERE i.loan_id = l.id), 0) AS remaining_amount,
  coalesce((SELECT sum(o / pow(1 + (benchmark_rate + spread_bps / 100.0) / 100, d / 365.0)) FROM i WHERE i.loan_id = l.id), 0) AS present_value
FROM {latest('loan')} l JOIN ({LOAN_ENRICHMENT_SQL}) e ON e.loan_id = l.id WHERE {clean('l.status')} = 'active'
"""
