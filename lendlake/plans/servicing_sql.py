"""Expected-result SQL of the loan servicing jobs (DuckDB dialect, source tables as views)."""

from lendlake.plans.activity_sql import ACCEPT_OFFERS_SQL
from lendlake.plans.sql_parts import clean, latest, ratio
from lendlake.plans.warehouse_sql import LOAN_FACTS_SQL, snapshot_history_sql

# Payments and installments as intervals on their loan's line of money, wherever they overlap.
REPAYMENT_ALLOCATION_SQL = """
WITH p AS (
  SELECT pay_id, loan_id, amount, sum(amount) OVER (PARTITION BY loan_id ORDER BY created_at NULLS LAST, pay_id) AS e
  FROM (SELECT DISTINCT ON (pay_id) * FROM repayment) WHERE status = 'completed' AND amount > 0
),
i AS (
  SELECT id, loan_id, installment_number, greatest(interest_amount, 0) AS n, greatest(principal_amount, 0) AS q,
    sum(greatest(interest_amount, 0) + greatest(principal_amount, 0)) OVER (PARTITION BY loan_id ORDER BY installment_number, id) AS e
  FROM repayment_schedule
)
SELECT pay_id, i.id AS schedule_id, loan_id, installment_number,
  CAST(greatest(least(p.e, i.e - q) - greatest(p.e - amount, i.e - q - n), 0) AS DECIMAL(18,2)) AS to_interest,
  CAST(greatest(least(p.e, i.e) - greatest(p.e - amount, i.e - q), 0) AS DECIMAL(18,2)) AS to_principal
FROM p JOIN i USING (loan_id) WHERE p.e - amount < i.e AND i.e - q - n < p.e AND n + q > 0
"""

LOAN_BALANCE_AUDIT_SQL = f"""
WITH a AS (SELECT loan_id, sum(to_interest) AS i, sum(to_principal) AS p FROM ({REPAYMENT_ALLOCATION_SQL}) GROUP BY 1),
t AS (SELECT loan_id, sum(amount) AS s FROM (SELECT DISTINCT ON (pay_id) * FROM repayment)
      WHERE status = 'completed' AND amount > 0 GROUP BY 1)
SELECT id AS loan_id, {clean('status')} AS status, principal_amount, coalesce(s, 0) AS total_repaid,
  coalesce(p, 0) AS repaid_principal, coalesce(i, 0) AS repaid_interest,
  coalesce(s, 0) - coalesce(p, 0) - coalesce(i, 0) AS unallocated, principal_amount - coalesce(p, 0) AS expected_balance,
  outstanding_balance, outstanding_balance - (principal_amount - coalesce(p, 0)) AS drift
FROM {latest('loan')} l LEFT JOIN t ON t.loan_id = l.id LEFT JOIN a ON a.loan_id = l.id
WHERE disbursed_at IS NOT NULL AND principal_amount IS NOT NULL
"""

# Every loan at every month end, judged by itself.
DELINQUENCY_ROLL_RATES_SQL = f"""
WITH d AS (SELECT CAST(last_day(t.d) AS DATE) AS d FROM generate_series(DATE '2023-01-01', DATE '2025-12-01', INTERVAL 1 MONTH) t(d)),
i AS (SELECT *, CASE WHEN {clean('status')} = 'paid' THEN CAST(paid_at AS DATE) END AS paid FROM repayment_schedule),
s AS (
  SELECT d, loan_id, CASE WHEN bool_and(coalesce(paid <= d, FALSE)) THEN 'CLOSED' ELSE
    CASE WHEN late >= 90 THEN 'DPD_90' WHEN late >= 60 THEN 'DPD_60' WHEN late >= 30 THEN 'DPD_30' ELSE 'CURRENT' END END AS b
  FROM (SELECT d.d, i.*, max(CASE WHEN due_date < d.d AND coalesce(paid > d.d, TRUE) THEN d.d - due_date END)
          OVER (PARTITION BY d.d, loan_id) AS late, min(CAST(created_at AS DATE)) OVER (PARTITION BY d.d, loan_id) AS made FROM d, i)
  WHERE made <= d GROUP BY d, loan_id, late
),
m AS (SELECT n.d AS month_end, f.b AS from_bucket, n.b AS to_bucket, count(*) AS loans
      FROM s f JOIN s n ON n.loan_id = f.loan_id AND n.d = CAST(last_day(f.d + INTERVAL 1 DAY) AS DATE) WHERE f.b <> 'CLOSED' GROUP BY 1, 2, 3)
SELECT *, {ratio('loans', 'sum(loans) OVER (PARTITION BY month_end, from_bucket)', 4)} AS roll_rate FROM m
"""

DISBURSE_LOANS_SQL = f"""
WITH l AS (
  SELECT a.application_id, a.borrower_id, a.principal_amount AS amount, o.currency_code,
    (SELECT min(w.id) FROM wallet_account w WHERE w.user_id = a.borrower_id AND w.currency = o.currency_code) AS wallet_id
  FROM ({ACCEPT_OFFERS_SQL}) a JOIN loan_offer o USING (offer_id) WHERE a.reject_reason IS NULL
)
SELECT application_id, borrower_id, wallet_id, wallet_id IS NOT NULL AS disbursed,
  CASE WHEN wallet_id IS NULL THEN 'NO_WALLET' END AS reject_reason, amount,
  CAST(w.balance + sum(amount) OVER t - amount AS DECIMAL(25,2)) AS balance_before,
  CAST(w.balance + sum(amount) OVER t AS DECIMAL(25,2)) AS balance_after
FROM l LEFT JOIN wallet_account w ON w.id = wallet_id WINDOW t AS (PARTITION BY wallet_id ORDER BY application_id)
"""

WALLET_BALANCE_HISTORY_SQL = """
WITH e AS (SELECT wallet_id, CAST(created_at AS DATE) AS day, arg_max(balance_after, (created_at, id)) AS b, count(*) AS n
           FROM (SELECT DISTINCT ON (id) * FROM transaction_ledger) WHERE created_at < TIMESTAMP '2026-01-01' GROUP BY 1, 2),
c AS (SELECT wallet_id, CAST(unnest(generate_series(min(day), DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS balance_date FROM e GROUP BY 1)
SELECT c.wallet_id, balance_date, last_value(b IGNORE NULLS) OVER (PARTITION BY c.wallet_id ORDER BY balance_date) AS balance,
  coalesce(n, 0) AS entries
FROM c LEFT JOIN e ON e.wallet_id = c.wallet_id AND e.day = balance_date
"""

SNAPSHOT_TREND_SQL = f"""
SELECT date_key, total_loans, active_loans, total_principal, default_rate, avg_loan_size FROM (
{snapshot_history_sql("SELECT CAST(d AS DATE) AS d FROM generate_series(DATE '2025-11-01', DATE '2025-12-31', INTERVAL 1 DAY) t(d)")})
"""

# The two earliest valid rows of each loan that has several.
LOAN_FACT_RESTATEMENT_SQL = f"""
WITH v AS (
  SELECT l.* FROM (SELECT DISTINCT ON (id, updated_at) * FROM loan) l
  WHERE id IN (SELECT loan_id FROM ({LOAN_FACTS_SQL})) AND borrower_id IN (SELECT id FROM user_account WHERE id IS NOT NULL)
    AND principal_amount > 0 AND interest_rate BETWEEN 0 AND 100 AND term_months > 0
    AND {clean('status')} IN ('active', 'paid_off', 'defaulted', 'cancelled', 'pending', 'approved', 'rejected', 'withdrawn')
),
n AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at) AS k FROM v)
SELECT b.id AS loan_id, b.updated_at AS old_updated_at, a.updated_at AS new_updated_at, {clean('b.status')} AS old_status_code,
  {clean('a.status')} AS new_status_code, b.outstanding_balance AS old_outstanding_balance, a.outstanding_balance AS new_outstanding_balance
FROM n a JOIN n b ON b.id = a.id AND a.k = 1 AND b.k = 2
"""
