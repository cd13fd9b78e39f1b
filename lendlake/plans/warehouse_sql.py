"""Expected-result SQL of the warehouse jobs (DuckDB dialect, source tables as views)."""

from lendlake.plans.sql_parts import (
    LOAN_STATUS_LIST,
    cents_ratio,
    clean,
    date_key,
    div_half_up,
    from_units,
    fx_snapshot,
    latest,
    ratio,
    simple_interest,
    units,
    usd,
)

# Origination facts: earliest valid version of each loan, with interest, date key and USD amount.
LOAN_FACTS_SQL = f"""
WITH valid AS (
  SELECT * FROM loan
  WHERE id IS NOT NULL AND borrower_id IS NOT NULL AND principal_amount IS NOT NULL
    AND interest_rate IS NOT NULL AND term_months IS NOT NULL
    AND borrower_id IN (SELECT id FROM user_account WHERE id IS NOT NULL)
    AND principal_amount > 0 AND interest_rate BETWEEN 0 AND 100 AND term_months > 0
    AND {clean('status')} IN {LOAN_STATUS_LIST}
),
first AS (SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at) = 1),
priced AS (
  SELECT f.*, CAST(CASE WHEN f.currency_code IS NULL OR f.currency_code = 'USD' THEN 1 ELSE fx.rate END
                   AS DECIMAL(15,6)) AS fx_rate
  FROM first f LEFT JOIN {fx_snapshot()} fx ON f.currency_code = fx.code
)
SELECT id AS loan_id, application_id, borrower_id, product_code, currency_code,
       {clean('status')} AS status_code, {date_key('created_at', 'disbursed_at')} AS date_key,
       'origination' AS transaction_type, principal_amount,
       {simple_interest()} AS interest_amount,
       CAST(principal_amount + {simple_interest()} AS DECIMAL(15,2)) AS total_amount,
       fx_rate, {usd('principal_amount', 'fx_rate')} AS amount_usd,
       interest_rate, term_months, outstanding_balance
FROM priced
"""

LOAN_INTEREST_MEASURES_SQL = f"""
SELECT id AS loan_id, principal_amount, {simple_interest()} AS interest_amount,
       CAST(principal_amount + {simple_interest()} AS DECIMAL(15,2)) AS total_amount,
       {date_key('created_at', 'disbursed_at')} AS date_key, 'origination' AS transaction_type
FROM {latest('loan')}
"""

LOANS_BY_STATUS_SQL = f"""
SELECT CASE status_code WHEN 'pending' THEN 'Pending Review' WHEN 'approved' THEN 'Approved'
         WHEN 'rejected' THEN 'Rejected' WHEN 'withdrawn' THEN 'Withdrawn' WHEN 'active' THEN 'Active'
         WHEN 'paid_off' THEN 'Paid Off' WHEN 'defaulted' THEN 'Defaulted' WHEN 'cancelled' THEN 'Cancelled' END
         AS status_name,
       count(*) AS loan_count, CAST(sum(principal_amount) AS DECIMAL(25,2)) AS total_principal,
       {cents_ratio(f"sum({units('interest_rate', 2)})", 'count(*)', 9)} AS avg_interest_rate
FROM ({LOAN_FACTS_SQL}) GROUP BY 1
"""

MONTHLY_ORIGINATION_VOLUME_SQL = f"""
SELECT CAST(date_key // 10000 AS INTEGER) AS year, CAST(date_key // 100 % 100 AS INTEGER) AS month,
       count(*) AS loan_count, CAST(sum(principal_amount) AS DECIMAL(25,2)) AS total_principal,
       CAST(sum(amount_usd) AS DECIMAL(25,2)) AS total_amount_usd
FROM ({LOAN_FACTS_SQL}) GROUP BY 1, 2
"""

FACT_PARTITION_NAMES_SQL = f"""
SELECT loan_id, date_key,
       CASE WHEN date_key < 20250101 THEN 'before_2025' WHEN date_key >= 20260101 THEN 'after_2025'
            ELSE '2025_q' || CAST((date_key // 100 % 100 + 2) // 3 AS VARCHAR) END AS partition_name,
       principal_amount
FROM ({LOAN_FACTS_SQL})
"""

USER_DIMENSION_ROWS_SQL = f"""
SELECT id AS user_id, {clean('email')} AS email, full_name, {clean('role')} AS role, credit_score,
       CASE WHEN credit_score IS NULL THEN 'NO_SCORE' WHEN credit_score >= 750 THEN 'Excellent'
            WHEN credit_score >= 650 THEN 'Good' WHEN credit_score >= 550 THEN 'Fair' ELSE 'Poor' END AS credit_tier,
       CAST(NULL AS VARCHAR) AS region_code, is_active, DATE '2025-12-31' AS effective_date,
       DATE '9999-12-31' AS expiry_date, TRUE AS is_current
FROM {latest('user_account')}
WHERE id IS NOT NULL AND email IS NOT NULL AND {clean('role')} IN ('borrower', 'lender', 'admin')
  AND (credit_score IS NULL OR credit_score BETWEEN 300 AND 850)
"""


def _snapshot(loans: str, users: str, key: str) -> str:
    """Snapshot measures over current loans and users (already restricted to one date)."""
    st = clean("status")
    return f"""
SELECT {key} AS date_key,
  (SELECT count(DISTINCT id) FROM {users}) AS total_users,
  (SELECT count(*) FILTER (WHERE {clean('role')} = 'borrower') FROM {users}) AS total_borrowers,
  (SELECT count(*) FILTER (WHERE {clean('role')} = 'lender') FROM {users}) AS total_lenders,
  count(*) AS total_loans,
  count(*) FILTER (WHERE {st} = 'active') AS active_loans,
  count(*) FILTER (WHERE {st} = 'defaulted') AS defaulted_loans,
  count(*) FILTER (WHERE {st} = 'paid_off') AS paid_off_loans,
  CAST(sum(principal_amount) AS DECIMAL(25,2)) AS total_principal,
  CAST(sum(outstanding_balance) FILTER (WHERE {st} = 'active') AS DECIMAL(25,2)) AS total_outstanding,
  CASE WHEN sum(principal_amount) IS NULL AND sum(outstanding_balance) FILTER (WHERE {st} = 'active') IS NULL
       THEN NULL ELSE CAST(coalesce(sum(principal_amount), 0)
         - coalesce(sum(outstanding_balance) FILTER (WHERE {st} = 'active'), 0) AS DECIMAL(25,2)) END AS total_repaid,
  {ratio(f"count(*) FILTER (WHERE {st} = 'defaulted')", 'count(*)', 4)} AS default_rate,
  CASE WHEN count(principal_amount) = 0 THEN NULL ELSE
    {cents_ratio(f"sum({units('principal_amount', 2)})", 'count(principal_amount)', 19)} END AS avg_loan_size,
  CASE WHEN count(interest_rate) = 0 THEN NULL ELSE
    {cents_ratio(f"sum({units('interest_rate', 2)})", 'count(interest_rate)', 9)} END AS avg_interest_rate,
  (SELECT CASE WHEN count(credit_score) = 0 THEN NULL ELSE
     {from_units(div_half_up('sum(credit_score) * 10', 'count(credit_score)'), 1, 8)} END FROM {users})
     AS avg_credit_score
FROM {loans}
"""


DAILY_PORTFOLIO_SNAPSHOT_SQL = _snapshot(latest("loan"), latest("user_account"), "20251231")


def snapshot_history_sql(days: str) -> str:
    """Snapshots of the dates ``d`` of a statement, each over the versions in force on that date."""
    return f"""
WITH days AS ({days}),
lo AS (
  SELECT days.d, l.* FROM days JOIN loan l ON l.updated_at < days.d + INTERVAL 1 DAY
  QUALIFY row_number() OVER (PARTITION BY days.d, l.id ORDER BY l.updated_at DESC) = 1
),
us AS (
  SELECT days.d, u.* FROM days JOIN user_account u ON u.updated_at < days.d + INTERVAL 1 DAY
  QUALIFY row_number() OVER (PARTITION BY days.d, u.id ORDER BY u.updated_at DESC) = 1
),
um AS (
  SELECT d, count(DISTINCT id) AS total_users,
    count(*) FILTER (WHERE lower(trim(role)) = 'borrower') AS total_borrowers,
    count(*) FILTER (WHERE lower(trim(role)) = 'lender') AS total_lenders,
    sum(credit_score) AS s, count(credit_score) AS n
  FROM us GROUP BY d
),
lm AS (
  SELECT d, count(*) AS total_loans,
    count(*) FILTER (WHERE lower(trim(status)) = 'active') AS active_loans,
    count(*) FILTER (WHERE lower(trim(status)) = 'defaulted') AS defaulted_loans,
    count(*) FILTER (WHERE lower(trim(status)) = 'paid_off') AS paid_off_loans,
    sum(principal_amount) AS p, sum(outstanding_balance) FILTER (WHERE lower(trim(status)) = 'active') AS o,
    sum(CAST(round(principal_amount * 100) AS HUGEINT)) AS pc, count(principal_amount) AS pn,
    sum(CAST(round(interest_rate * 100) AS HUGEINT)) AS rc, count(interest_rate) AS rn
  FROM lo GROUP BY d
)
SELECT CAST(strftime(days.d, '%Y%m%d') AS INTEGER) AS date_key,
  coalesce(total_users, 0) AS total_users, coalesce(total_borrowers, 0) AS total_borrowers,
  coalesce(total_lenders, 0) AS total_lenders, coalesce(total_loans, 0) AS total_loans,
  coalesce(active_loans, 0) AS active_loans, coalesce(defaulted_loans, 0) AS defaulted_loans,
  coalesce(paid_off_loans, 0) AS paid_off_loans,
  CAST(p AS DECIMAL(25,2)) AS total_principal, CAST(o AS DECIMAL(25,2)) AS total_outstanding,
  CASE WHEN p IS NULL AND o IS NULL THEN NULL ELSE CAST(coalesce(p, 0) - coalesce(o, 0) AS DECIMAL(25,2)) END
    AS total_repaid,
  CASE WHEN coalesce(total_loans, 0) = 0 THEN NULL
       ELSE CAST(CAST((2 * defaulted_loans * 10000 + total_loans) // (2 * total_loans) AS DECIMAL(38,0)) * 0.0001
                 AS DECIMAL(10,4)) END AS default_rate,
  CASE WHEN coalesce(pn, 0) = 0 THEN NULL ELSE CAST(CAST(
    CASE WHEN pc >= 0 THEN (2 * pc + pn) // (2 * pn) ELSE -((2 * (-pc) + pn) // (2 * pn)) END
    AS DECIMAL(38,0)) * 0.01 AS DECIMAL(19,2)) END AS avg_loan_size,
  CASE WHEN coalesce(rn, 0) = 0 THEN NULL ELSE CAST(CAST((2 * rc + rn) // (2 * rn) AS DECIMAL(38,0)) * 0.01
    AS DECIMAL(9,2)) END AS avg_interest_rate,
  CASE WHEN coalesce(n, 0) = 0 THEN NULL ELSE CAST(CAST((2 * s * 10 + n) // (2 * n) AS DECIMAL(38,0)) * 0.1
    AS DECIMAL(8,1)) END AS avg_credit_score
FROM days LEFT JOIN um ON um.d = days.d LEFT JOIN lm ON lm.d = days.d
"""


# Snapshots of all month ends.
PORTFOLIO_SNAPSHOT_HISTORY_SQL = snapshot_history_sql(
    "SELECT CAST(last_day(d) AS DATE) AS d FROM generate_series(DATE '2023-01-01', DATE '2025-12-01', INTERVAL 1 MONTH) t(d)")
