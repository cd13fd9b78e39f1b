"""Expected-result SQL of the report jobs (DuckDB dialect, source tables as views)."""

from lendlake.plans.sql_parts import cents_ratio, clean, div_half_up, from_units, latest, ratio, units

_PAY = "(SELECT DISTINCT ON (pay_id) * FROM repayment)"
_APPS = "(SELECT DISTINCT ON (id) * FROM loan_application)"
_LEDGER = "(SELECT DISTINCT ON (id) * FROM transaction_ledger)"
_EVENTS = "(SELECT DISTINCT ON (event_id) * FROM request_events)"


def _revenue_cents(amount: str = "amount", apr: str = "interest_rate_apr") -> str:
    """Exact ``amount * apr / 100`` in units of 1e-7 (amount in cents times APR in thousandths)."""
    return f"{units(amount, 2)} * {units(apr, 3)}"


def _money_of_revenue(total: str, precision: int = 28) -> str:
    """Half-up cents of a revenue total held in 1e-7 units."""
    return cents_ratio(total, "100000", precision)


ANALYTICS_SUMMARY_SQL = f"""
SELECT count(DISTINCT id) AS total_loans, count(DISTINCT borrower_id) AS total_borrowers,
  CAST(coalesce(sum(principal_amount), 0) AS DECIMAL(25,2)) AS total_principal,
  count(*) FILTER (WHERE {clean('status')} = 'active') AS active_loans,
  count(*) FILTER (WHERE {clean('status')} = 'defaulted') AS defaulted_loans,
  CASE WHEN count(interest_rate) = 0 THEN CAST(0 AS DECIMAL(9,2)) ELSE
    {cents_ratio(f"sum({units('interest_rate', 2)})", 'count(interest_rate)', 9)} END AS avg_interest_rate
FROM {latest('loan')}
"""

PORTFOLIO_DASHBOARD_SQL = f"""
WITH u AS {latest('user_account')}, l AS {latest('loan')},
lent AS (SELECT lender_id AS uid, count(*) AS n, sum(principal_amount) AS amt,
           count(*) FILTER (WHERE {clean('status')} = 'active') AS act,
           sum(outstanding_balance) FILTER (WHERE {clean('status')} = 'active') AS recv
         FROM l WHERE lender_id IS NOT NULL GROUP BY 1),
bor AS (SELECT borrower_id AS uid, count(*) AS n, sum(principal_amount) AS amt,
           count(*) FILTER (WHERE {clean('status')} = 'active') AS act,
           sum(outstanding_balance) FILTER (WHERE {clean('status')} = 'active') AS owed
         FROM l WHERE borrower_id IS NOT NULL GROUP BY 1),
j AS (
  SELECT u.id AS user_id, w.id AS wallet_id, {clean('u.role')} AS role, w.balance AS wallet_balance,
    coalesce(lent.n, 0) AS loans_funded, CAST(coalesce(lent.amt, 0) AS DECIMAL(25,2)) AS total_amount_lent,
    coalesce(lent.act, 0) AS active_investments, CAST(coalesce(lent.recv, 0) AS DECIMAL(25,2)) AS outstanding_receivables,
    coalesce(bor.n, 0) AS loans_taken, CAST(coalesce(bor.amt, 0) AS DECIMAL(25,2)) AS total_amount_borrowed,
    coalesce(bor.act, 0) AS active_loans, CAST(coalesce(bor.owed, 0) AS DECIMAL(25,2)) AS total_amount_owed
  FROM u LEFT JOIN wallet_account w ON w.user_id = u.id LEFT JOIN lent ON lent.uid = u.id LEFT JOIN bor ON bor.uid = u.id
)
SELECT *,
  CASE WHEN role = 'lender' AND total_amount_lent <> 0 THEN
    CAST({from_units(div_half_up(f"{units('outstanding_receivables', 2)} * 10000", units('total_amount_lent', 2)), 2, 12)}
         AS DECIMAL(12,2)) END AS portfolio_at_risk_pct,
  CASE WHEN role = 'borrower' AND wallet_balance IS NOT NULL AND wallet_balance <> 0 THEN
    CAST(CASE WHEN wallet_balance > 0 THEN
      {from_units(div_half_up(f"{units('total_amount_owed', 2)} * 10000", units('wallet_balance', 2)), 2, 12)}
    ELSE -{from_units(div_half_up(f"{units('total_amount_owed', 2)} * 10000", f"-{units('wallet_balance', 2)}"), 2, 12)}
    END AS DECIMAL(12,2)) END AS debt_to_wallet_ratio
FROM j
"""

_LOAN_OFFER = f"""(SELECT l.*, o.principal_amount AS offer_principal, o.interest_rate_apr, o.fees_percent AS offer_fees
  FROM {latest('loan')} l JOIN loan_offer o ON o.offer_id = l.offer_id)"""

LENDER_PORTFOLIO_SQL = f"""
WITH lo AS {_LOAN_OFFER},
paid AS (SELECT loan_id, sum({units('amount', 2)}) AS pc FROM {_PAY} GROUP BY 1),
g AS (
  SELECT lender_id, sum(offer_principal) AS inv, count(*) FILTER (WHERE {clean('status')} = 'active') AS act,
    sum(coalesce(paid.pc, 0) * {units('interest_rate_apr', 3)}) AS earned_units,
    count(*) FILTER (WHERE {clean('status')} = 'defaulted') AS dflt, count(*) AS n,
    coalesce(sum(offer_principal) FILTER (WHERE {clean('status')} = 'active'), 0) AS pend
  FROM lo LEFT JOIN paid ON paid.loan_id = lo.id WHERE lender_id IS NOT NULL GROUP BY lender_id
),
e AS (SELECT *, {div_half_up('earned_units', '100000')} AS earned_cents FROM g)
SELECT lender_id, CAST(inv AS DECIMAL(28,2)) AS total_invested, act AS active_loans,
  {from_units('earned_cents', 2, 28)} AS total_earned,
  {ratio('dflt', 'n', 4)} AS default_rate,
  CASE WHEN inv = 0 THEN CAST(0 AS DECIMAL(14,2)) ELSE
    {from_units(div_half_up('earned_cents * 10000', units('inv', 2)), 2, 14)} END AS average_return,
  CAST(pend AS DECIMAL(28,2)) AS pending_payments
FROM e
"""

TOP_LENDERS_BY_RETURN_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY average_return DESC, total_invested DESC, lender_id) AS INTEGER) AS rank,
  lender_id, average_return, total_invested, total_earned
FROM ({LENDER_PORTFOLIO_SQL}) ORDER BY rank LIMIT 10
"""

ADMIN_DASHBOARD_SQL = f"""
WITH lo AS {_LOAN_OFFER}, l AS {latest('loan')}
SELECT (SELECT count(DISTINCT id) FROM user_account) AS total_users,
  (SELECT count(*) FILTER (WHERE {clean('status')} = 'active') FROM l) AS active_loans,
  (SELECT count(*) FILTER (WHERE {clean('status')} IN ('pending', 'submitted', 'under_review')) FROM {_APPS})
    AS pending_applications,
  (SELECT CAST(coalesce(sum(offer_principal), 0) AS DECIMAL(28,2)) FROM lo) AS total_loan_volume,
  (SELECT {_money_of_revenue(f"coalesce(sum({_revenue_cents()}), 0)")} FROM {_PAY} p JOIN lo ON lo.id = p.loan_id
   WHERE p.created_at >= TIMESTAMP '2025-12-01 00:00:00') AS revenue_this_month,
  (SELECT CASE WHEN count(*) = 0 THEN CAST(0 AS DECIMAL(10,4)) ELSE
     {ratio(f"count(*) FILTER (WHERE {clean('status')} = 'defaulted')", 'count(*)', 4)} END FROM l) AS default_rate
"""

PLATFORM_METRICS_SQL = f"""
WITH lo AS {_LOAN_OFFER}, l AS {latest('loan')}, u AS {latest('user_account')},
b AS (SELECT TIMESTAMP '2025-10-01 00:00:00' AS s, TIMESTAMP '2025-12-31 23:59:59.999999' AS e)
SELECT b.s AS period_start, b.e AS period_end,
  (SELECT count(*) FROM l WHERE created_at BETWEEN b.s AND b.e) AS originations,
  (SELECT CAST(coalesce(sum(principal_amount), 0) AS DECIMAL(25,2)) FROM l WHERE created_at BETWEEN b.s AND b.e) AS volume,
  (SELECT CASE WHEN count(principal_amount) = 0 THEN CAST(0 AS DECIMAL(19,2)) ELSE
     {cents_ratio(f"sum({units('principal_amount', 2)})", 'count(principal_amount)', 19)} END
   FROM l WHERE created_at BETWEEN b.s AND b.e) AS avg_loan_size,
  (SELECT {_money_of_revenue(f"coalesce(sum({_revenue_cents()}), 0)")} FROM {_PAY} p JOIN lo ON lo.id = p.loan_id
   WHERE p.created_at BETWEEN b.s AND b.e) AS revenue,
  (SELECT count(*) FROM u WHERE created_at BETWEEN b.s AND b.e) AS new_users,
  (SELECT CASE WHEN count(*) = 0 THEN CAST(0 AS DECIMAL(10,4)) ELSE
     {ratio(f"count(*) FILTER (WHERE {clean('status')} = 'defaulted')", 'count(*)', 4)} END FROM l) AS default_rate,
  (SELECT count(*) FILTER (WHERE is_active) FROM u) AS active_users
FROM b
"""

_PAY_RATED = f"""(SELECT p.*, o.interest_rate_apr, o.fees_percent AS offer_fees, l.product_code, l.borrower_id
  FROM {_PAY} p LEFT JOIN {latest('loan')} l ON l.id = p.loan_id LEFT JOIN loan_offer o ON o.offer_id = l.offer_id)"""

REVENUE_TOTALS_SQL = f"""
WITH p AS (SELECT * FROM {_PAY_RATED} WHERE created_at BETWEEN TIMESTAMP '2025-01-01' AND TIMESTAMP '2026-01-01'),
s AS (SELECT coalesce(sum({_revenue_cents()}), 0) AS i,
             coalesce(sum({units('amount', 2)} * {units('coalesce(offer_fees, 0)', 3)})
                      FILTER (WHERE interest_rate_apr IS NOT NULL OR offer_fees IS NOT NULL), 0) AS f FROM p)
SELECT {_money_of_revenue('i')} AS interest_revenue, {_money_of_revenue('f')} AS fee_revenue,
       CAST({_money_of_revenue('i')} + {_money_of_revenue('f')} AS DECIMAL(28,2)) AS total_revenue
FROM s
"""

REVENUE_BREAKDOWN_SQL = f"""
WITH p AS (SELECT *, CAST(floor((epoch_us(created_at) - epoch_us(TIMESTAMP '2025-01-01')) / 2592000000000.0)
                     AS INTEGER) AS bucket FROM {_PAY_RATED}),
b AS (SELECT CAST(i AS INTEGER) AS bucket FROM range(12) t(i)),
s AS (SELECT bucket, sum(coalesce({_revenue_cents()}, 0)) AS r FROM p WHERE bucket BETWEEN 0 AND 11 GROUP BY 1)
SELECT b.bucket, strftime(TIMESTAMP '2025-01-01' + INTERVAL (30 * b.bucket) DAY, '%Y-%m') AS period,
  TIMESTAMP '2025-01-01' + INTERVAL (30 * b.bucket) DAY AS bucket_start,
  {_money_of_revenue('coalesce(s.r, 0)')} AS revenue
FROM b LEFT JOIN s USING (bucket)
"""

REVENUE_BY_MONTH_PRODUCT_REGION_SQL = f"""
WITH p AS (SELECT r.*, u.region_code FROM {_PAY_RATED} r LEFT JOIN {latest('user_account')} u ON u.id = r.borrower_id
           WHERE r.created_at IS NOT NULL AND r.interest_rate_apr IS NOT NULL)
SELECT strftime(created_at, '%Y-%m') AS month, product_code, region_code, count(*) AS payments,
  CAST(sum(amount) AS DECIMAL(28,2)) AS paid, {_money_of_revenue(f"sum({_revenue_cents()})")} AS revenue
FROM p GROUP BY 1, 2, 3
"""

DELINQUENCY_REPORT_SQL = f"""
WITH l AS (SELECT * FROM {latest('loan')} WHERE {clean('status')} = 'active'),
due AS (SELECT loan_id, min(due_date) AS d FROM repayment_schedule
        WHERE {clean('status')} IN ('pending', 'partial', 'overdue', 'late') AND due_date < DATE '2025-12-31' GROUP BY 1),
pay AS (SELECT loan_id, max(created_at) AS last_payment_at FROM repayment GROUP BY 1),
u AS {latest('user_account')}
SELECT l.id AS loan_id, l.borrower_id, coalesce(u.full_name, 'Unknown') AS borrower_name, l.principal_amount,
  l.outstanding_balance, due.d AS oldest_due_date, CAST(DATE '2025-12-31' - due.d AS INTEGER) AS days_past_due,
  pay.last_payment_at,
  CASE WHEN DATE '2025-12-31' - due.d >= 90 THEN 'high' WHEN DATE '2025-12-31' - due.d >= 30 THEN 'medium'
       ELSE 'low' END AS risk_level
FROM l JOIN due ON due.loan_id = l.id LEFT JOIN pay ON pay.loan_id = l.id LEFT JOIN u ON u.id = l.borrower_id
"""

DELINQUENCY_BY_REGION_TIER_SQL = f"""
WITH d AS ({DELINQUENCY_REPORT_SQL}), u AS {latest('user_account')}
SELECT u.region_code,
  CASE WHEN u.credit_score IS NULL THEN 'NO_SCORE' WHEN u.credit_score >= 750 THEN 'Excellent'
       WHEN u.credit_score >= 650 THEN 'Good' WHEN u.credit_score >= 550 THEN 'Fair' ELSE 'Poor' END AS credit_tier,
  d.risk_level, count(*) AS loans, CAST(sum(d.outstanding_balance) AS DECIMAL(25,2)) AS total_outstanding,
  CAST(max(d.days_past_due) AS INTEGER) AS max_days_past_due
FROM d LEFT JOIN u ON u.id = d.borrower_id GROUP BY 1, 2, 3
"""

DISTRIBUTION_COUNTS_SQL = f"""
SELECT 'role' AS dimension, {clean('role')} AS value, count(*) AS count FROM {latest('user_account')} GROUP BY 2
UNION ALL SELECT 'audit_action', action, count(*) FROM audit_log GROUP BY 2
UNION ALL SELECT 'balance_band', CASE WHEN balance < 1000 THEN 'under_1000' WHEN balance < 5000 THEN 'under_5000'
  ELSE '5000_plus' END, count(*) FROM wallet_account GROUP BY 2
"""

SAFE_USER_PROFILES_SQL = f"""
SELECT id, email, full_name, role, phone, substring(address, 1, 20) AS address_preview,
  CASE WHEN credit_score >= 750 THEN 'Excellent' WHEN credit_score >= 650 THEN 'Good'
       WHEN credit_score >= 550 THEN 'Fair' ELSE 'Poor' END AS credit_rating, is_active, created_at
FROM {latest('user_account')}
"""

WALLET_BALANCES_SQL = """
SELECT id AS wallet_id, user_id, currency, status, balance AS available_balance,
  CAST(coalesce(hold_balance, 0) AS DECIMAL(15,2)) AS hold_balance,
  CAST(balance + coalesce(hold_balance, 0) AS DECIMAL(16,2)) AS total_balance
FROM wallet_account
"""

PARTY_LOANS_SQL = f"""
SELECT borrower_id AS user_id, id AS loan_id, 'borrower' AS side, {clean('status')} AS status, principal_amount
FROM {latest('loan')} WHERE borrower_id IS NOT NULL
UNION ALL
SELECT lender_id, id, 'lender', {clean('status')}, principal_amount FROM {latest('loan')} WHERE lender_id IS NOT NULL
"""

APPROVAL_QUEUE_SQL = f"""
SELECT id, applicant_id, amount, term_months, created_at, 'pending' AS queue_status FROM {_APPS}
WHERE {clean('status')} IN ('pending', 'submitted', 'under_review')
"""

AUDIT_SEARCH_SQL = """
SELECT id, user_id, record_id, created_at,
  CASE WHEN json_valid(old_values) THEN json_extract_string(old_values, '$.status') END AS old_status,
  CASE WHEN json_valid(new_values) THEN json_extract_string(new_values, '$.status') END AS new_status,
  old_values, new_values
FROM audit_log
WHERE action = 'UPDATE' AND table_name = 'loan' AND created_at >= TIMESTAMP '2025-07-01 00:00:00'
"""

INSTALLMENTS_DUE_SQL = f"""
SELECT id, loan_id, installment_number, due_date, total_amount FROM repayment_schedule
WHERE {clean('status')} = 'pending' AND due_date <= DATE '2025-12-31'
"""

LOANS_WITH_OFFER_TERMS_SQL = f"""
SELECT l.id AS loan_id, l.offer_id, o.principal_amount, o.interest_rate_apr, o.term_months, o.repayment_type,
  o.currency_code, o.fees_percent
FROM {latest('loan')} l JOIN loan_offer o ON o.offer_id = l.offer_id
"""

ACTIVE_LOANS_VIEW_SQL = f"""
WITH u AS {latest('user_account')}
SELECT l.id AS loan_id, l.borrower_id, b.full_name AS borrower_name, b.email AS borrower_email, l.lender_id,
  le.full_name AS lender_name, l.principal_amount, l.interest_rate, l.outstanding_balance, l.created_at
FROM {latest('loan')} l JOIN u b ON b.id = l.borrower_id LEFT JOIN u le ON le.id = l.lender_id
WHERE {clean('l.status')} = 'active'
"""

TRANSACTION_MONITOR_SQL = f"""
WITH u AS {latest('user_account')}
SELECT t.id, t.wallet_id, t.transaction_type, t.amount, t.created_at,
  CASE WHEN u.id IS NULL THEN 0 ELSE u.id END AS owner_id,
  CASE WHEN u.id IS NULL THEN 'Unknown' ELSE u.full_name END AS owner_name
FROM {_LEDGER} t LEFT JOIN wallet_account w ON w.id = t.wallet_id LEFT JOIN u ON u.id = w.user_id
WHERE t.transaction_type IN ('withdrawal', 'transfer') AND t.amount BETWEEN -100000.00 AND -1000.00
  AND CAST(t.created_at AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
"""

LOAN_LISTING_PAGE_SQL = f"""
WITH m AS (
  SELECT l.id AS loan_id, l.borrower_id, u.email AS borrower_email, l.principal_amount, l.created_at,
    row_number() OVER (ORDER BY l.created_at DESC NULLS LAST, l.id DESC) AS pos
  FROM {latest('loan')} l JOIN {latest('user_account')} u ON u.id = l.borrower_id
  WHERE {clean('l.status')} = 'active'
),
t AS (SELECT count(*) AS total_count FROM m)
SELECT loan_id, CAST(pos - 100 AS INTEGER) AS page_row, borrower_id, borrower_email, principal_amount, created_at,
  total_count, CAST(ceil(total_count / 50.0) AS BIGINT) AS total_pages, 3 < ceil(total_count / 50.0) AS has_next,
  TRUE AS has_prev
FROM m, t WHERE pos BETWEEN 101 AND 150
"""

APPLICATION_DETAILS_SQL = f"""
WITH o AS (SELECT app_id, count(*) AS n, min(interest_rate_apr) AS min_apr,
             min(offer_id) FILTER (WHERE {clean('status')} = 'accepted') AS acc, list_sort(list(offer_id)) AS ids
           FROM loan_offer GROUP BY 1)
SELECT a.id AS application_id, a.applicant_id, {clean('a.status')} AS status, coalesce(o.n, 0) AS offer_count,
  o.min_apr, o.acc AS accepted_offer_id, coalesce(o.ids, []) AS offer_ids
FROM {_APPS} a LEFT JOIN o ON o.app_id = a.id
"""

BORROWER_PAYMENT_HISTORY_SQL = f"""
WITH parties AS (SELECT DISTINCT id AS loan_id, user_id FROM (
    SELECT id, borrower_id AS user_id FROM {latest('loan')} UNION ALL SELECT id, lender_id FROM {latest('loan')})
  WHERE user_id IS NOT NULL)
SELECT parties.user_id, p.pay_id, p.loan_id, p.amount, p.created_at, p.status
FROM {_PAY} p JOIN parties ON parties.loan_id = p.loan_id
"""

MOST_RECENT_LEDGER_SQL = f"""
SELECT wallet_id, CAST(rank AS INTEGER) AS rank, id, created_at, transaction_type, amount FROM (
  SELECT *, row_number() OVER (PARTITION BY wallet_id ORDER BY created_at DESC, id DESC) AS rank FROM {_LEDGER})
WHERE rank <= 10
"""

COHORT_DEFAULT_RATES_SQL = f"""
WITH l AS (SELECT l.*, u.credit_score AS s FROM {latest('loan')} l LEFT JOIN {latest('user_account')} u
           ON u.id = l.borrower_id WHERE l.created_at IS NOT NULL),
g AS (SELECT strftime(created_at, '%Y-%m') AS cohort_month,
        CASE WHEN s IS NULL THEN 'NO_SCORE' WHEN s >= 750 THEN 'Excellent' WHEN s >= 650 THEN 'Good'
             WHEN s >= 550 THEN 'Fair' ELSE 'Poor' END AS credit_tier,
        count(*) AS loans, count(*) FILTER (WHERE {clean('status')} IN ('paid_off', 'defaulted')) AS settled,
        count(*) FILTER (WHERE {clean('status')} = 'defaulted') AS defaulted
      FROM l GROUP BY 1, 2)
SELECT *, {ratio('defaulted', 'settled', 4)} AS default_rate FROM g
"""

DAILY_CASH_FLOWS_SQL = """
SELECT CAST(created_at AS DATE) AS flow_date, transaction_type, count(*) AS entries,
  CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS DECIMAL(25,2)) AS inflow,
  CAST(coalesce(sum(amount) FILTER (WHERE amount < 0), 0) AS DECIMAL(25,2)) AS outflow,
  CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) + coalesce(sum(amount) FILTER (WHERE amount < 0), 0)
       AS DECIMAL(26,2)) AS net
FROM (SELECT DISTINCT * FROM transaction_ledger) GROUP BY 1, 2
"""
