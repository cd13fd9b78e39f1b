"""Expected-result SQL of the market jobs (DuckDB dialect, source tables as views)."""

from lendlake.plans.sql_parts import fx_snapshot, latest, usd

LATEST_MARKET_SNAPSHOT_SQL = """
WITH r AS (SELECT DISTINCT * FROM market_rates WHERE effective_date <= DATE '2025-12-31')
SELECT series, code, category, base_currency, rate, term_months, effective_date FROM r
WHERE effective_date = (SELECT max(effective_date) FROM r r2 WHERE r2.series = r.series)
"""

REFERENCE_LOOKUP_SQL = """
SELECT 'product' AS kind, product_code AS code, product_name AS name, CAST(NULL AS INTEGER) AS display_order
FROM loan_product WHERE is_active
UNION ALL SELECT 'tier', * FROM (VALUES ('EXCELLENT', 'Excellent', 1), ('GOOD', 'Good', 2), ('FAIR', 'Fair', 3),
                                        ('POOR', 'Poor', 4), ('NO_SCORE', 'No Score', 5))
"""

FX_RATE_AS_OF_SQL = f"""
WITH l AS (SELECT id AS loan_id, currency_code, CAST(created_at AS DATE) AS loan_date FROM {latest('loan')}),
fx AS (SELECT DISTINCT code, effective_date, rate FROM market_rates WHERE series = 'fx' AND base_currency = 'USD'),
m AS (
  SELECT l.loan_id, arg_max(fx.effective_date, fx.effective_date) AS d, arg_max(fx.rate, fx.effective_date) AS r
  FROM l JOIN fx ON fx.code = l.currency_code AND fx.effective_date <= l.loan_date GROUP BY l.loan_id
)
SELECT l.loan_id, l.currency_code, l.loan_date,
  CASE WHEN l.currency_code = 'USD' THEN NULL ELSE m.d END AS rate_date,
  CAST(CASE WHEN l.currency_code = 'USD' THEN 1 ELSE m.r END AS DECIMAL(15,6)) AS fx_rate
FROM l LEFT JOIN m USING (loan_id)
"""

USD_CONVERSION_SQL = f"""
WITH l AS {latest('loan')},
p AS (
  SELECT l.id AS loan_id, l.currency_code, l.principal_amount,
    CAST(CASE WHEN l.currency_code IS NULL OR l.currency_code = 'USD' THEN 1 ELSE fx.rate END AS DECIMAL(15,6)) AS fx_rate
  FROM l LEFT JOIN {fx_snapshot()} fx ON fx.code = l.currency_code
)
SELECT loan_id, currency_code, principal_amount, fx_rate, {usd('principal_amount', 'fx_rate')} AS amount_usd,
  CASE WHEN currency_code IS NOT NULL AND currency_code <> 'USD' AND fx_rate IS NULL THEN 'MISSING_FX_RATE' END AS warning
FROM p
"""

USD_EXPOSURE_BY_CURRENCY_SQL = f"""
WITH l AS (SELECT * FROM {latest('loan')} WHERE lower(trim(status)) = 'active'),
p AS (
  SELECT l.*, CAST(CASE WHEN l.currency_code IS NULL OR l.currency_code = 'USD' THEN 1 ELSE fx.rate END
                   AS DECIMAL(15,6)) AS fx_rate
  FROM l LEFT JOIN {fx_snapshot()} fx ON fx.code = l.currency_code
)
SELECT currency_code, count(*) AS active_loans, CAST(sum(outstanding_balance) AS DECIMAL(25,2)) AS outstanding_local,
  max(fx_rate) AS fx_rate,
  CAST(sum(CASE WHEN fx_rate IS NOT NULL THEN
    {usd('outstanding_balance', 'fx_rate')} END) AS DECIMAL(25,2)) AS outstanding_usd
FROM p GROUP BY currency_code
"""

LOAN_ENRICHMENT_SQL = f"""
WITH l AS {latest('loan')}, u AS {latest('user_account')},
snap AS (
  SELECT * FROM (SELECT DISTINCT * FROM market_rates WHERE effective_date <= DATE '2025-12-31') r
  WHERE effective_date = (SELECT max(effective_date) FROM market_rates r2
                          WHERE r2.series = r.series AND r2.effective_date <= DATE '2025-12-31')
),
e AS (
  SELECT l.id AS loan_id, coalesce(p.category, 'personal') AS product_category,
    CASE WHEN u.credit_score IS NULL THEN 'NO_SCORE' WHEN u.credit_score >= 750 THEN 'EXCELLENT'
         WHEN u.credit_score >= 650 THEN 'GOOD' WHEN u.credit_score >= 550 THEN 'FAIR' ELSE 'POOR' END AS credit_tier,
    l.interest_rate
  FROM l LEFT JOIN loan_product p ON p.product_code = l.product_code LEFT JOIN u ON u.id = l.borrower_id
)
SELECT e.loan_id, e.product_category, e.credit_tier,
  CAST(coalesce(s.rate, 0) AS INTEGER) AS spread_bps, 'PRIME' AS benchmark_code,
  CAST(coalesce((SELECT max(rate) FROM snap WHERE series = 'benchmark' AND code = 'PRIME'), 0) AS DECIMAL(10,4))
    AS benchmark_rate,
  e.interest_rate,
  CAST(e.interest_rate + CAST(coalesce(s.rate, 0) AS INTEGER) * 0.01 AS DECIMAL(8,2)) AS effective_rate
FROM e LEFT JOIN (SELECT code, category, max(rate) AS rate FROM snap WHERE series = 'spread' GROUP BY 1, 2) s
  ON s.code = e.credit_tier AND s.category = e.product_category
"""

CREDIT_TIER_ASSIGNMENT_SQL = f"""
SELECT id AS user_id, credit_score,
  CASE WHEN credit_score IS NULL THEN 'NO_SCORE' WHEN credit_score >= 750 THEN 'Excellent'
       WHEN credit_score >= 650 THEN 'Good' WHEN credit_score >= 550 THEN 'Fair' ELSE 'Poor' END AS credit_tier
FROM {latest('user_account')}
"""

CREDIT_TIER_RANGE_SQL = f"""
WITH bands(tier_code, lo, hi, w, p) AS (VALUES ('EXCELLENT', 750, 850, 0.2, 0.01), ('GOOD', 650, 749, 0.4, 0.03),
                                                ('FAIR', 550, 649, 0.7, 0.08), ('POOR', 300, 549, 1.0, 0.15))
SELECT u.id AS user_id, u.credit_score,
  CASE WHEN u.credit_score IS NULL THEN 'NO_SCORE' ELSE b.tier_code END AS tier_code,
  CAST(CASE WHEN u.credit_score IS NULL THEN 1.2 ELSE b.w END AS DECIMAL(5,4)) AS risk_weight,
  CAST(CASE WHEN u.credit_score IS NULL THEN 0.2 ELSE b.p END AS DECIMAL(5,4)) AS default_probability
FROM {latest('user_account')} u LEFT JOIN bands b ON u.credit_score BETWEEN b.lo AND b.hi
"""
