"""Expected-result SQL of the data-quality jobs (DuckDB dialect, source tables as views)."""

from lendlake.plans.sql_parts import LOAN_STATUS_LIST, clean, latest

USER_VALIDATION_SQL = f"""
WITH u AS (SELECT DISTINCT * FROM user_account),
e AS (
  SELECT id, updated_at, list_filter([
    CASE WHEN id IS NULL THEN 'NULL_VALUE' END,
    CASE WHEN email IS NULL THEN 'NULL_VALUE' END,
    CASE WHEN role IS NULL THEN 'NULL_VALUE' END,
    CASE WHEN role IS NOT NULL AND {clean('role')} NOT IN ('borrower', 'lender', 'admin') THEN 'INVALID_ENUM' END,
    CASE WHEN credit_score IS NOT NULL AND credit_score NOT BETWEEN 300 AND 850 THEN 'OUT_OF_RANGE' END
  ], lambda x: x IS NOT NULL) AS error_codes
  FROM u
)
SELECT id, updated_at, len(error_codes) = 0 AS is_valid, CAST(len(error_codes) AS INTEGER) AS error_count, error_codes
FROM e
"""

LOAN_VALIDATION_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM loan),
e AS (
  SELECT id, updated_at, list_filter([
    CASE WHEN id IS NULL THEN 'NULL_VALUE' END,
    CASE WHEN borrower_id IS NULL THEN 'NULL_VALUE' END,
    CASE WHEN principal_amount IS NULL THEN 'NULL_VALUE' END,
    CASE WHEN interest_rate IS NULL THEN 'NULL_VALUE' END,
    CASE WHEN term_months IS NULL THEN 'NULL_VALUE' END,
    CASE WHEN borrower_id IS NOT NULL AND borrower_id NOT IN (SELECT id FROM user_account WHERE id IS NOT NULL)
         THEN 'INVALID_FK' END,
    CASE WHEN status IS NOT NULL AND {clean('status')} NOT IN {LOAN_STATUS_LIST} THEN 'INVALID_ENUM' END,
    CASE WHEN interest_rate IS NOT NULL AND interest_rate NOT BETWEEN 0 AND 100 THEN 'OUT_OF_RANGE' END
  ], lambda x: x IS NOT NULL) AS error_codes
  FROM l
)
SELECT id, updated_at, len(error_codes) = 0 AS is_valid, CAST(len(error_codes) AS INTEGER) AS error_count, error_codes
FROM e
"""

# One error row per failed rule and field, users then loans.
VALIDATION_ERRORS_SQL = f"""
WITH u AS (SELECT DISTINCT * FROM user_account),
ue AS (
  SELECT 'user_account' AS source_table, CAST(id AS VARCHAR) AS source_record_id, updated_at AS record_updated_at,
         unnest([
           CASE WHEN id IS NULL THEN {{'f': 'id', 'c': 'NULL_VALUE'}} END,
           CASE WHEN email IS NULL THEN {{'f': 'email', 'c': 'NULL_VALUE'}} END,
           CASE WHEN role IS NULL THEN {{'f': 'role', 'c': 'NULL_VALUE'}} END,
           CASE WHEN role IS NOT NULL AND {clean('role')} NOT IN ('borrower', 'lender', 'admin')
                THEN {{'f': 'role', 'c': 'INVALID_ENUM'}} END,
           CASE WHEN credit_score IS NOT NULL AND credit_score NOT BETWEEN 300 AND 850
                THEN {{'f': 'credit_score', 'c': 'OUT_OF_RANGE'}} END
         ]) AS e
  FROM u
),
l AS (SELECT DISTINCT * FROM loan),
le AS (
  SELECT 'loan' AS source_table, CAST(id AS VARCHAR) AS source_record_id, updated_at AS record_updated_at,
         unnest([
           CASE WHEN id IS NULL THEN {{'f': 'id', 'c': 'NULL_VALUE'}} END,
           CASE WHEN borrower_id IS NULL THEN {{'f': 'borrower_id', 'c': 'NULL_VALUE'}} END,
           CASE WHEN principal_amount IS NULL THEN {{'f': 'principal_amount', 'c': 'NULL_VALUE'}} END,
           CASE WHEN interest_rate IS NULL THEN {{'f': 'interest_rate', 'c': 'NULL_VALUE'}} END,
           CASE WHEN term_months IS NULL THEN {{'f': 'term_months', 'c': 'NULL_VALUE'}} END,
           CASE WHEN borrower_id IS NOT NULL AND borrower_id NOT IN (SELECT id FROM user_account WHERE id IS NOT NULL)
                THEN {{'f': 'borrower_id', 'c': 'INVALID_FK'}} END,
           CASE WHEN status IS NOT NULL AND {clean('status')} NOT IN {LOAN_STATUS_LIST}
                THEN {{'f': 'status', 'c': 'INVALID_ENUM'}} END,
           CASE WHEN interest_rate IS NOT NULL AND interest_rate NOT BETWEEN 0 AND 100
                THEN {{'f': 'interest_rate', 'c': 'OUT_OF_RANGE'}} END
         ]) AS e
  FROM l
)
SELECT source_table, source_record_id, record_updated_at, e.f AS field_name, e.c AS error_code, 'ERROR' AS severity
FROM (SELECT * FROM ue UNION ALL SELECT * FROM le) WHERE e IS NOT NULL
"""

ERROR_CODE_BREAKDOWN_SQL = f"""
SELECT source_table, error_code, count(*) AS occurrences,
       count(DISTINCT (coalesce(source_record_id, '<null>'), record_updated_at)) AS records
FROM ({VALIDATION_ERRORS_SQL}) GROUP BY 1, 2
"""

STAGED_USER_FIRST_ERROR_SQL = f"""
SELECT id, updated_at, v IS NULL AS is_valid, v AS validation_error FROM (
  SELECT DISTINCT id, updated_at,
    CASE WHEN id IS NULL THEN 'NULL_USER_ID'
         WHEN email IS NULL OR trim(email) = '' THEN 'NULL_EMAIL'
         WHEN role IS NOT NULL AND {clean('role')} NOT IN ('borrower', 'lender', 'admin') THEN 'INVALID_ROLE'
         WHEN credit_score IS NOT NULL AND credit_score NOT BETWEEN 300 AND 850 THEN 'INVALID_CREDIT_SCORE'
    END AS v
  FROM user_account)
"""


def _loan_first_error(id_code: str, fk_code: str, null_rate_fails: bool) -> str:
    rate = ("interest_rate IS NULL OR interest_rate NOT BETWEEN 0 AND 100" if null_rate_fails
            else "interest_rate IS NOT NULL AND interest_rate NOT BETWEEN 0 AND 100")
    return f"""
    CASE WHEN id IS NULL THEN '{id_code}'
         WHEN borrower_id IS NULL THEN 'NULL_BORROWER'
         WHEN borrower_id NOT IN (SELECT id FROM user_account WHERE id IS NOT NULL) THEN '{fk_code}'
         WHEN principal_amount IS NULL OR principal_amount <= 0 THEN 'INVALID_PRINCIPAL'
         WHEN {rate} THEN 'INVALID_RATE'
         WHEN term_months IS NULL OR term_months <= 0 THEN 'INVALID_TERM'
         WHEN status IS NULL OR {clean('status')} NOT IN {LOAN_STATUS_LIST} THEN 'INVALID_STATUS'
    END"""


STAGED_LOAN_FIRST_ERROR_SQL = f"""
SELECT id, updated_at, v IS NULL AS is_valid, v AS validation_error FROM (
  SELECT DISTINCT id, updated_at, {_loan_first_error('NULL_LOAN_ID', 'INVALID_BORROWER_FK', False)} AS v
  FROM (SELECT DISTINCT * FROM loan))
"""

LOAN_REJECT_CODES_SQL = f"""
SELECT id, updated_at, v IS NULL AS is_valid, v AS error_code FROM (
  SELECT DISTINCT id, updated_at, {_loan_first_error('INVALID_LOAN_ID', 'INVALID_BORROWER', True)} AS v
  FROM (SELECT DISTINCT * FROM loan))
"""

USER_NORMALIZATION_SQL = """
SELECT id, updated_at, lower(email) AS email, lower(role) AS role, r IS NULL AS is_valid, r AS reject_reason FROM (
  SELECT DISTINCT *, CASE
    WHEN email IS NOT NULL AND NOT (email LIKE '%_@__%.__%') THEN 'INVALID_EMAIL'
    WHEN credit_score IS NOT NULL AND credit_score NOT BETWEEN 300 AND 850 THEN 'INVALID_CREDIT_SCORE' END AS r
  FROM user_account)
"""

APPLICATION_REQUEST_VALIDATION_SQL = """
SELECT id, c IS NULL AS is_valid, c AS error_code FROM (
  SELECT DISTINCT id, CASE WHEN amount <= 0 THEN 'INVALID_AMOUNT'
    WHEN term_months NOT BETWEEN 1 AND 360 THEN 'INVALID_TERM'
    WHEN length(purpose) > 500 THEN 'TEXT_TOO_LONG' END AS c
  FROM loan_application)
"""

OFFER_REQUEST_VALIDATION_SQL = """
SELECT offer_id, c IS NULL AS is_valid, c AS error_code FROM (
  SELECT offer_id, CASE WHEN principal_amount < 25 THEN 'INVALID_PRINCIPAL'
    WHEN interest_rate_apr NOT BETWEEN 0 AND 100 THEN 'INVALID_APR'
    WHEN term_months NOT BETWEEN 1 AND 360 THEN 'INVALID_TERM'
    WHEN length(conditions_text) > 2000 THEN 'TEXT_TOO_LONG' END AS c
  FROM loan_offer)
"""

CONSTRAINT_VIOLATIONS_SQL = f"""
WITH u AS {latest('user_account')}, l AS {latest('loan')},
w AS (SELECT DISTINCT * FROM wallet_account), a AS (SELECT DISTINCT * FROM loan_application),
t AS (SELECT DISTINCT * FROM transaction_ledger), s AS (SELECT DISTINCT * FROM repayment_schedule),
checks AS (
  SELECT 'user_account' AS table_name, id AS record_id, 'chk_credit_score' AS rule_name, credit_score BETWEEN 300 AND 850 AS ok FROM u
  UNION ALL SELECT 'user_account', id, 'chk_role', role IN ('borrower', 'lender', 'admin') FROM u
  UNION ALL SELECT 'wallet_account', id, 'chk_balance_positive', balance >= 0 FROM w
  UNION ALL SELECT 'wallet_account', id, 'chk_wallet_status', status IN ('active', 'frozen', 'closed') FROM w
  UNION ALL SELECT 'loan_application', id, 'chk_loan_amount', amount > 0 FROM a
  UNION ALL SELECT 'loan_application', id, 'chk_term_months', term_months > 0 FROM a
  UNION ALL SELECT 'loan_application', id, 'chk_interest_rate', interest_rate BETWEEN 0 AND 100 FROM a
  UNION ALL SELECT 'loan_application', id, 'chk_app_status', status IN ('pending', 'approved', 'rejected', 'withdrawn') FROM a
  UNION ALL SELECT 'loan', id, 'chk_principal_positive', principal_amount > 0 FROM l
  UNION ALL SELECT 'loan', id, 'chk_loan_interest_rate', interest_rate BETWEEN 0 AND 100 FROM l
  UNION ALL SELECT 'loan', id, 'chk_loan_term', term_months > 0 FROM l
  UNION ALL SELECT 'loan', id, 'chk_outstanding_balance', outstanding_balance >= 0 FROM l
  UNION ALL SELECT 'loan', id, 'chk_loan_status', status IN ('active', 'paid_off', 'defaulted', 'cancelled') FROM l
  UNION ALL SELECT 'transaction_ledger', id, 'chk_trans_type', transaction_type IN
    ('deposit', 'withdrawal', 'loan_disbursement', 'loan_repayment', 'fee', 'interest', 'transfer') FROM t
  UNION ALL SELECT 'repayment_schedule', id, 'chk_principal_nonnegative', principal_amount >= 0 FROM s
  UNION ALL SELECT 'repayment_schedule', id, 'chk_interest_nonnegative', interest_amount >= 0 FROM s
  UNION ALL SELECT 'repayment_schedule', id, 'chk_paid_amount_nonnegative', paid_amount >= 0 FROM s
  UNION ALL SELECT 'repayment_schedule', id, 'chk_repay_status', status IN ('pending', 'paid', 'overdue', 'partial') FROM s
),
uniq AS (
  SELECT 'user_account' AS table_name, id AS record_id, 'uq_email' AS rule_name FROM u
    WHERE email IN (SELECT email FROM u WHERE email IS NOT NULL GROUP BY email HAVING count(DISTINCT id) > 1)
  UNION SELECT 'wallet_account', id, 'uq_account_number' FROM w
    WHERE account_number IN (SELECT account_number FROM w GROUP BY 1 HAVING count(DISTINCT id) > 1)
  UNION SELECT 'transaction_ledger', id, 'uq_reference_number' FROM t
    WHERE reference_number IN (SELECT reference_number FROM t GROUP BY 1 HAVING count(DISTINCT id) > 1)
)
SELECT DISTINCT table_name, record_id, rule_name FROM checks WHERE ok = FALSE
UNION SELECT table_name, record_id, rule_name FROM uniq
"""

DUPLICATE_KEYS_SQL = """
SELECT 'user_account' AS table_name, id AS key_value, count(*) AS occurrences FROM user_account WHERE id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'loan', id, count(*) FROM loan WHERE id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'loan_application', id, count(*) FROM loan_application WHERE id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'repayment', pay_id, count(*) FROM repayment WHERE pay_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'transaction_ledger', id, count(*) FROM transaction_ledger WHERE id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'request_events', event_id, count(*) FROM request_events WHERE event_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
"""

DUPLICATE_FLAGS_SQL = """
SELECT id, updated_at, CAST(n AS INTEGER) AS occurrence, n > 1 AS is_duplicate,
       CASE WHEN n > 1 THEN 'DUPLICATE' END AS error_code
FROM (SELECT id, updated_at, row_number() OVER (PARTITION BY id ORDER BY updated_at) AS n FROM loan)
"""

QUALITY_SCORECARD_SQL = f"""
WITH l AS {latest('loan')}, u AS {latest('user_account')}
SELECT 'loan.borrower_id nulls' AS check_item, count(*) FILTER (WHERE borrower_id IS NULL) AS violation_count FROM l
UNION ALL SELECT 'loan.principal nulls', count(*) FILTER (WHERE principal_amount IS NULL) FROM l
UNION ALL SELECT 'user.email nulls', count(*) FILTER (WHERE email IS NULL) FROM u
UNION ALL SELECT 'interest_rate > 100', count(*) FILTER (WHERE interest_rate > 100) FROM l
UNION ALL SELECT 'principal <= 0', count(*) FILTER (WHERE principal_amount <= 0) FROM l
UNION ALL SELECT 'term_months <= 0', count(*) FILTER (WHERE term_months <= 0) FROM l
UNION ALL SELECT 'orphan loans (no user)', count(*) FILTER (WHERE borrower_id IS NULL OR borrower_id NOT IN (SELECT id FROM u)) FROM l
UNION ALL SELECT 'wallets with valid owner', count(*) FILTER (WHERE user_id IN (SELECT id FROM u)) FROM wallet_account
"""

TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}"
    for t in ["user_account", "wallet_account", "loan_application", "loan_offer", "loan", "repayment_schedule",
              "repayment", "transaction_ledger", "audit_log", "request_events", "loan_product", "market_rates"])
