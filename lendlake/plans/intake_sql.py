"""Expected results of the intake jobs, in DuckDB's dialect."""

RATING_INTAKE_SQL = """
SELECT review_id, reviewer_id, reason IS NULL AS accepted, reason AS reject_reason FROM (
  SELECT DISTINCT review_id, reviewer_id, CASE
    WHEN rating IS NULL OR rating < 1 OR rating > 5 THEN 'INVALID_RATING'
    WHEN length(comment) > 1000 THEN 'TEXT_TOO_LONG'
    WHEN NOT EXISTS (SELECT 1 FROM user_account u WHERE u.id = reviewer_id) THEN 'USER_NOT_FOUND' END AS reason
  FROM rating_review)"""

KYC_INTAKE_SQL = """
WITH rows AS (
  SELECT DISTINCT id, user_id, document_type, document_number, created_at, CASE
    WHEN document_type IS NULL OR document_number IS NULL THEN 'MISSING_FIELD'
    WHEN NOT EXISTS (SELECT 1 FROM user_account u WHERE u.id = k.user_id) THEN 'USER_NOT_FOUND' END AS broken
  FROM kyc_data k),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id, broken IS NULL ORDER BY created_at NULLS FIRST, id) AS place FROM rows),
done AS (SELECT *, CASE WHEN broken IS NULL AND place > 1 THEN 'ALREADY_SUBMITTED' ELSE broken END AS reason FROM ranked)
SELECT id, user_id, document_type, reason IS NULL AS accepted, reason AS reject_reason,
  CASE WHEN reason IS NULL THEN sha256(document_number) END AS document_hash,
  CASE WHEN reason IS NULL THEN 'pending' END AS status FROM done"""

APPLICATION_OFFER_INTAKE_SQL = """
WITH apps AS (
  SELECT DISTINCT id, applicant_id, CASE
    WHEN amount <= 0 THEN 'INVALID_AMOUNT' WHEN term_months < 1 OR term_months > 360 THEN 'INVALID_TERM'
    WHEN length(purpose) > 500 THEN 'TEXT_TOO_LONG'
    WHEN NOT EXISTS (SELECT 1 FROM user_account u WHERE u.id = applicant_id) THEN 'USER_NOT_FOUND' END AS reason
  FROM loan_application),
offers AS (
  SELECT DISTINCT offer_id, app_id, CASE
    WHEN principal_amount < 25 THEN 'INVALID_PRINCIPAL'
    WHEN interest_rate_apr < 0 OR interest_rate_apr > 100 THEN 'INVALID_APR'
    WHEN term_months < 1 OR term_months > 360 THEN 'INVALID_TERM'
    WHEN length(conditions_text) > 2000 THEN 'TEXT_TOO_LONG'
    WHEN NOT EXISTS (SELECT 1 FROM apps a WHERE a.id = app_id AND a.reason IS NULL) THEN 'APPLICATION_NOT_FOUND' END AS reason
  FROM loan_offer),
both_kinds AS (
  SELECT 'application' AS request_type, id AS request_id, applicant_id AS parent_id, reason FROM apps
  UNION ALL SELECT 'offer', offer_id, app_id, reason FROM offers)
SELECT request_type, request_id, parent_id, reason IS NULL AS accepted, reason AS reject_reason,
  CASE WHEN reason IS NULL THEN 'pending' END AS status FROM both_kinds"""

PAYMENT_REQUEST_VALIDATION_SQL = """
WITH current_loan AS (SELECT id, arg_max(struct_pack(b := borrower_id), updated_at).b AS borrower_id FROM loan GROUP BY id)
SELECT pay_id, code IS NULL AS is_valid, code AS error_code FROM (
  SELECT DISTINCT pay_id, CASE
    WHEN amount IS NULL OR amount <= 0 THEN 'INVALID_AMOUNT'
    WHEN NOT EXISTS (SELECT 1 FROM current_loan l WHERE l.id = p.loan_id) THEN 'LOAN_NOT_FOUND'
    WHEN NOT EXISTS (SELECT 1 FROM current_loan l JOIN wallet_account w ON w.user_id = l.borrower_id
                     WHERE l.id = p.loan_id AND w.id = p.from_account_id) THEN 'WALLET_NOT_FOUND' END AS code
  FROM repayment p)"""

WALLET_AUDIT_CAPTURE_SQL = """
SELECT DISTINCT l.id AS ledger_id, l.wallet_id AS record_id, w.user_id, l.balance_before AS old_balance,
  l.balance_after AS new_balance, l.created_at
FROM transaction_ledger l LEFT JOIN wallet_account w ON w.id = l.wallet_id
WHERE l.balance_before IS NULL OR l.balance_before IS DISTINCT FROM l.balance_after"""
