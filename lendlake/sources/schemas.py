"""Declared schemas of the source tables.

Sources are read with these schemas rather than inferred ones, so a file with
drifting types fails fast instead of silently changing results. Timestamps are
wall-clock values without a time zone (``TimestampNTZType``); money is decimal.
"""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_L = LongType()
_I = IntegerType()
_S = StringType()
_B = BooleanType()
_D = DateType()
_T = TimestampNTZType()
_F = DoubleType()


def _dec(p, s):
    return DecimalType(p, s)


def _schema(*fields):
    return StructType([StructField(n, t, True) for n, t in fields])


USER_ACCOUNT = _schema(
    ("id", _L), ("email", _S), ("password_hash", _S), ("full_name", _S), ("role", _S),
    ("phone", _S), ("address", _S), ("credit_score", _I), ("is_active", _B),
    ("created_at", _T), ("updated_at", _T), ("region_code", _S),
)

WALLET_ACCOUNT = _schema(
    ("id", _L), ("user_id", _L), ("balance", _dec(15, 2)), ("currency", _S),
    ("account_number", _S), ("status", _S), ("created_at", _T), ("updated_at", _T),
    ("hold_balance", _dec(15, 2)),
)

LOAN_APPLICATION = _schema(
    ("id", _L), ("applicant_id", _L), ("amount", _dec(15, 2)), ("purpose", _S),
    ("term_months", _I), ("interest_rate", _dec(5, 2)), ("status", _S), ("reviewed_by", _L),
    ("reviewed_at", _T), ("created_at", _T), ("updated_at", _T),
)

LOAN_OFFER = _schema(
    ("offer_id", _L), ("app_id", _L), ("lender_type", _S), ("lender_id", _L),
    ("principal_amount", _dec(18, 2)), ("currency_code", _S), ("interest_rate_apr", _dec(6, 3)),
    ("repayment_type", _S), ("term_months", _I), ("grace_period_days", _I),
    ("fees_flat", _dec(18, 2)), ("fees_percent", _dec(5, 3)), ("conditions_text", _S),
    ("status", _S), ("created_at", _T),
)

LOAN = _schema(
    ("id", _L), ("application_id", _L), ("borrower_id", _L), ("lender_id", _L),
    ("principal_amount", _dec(15, 2)), ("interest_rate", _dec(5, 2)), ("term_months", _I),
    ("monthly_payment", _dec(15, 2)), ("outstanding_balance", _dec(15, 2)), ("status", _S),
    ("disbursed_at", _T), ("maturity_date", _D), ("created_at", _T), ("updated_at", _T),
    ("offer_id", _L), ("product_code", _S), ("currency_code", _S), ("fees_percent", _dec(5, 3)),
    ("origination_fee", _dec(15, 2)),
)

REPAYMENT_SCHEDULE = _schema(
    ("id", _L), ("loan_id", _L), ("installment_number", _I), ("due_date", _D),
    ("principal_amount", _dec(15, 2)), ("interest_amount", _dec(15, 2)),
    ("total_amount", _dec(15, 2)), ("paid_amount", _dec(15, 2)), ("paid_at", _T),
    ("status", _S), ("created_at", _T), ("updated_at", _T),
)

REPAYMENT = _schema(
    ("pay_id", _L), ("loan_id", _L), ("from_account_id", _L), ("to_account_id", _L),
    ("amount", _dec(18, 2)), ("currency_code", _S), ("created_at", _T), ("status", _S),
)

TRANSACTION_LEDGER = _schema(
    ("id", _L), ("wallet_id", _L), ("loan_id", _L), ("transaction_type", _S),
    ("amount", _dec(15, 2)), ("balance_before", _dec(15, 2)), ("balance_after", _dec(15, 2)),
    ("description", _S), ("reference_number", _S), ("created_at", _T),
)

AUDIT_LOG = _schema(
    ("id", _L), ("user_id", _L), ("action", _S), ("table_name", _S), ("record_id", _L),
    ("old_values", _S), ("new_values", _S), ("ip_address", _S), ("user_agent", _S),
    ("created_at", _T),
)

REQUEST_EVENTS = _schema(
    ("event_id", _L), ("ts", _T), ("operation", _S), ("cache_key", _S), ("outcome", _S),
    ("latency_ms", _F), ("error_type", _S), ("keys_invalidated", _I), ("user_id", _L),
)

LOAN_PRODUCT = _schema(
    ("product_code", _S), ("product_name", _S), ("category", _S), ("min_amount", _dec(15, 2)),
    ("max_amount", _dec(15, 2)), ("min_term_months", _I), ("max_term_months", _I),
    ("base_interest_rate", _dec(5, 2)), ("is_active", _B),
)

MARKET_RATES = _schema(
    ("series", _S), ("code", _S), ("category", _S), ("base_currency", _S),
    ("rate", _dec(15, 6)), ("term_months", _I), ("effective_date", _D), ("source", _S),
    ("loaded_at", _T),
)

SCHEMAS = {
    "user_account": USER_ACCOUNT,
    "wallet_account": WALLET_ACCOUNT,
    "loan_application": LOAN_APPLICATION,
    "loan_offer": LOAN_OFFER,
    "loan": LOAN,
    "repayment_schedule": REPAYMENT_SCHEDULE,
    "repayment": REPAYMENT,
    "transaction_ledger": TRANSACTION_LEDGER,
    "audit_log": AUDIT_LOG,
    "request_events": REQUEST_EVENTS,
    "loan_product": LOAN_PRODUCT,
    "market_rates": MARKET_RATES,
}

# The order in which source tables are listed in counts and reports.
SOURCE_TABLES = list(SCHEMAS)

# Tables that only intake reads.
SCHEMAS |= {
    "rating_review": _schema(("review_id", _L), ("reviewer_id", _L), ("rating", _I), ("comment", _S), ("created_at", _T)),
    "kyc_data": _schema(
        ("id", _L), ("user_id", _L), ("document_type", _S), ("document_number", _S), ("verification_status", _S),
        ("verified_at", _T), ("verified_by", _L), ("notes", _S), ("created_at", _T), ("updated_at", _T)),
}
