"""Expected-result SQL (DuckDB dialect) stating what several jobs return.

Each statement runs over the source tables registered as views under their own
names; the tests compare it with the job's output.
"""

from lendlake.plans import activity_sql as asql
from lendlake.plans import cohorts_sql as csql
from lendlake.plans import intake_sql as isql
from lendlake.plans import market_sql as msql
from lendlake.plans import quality_sql as qsql
from lendlake.plans import reports_sql as rsql
from lendlake.plans import servicing_sql as ssql
from lendlake.plans import warehouse_sql as wsql

ORACLES: dict[str, str] = {
    "loan_fact_load": wsql.LOAN_FACTS_SQL,
    "loan_interest_measures": wsql.LOAN_INTEREST_MEASURES_SQL,
    "loans_by_status": wsql.LOANS_BY_STATUS_SQL,
    "monthly_origination_volume": wsql.MONTHLY_ORIGINATION_VOLUME_SQL,
    "fact_partitioned_write": wsql.FACT_PARTITION_NAMES_SQL,
    "user_dimension_rows": wsql.USER_DIMENSION_ROWS_SQL,
    "daily_portfolio_snapshot": wsql.DAILY_PORTFOLIO_SNAPSHOT_SQL,
    "portfolio_snapshot_history": wsql.PORTFOLIO_SNAPSHOT_HISTORY_SQL,
    "user_validation": qsql.USER_VALIDATION_SQL,
    "loan_validation": qsql.LOAN_VALIDATION_SQL,
    "source_validation_quarantine": qsql.VALIDATION_ERRORS_SQL,
    "error_code_breakdown": qsql.ERROR_CODE_BREAKDOWN_SQL,
    "staged_user_first_error": qsql.STAGED_USER_FIRST_ERROR_SQL,
    "staged_loan_first_error": qsql.STAGED_LOAN_FIRST_ERROR_SQL,
    "user_normalization": qsql.USER_NORMALIZATION_SQL,
    "application_request_validation": qsql.APPLICATION_REQUEST_VALIDATION_SQL,
    "offer_request_validation": qsql.OFFER_REQUEST_VALIDATION_SQL,
    "constraint_violations": qsql.CONSTRAINT_VIOLATIONS_SQL,
    "duplicate_keys": qsql.DUPLICATE_KEYS_SQL,
    "duplicate_flags": qsql.DUPLICATE_FLAGS_SQL,
    "quality_scorecard": qsql.QUALITY_SCORECARD_SQL,
    "table_row_counts": qsql.TABLE_ROW_COUNTS_SQL,
    "latest_market_snapshot": msql.LATEST_MARKET_SNAPSHOT_SQL,
    "reference_lookup": msql.REFERENCE_LOOKUP_SQL,
    "fx_rate_as_of": msql.FX_RATE_AS_OF_SQL,
    "usd_conversion": msql.USD_CONVERSION_SQL,
    "usd_exposure_by_currency": msql.USD_EXPOSURE_BY_CURRENCY_SQL,
    "loan_enrichment": msql.LOAN_ENRICHMENT_SQL,
    "credit_tier_assignment": msql.CREDIT_TIER_ASSIGNMENT_SQL,
    "credit_tier_range": msql.CREDIT_TIER_RANGE_SQL,
    "analytics_summary": rsql.ANALYTICS_SUMMARY_SQL,
    "portfolio_dashboard": rsql.PORTFOLIO_DASHBOARD_SQL,
    "lender_portfolio": rsql.LENDER_PORTFOLIO_SQL,
    "top_lenders_by_return": rsql.TOP_LENDERS_BY_RETURN_SQL,
    "admin_dashboard": rsql.ADMIN_DASHBOARD_SQL,
    "platform_metrics": rsql.PLATFORM_METRICS_SQL,
    "revenue_totals": rsql.REVENUE_TOTALS_SQL,
    "revenue_breakdown": rsql.REVENUE_BREAKDOWN_SQL,
    "revenue_by_month_product_region": rsql.REVENUE_BY_MONTH_PRODUCT_REGION_SQL,
    "delinquency_report": rsql.DELINQUENCY_REPORT_SQL,
    "delinquency_by_region_tier": rsql.DELINQUENCY_BY_REGION_TIER_SQL,
    "distribution_counts": rsql.DISTRIBUTION_COUNTS_SQL,
    "safe_user_profiles": rsql.SAFE_USER_PROFILES_SQL,
    "wallet_balances": rsql.WALLET_BALANCES_SQL,
    "party_loans": rsql.PARTY_LOANS_SQL,
    "approval_queue": rsql.APPROVAL_QUEUE_SQL,
    "audit_search": rsql.AUDIT_SEARCH_SQL,
    "installments_due": rsql.INSTALLMENTS_DUE_SQL,
    "loans_with_offer_terms": rsql.LOANS_WITH_OFFER_TERMS_SQL,
    "active_loans_view": rsql.ACTIVE_LOANS_VIEW_SQL,
    "transaction_monitor": rsql.TRANSACTION_MONITOR_SQL,
    "loan_listing_page": rsql.LOAN_LISTING_PAGE_SQL,
    "application_details": rsql.APPLICATION_DETAILS_SQL,
    "borrower_payment_history": rsql.BORROWER_PAYMENT_HISTORY_SQL,
    "most_recent_ledger": rsql.MOST_RECENT_LEDGER_SQL,
    "cohort_default_rates": rsql.COHORT_DEFAULT_RATES_SQL,
    "daily_cash_flows": rsql.DAILY_CASH_FLOWS_SQL,
    "latest_audit_change": asql.LATEST_AUDIT_CHANGE_SQL,
    "ledger_reconciliation": asql.LEDGER_RECONCILIATION_SQL,
    "wallet_ledger_drift": asql.WALLET_LEDGER_DRIFT_SQL,
    "cascading_delete": asql.CASCADING_DELETE_SQL,
    "hourly_request_stats": asql.HOURLY_REQUEST_STATS_SQL,
    "request_metrics_stream": asql.REQUEST_COUNTS_SQL,
    "request_totals": asql.REQUEST_TOTALS_SQL,
    "incremental_extract": asql.INCREMENTAL_EXTRACT_SQL,
    "watermark_advance": asql.WATERMARK_ADVANCE_SQL,
    "warehouse_incremental_load": asql.WAREHOUSE_MARKS_SQL,
    "staged_batch_write": asql.STAGED_BATCH_SQL,
    "csv_stage_roundtrip": asql.CSV_STAGE_ROUNDTRIP_SQL,
    "product_dimension_upsert": asql.PRODUCT_DIMENSION_SQL,
    "warehouse_full_load": asql.FACT_TABLE_SQL,
    "loan_stream_load": asql.FACT_TABLE_SQL,
    "request_counts": asql.REQUEST_COUNTS_SQL,
    "user_dimension_scd1": asql.USER_DIMENSION_SCD1_SQL,
    "volume_by_category_and_tier": asql.VOLUME_BY_CATEGORY_AND_TIER_SQL,
    "origination_tier_as_of": asql.ORIGINATION_TIER_AS_OF_SQL,
    "rating_intake": isql.RATING_INTAKE_SQL,
    "kyc_intake": isql.KYC_INTAKE_SQL,
    "application_offer_intake": isql.APPLICATION_OFFER_INTAKE_SQL,
    "payment_request_validation": isql.PAYMENT_REQUEST_VALIDATION_SQL,
    "wallet_audit_capture": isql.WALLET_AUDIT_CAPTURE_SQL,
    "lending_funnel": csql.LENDING_FUNNEL_SQL,
    "signup_retention": csql.SIGNUP_RETENTION_SQL,
    "applicant_track_record": csql.APPLICANT_TRACK_RECORD_SQL,
    "linked_identities": csql.LINKED_IDENTITIES_SQL,
    "loan_book_valuation": csql.LOAN_BOOK_VALUATION_SQL,
    "repayment_allocation": ssql.REPAYMENT_ALLOCATION_SQL,
    "loan_balance_audit": ssql.LOAN_BALANCE_AUDIT_SQL,
    "delinquency_roll_rates": ssql.DELINQUENCY_ROLL_RATES_SQL,
    "wallet_balance_history": ssql.WALLET_BALANCE_HISTORY_SQL,
    "snapshot_trend": ssql.SNAPSHOT_TREND_SQL,
    "loan_fact_restatement": ssql.LOAN_FACT_RESTATEMENT_SQL,
}
