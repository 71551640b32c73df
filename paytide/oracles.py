"""DuckDB SQL statements of what some jobs return, used by the tests to check them.

Each statement reads the feed's tables as views named after them; each lives beside the code of
the job it checks.
"""

from paytide.operators import (ledger, merchant_metrics, names, quality, quarantine, rankings, repair, reports,
                               )
from paytide.plans import incremental, load, reload, upsert
from paytide.sources import landing

ORACLES = {
    "merchant_quarterly_metrics": merchant_metrics.MERCHANT_QUARTERLY_METRICS_SQL,
    "user_activity_span": reports.USER_ACTIVITY_SPAN_SQL,
    "cohort_retention": reports.COHORT_RETENTION_SQL,
    "user_idle_months": reports.USER_IDLE_MONTHS_SQL,
    "user_tax_year_totals": reports.USER_TAX_YEAR_TOTALS_SQL,
    "user_category_month_spend": reports.USER_CATEGORY_MONTH_SPEND_SQL,
    "user_month_category_pivot": reports.USER_MONTH_CATEGORY_PIVOT_SQL,
    "discretionary_share_monthly": reports.DISCRETIONARY_SHARE_MONTHLY_SQL,
    "merchant_category_quarter_totals": reports.MERCHANT_CATEGORY_QUARTER_TOTALS_SQL,
    "reportability_band_summary": reports.REPORTABILITY_BAND_SUMMARY_SQL,
    "weekly_spend_iso": reports.WEEKLY_SPEND_ISO_SQL,
    "monthly_spend_summary": reports.MONTHLY_SPEND_SUMMARY_SQL,
    "card_type_mix_monthly": reports.CARD_TYPE_MIX_MONTHLY_SQL,
    "currency_mix_report": reports.CURRENCY_MIX_REPORT_SQL,
    "refund_totals": reports.REFUND_TOTALS_SQL,
    "user_merchant_share": reports.USER_MERCHANT_SHARE_SQL,
    "merchant_quarter_user_reach": reports.MERCHANT_QUARTER_USER_REACH_SQL,
    "structuring_band_users": reports.STRUCTURING_BAND_USERS_SQL,
    "daily_spend_calendar": reports.DAILY_SPEND_CALENDAR_SQL,
    "top_users_per_month": rankings.TOP_USERS_PER_MONTH_SQL,
    "user_month_percentile": rankings.USER_MONTH_PERCENTILE_SQL,
    "duplicate_transaction_ids": ledger.DUPLICATE_TRANSACTION_IDS_SQL,
    "raw_dedup_snapshot": ledger.RAW_DEDUP_SNAPSHOT_SQL,
    "ledger_reconciliation": ledger.LEDGER_RECONCILIATION_SQL,
    "late_arrival_report": ledger.LATE_ARRIVAL_REPORT_SQL,
    "changed_landed_files": ledger.CHANGED_LANDED_FILES_SQL,
    "batch_completeness": ledger.BATCH_COMPLETENESS_SQL,
    "raw_source_audit": quality.RAW_SOURCE_AUDIT_SQL,
    "transactions_upsert": upsert.TRANSACTIONS_UPSERT_SQL,
    "staged_transactions": reports.STAGED_TRANSACTIONS_SQL,
    "enriched_transactions": reports.ENRICHED_TRANSACTIONS_SQL,
    "dim_users": reports.DIM_USERS_SQL,
    "high_value_screen": reports.HIGH_VALUE_SCREEN_SQL,
    "retry_rate_by_merchant": reports.RETRY_RATE_BY_MERCHANT_SQL,
    "landing_batch_select": reports.LANDING_BATCH_SELECT_SQL,
    "top_merchants_per_quarter": rankings.TOP_MERCHANTS_PER_QUARTER_SQL,
    "high_value_user_months": rankings.HIGH_VALUE_USER_MONTHS_SQL,
    "duplicate_batch_files": ledger.DUPLICATE_BATCH_FILES_SQL,
    "merchant_name_variants": names.MERCHANT_NAME_VARIANTS_SQL,
    "landing_csv_scan": landing.LANDING_CSV_SCAN_SQL,
    "landing_typed_scan": landing.LANDING_TYPED_SCAN_SQL,
    "quarantine_bad_rows": quarantine.QUARANTINE_BAD_ROWS_SQL,
    "raw_load_once": load.RAW_LOAD_ONCE_SQL,
    "changed_batch_reload": reload.CHANGED_BATCH_RELOAD_SQL,
    "raw_history_repair": repair.RAW_HISTORY_REPAIR_SQL,
    "interrupted_loads": ledger.INTERRUPTED_LOADS_SQL,
    "affected_user_months": incremental.AFFECTED_USER_MONTHS_SQL,
    "incremental_user_monthly_metrics": incremental.INCREMENTAL_USER_MONTHLY_METRICS_SQL,
    "incremental_merchant_quarterly_metrics": incremental.INCREMENTAL_MERCHANT_QUARTERLY_METRICS_SQL,
    "landing_quality_gate": quality.LANDING_QUALITY_GATE_SQL,
    "landing_quality_report": quality.LANDING_QUALITY_REPORT_SQL,
}
