"""Each query against its DuckDB reference statement, as multisets of rows."""

import os

import pytest

from ledgerlens import entrypoints as ep
from ledgerlens.operators import reference_sql as op_sql
from ledgerlens.plans import reference_sql as plan_sql
from ledgerlens.sources import reference_sql as source_sql
from ledgerlens.sqlref import over_enriched
from tests.conftest import data_dir
from tests.frames import diff_multisets, duckdb_for, duckdb_rows, spark_rows

MERGED_ROWS = f"SELECT * EXCLUDE (last_update_id) FROM ({op_sql.PAYMENT_UPDATE_MERGE_SQL})"

CASES = {
    "parse_dates": (ep.parse_dates, over_enriched(op_sql.PARSE_DATES_SQL)),
    "fx_conversion": (ep.fx_conversion, over_enriched(op_sql.FX_CONVERSION_SQL)),
    "days_to_pay": (ep.days_to_pay, over_enriched(op_sql.DAYS_TO_PAY_SQL)),
    "outstanding_balance": (ep.outstanding_balance, over_enriched(op_sql.OUTSTANDING_BALANCE_SQL)),
    "overdue_status": (ep.overdue_status, over_enriched(op_sql.OVERDUE_STATUS_SQL)),
    "aging_bucket": (ep.aging_bucket, over_enriched(op_sql.AGING_BUCKET_SQL)),
    "discount_eligibility": (ep.discount_eligibility, over_enriched(op_sql.DISCOUNT_ELIGIBILITY_SQL)),
    "discount_outcome": (ep.discount_outcome, over_enriched(op_sql.DISCOUNT_OUTCOME_SQL)),
    "discount_value": (ep.discount_value, over_enriched(op_sql.DISCOUNT_VALUE_SQL)),
    "po_match": (ep.po_match, over_enriched(op_sql.PO_MATCH_SQL)),
    "late_payment": (ep.late_payment, over_enriched(op_sql.LATE_PAYMENT_SQL)),
    "stale_workflow": (ep.stale_workflow, over_enriched(op_sql.STALE_WORKFLOW_SQL)),
    "duplicate_risk": (ep.duplicate_risk, over_enriched(op_sql.DUPLICATE_RISK_SQL)),
    "posting_month": (ep.posting_month, over_enriched(op_sql.POSTING_MONTH_SQL)),
    "exception_flag": (ep.exception_flag, over_enriched(op_sql.EXCEPTION_FLAG_SQL)),
    "issue_type": (ep.issue_type, over_enriched(op_sql.ISSUE_TYPE_SQL)),
    "urgency": (ep.urgency, over_enriched(op_sql.URGENCY_SQL)),
    "days_open": (ep.days_open, over_enriched(op_sql.DAYS_OPEN_SQL)),
    "enrich_invoices": (ep.enrich_invoices, over_enriched(op_sql.ENRICHED_ROWS_SQL)),
    "enriched_export": (ep.enriched_export, over_enriched(op_sql.ENRICHED_EXPORT_SQL)),
    "sql_view": (ep.sql_view, over_enriched(op_sql.ENRICHED_ROWS_SQL)),
    "report_bundle": (ep.report_bundle, over_enriched(plan_sql.REPORT_BUNDLE_SQL)),
    "required_columns": (ep.required_columns, source_sql.REQUIRED_COLUMNS_SQL),
    "duplicate_invoice_numbers": (ep.duplicate_invoice_numbers, op_sql.DUPLICATE_INVOICE_NUMBERS_SQL),
    "unrecognized_currencies": (ep.unrecognized_currencies, op_sql.UNRECOGNIZED_CURRENCIES_SQL),
    "exact_repeat_rows": (ep.exact_repeat_rows, op_sql.EXACT_REPEAT_ROWS_SQL),
    "unknown_status_values": (ep.unknown_status_values, op_sql.UNKNOWN_STATUS_VALUES_SQL),
    "date_parse_failures": (ep.date_parse_failures, op_sql.DATE_PARSE_FAILURES_SQL),
    "duplicate_risk_pairs": (ep.duplicate_risk_pairs, over_enriched(op_sql.DUPLICATE_RISK_PAIRS_SQL, with_helpers=True)),
    "duplicate_reference_groups": (ep.duplicate_reference_groups, op_sql.DUPLICATE_REFERENCE_GROUPS_SQL),
    "invoice_current_state": (ep.invoice_current_state, op_sql.INVOICE_CURRENT_STATE_SQL),
    "payment_update_merge": (ep.payment_update_merge, op_sql.PAYMENT_UPDATE_MERGE_SQL),
    "payment_update_orphans": (ep.payment_update_orphans, op_sql.PAYMENT_UPDATE_ORPHANS_SQL),
    "current_state_kpi_summary": (ep.current_state_kpi_summary, over_enriched(plan_sql.KPI_SUMMARY_SQL, source=MERGED_ROWS)),
    "status_change_history": (ep.status_change_history, op_sql.STATUS_CHANGE_HISTORY_SQL),
    "block_resolution_time": (ep.block_resolution_time, op_sql.BLOCK_RESOLUTION_TIME_SQL),
    "blocked_reason_aging": (ep.blocked_reason_aging, op_sql.BLOCKED_REASON_AGING_SQL),
    "update_volume_by_hour": (ep.update_volume_by_hour, op_sql.UPDATE_VOLUME_BY_HOUR_SQL),
    "late_payment_frequency": (ep.late_payment_frequency, over_enriched(plan_sql.LATE_PAYMENT_FREQUENCY_SQL)),
    "days_to_pay_by_expense": (ep.days_to_pay_by_expense, over_enriched(plan_sql.DAYS_TO_PAY_BY_EXPENSE_SQL)),
    "overdue_by_cost_center": (ep.overdue_by_cost_center, over_enriched(plan_sql.OVERDUE_BY_COST_CENTER_SQL)),
    "pareto_vendor_spend": (ep.pareto_vendor_spend, over_enriched(plan_sql.PARETO_VENDOR_SPEND_SQL)),
    "missed_discount_by_vendor": (ep.missed_discount_by_vendor, over_enriched(plan_sql.MISSED_DISCOUNT_BY_VENDOR_SQL)),
    "on_time_by_payment_method": (ep.on_time_by_payment_method, over_enriched(plan_sql.ON_TIME_BY_PAYMENT_METHOD_SQL)),
    "longest_blocked_invoices": (ep.longest_blocked_invoices, over_enriched(plan_sql.LONGEST_BLOCKED_INVOICES_SQL)),
    "exception_summary": (ep.exception_summary, over_enriched(plan_sql.EXCEPTION_SUMMARY_SQL)),
    "kpi_summary": (ep.kpi_summary, over_enriched(plan_sql.KPI_SUMMARY_SQL)),
    "currency_mix": (ep.currency_mix, plan_sql.CURRENCY_MIX_SQL),
    "kpi_by_month_end": (ep.kpi_by_month_end, plan_sql.KPI_BY_MONTH_END_SQL),
    "monthly_invoice_volume": (ep.monthly_invoice_volume, over_enriched(plan_sql.MONTHLY_INVOICE_VOLUME_SQL)),
    "vendor_activity": (ep.vendor_activity, over_enriched(plan_sql.VENDOR_ACTIVITY_SQL)),
    "aging_summary": (ep.aging_summary, over_enriched(plan_sql.AGING_SUMMARY_SQL)),
    "payment_status_summary": (ep.payment_status_summary, over_enriched(plan_sql.PAYMENT_STATUS_SUMMARY_SQL)),
    "overdue_exposure": (ep.overdue_exposure, over_enriched(plan_sql.OVERDUE_EXPOSURE_SQL)),
    "on_time_performance": (ep.on_time_performance, over_enriched(plan_sql.ON_TIME_PERFORMANCE_SQL)),
    "review_blocked_monitor": (ep.review_blocked_monitor, over_enriched(plan_sql.REVIEW_BLOCKED_MONITOR_SQL)),
    "aging_by_vendor": (ep.aging_by_vendor, over_enriched(plan_sql.AGING_BY_VENDOR_SQL)),
    "aging_rollup": (ep.aging_rollup, over_enriched(plan_sql.AGING_ROLLUP_SQL)),
    "currency_exposure": (ep.currency_exposure, over_enriched(plan_sql.CURRENCY_EXPOSURE_SQL)),
    "monthly_spend_by_currency": (ep.monthly_spend_by_currency, over_enriched(plan_sql.MONTHLY_SPEND_BY_CURRENCY_SQL)),
    "payments_by_day": (ep.payments_by_day, over_enriched(plan_sql.PAYMENTS_BY_DAY_SQL)),
    "pending_discounts": (ep.pending_discounts, over_enriched(plan_sql.PENDING_DISCOUNTS_SQL)),
    "top_overdue_per_vendor": (ep.top_overdue_per_vendor, over_enriched(plan_sql.TOP_OVERDUE_PER_VENDOR_SQL)),
    "vendor_name_variants": (ep.vendor_name_variants, op_sql.VENDOR_NAME_VARIANTS_SQL),
    "vendor_name_clusters": (ep.vendor_name_clusters, op_sql.VENDOR_NAME_CLUSTERS_SQL),
    "vendor_scorecard": (ep.vendor_scorecard, over_enriched(plan_sql.VENDOR_SCORECARD_SQL)),
    "first_pass_by_vendor": (ep.first_pass_by_vendor, over_enriched(plan_sql.FIRST_PASS_BY_VENDOR_SQL)),
}

SCALES = ["sf0.001", "odd"]


@pytest.fixture(scope="module")
def connections():
    cache = {}

    def get(scale):
        if scale not in cache:
            cache[scale] = duckdb_for(data_dir(scale))
        return cache[scale]

    return get


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, connections, name, scale):
    folder = data_dir(scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    query, sql = CASES[name]
    df = query(spark, folder)
    columns, expected = duckdb_rows(connections(scale), sql)
    assert df.columns == columns
    only_spark, only_reference = diff_multisets(spark_rows(df), expected)
    assert not only_spark and not only_reference, (only_spark, only_reference)
