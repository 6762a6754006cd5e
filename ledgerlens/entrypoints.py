"""Runnable jobs over a folder of AP tables.

Every function takes a SparkSession and the folder holding the tables
(``ap_invoices``, ``payment_updates``, ``export_lines``, ``fx_rates``) and
returns a DataFrame. Jobs that write (enrichment, export, bundle) write under
the session's shared folder and return what they read back. The snapshot date and
exchange rates come from the session, see :func:`ledgerlens.config.session_settings`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.config import session_settings
from ledgerlens.operators import current_state as state_ops
from ledgerlens.operators import duplicates as dup_ops
from ledgerlens.operators import messages as message_ops
from ledgerlens.operators import outliers
from ledgerlens.operators import quality as quality_ops
from ledgerlens.operators import state_history as history_ops
from ledgerlens.operators import vendors as vendor_ops
from ledgerlens.operators.enrich import enrich, enrich_row_level, parse_invoice_dates
from ledgerlens.plans import approximate, dashboard, kpis, reports, rollforward, trends
from ledgerlens.plans.jobs import (
    ENRICHED,
    MANIFEST,
    MERGED_STATE,
    read_manifest,
    run_csv_ingest,
    run_current_state,
    run_enrichment,
    run_report_bundle,
    run_state_history,
    write_current_state,
)
from ledgerlens.sources import export_files, tables
from ledgerlens.sources.sinks import read_enriched_export, register_sql_view, write_enriched_export
from ledgerlens.workspace import ensure_checkpoint_dir, job_dir

KEY = ["invoice_num", "source_file"]


def _invoices(spark, tables_dir) -> DataFrame:
    return tables.invoices(spark, tables_dir)


def _row_level(spark, tables_dir) -> DataFrame:
    return enrich_row_level(_invoices(spark, tables_dir), session_settings(spark))


def _enriched(spark, tables_dir) -> DataFrame:
    return enrich(_invoices(spark, tables_dir), session_settings(spark))


def _project(df: DataFrame, *columns) -> DataFrame:
    return df.select(*KEY, *columns)


# ---- enrichment, column by column -------------------------------------------------

def parse_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = parse_invoice_dates(_invoices(spark, tables_dir))
    return _project(df, "invoice_date", "posting_date", "due_date", "payment_date", "discount_due_date")


def fx_conversion(spark, tables_dir):
    return _project(_row_level(spark, tables_dir), "fx_rate_used", "invoice_amount_usd", "amount_paid_usd")


def days_to_pay(spark, tables_dir):
    return _project(_row_level(spark, tables_dir), "days_to_pay")


def outstanding_balance(spark, tables_dir):
    return _project(_row_level(spark, tables_dir), "outstanding_amount", "outstanding_amount_usd")


def overdue_status(spark, tables_dir):
    return _project(_row_level(spark, tables_dir), "is_overdue", "days_past_due")


def aging_bucket(spark, tables_dir):
    return _project(_row_level(spark, tables_dir), "aging_bucket")


def discount_eligibility(spark, tables_dir):
    return _project(_row_level(spark, tables_dir), "is_discount_eligible")


def discount_outcome(spark, tables_dir):
    return _project(
        _row_level(spark, tables_dir), "discount_captured_calc", "discount_missed_calc", "missed_discount_flag"
    )


def discount_value(spark, tables_dir):
    return _project(_row_level(spark, tables_dir), "captured_discount_value", "missed_discount_value")


def po_match(spark, tables_dir):
    return _project(_row_level(spark, tables_dir), "is_po_based", "has_po_exception", "first_pass_match")


def late_payment(spark, tables_dir):
    return _project(_row_level(spark, tables_dir), "late_payment_flag")


def stale_workflow(spark, tables_dir):
    return _project(_row_level(spark, tables_dir), "blocked_over_30_days", "in_review_over_15_days")


def posting_month(spark, tables_dir):
    return _project(_row_level(spark, tables_dir), "posting_month_num", "posting_month_name", "posting_month_label")


def days_open(spark, tables_dir):
    return _project(_row_level(spark, tables_dir), "days_open_as_of_snapshot")


def duplicate_risk(spark, tables_dir):
    return _project(_enriched(spark, tables_dir), "duplicate_risk_flag")


def exception_flag(spark, tables_dir):
    return _project(_enriched(spark, tables_dir), "is_exception")


def issue_type(spark, tables_dir):
    return _project(_enriched(spark, tables_dir), "issue_type")


def urgency(spark, tables_dir):
    return _project(_enriched(spark, tables_dir), "urgency_level", "urgency_sort")


# ---- whole jobs, sinks and views ----------------------------------------------------

def enrich_invoices(spark, tables_dir):
    """Run the enrichment job and return the enriched table it wrote."""
    out_dir = job_dir(spark, "enrich_invoices", tables_dir)
    paths = run_enrichment(spark, _invoices(spark, tables_dir), out_dir, session_settings(spark))
    return read_enriched_export(spark, paths[ENRICHED], ordered=False)


def enriched_export(spark, tables_dir):
    """Write the ordered export, then read it back in export order."""
    path = job_dir(spark, "enriched_export", tables_dir)
    write_enriched_export(_invoices(spark, tables_dir), path, session_settings(spark))
    return read_enriched_export(spark, path)


def report_bundle(spark, tables_dir):
    """Enrich, then write the eight reports and return the manifest."""
    enrich_dir = job_dir(spark, "report_bundle_input", tables_dir)
    paths = run_enrichment(spark, _invoices(spark, tables_dir), enrich_dir, session_settings(spark))
    bundle = run_report_bundle(spark, paths[ENRICHED], job_dir(spark, "report_bundle", tables_dir))
    return read_manifest(spark, bundle[MANIFEST])


def sql_view(spark, tables_dir):
    register_sql_view(_enriched(spark, tables_dir))
    return spark.sql("SELECT * FROM ap_data")


def load_csv_files(spark, csv_dir):
    """Invoice rows from the CSV export files in a folder, ready to be written as ``ap_invoices``."""
    return export_files.load_csv_files(spark, csv_dir)


def csv_ingest(spark, tables_dir):
    """Rows of the accepted export files; writes a list of the rejected ones and warns of them."""
    return run_csv_ingest(spark, tables.export_lines(spark, tables_dir), job_dir(spark, "csv_ingest", tables_dir))


def required_columns(spark, tables_dir):
    return export_files.required_columns(tables.export_lines(spark, tables_dir))


# ---- data quality -----------------------------------------------------------------------

def duplicate_invoice_numbers(spark, tables_dir):
    return dup_ops.duplicate_invoice_numbers(_invoices(spark, tables_dir))


def unrecognized_currencies(spark, tables_dir):
    return quality_ops.unrecognized_currencies(_invoices(spark, tables_dir), tables.fx_rates(spark, tables_dir))


def exact_repeat_rows(spark, tables_dir):
    return dup_ops.exact_repeat_rows(_invoices(spark, tables_dir))


def unknown_status_values(spark, tables_dir):
    return quality_ops.unknown_status_values(_invoices(spark, tables_dir))


def date_parse_failures(spark, tables_dir):
    return quality_ops.date_parse_failures(_invoices(spark, tables_dir))


def duplicate_risk_pairs(spark, tables_dir):
    enriched = enrich(_invoices(spark, tables_dir), session_settings(spark), keep_predecessor=True)
    return dup_ops.duplicate_risk_pairs(enriched)


def duplicate_reference_groups(spark, tables_dir):
    return dup_ops.duplicate_reference_groups(_invoices(spark, tables_dir))


# ---- current state and messages -----------------------------------------------------------

def invoice_current_state(spark, tables_dir):
    return write_current_state(spark, _invoices(spark, tables_dir), job_dir(spark, "current_state", tables_dir))


def _merged_state(spark, tables_dir) -> DataFrame:
    """The current state with messages merged in, for jobs that go on from it."""
    current = state_ops.invoice_current_state(_invoices(spark, tables_dir))
    return state_ops.payment_update_merge(current, tables.payment_updates(spark, tables_dir)).drop("last_update_id")


def payment_update_merge(spark, tables_dir):
    """Write the current state, the state with messages merged in and the unmatched messages; return the merged one."""
    updates = tables.payment_updates(spark, tables_dir)
    return spark.read.parquet(run_current_state(spark, _invoices(spark, tables_dir), updates, job_dir(spark, "merged_state", tables_dir))[MERGED_STATE])


def invoice_state_history(spark, tables_dir):
    """Write every state of every invoice with its period of validity, and return that table."""
    return run_state_history(spark, _invoices(spark, tables_dir), tables.payment_updates(spark, tables_dir), job_dir(spark, "state_history", tables_dir))


def unexplained_reextracts(spark, tables_dir):
    return history_ops.unexplained_reextracts(_invoices(spark, tables_dir), tables.payment_updates(spark, tables_dir))


def payables_rollforward(spark, tables_dir):
    """The twelve months up to the snapshot, per company, from a state history written for this report."""
    settings = session_settings(spark)
    invoices, updates = _invoices(spark, tables_dir), tables.payment_updates(spark, tables_dir)
    history = run_state_history(spark, invoices, updates, job_dir(spark, "payables_rollforward", tables_dir))
    return rollforward.payables_rollforward(history, trends.trailing_month_ends(settings.snapshot_date), settings)


def amount_outliers(spark, tables_dir):
    return outliers.amount_outliers(state_ops.invoice_current_state(_invoices(spark, tables_dir)))


def payment_update_orphans(spark, tables_dir):
    return state_ops.payment_update_orphans(_invoices(spark, tables_dir), tables.payment_updates(spark, tables_dir))


def current_state_kpi_summary(spark, tables_dir):
    merged = _merged_state(spark, tables_dir)
    extracts = parse_invoice_dates(_invoices(spark, tables_dir))
    return kpis.kpi_summary(enrich(merged, session_settings(spark), counted=extracts))


def status_change_history(spark, tables_dir):
    return message_ops.status_change_history(tables.payment_updates(spark, tables_dir))


def block_resolution_time(spark, tables_dir):
    return message_ops.block_resolution_time(tables.payment_updates(spark, tables_dir))


def blocked_reason_aging(spark, tables_dir):
    return message_ops.blocked_reason_aging(tables.payment_updates(spark, tables_dir))


def update_volume_by_hour(spark, tables_dir):
    return message_ops.update_volume_by_hour(tables.payment_updates(spark, tables_dir))


# ---- reports and KPIs ------------------------------------------------------------------------

def late_payment_frequency(spark, tables_dir):
    return reports.late_payment_frequency(_row_level(spark, tables_dir))


def days_to_pay_by_expense(spark, tables_dir):
    return reports.days_to_pay_by_expense(_row_level(spark, tables_dir))


def overdue_by_cost_center(spark, tables_dir):
    return reports.overdue_by_cost_center(_row_level(spark, tables_dir))


def pareto_vendor_spend(spark, tables_dir):
    return reports.pareto_vendor_spend(_row_level(spark, tables_dir))


def missed_discount_by_vendor(spark, tables_dir):
    return reports.missed_discount_by_vendor(_row_level(spark, tables_dir))


def on_time_by_payment_method(spark, tables_dir):
    return reports.on_time_by_payment_method(_row_level(spark, tables_dir))


def longest_blocked_invoices(spark, tables_dir):
    return reports.longest_blocked_invoices(_enriched(spark, tables_dir))


def exception_summary(spark, tables_dir):
    return reports.exception_summary(_enriched(spark, tables_dir))


def kpi_summary(spark, tables_dir):
    return kpis.kpi_summary(_enriched(spark, tables_dir))


def currency_mix(spark, tables_dir):
    return kpis.currency_mix(_invoices(spark, tables_dir))


def kpi_by_month_end(spark, tables_dir):
    snapshots = trends.trailing_month_ends(session_settings(spark).snapshot_date)
    return trends.kpi_by_month_end(_invoices(spark, tables_dir), snapshots, session_settings(spark))


# ---- dashboard datasets -------------------------------------------------------------------------

def monthly_invoice_volume(spark, tables_dir):
    return dashboard.monthly_invoice_volume(_row_level(spark, tables_dir))


def vendor_activity(spark, tables_dir):
    return dashboard.vendor_activity(_enriched(spark, tables_dir))


def aging_summary(spark, tables_dir):
    return dashboard.aging_summary(_row_level(spark, tables_dir))


def payment_status_summary(spark, tables_dir):
    return dashboard.payment_status_summary(_row_level(spark, tables_dir))


def overdue_exposure(spark, tables_dir):
    return dashboard.overdue_exposure(_row_level(spark, tables_dir))


def on_time_performance(spark, tables_dir):
    return dashboard.on_time_performance(_row_level(spark, tables_dir))


def review_blocked_monitor(spark, tables_dir):
    return dashboard.review_blocked_monitor(_enriched(spark, tables_dir))


def aging_by_vendor(spark, tables_dir):
    return dashboard.aging_by_vendor(_row_level(spark, tables_dir))


def aging_rollup(spark, tables_dir):
    return dashboard.aging_rollup(_row_level(spark, tables_dir))


def currency_exposure(spark, tables_dir):
    return dashboard.currency_exposure(_row_level(spark, tables_dir))


def monthly_spend_by_currency(spark, tables_dir):
    return dashboard.monthly_spend_by_currency(_row_level(spark, tables_dir))


def payments_by_day(spark, tables_dir):
    return dashboard.payments_by_day(_row_level(spark, tables_dir))


def pending_discounts(spark, tables_dir):
    return dashboard.pending_discounts(_row_level(spark, tables_dir))


def top_overdue_per_vendor(spark, tables_dir):
    return dashboard.top_overdue_per_vendor(_row_level(spark, tables_dir))


# ---- vendors ---------------------------------------------------------------------------------------

def vendor_name_variants(spark, tables_dir):
    return vendor_ops.vendor_name_variants(_invoices(spark, tables_dir))


def vendor_name_clusters(spark, tables_dir):
    ensure_checkpoint_dir(spark)
    return vendor_ops.vendor_name_clusters(_invoices(spark, tables_dir))


def vendor_scorecard(spark, tables_dir):
    return vendor_ops.vendor_scorecard(_enriched(spark, tables_dir))


def first_pass_by_vendor(spark, tables_dir):
    return vendor_ops.first_pass_by_vendor(_row_level(spark, tables_dir))


# ---- approximate summaries ---------------------------------------------------------------------------

def approx_days_to_pay_quantiles(spark, tables_dir):
    return approximate.approx_days_to_pay_quantiles(_row_level(spark, tables_dir))


def approx_distinct_vendors_by_month(spark, tables_dir):
    return approximate.approx_distinct_vendors_by_month(_row_level(spark, tables_dir))


def approx_top_vendors_by_spend(spark, tables_dir):
    return approximate.approx_top_vendors_by_spend(_row_level(spark, tables_dir))



# ---- predictive views ---------------------------------------------------------------------

def late_payment_model(spark, tables_dir):
    from ledgerlens.plans import models

    return models.late_payment_model(_row_level(spark, tables_dir))


def days_to_pay_model(spark, tables_dir):
    from ledgerlens.plans import models

    return models.days_to_pay_model(_row_level(spark, tables_dir), session_settings(spark).snapshot_date)


def cash_forecast_by_week(spark, tables_dir):
    """Write what the forecast needs of the current state once, then forecast from that table."""
    from ledgerlens.plans import models

    settings = session_settings(spark)
    path = job_dir(spark, "cash_forecast", tables_dir)
    current = enrich_row_level(_merged_state(spark, tables_dir), settings).select(*models.FORECAST_COLUMNS)
    current.write.mode("overwrite").parquet(path)
    return models.cash_forecast_by_week(spark.read.schema(current.schema).parquet(path), settings.snapshot_date)


def vendor_payment_terms_drift(spark, tables_dir):
    return vendor_ops.vendor_payment_terms_drift(_invoices(spark, tables_dir))
