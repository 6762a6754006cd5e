"""Physical-plan properties that matter at scale."""

import contextlib
import io

from ledgerlens import entrypoints as ep
from ledgerlens.operators.current_state import invoice_current_state, payment_update_merge
from ledgerlens.operators.enrich import enrich, enrich_row_level
from ledgerlens.operators.outliers import amount_outliers
from ledgerlens.plans import dashboard
from ledgerlens.plans.kpis import kpi_summary
from ledgerlens.plans.jobs import write_current_state
from ledgerlens.sources import tables
from ledgerlens.sources.sinks import export_order
from tests.conftest import data_dir


def _plan(df, mode="formatted"):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_no_python_in_enrichment(spark):
    plan = _plan(ep.kpi_summary(spark, data_dir("sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_row_level_enrichment_has_no_shuffle(spark):
    plan = _plan(ep.fx_conversion(spark, data_dir("sf0.001")), "extended")
    assert "Exchange" not in plan
    optimized = plan.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    assert "Window" not in optimized and "Join" not in optimized and "Aggregate" not in optimized


def test_dates_are_cast_without_a_formatter(spark):
    assert "gettimestamp" not in _plan(ep.parse_dates(spark, data_dir("sf0.001")), "extended").lower()


def test_duplicate_risk_takes_one_shuffle(spark):
    plan = _plan(ep.duplicate_risk(spark, data_dir("sf0.001")), "simple")
    assert "Window" in plan and "Join" not in plan
    assert plan.count("Exchange") == 1 and "hashpartitioning(vendor_num" in plan


def test_reports_prune_unused_columns(spark):
    df = ep.overdue_by_cost_center(spark, data_dir("sf0.001"))
    scan = [line for line in _plan(df, "simple").splitlines() if "FileScan parquet" in line][0]
    for unused in ("gl_account", "vendor_name", "invoice_reference", "payment_terms"):
        assert unused not in scan


def test_top_k_limits_rows_before_the_shuffle(spark):
    df = dashboard.top_overdue_per_vendor(enrich_row_level(tables.invoices(spark, data_dir("sf0.001"))))
    plan = _plan(df, "simple")
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_full_enrichment_uses_no_cross_join(spark):
    plan = _plan(enrich(tables.invoices(spark, data_dir("sf0.001"))))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_current_state_reports_leave_unused_columns_out(spark):
    folder = data_dir("sf0.001")
    unused = ("vendor_name", "gl_account", "invoice_reference", "cost_center")
    invoices, updates = tables.invoices(spark, folder), tables.payment_updates(spark, folder)
    state = invoice_current_state(invoices)
    read = lambda df: df._jdf.queryExecution().executedPlan().toString().split("ReadSchema")[1:]
    for df in (amount_outliers(state), kpi_summary(enrich(payment_update_merge(state, updates)))):
        assert read(df) and not any(name in part for part in read(df) for name in unused)


def test_merge_reads_the_current_state_without_shuffling_it(spark, tmp_path):
    folder = data_dir("sf0.001")
    state = write_current_state(spark, tables.invoices(spark, folder), str(tmp_path))
    merged = payment_update_merge(state, tables.payment_updates(spark, folder))
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        plan = merged._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(threshold, before)
    # Messages are dealt out by id, to drop redeliveries, then by invoice; the state stays where it is.
    assert plan.count("Exchange hashpartitioning") == 2


def test_export_shuffles_input_columns_only(spark):
    plan = _plan(enrich(tables.invoices(spark, data_dir("sf0.001")), order_by=export_order()), "simple")
    below_sort = plan[plan.index("Exchange rangepartitioning"):]
    assert "aging_bucket" not in below_sort and "invoice_amount_usd" not in below_sort
