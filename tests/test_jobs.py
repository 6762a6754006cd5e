"""Batch jobs: ordered export, overwrite on rerun, bundle manifest, SQL view."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.enrich import enrich
from ledgerlens.plans.jobs import MissingEnrichmentError, run_enrichment, run_report_bundle
from ledgerlens.sources.sinks import register_sql_view
from ledgerlens.sources import tables
from tests.conftest import data_dir


def test_enrichment_job_writes_ordered_files_and_overwrites(spark, tmp_path):
    out = str(tmp_path / "job")
    invoices = tables.invoices(spark, data_dir("sf0.001"))
    paths = run_enrichment(spark, invoices, out)
    run_enrichment(spark, invoices, out)
    enriched = spark.read.parquet(paths["enriched"])
    assert enriched.count() == invoices.count()
    keys = []
    for part in sorted(glob.glob(os.path.join(paths["enriched"], "part-*.parquet"))):
        keys += [(r[0] is None, r[0], r[1]) for r in spark.read.parquet(part).select("posting_date", "invoice_num").collect()]
    assert keys == sorted(keys)
    kpis = spark.read.parquet(paths["kpi_summary"]).first()
    assert kpis["total_invoices"] == enriched.count()


def test_report_bundle_needs_enrichment(spark, tmp_path):
    with pytest.raises(MissingEnrichmentError, match="enrichment"):
        run_report_bundle(spark, str(tmp_path / "absent"), str(tmp_path / "bundle"))


def test_sql_view_keeps_booleans(spark):
    enriched = enrich(tables.invoices(spark, data_dir("sf0.001")))
    register_sql_view(enriched)
    register_sql_view(enriched)
    via_sql = spark.sql("SELECT count(*) FROM ap_data WHERE is_overdue").first()[0]
    assert via_sql == enriched.where(F.col("is_overdue")).count()


def test_current_state_job_is_repeatable(spark, tmp_path):
    from ledgerlens.operators.current_state import invoice_current_state, payment_update_merge
    from ledgerlens.plans.jobs import run_current_state
    from tests.frames import diff_multisets, spark_rows

    folder = data_dir("sf0.001")
    invoices, updates = tables.invoices(spark, folder), tables.payment_updates(spark, folder)
    out = str(tmp_path / "state")
    run_current_state(spark, invoices, updates, out)
    paths = run_current_state(spark, invoices, updates, out)
    written = spark.read.parquet(paths["merged_state"])
    expected = payment_update_merge(invoice_current_state(invoices), updates)
    assert diff_multisets(spark_rows(written), spark_rows(expected)) == ([], [])
    assert written.select("invoice_num").distinct().count() == written.count()


def test_csv_ingest_reports_rejected_files(spark, tmp_path, caplog):
    from ledgerlens.plans.jobs import run_csv_ingest
    from ledgerlens.schema import REQUIRED_COLUMNS

    header = ",".join(REQUIRED_COLUMNS)
    lacking = ",".join(c for c in REQUIRED_COLUMNS if c != "status")
    rows = [("good.csv", 1, header), ("good.csv", 2, "," * (len(REQUIRED_COLUMNS) - 1)), ("bad.csv", 1, lacking), ("bad.csv", 2, ","), ("headless.csv", 2, "x")]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    for _ in range(2):  # a rerun leaves the same report
        loaded = run_csv_ingest(spark, lines, str(tmp_path)).collect()
        assert [(r.file_name, r.line_no) for r in loaded] == [("good.csv", 2)]
        report = {r.file_name: r.missing_columns for r in spark.read.parquet(str(tmp_path / "rejected_files")).collect()}
        assert report == {"bad.csv": ["status"], "headless.csv": list(REQUIRED_COLUMNS)}
    assert "2 export files are skipped" in caplog.text


def test_unmatched_messages_are_listed(spark, tmp_path):
    from ledgerlens.plans.jobs import run_current_state

    folder = data_dir("sf0.001")
    updates = tables.payment_updates(spark, folder)
    known = tables.invoices(spark, folder).limit(50)
    paths = run_current_state(spark, known, updates, str(tmp_path))
    numbers = {r[0] for r in known.select("invoice_num").collect()}
    want = {r.update_id for r in updates.collect() if r.invoice_num not in numbers}
    assert {r.update_id for r in spark.read.parquet(paths["orphan_messages"]).collect()} == want
