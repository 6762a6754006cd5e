"""CSV export lines: header checks and an exact round trip of typed rows."""

import csv
import io
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException

from ledgerlens import entrypoints
from ledgerlens.schema import RAW_COLUMNS, MissingColumnsError
from ledgerlens.sources.export_files import csv_ingest, required_columns

# Invoice rows made up for the test, with awkward text on purpose.
ROWS = [
    dict(invoice_num="INV-1", vendor_name='Acme, "North" Ltd', po_number="   ", invoice_amount="-97.15",
         amount_paid="0", discount_amount="1.5", status="Paid ", currency=" EUR", discount_captured="TRUE",
         fiscal_year="2025", posting_date="2025-02-30"),
    dict(invoice_num="INV-2", vendor_name="Plain", po_number="NA", invoice_amount="10.00", amount_paid="",
         discount_amount="null", status="Open", currency="USD", discount_captured="", fiscal_year="2024",
         posting_date="2025-01-01"),
]


def _render(columns, rows, extra=None):
    out = io.StringIO()
    writer = csv.writer(out, lineterminator="\n")
    writer.writerow(columns)
    for row in rows:
        values = [row.get(c, "") for c in columns]
        writer.writerow(values)
    return out.getvalue().rstrip("\n").split("\n")


def _lines(spark, files):
    data = []
    for name, lines in files.items():
        data += [(name, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(data, "file_name string, line_no int, line string")


def test_header_check_names_missing_columns(spark):
    files = {
        "full.csv": _render(RAW_COLUMNS, ROWS),
        "short.csv": _render([c for c in RAW_COLUMNS if c not in ("status", "currency")], ROWS),
    }
    out = {r["file_name"]: r for r in required_columns(_lines(spark, files)).collect()}
    assert out["full.csv"]["accepted"] and out["full.csv"]["missing_columns"] == []
    assert out["short.csv"]["missing_columns"] == ["currency", "status"] and not out["short.csv"]["accepted"]


def test_round_trip_in_any_column_order(spark):
    reordered = list(reversed(RAW_COLUMNS)) + ["notes"]
    rows = [dict(r, notes="free, text") for r in ROWS]
    files = {"a.csv": _render(RAW_COLUMNS, ROWS), "b.csv": _render(reordered, rows),
             "bad.csv": _render(RAW_COLUMNS[1:], ROWS)}
    out = csv_ingest(_lines(spark, files)).collect()
    assert {r["file_name"] for r in out} == {"a.csv", "b.csv"}
    for r in out:
        source = ROWS[r["line_no"] - 2]
        assert r["vendor_name"] == source["vendor_name"]
        assert r["invoice_amount"] == Decimal(source["invoice_amount"]).quantize(Decimal("0.01"))
    first = [r for r in out if r["invoice_num"] == "INV-1"][0]
    assert first["po_number"] == "   " and first["status"] == "Paid " and first["currency"] == " EUR"
    assert first["discount_captured"] is True and first["fiscal_year"] == 2025
    assert first["posting_date"] == "2025-02-30"
    second = [r for r in out if r["invoice_num"] == "INV-2"][0]
    assert second["po_number"] is None and second["amount_paid"] is None and second["discount_amount"] is None
    assert second["payment_method"] is None


def test_non_numeric_amount_fails(spark):
    bad = [dict(ROWS[1], invoice_amount="abc")]
    with pytest.raises(Exception) as err:
        csv_ingest(_lines(spark, {"x.csv": _render(RAW_COLUMNS, bad)})).collect()
    assert isinstance(err.value, (SparkRuntimeException, Exception))
    assert "abc" in str(err.value) or "CAST" in str(err.value).upper()


def test_csv_files_load_by_path_and_report_for_another_day(spark, tmp_path):
    # Invoices made up for the test, in two column orders.
    paid = dict(ROWS[0], posting_date="2025-06-01", due_date="2025-07-10", status="Open", currency="EUR")
    (tmp_path / "exports").mkdir()
    (tmp_path / "exports" / "a.csv").write_text("\n".join(_render(RAW_COLUMNS, [paid, ROWS[1]])) + "\n")
    (tmp_path / "exports" / "b.csv").write_text("\n".join(_render(RAW_COLUMNS[::-1], [dict(ROWS[1], invoice_num="INV-3", due_date="2025-07-10", amount_paid="0", discount_amount="0")])))
    rows = entrypoints.load_csv_files(spark, str(tmp_path / "exports"))
    rows.write.parquet(str(tmp_path / "ap_invoices.parquet"))
    june = {r.invoice_num: r.is_overdue for r in entrypoints.overdue_status(spark, str(tmp_path)).collect()}
    spark.conf.set("spark.ledgerlens.snapshotDate", "2025-07-31")
    spark.conf.set("spark.ledgerlens.fxRates", "USD=1,EUR=2")
    try:
        july = {r.invoice_num: r.is_overdue for r in entrypoints.overdue_status(spark, str(tmp_path)).collect()}
        rates = {r.invoice_num: r.fx_rate_used for r in entrypoints.fx_conversion(spark, str(tmp_path)).collect()}
        assert entrypoints.kpi_summary(spark, str(tmp_path)).count() > 0
    finally:
        spark.conf.unset("spark.ledgerlens.snapshotDate")
        spark.conf.unset("spark.ledgerlens.fxRates")
    assert june == {"INV-1": False, "INV-2": False, "INV-3": False}
    assert july == {"INV-1": False, "INV-2": False, "INV-3": True}  # INV-1 is a credit
    assert rates == {"INV-1": 2, "INV-2": 1, "INV-3": 1}


def test_a_csv_file_without_a_required_column_fails_the_load(spark, tmp_path):
    (tmp_path / "short.csv").write_text("\n".join(_render(RAW_COLUMNS[1:], ROWS)))
    with pytest.raises(MissingColumnsError, match=RAW_COLUMNS[0]):
        entrypoints.load_csv_files(spark, str(tmp_path))
