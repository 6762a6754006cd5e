"""Threshold and missing-value cases of the enrichment rules."""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerlens.operators.enrich import enrich
from ledgerlens.plans.kpis import kpi_summary
from ledgerlens.schema import DERIVED_COLUMNS, EXTRACT_COLUMNS, MissingColumnsError
from tests.rows import frame, invoice

D = dt.date


def enriched(spark, rows):
    out = enrich(frame(spark, rows)).collect()
    by_num = {r["invoice_num"]: r for r in out}
    return [by_num[r["invoice_num"]] for r in rows]


def test_output_layout_and_row_count(spark):
    rows = [invoice(), invoice(status=None), invoice(vendor_num=None)]
    df = enrich(frame(spark, rows))
    assert df.columns == EXTRACT_COLUMNS + DERIVED_COLUMNS
    assert df.count() == 3


def test_aging_thresholds(spark):
    dues = ["2025-06-30", "2025-06-29", "2025-05-31", "2025-05-30", "2025-05-01", "2025-04-30", "2025-04-01", "2025-03-31"]
    out = enriched(spark, [invoice(due_date=d) for d in dues])
    assert [r["is_overdue"] for r in out] == [False] + [True] * 7
    assert [r["days_past_due"] for r in out] == [None, 1, 30, 31, 60, 61, 90, 91]
    assert [r["aging_bucket"] for r in out] == [
        "Current", "0-30 Days", "0-30 Days", "31-60 Days", "31-60 Days", "61-90 Days", "61-90 Days", "90+ Days"]


def test_late_payment_on_and_after_due_date(spark):
    paid = dict(status="Paid", amount_paid="100.00", due_date="2025-06-10")
    out = enriched(spark, [invoice(payment_date="2025-06-10", **paid), invoice(payment_date="2025-06-11", **paid)])
    assert [r["late_payment_flag"] for r in out] == [False, True]


def test_stale_workflow_thresholds(spark):
    out = enriched(spark, [
        invoice(status="Blocked", posting_date="2025-05-31"),
        invoice(status="Blocked", posting_date="2025-05-30"),
        invoice(status="In Review", posting_date="2025-06-15"),
        invoice(status="In Review", posting_date="2025-06-14"),
    ])
    assert [r["issue_type"] for r in out] == [
        "Blocked Invoice", "Blocked Over 30 Days", "Invoice In Review", "In Review Over 15 Days"]
    assert [r["urgency_level"] for r in out] == ["Red", "Red", "Amber", "Amber"]


def test_discount_captured_on_last_day_missed_after(spark):
    offer = dict(discount_terms="2/10 Net 30", discount_amount="2.00", discount_due_date="2025-06-11",
                 status="Paid", amount_paid="100.00")
    out = enriched(spark, [invoice(payment_date="2025-06-11", **offer), invoice(payment_date="2025-06-12", **offer)])
    assert [(r["discount_captured_calc"], r["discount_missed_calc"]) for r in out] == [(True, False), (False, True)]
    assert out[0]["captured_discount_value"] == Decimal("2.00")
    assert out[1]["missed_discount_value"] == Decimal("2.00")


def test_discount_marker_is_a_substring(spark):
    rows = [invoice(discount_terms=t, discount_amount="1.00", discount_due_date="2025-07-10")
            for t in ["12/10 Net 60", "1/15 Net 45", None]]
    assert [r["is_discount_eligible"] for r in enriched(spark, rows)] == [True, False, False]


def test_paid_net_of_discount_counts_as_captured_and_missed(spark):
    row = invoice(discount_terms="2/10 Net 30", discount_amount="2.00", discount_due_date="2025-06-10",
                  status="Paid", amount_paid="98.00", payment_date="2025-06-09")
    out = enriched(spark, [row])[0]
    assert out["discount_captured_calc"] and out["discount_missed_calc"]
    kpis = kpi_summary(enrich(frame(spark, [row]))).first()
    assert kpis["discount_matured"] == 2


def test_po_number_blanks_and_tokens(spark):
    values = [None, "   ", "\t", "", "N/A", "n/a", "NA", "null", "PO-1"]
    out = enriched(spark, [invoice(po_number=v) for v in values])
    assert [r["is_po_based"] for r in out] == [False] * 8 + [True]
    assert out[-1]["first_pass_match"]


def test_fx_rounding_and_unknown_currencies(spark):
    out = enriched(spark, [
        invoice(currency="EUR", invoice_amount="50.00"),
        invoice(currency="GBP"), invoice(currency="usd"), invoice(currency=None),
        invoice(currency="MXN", invoice_amount="7130.38"),
        invoice(currency="EUR", invoice_amount="-10.00"),
    ])
    assert out[0]["invoice_amount_usd"] == Decimal("53.61")
    assert [r["fx_rate_used"] for r in out[1:4]] == [Decimal("1.000000")] * 3
    assert out[4]["invoice_amount_usd"] == Decimal("407.86")
    assert out[5]["invoice_amount_usd"] == Decimal("-10.72")


def test_missing_status_is_overdue_and_first_pass(spark):
    out = enriched(spark, [invoice(status=None, due_date="2025-06-01", po_number="PO-9")])[0]
    assert out["is_overdue"] and out["first_pass_match"]
    assert all(out[c] is not None for c in DERIVED_COLUMNS if c.startswith(("is_", "has_")) or c.endswith("_flag"))


def test_unknown_status_keeps_days_to_pay(spark):
    out = enriched(spark, [
        invoice(status="Cleared", posting_date="2025-06-01", payment_date="2025-06-06"),
        invoice(status="Partially Paid", posting_date="2025-06-01", payment_date="2025-06-06"),
        invoice(status="Paid", posting_date="2025-06-10", payment_date="2025-06-06", amount_paid="100.00"),
    ])
    assert [r["days_to_pay"] for r in out] == [5, None, -4]


def test_balance_missing_or_overpaid(spark):
    out = enriched(spark, [
        invoice(amount_paid=None, due_date="2025-06-01"),
        invoice(amount_paid="120.00", due_date="2025-06-01"),
    ])
    assert [r["outstanding_amount"] for r in out] == [None, Decimal("0.00")]
    assert [r["is_overdue"] for r in out] == [False, False]


def test_duplicate_risk_window_and_adjacency(spark):
    rows = [
        invoice(vendor_num="V1", posting_date="2025-05-01"),
        invoice(vendor_num="V1", posting_date="2025-05-31"),
        invoice(vendor_num="V2", posting_date="2025-05-01"),
        invoice(vendor_num="V2", posting_date="2025-06-01"),
        invoice(vendor_num="V3", posting_date="2025-06-01", invoice_amount="100.00"),
        invoice(vendor_num="V3", posting_date="2025-06-02", invoice_amount="200.00"),
        invoice(vendor_num="V3", posting_date="2025-06-03", invoice_amount="100.00"),
        invoice(vendor_num=None, posting_date="2025-06-01"),
        invoice(vendor_num=None, posting_date="2025-06-01"),
        invoice(vendor_num="V4", posting_date=None),
        invoice(vendor_num="V4", posting_date=None),
    ]
    flags = [r["duplicate_risk_flag"] for r in enriched(spark, rows)]
    assert flags == [False, True, False, False, False, False, False, False, False, False, False]


def test_duplicate_risk_across_days_and_repeats(spark):
    # Three identical loads of one row flag at least two of them; the first
    # invoice of a day is compared with the last one of an earlier day.
    same = invoice(vendor_num="V9", posting_date="2025-06-05")
    rows = [invoice(vendor_num="V9", posting_date="2025-06-01", invoice_num="INV-A", invoice_amount="70.00"),
            invoice(vendor_num="V9", posting_date="2025-06-01", invoice_num="INV-B", invoice_amount="55.00"),
            invoice(vendor_num="V9", posting_date="2025-06-03", invoice_num="INV-C", invoice_amount="55.00")]
    out = enrich(frame(spark, rows + [same, same, same])).collect()
    flags = {r["invoice_num"]: r["duplicate_risk_flag"] for r in out if r["invoice_num"] != same["invoice_num"]}
    assert flags == {"INV-A": False, "INV-B": False, "INV-C": True}
    assert sum(r["duplicate_risk_flag"] for r in out if r["invoice_num"] == same["invoice_num"]) == 2


def test_priority_puts_duplicate_risk_over_overdue(spark):
    rows = [invoice(vendor_num="V5", posting_date="2025-05-01", due_date="2025-05-20"),
            invoice(vendor_num="V5", posting_date="2025-05-02", due_date="2025-05-20")]
    later = enriched(spark, rows)[1]
    assert later["is_overdue"] and later["duplicate_risk_flag"]
    assert (later["issue_type"], later["urgency_level"], later["urgency_sort"]) == ("Duplicate Risk", "Yellow", 3)


def test_no_issue_and_missing_posting_date(spark):
    out = enriched(spark, [invoice(posting_date=None)])[0]
    assert out["issue_type"] is None and out["urgency_level"] is None and out["urgency_sort"] == 9
    assert not out["is_exception"]
    assert (out["posting_month_num"], out["posting_month_name"], out["posting_month_label"]) == (None, None, None)


def test_month_labels(spark):
    out = enriched(spark, [invoice(posting_date="2025-01-15"), invoice(posting_date="2024-12-31 23:59")])
    assert [(r["posting_month_num"], r["posting_month_name"], r["posting_month_label"]) for r in out] == [
        (1, "Jan", "Jan 2025"), (12, "Dec", "Dec 2024")]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2025-02-28", D(2025, 2, 28)), (" 2025-03-01 ", D(2025, 3, 1)), ("2025-03-01T10:15", D(2025, 3, 1)),
        ("2025-03-01 10:15:59", D(2025, 3, 1)), ("2025-02-30", None), ("2025-13-01", None), ("0000-00-00", None),
        ("2025/03/04", None), ("31/12/2024", None), ("not-a-date", None), ("TBD", None), ("", None),
        ("2025-2-3", None), ("2025-03-01 25:00", None), (None, None),
    ],
)
def test_date_parsing(spark, text, expected):
    out = enriched(spark, [invoice(due_date=text)])[0]
    assert out["due_date"] == expected


def test_posting_after_snapshot_gives_negative_age(spark):
    out = enriched(spark, [invoice(posting_date="2025-07-05")])[0]
    assert out["days_open_as_of_snapshot"] == -5


def test_voided_rows_are_not_overdue_or_open(spark):
    out = enriched(spark, [invoice(status="Voided", due_date="2025-01-01")])[0]
    assert not out["is_overdue"] and out["days_open_as_of_snapshot"] is None
    assert out["issue_type"] == "Voided Invoice" and out["is_exception"]


def test_missing_required_columns_named_together(spark):
    df = frame(spark, [invoice()]).drop("status", "currency")
    with pytest.raises(MissingColumnsError) as err:
        enrich(df)
    assert err.value.missing == ["currency", "status"]


def test_columns_bound_by_name(spark):
    rows = [invoice(status="Paid", amount_paid="100.00", payment_date="2025-06-20", due_date="2025-06-10")]
    df = frame(spark, rows)
    reordered = df.select(*reversed(df.columns))
    a = enrich(df).select(*DERIVED_COLUMNS).collect()
    b = enrich(reordered).select(*DERIVED_COLUMNS).collect()
    assert a == b


def test_kpis_of_no_rows(spark):
    row = kpi_summary(enrich(frame(spark, [invoice()]).limit(0))).first()
    assert row["total_invoices"] == 0 and row["total_spend_usd"] == Decimal("0.00")
    assert row["overdue_exposure_usd"] == Decimal("0.00") and row["missed_discount_usd"] == Decimal("0.00")
    assert row["avg_days_to_pay"] is None and row["discount_capture_rate_pct"] is None
    assert row["first_pass_rate_pct"] is None


def test_results_do_not_depend_on_partitioning(spark):
    rows = [invoice(vendor_num="V7", posting_date=f"2025-05-{d:02d}", invoice_amount="10.00") for d in range(1, 29)]
    df = frame(spark, rows)
    a = sorted(map(tuple, enrich(df).collect()))
    b = sorted(map(tuple, enrich(df.repartition(7)).collect()))
    assert a == b
