"""Report rules on small made-up inputs: Pareto frames, rounding, labels."""

from decimal import Decimal

from ledgerlens.operators.enrich import enrich
from ledgerlens.plans import dashboard
from ledgerlens.plans.kpis import kpi_summary
from tests.rows import frame, invoice


def test_aging_rollup_levels_reconcile(spark):
    rows = [invoice(company_code=c, cost_center=cc, due_date=d)
            for c, cc, d in [("1000", "CC-1", "2025-06-01"), ("1000", "CC-2", "2025-03-01"),
                             ("3000", "CC-1", "2025-07-30"), (None, None, "2025-06-01")]]
    out = dashboard.aging_rollup(enrich(frame(spark, rows))).collect()
    totals = {}
    for r in out:
        totals[r["grouping_level"]] = totals.get(r["grouping_level"], 0) + r["outstanding_usd"]
    assert len(set(totals.values())) == 1 and totals[3] == Decimal("400.00")
    assert [r for r in out if r["grouping_level"] == 3][0]["invoices"] == 4


def test_top_overdue_keeps_three_per_vendor(spark):
    rows = [invoice(vendor_num="V1", due_date=f"2025-05-{d:02d}") for d in range(1, 8)]
    out = dashboard.top_overdue_per_vendor(enrich(frame(spark, rows))).orderBy("rank").collect()
    assert [r["days_past_due"] for r in out] == [60, 59, 58]
