"""KPI trends: the headline KPI row as of each month end.

Duplicate risk does not depend on the snapshot, so it is computed once; each
row is then evaluated under every snapshot (a fixed list of month ends) and
all snapshots are aggregated together in a single grouped pass.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_SETTINGS, Settings
from ledgerlens.operators.duplicates import add_duplicate_risk
from ledgerlens.operators.enrich import add_labels, enrich_row_level, month_ends, prepare_invoices
from ledgerlens.plans.kpis import kpis_by_snapshot

TREND_MONTHS = 12


def trailing_month_ends(last: dt.date, months: int = TREND_MONTHS):
    """The ``months`` month-end dates ending with the month of ``last``."""
    start = dt.date(last.year - (months // 12 + 1), last.month, 1)
    return [d for d in month_ends(start, last) if d <= last][-months:]


def kpi_by_month_end(invoices: DataFrame, snapshots, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """One KPI row per snapshot date (the clock only moves; data is not cut)."""
    parsed = prepare_invoices(invoices)
    flagged = add_duplicate_risk(parsed, settings)
    dates = F.array(*[F.lit(d).cast("date") for d in snapshots])
    multi = flagged.withColumn("snapshot_date", F.explode(dates))
    enriched = enrich_row_level(multi, settings, snapshot=F.col("snapshot_date"), parse_dates=False)
    return kpis_by_snapshot(add_labels(enriched), "snapshot_date")
