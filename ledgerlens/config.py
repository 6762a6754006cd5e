"""Business parameters shared by every operator.

The defaults are the house rules of the AP team: the reporting snapshot, the
fixed reporting FX rates and the thresholds the flags use. Pass a different
``Settings`` to re-run the same logic for another snapshot or rate set.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace
from decimal import Decimal


# Reporting rates to USD at the 2025-06-30 snapshot, by exact currency code.
DEFAULT_FX_RATES = {
    "USD": Decimal("1.000000"),
    "EUR": Decimal("1.072100"),
    "MXN": Decimal("0.057200"),
}


@dataclass(frozen=True)
class Settings:
    """Parameters of the enrichment and the reports."""

    snapshot_date: dt.date = dt.date(2025, 6, 30)
    fx_rates: dict = field(default_factory=lambda: dict(DEFAULT_FX_RATES))
    # A discount offer is recognised by this substring of discount_terms.
    discount_marker: str = "2/10"
    # Upper edges (days past due) of the 0-30, 31-60 and 61-90 aging buckets.
    aging_edges: tuple = (30, 60, 90)
    # Workflow staleness limits, in days since posting.
    blocked_days: int = 30
    review_days: int = 15
    # Largest posting-date gap, in days, between two equal-amount invoices of
    # one vendor that still counts as a possible duplicate.
    duplicate_days: int = 30
    # Cumulative spend share (percent) that bounds the Pareto "top" vendors.
    pareto_cutoff_pct: int = 80

    def with_snapshot(self, snapshot_date: dt.date) -> "Settings":
        return replace(self, snapshot_date=snapshot_date)


DEFAULT_SETTINGS = Settings()


def session_settings(spark) -> Settings:
    """The defaults, with what the session sets.

    ``spark.ledgerlens.snapshotDate`` is an ISO date; ``spark.ledgerlens.fxRates``
    lists all rates to USD, as in ``USD=1,EUR=1.08``.
    """
    settings = DEFAULT_SETTINGS
    day = spark.conf.get("spark.ledgerlens.snapshotDate", None)
    if day:
        settings = settings.with_snapshot(dt.date.fromisoformat(day))
    rates = spark.conf.get("spark.ledgerlens.fxRates", None)
    if rates:
        pairs = (pair.split("=") for pair in rates.split(","))
        settings = replace(settings, fx_rates={code.strip(): Decimal(rate) for code, rate in pairs})
    return settings
