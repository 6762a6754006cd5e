"""Helpers for the DuckDB reference SQL that tests state queries independently.

The SQL statements live beside the operators they describe (see the
``reference_sql`` modules). Statements over enriched invoices read a relation
named ``ap_data``; :func:`over_enriched` binds it to the SQL statement of the
enrichment of the raw ``ap_invoices`` table.
"""

from __future__ import annotations

from pathlib import Path

_ENRICHED_FILE = Path(__file__).parent / "operators" / "enriched_invoices.sql"
# Helper columns of the SQL enrichment that are not part of the 59.
_HELPER_COLUMNS = "dup_earlier_invoice, dup_earlier_source_file, dup_days_apart"


def enriched_invoices_sql(with_helpers: bool = False) -> str:
    text = _ENRICHED_FILE.read_text()
    if with_helpers:
        return text
    return f"SELECT * EXCLUDE ({_HELPER_COLUMNS}) FROM (\n{text}\n)"


def over_enriched(sql: str, with_helpers: bool = False, source: str | None = None) -> str:
    """Prefix ``sql`` with ``ap_data`` defined as enriched invoices.

    ``source`` replaces the raw invoice relation (for enriching derived rows).
    """
    enriched = enriched_invoices_sql(with_helpers)
    if source is not None:
        enriched = enriched.replace("FROM ap_invoices", f"FROM ({source}) AS source_rows")
    body = sql.strip()
    if body[:4].upper() == "WITH":
        return f"WITH ap_data AS (\n{enriched}\n),\n{body[4:].lstrip()}"
    return f"WITH ap_data AS (\n{enriched}\n)\n{body}"


def ratio(numerator: str, denominator: str, places: int) -> str:
    """SQL for numerator/denominator rounded half away from zero, as DOUBLE."""
    n = f"CAST({numerator} AS HUGEINT)"
    d = f"CAST({denominator} AS HUGEINT)"
    return (
        f"(CASE WHEN {d} <> 0 THEN CAST(sign({n}) * sign({d}) * "
        f"((abs({n}) * {2 * 10**places} + abs({d})) // (2 * abs({d}))) AS DOUBLE) / {10**places} END)"
    )


def pct(part: str, whole: str, places: int) -> str:
    return ratio(f"100 * CAST({part} AS HUGEINT)", whole, places)
