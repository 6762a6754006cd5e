"""The export sorts whole rows once, and is read back in order without another sort."""

import random

import pytest

from ledgerlens.operators.enrich import enrich
from ledgerlens.sources import sizing
from ledgerlens.sources.sinks import read_enriched_export, write_enriched_export
from tests.frames import diff_multisets, spark_rows
from tests.rows import frame, invoice


@pytest.fixture
def rows():
    rng = random.Random(3)
    made = [
        invoice(
            invoice_num=f"I{rng.randrange(200):04d}",
            vendor_num=rng.choice(["V1", "V2", None]),
            posting_date=rng.choice(["2025-03-01", "2025-03-20", "2025-05-30", None]),
            invoice_amount=rng.choice([None, "10.00", "20.00"]),
            source_file=f"f{k}",
        )
        for k in range(300)
    ]
    # Whole rows that come two and three times.
    return made + made[:60] + made[:20]


def test_export_has_the_enriched_rows_in_order(spark, rows, tmp_path, monkeypatch):
    monkeypatch.setattr(sizing, "PARTITION_ROWS", 30)
    invoices, path = frame(spark, rows), str(tmp_path / "an export")
    write_enriched_export(invoices, path)
    export = read_enriched_export(spark, path)
    assert diff_multisets(spark_rows(export), spark_rows(enrich(invoices))) == ([], [])
    order = [(r.posting_date is None, r.posting_date and r.posting_date.isoformat(), r.invoice_num) for r in export.collect()]
    assert order == sorted(order) and export.rdd.getNumPartitions() > 8
    assert "Exchange" not in export._jdf.queryExecution().executedPlan().toString()
