"""A vendor's sweep for duplicate risk, cut into ranges."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.duplicates import PREDECESSOR_ORDER, _range_cuts, add_duplicate_risk
from ledgerlens.operators.enrich import prepare_invoices
from tests.rows import frame, invoice


def expected(rows):
    """(invoice_num, source_file, flag, matched invoice) of every row, by walking through each vendor's rows in order."""
    nulls_first = lambda value: (value is not None, value)
    found = Counter()
    groups = {}
    for r in rows:
        if r["vendor_num"] is None or r["posting_date"] is None:
            found[r["invoice_num"], r["source_file"], False, None] += 1
        else:
            groups.setdefault(r["vendor_num"], []).append(r)
    for own in groups.values():
        own.sort(key=lambda r: (r["posting_date"], *(nulls_first(r[c]) for c in PREDECESSOR_ORDER)))
        for before, r in zip([None, *own], own):
            hit = before is not None and before["invoice_amount"] is not None and before["invoice_amount"] == r["invoice_amount"]
            hit = hit and (dt.date.fromisoformat(r["posting_date"]) - dt.date.fromisoformat(before["posting_date"])).days <= 30
            found[r["invoice_num"], r["source_file"], hit, before["invoice_num"] if hit else None] += 1
    return found


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    made = []
    for k in range(900):
        vendor = rng.choice(["HOT", "HOT", "HOT", "V2", "V3", None])
        # Most invoices of the large vendor are posted on one day.
        day = "2025-03-01" if vendor == "HOT" and rng.random() < 0.8 else rng.choice([f"2025-0{rng.randrange(1, 7)}-15", None])
        amount = rng.choice([None, "10.00", "20.00"])
        made.append(invoice(invoice_num=f"I{rng.randrange(700):04d}", vendor_num=vendor, posting_date=day, invoice_amount=amount, source_file=f"f{k % 3}"))
    return made + rng.sample(made, 60)


@pytest.mark.parametrize("range_rows", [20, 150, 10**6])
def test_flags_match_a_plain_walk(spark, rows, range_rows):
    out = add_duplicate_risk(prepare_invoices(frame(spark, rows)), keep_predecessor=True, range_rows=range_rows)
    got = Counter(tuple(r) for r in out.select("invoice_num", "source_file", "duplicate_risk_flag", "dup_earlier_invoice").collect())
    assert got == expected(rows)


def test_one_day_is_cut_into_several_ranges(spark, rows):
    df = prepare_invoices(frame(spark, rows))
    cuts = _range_cuts(df, 50)
    assert sum(day == dt.date(2025, 3, 1) for day, _ in cuts["HOT"]) >= 4
    assert _range_cuts(df, 10**6) == {}
    assert add_duplicate_risk(df.where(F.lit(False)), range_rows=1).count() == 0
