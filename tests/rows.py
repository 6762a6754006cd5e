"""Small invoice rows for tests.

The rows are made up for the tests. Unless a test says otherwise an invoice
is Open, in USD, for 100.00, unpaid, not yet due, with no discount and its
own vendor.
"""

from __future__ import annotations

import datetime as dt
import itertools
from decimal import Decimal

from ledgerlens.schema import EXTRACT_COLUMNS, EXTRACT_SCHEMA

_counter = itertools.count(1)


def invoice(**overrides):
    n = next(_counter)
    row = dict(
        invoice_num=f"INV-T{n:06d}",
        document_type="KR",
        vendor_num=f"VT{n:06d}",
        vendor_name=f"Test Vendor {n}",
        company_code="1000",
        invoice_date="2025-05-31",
        posting_date="2025-06-01",
        fiscal_year=2025,
        fiscal_period=6,
        due_date="2025-07-15",
        payment_date=None,
        invoice_reference=f"REF-{n}",
        po_number=None,
        gl_account="500000",
        cost_center="CC-1000",
        expense_type="Freight",
        invoice_amount=Decimal("100.00"),
        discount_terms="Net 30",
        discount_amount=Decimal("0.00"),
        discount_due_date=None,
        discount_captured=None,
        amount_paid=Decimal("0.00"),
        currency="USD",
        payment_method=None,
        payment_terms="Net 30",
        payment_block=None,
        status="Open",
        source_file="test_extract.csv",
        extracted_at=dt.datetime(2025, 6, 30, 2, 0),
    )
    for key, value in overrides.items():
        if key in ("invoice_amount", "amount_paid", "discount_amount") and isinstance(value, str):
            value = Decimal(value)
        row[key] = value
    return row


def frame(spark, rows):
    return spark.createDataFrame([tuple(r[c] for c in EXTRACT_COLUMNS) for r in rows], EXTRACT_SCHEMA)
