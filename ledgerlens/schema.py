"""Column layouts of the invoice data.

The raw layout is the 27-column ERP invoice export; extracts loaded into the
lake also carry ``source_file`` and ``extracted_at``. Columns are always bound
by name, never by position.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(12, 6)
MONEY_SUM = T.DecimalType(28, 2)

# The 27 columns of the raw invoice layout, in export order.
RAW_LAYOUT = [
    ("invoice_num", T.StringType()),
    ("document_type", T.StringType()),
    ("vendor_num", T.StringType()),
    ("vendor_name", T.StringType()),
    ("company_code", T.StringType()),
    ("invoice_date", T.StringType()),
    ("posting_date", T.StringType()),
    ("fiscal_year", T.IntegerType()),
    ("fiscal_period", T.IntegerType()),
    ("due_date", T.StringType()),
    ("payment_date", T.StringType()),
    ("invoice_reference", T.StringType()),
    ("po_number", T.StringType()),
    ("gl_account", T.StringType()),
    ("cost_center", T.StringType()),
    ("expense_type", T.StringType()),
    ("invoice_amount", MONEY),
    ("discount_terms", T.StringType()),
    ("discount_amount", MONEY),
    ("discount_due_date", T.StringType()),
    ("discount_captured", T.BooleanType()),
    ("amount_paid", MONEY),
    ("currency", T.StringType()),
    ("payment_method", T.StringType()),
    ("payment_terms", T.StringType()),
    ("payment_block", T.StringType()),
    ("status", T.StringType()),
]
RAW_COLUMNS = [name for name, _ in RAW_LAYOUT]

# Load metadata that extract rows carry in addition to the raw layout.
LOAD_LAYOUT = [
    ("source_file", T.StringType()),
    ("extracted_at", T.TimestampType()),
]
EXTRACT_COLUMNS = RAW_COLUMNS + [name for name, _ in LOAD_LAYOUT]

EXTRACT_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in RAW_LAYOUT + LOAD_LAYOUT]
)

# The columns the enrichment cannot run without, in the order errors name them.
REQUIRED_COLUMNS = [
    "invoice_num",
    "invoice_date",
    "posting_date",
    "due_date",
    "payment_date",
    "invoice_amount",
    "amount_paid",
    "currency",
    "status",
    "vendor_num",
    "po_number",
    "discount_terms",
    "discount_amount",
    "discount_due_date",
]

DATE_COLUMNS = [
    "invoice_date",
    "posting_date",
    "due_date",
    "payment_date",
    "discount_due_date",
]


# The 30 columns the enrichment derives, in output order.
DERIVED_COLUMNS = [
    "fx_rate_used",
    "invoice_amount_usd",
    "amount_paid_usd",
    "days_to_pay",
    "outstanding_amount",
    "outstanding_amount_usd",
    "is_overdue",
    "days_past_due",
    "aging_bucket",
    "is_discount_eligible",
    "discount_captured_calc",
    "discount_missed_calc",
    "captured_discount_value",
    "missed_discount_value",
    "is_po_based",
    "has_po_exception",
    "first_pass_match",
    "late_payment_flag",
    "blocked_over_30_days",
    "in_review_over_15_days",
    "missed_discount_flag",
    "duplicate_risk_flag",
    "posting_month_num",
    "posting_month_name",
    "posting_month_label",
    "is_exception",
    "issue_type",
    "urgency_level",
    "urgency_sort",
    "days_open_as_of_snapshot",
]

# The seven workflow statuses the ERP defines; anything else is unknown.
KNOWN_STATUSES = [
    "Paid",
    "Open",
    "Overdue",
    "Blocked",
    "In Review",
    "Partially Paid",
    "Voided",
]

AGING_BUCKETS = ["Current", "0-30 Days", "31-60 Days", "61-90 Days", "90+ Days"]


class MissingColumnsError(ValueError):
    """Raised when an input lacks columns an operator needs."""

    def __init__(self, missing, what="input"):
        self.missing = list(missing)
        super().__init__(
            f"{what} is missing required columns: {', '.join(self.missing)}"
        )


def missing_columns(columns, required=REQUIRED_COLUMNS):
    present = set(columns)
    return [c for c in required if c not in present]


def require_columns(df, required=REQUIRED_COLUMNS, what="input"):
    """Fail before any job runs, naming every absent required column.

    Accepts a DataFrame or a schema (StructType).
    """
    columns = df.fieldNames() if isinstance(df, T.StructType) else df.columns
    missing = missing_columns(columns, required)
    if missing:
        raise MissingColumnsError(missing, what)
    return df
