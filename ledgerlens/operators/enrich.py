"""Invoice enrichment: the 30 business columns derived as of a snapshot.

Every rule is a native Column expression. Only the duplicate-risk flag needs
to look at other rows (the vendor's previous invoice), so the full enrichment
is a scan, a projection, one shuffle for the duplicate-risk window, and a
projection. Reports that do not need duplicate risk or the labels built on it
can use :func:`enrich_row_level`, which has no shuffle at all.

Flags follow two-valued logic: a comparison with a missing value is false, and
no flag is ever NULL. Status tests are exact and case-sensitive.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_SETTINGS, Settings
from ledgerlens.functions.dates import parse_date
from ledgerlens.functions.logic import flag, has_visible_text, not_equal_null_safe
from ledgerlens.functions.numeric import money, round_money
from ledgerlens.operators.duplicates import add_duplicate_risk, sort_with_duplicate_risk
from ledgerlens.schema import (
    DATE_COLUMNS,
    DERIVED_COLUMNS,
    RATE,
    REQUIRED_COLUMNS,
    require_columns,
)

# Statuses whose invoices are not settled, so days_to_pay is withheld.
UNSETTLED_STATUSES = [
    "Open",
    "Overdue",
    "Blocked",
    "In Review",
    "Voided",
    "Partially Paid",
]
# Statuses that put a PO-based invoice into match exception.
PO_EXCEPTION_STATUSES = ["Blocked", "In Review"]
# Statuses that are exceptions by themselves.
EXCEPTION_STATUSES = ["Blocked", "In Review", "Partially Paid", "Voided"]
# Texts that mean "no purchase order" although they are not blank.
PO_MISSING_TOKENS = ["NA", "N/A", "n/a", "null"]

# Issue labels in priority order (first that applies wins), with the flag or
# status that raises each and its urgency colour.
ISSUE_PRIORITY = [
    ("blocked_over_30_days", None, "Blocked Over 30 Days", "Red"),
    ("in_review_over_15_days", None, "In Review Over 15 Days", "Amber"),
    ("missed_discount_flag", None, "Missed Discount", "Amber"),
    ("duplicate_risk_flag", None, "Duplicate Risk", "Yellow"),
    ("late_payment_flag", None, "Late Payment", "Yellow"),
    ("is_overdue", None, "Overdue Invoice", "Red"),
    (None, "Voided", "Voided Invoice", "Yellow"),
    (None, "Partially Paid", "Partial Payment Outstanding", "Amber"),
    (None, "In Review", "Invoice In Review", "Amber"),
    (None, "Blocked", "Blocked Invoice", "Red"),
]
URGENCY_SORT = {"Red": 1, "Amber": 2, "Yellow": 3}
NO_URGENCY_SORT = 9


def snapshot_column(settings: Settings) -> Column:
    return F.lit(settings.snapshot_date).cast("date")


def parse_invoice_dates(df: DataFrame) -> DataFrame:
    """Turn the five raw date texts into dates; bad values become NULL."""
    return df.withColumns({c: parse_date(F.col(c)) for c in DATE_COLUMNS if c in df.columns})


def _rate_lookup(settings: Settings) -> Column:
    pairs = []
    for code, rate in settings.fx_rates.items():
        pairs += [F.lit(code), F.lit(rate).cast(RATE)]
    return F.create_map(*pairs)


def _floored_difference(a: Column, b: Column) -> Column:
    diff = a - b
    # Not greatest(): that would turn a missing balance into 0.
    return money(F.when(diff < 0, F.lit(0)).otherwise(diff))


def row_level_levels(settings: Settings, snapshot: Column) -> list:
    """The row-level derived columns as dependency levels.

    Each level is a name -> expression dict whose expressions read only input
    columns and columns of earlier levels, so each level is one projection
    and Catalyst collapses them into a single code-generated stage.
    """
    col = F.col
    status = col("status")
    paid = status == "Paid"
    not_voided = not_equal_null_safe(status, "Voided")
    age = F.datediff(snapshot, col("posting_date"))
    posted = col("posting_date")
    po = col("po_number")

    first = {
        # fx_conversion: rate of the exact currency code, 1.0 when unknown.
        "fx_rate_used": F.coalesce(
            F.try_element_at(_rate_lookup(settings), col("currency")), F.lit(1).cast(RATE)
        ).cast(RATE),
        # days_to_pay: withheld for unsettled statuses; NULL or unknown keep it.
        "days_to_pay": F.when(
            ~flag(status.isin(UNSETTLED_STATUSES)), F.datediff(col("payment_date"), posted)
        ).cast("int"),
        # outstanding_balance, floored at zero; a missing amount stays missing.
        "outstanding_amount": _floored_difference(col("invoice_amount"), col("amount_paid")),
        "is_discount_eligible": flag(
            col("discount_terms").contains(settings.discount_marker)
            & (col("discount_amount") > 0)
            & col("discount_due_date").isNotNull()
        ),
        # po_match: no purchase-order table is consulted.
        "is_po_based": has_visible_text(po) & ~flag(po.isin(PO_MISSING_TOKENS)),
        "late_payment_flag": flag(
            paid
            & col("payment_date").isNotNull()
            & col("due_date").isNotNull()
            & (col("payment_date") > col("due_date"))
        ),
        # stale_workflow, measured from posting.
        "blocked_over_30_days": flag((status == "Blocked") & (age > settings.blocked_days)),
        "in_review_over_15_days": flag((status == "In Review") & (age > settings.review_days)),
        "posting_month_num": F.month(posted).cast("int"),
        "posting_month_name": F.date_format(posted, "MMM"),
        "posting_month_label": F.date_format(posted, "MMM yyyy"),
    }
    owes = col("outstanding_amount") > 0
    eligible = col("is_discount_eligible")
    second = {
        "invoice_amount_usd": round_money(col("invoice_amount") * col("fx_rate_used")),
        "amount_paid_usd": round_money(col("amount_paid") * col("fx_rate_used")),
        "is_overdue": flag(owes & (col("due_date") < snapshot) & not_voided),
        # Discounts. An invoice paid in the window net of its discount keeps
        # a balance, so after the window it is both captured and missed.
        "discount_captured_calc": flag(eligible & paid & (col("payment_date") <= col("discount_due_date"))),
        "discount_missed_calc": flag(
            eligible
            & (
                (paid & (col("payment_date") > col("discount_due_date")))
                | (owes & (col("discount_due_date") < snapshot))
            )
        ),
        "has_po_exception": col("is_po_based") & flag(status.isin(PO_EXCEPTION_STATUSES)),
        "days_open_as_of_snapshot": F.when(flag(owes & not_voided), age).cast("int"),
    }
    value = round_money(col("discount_amount") * col("fx_rate_used"))
    zero = money(F.lit(0))
    third = {
        "outstanding_amount_usd": _floored_difference(col("invoice_amount_usd"), col("amount_paid_usd")),
        "days_past_due": F.when(col("is_overdue"), F.datediff(snapshot, col("due_date"))).cast("int"),
        "captured_discount_value": F.when(col("discount_captured_calc"), value).otherwise(zero),
        "missed_discount_value": F.when(col("discount_missed_calc"), value).otherwise(zero),
        "first_pass_match": col("is_po_based") & ~col("has_po_exception"),
        "missed_discount_flag": col("discount_missed_calc"),
    }
    overdue = col("is_overdue")
    days = col("days_past_due")
    low, middle, high = settings.aging_edges
    fourth = {
        "aging_bucket": F.when(overdue & (days <= low), "0-30 Days")
        .when(overdue & (days <= middle), "31-60 Days")
        .when(overdue & (days <= high), "61-90 Days")
        .when(overdue, "90+ Days")
        .otherwise("Current"),
    }
    return [first, second, third, fourth]


ROW_LEVEL_COLUMNS = [c for c in DERIVED_COLUMNS if c not in (
    "duplicate_risk_flag", "is_exception", "issue_type", "urgency_level", "urgency_sort")]


def label_columns() -> dict:
    """is_exception, issue_type (fixed priority), urgency_level, urgency_sort.

    Needs the row-level flags and duplicate_risk_flag as columns.
    """
    status = F.col("status")
    exception = flag(status.isin(EXCEPTION_STATUSES))
    for name in (
        "is_overdue",
        "late_payment_flag",
        "duplicate_risk_flag",
        "missed_discount_flag",
        "blocked_over_30_days",
        "in_review_over_15_days",
    ):
        exception = exception | F.col(name)
    issue = None
    for flag_name, status_value, label, _ in ISSUE_PRIORITY:
        cond = F.col(flag_name) if flag_name else flag(status == status_value)
        issue = F.when(cond, label) if issue is None else issue.when(cond, label)
    urgency = None
    for colour in URGENCY_SORT:
        labels = [label for _, _, label, c in ISSUE_PRIORITY if c == colour]
        cond = issue.isin(labels)
        urgency = F.when(cond, colour) if urgency is None else urgency.when(cond, colour)
    sort = None
    for colour, rank in URGENCY_SORT.items():
        cond = urgency == colour
        sort = F.when(cond, rank) if sort is None else sort.when(cond, rank)
    return {
        "is_exception": exception,
        "issue_type": issue,
        "urgency_level": urgency,
        "urgency_sort": sort.otherwise(NO_URGENCY_SORT).cast("int"),
    }


def add_labels(df: DataFrame) -> DataFrame:
    return df.withColumns(label_columns())


def prepare_invoices(df: DataFrame, validate: bool = True) -> DataFrame:
    """Check required columns, then parse the date texts."""
    if validate:
        require_columns(df, REQUIRED_COLUMNS, "invoice input")
    return parse_invoice_dates(df)


def enrich_row_level(
    df: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    snapshot: Column | None = None,
    parse_dates: bool = True,
) -> DataFrame:
    """Every derived column that depends on the row alone (no shuffle).

    Adds all derived columns except duplicate_risk_flag, is_exception,
    issue_type, urgency_level and urgency_sort. ``snapshot`` may be a column
    (to evaluate several snapshots at once); it defaults to the settings'
    snapshot date.
    """
    if parse_dates:
        df = prepare_invoices(df)
    snap = snapshot if snapshot is not None else snapshot_column(settings)
    for level in row_level_levels(settings, snap):
        df = df.withColumns(level)
    inputs = [c for c in df.columns if c not in ROW_LEVEL_COLUMNS]
    return df.select(*inputs, *ROW_LEVEL_COLUMNS)


def enrich(
    df: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    snapshot: Column | None = None,
    parse_dates: bool = True,
    keep_predecessor: bool = False,
    order_by: list | None = None,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Full enrichment: input columns, then the 30 derived columns in order.

    One output row per input row; exact repeats are kept. The derived columns
    are added after the shuffles, which so carry only the input columns; with
    ``order_by`` the rows are sorted by these input columns on the way.
    ``counted`` is passed on to :func:`add_duplicate_risk`.
    """
    base_columns = list(df.columns)
    if parse_dates:
        df = prepare_invoices(df)
    if order_by and not keep_predecessor:
        df = sort_with_duplicate_risk(df, order_by, settings)
    else:
        df = add_duplicate_risk(df, settings, keep_predecessor=keep_predecessor, counted=counted)
        df = df.orderBy(*order_by) if order_by else df
    df = add_labels(enrich_row_level(df, settings, snapshot, parse_dates=False))
    extra = [c for c in df.columns if c not in base_columns and c not in DERIVED_COLUMNS]
    return df.select(*base_columns, *DERIVED_COLUMNS, *extra)


def month_ends(first: dt.date, last: dt.date):
    """The month-end dates from first's month through last's month."""
    out = []
    year, month = first.year, first.month
    while (year, month) <= (last.year, last.month):
        nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
        out.append(nxt - dt.timedelta(days=1))
        year, month = nxt.year, nxt.month
    return out
