"""Every state an invoice has been in, with its period of validity.

Extract rows and messages of an invoice are merged in time order. An extract
row sets the whole state; a message then changes the fields that it fills. So
each field is carried forward from the last entry that sets it, and one pass
over an invoice's entries gives all its states. A redelivered message or a
repeated extract row sets what is set already, so neither needs removing first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.current_state import MESSAGE_FIELDS
from ledgerlens.schema import RAW_COLUMNS

_ORDER = ["_at", "_extracted", "_file", "_message"]
_STATE = [c for c in RAW_COLUMNS if c != "invoice_num"]


def _entries(invoices: DataFrame, updates: DataFrame) -> DataFrame:
    """Extract rows and messages as one stream of entries per invoice.

    At one moment an extract row comes after the messages: it already shows what they changed.
    """
    extracts = invoices.select(
        "invoice_num",
        F.col("extracted_at").alias("_at"),
        F.lit(True).alias("_extracted"),
        F.col("source_file").alias("_file"),
        F.lit(None).cast("long").alias("_message"),
        F.struct(*[c for c in _STATE if c not in MESSAGE_FIELDS]).alias("_row"),
        *[F.struct(F.col(f).alias("value")).alias(f"_{f}") for f in MESSAGE_FIELDS],
    )
    changed = [
        F.when(F.col(f).isNotNull(), F.struct(F.col(f).cast(invoices.schema[f].dataType).alias("value"))).alias(f"_{f}") for f in MESSAGE_FIELDS
    ]
    messages = updates.where(F.col("invoice_num").isNotNull() & F.col("event_time").isNotNull()).select(
        "invoice_num",
        F.col("event_time").alias("_at"),
        F.lit(False).alias("_extracted"),
        F.lit(None).cast("string").alias("_file"),
        F.col("update_id").cast("long").alias("_message"),
        F.lit(None).cast(extracts.schema["_row"].dataType).alias("_row"),
        *changed,
    )
    return extracts.unionByName(messages)


def _carried(window) -> Column:
    """The state after the entries of ``window``; null before the first extract row."""
    row = F.last("_row", ignorenulls=True).over(window)
    values = {f: F.last(f"_{f}", ignorenulls=True).over(window).getField("value") for f in MESSAGE_FIELDS}
    return F.when(row.isNotNull(), F.struct(*[(values[c] if c in values else row.getField(c)).alias(c) for c in _STATE]))


def invoice_state_history(invoices: DataFrame, updates: DataFrame) -> DataFrame:
    """One row per invoice and longest period with the same state: the raw columns, valid_from, valid_to.

    ``valid_to`` is null for the present state. Messages before an invoice's
    first extract row, or about unknown invoices, make no state.
    """
    by_time = Window.partitionBy("invoice_num").orderBy(*_ORDER)
    so_far = by_time.rowsBetween(Window.unboundedPreceding, 0)
    states = _entries(invoices, updates).select("invoice_num", *_ORDER, _carried(so_far).alias("_state"), F.lead("_at").over(by_time).alias("_next"))
    # Of entries at one moment, the last one gives the state.
    states = states.where(F.col("_state").isNotNull() & ~F.col("_next").eqNullSafe(F.col("_at")))
    before = F.lag("_state").over(by_time)
    changes = states.withColumn("_before", before).where(~F.col("_state").eqNullSafe(F.col("_before")))
    periods = changes.withColumn("valid_to", F.lead("_at").over(by_time))
    columns = [F.col("invoice_num") if c == "invoice_num" else F.col("_state").getField(c).alias(c) for c in RAW_COLUMNS]
    return periods.select(*columns, F.col("_at").alias("valid_from"), "valid_to")


def states_as_of(history: DataFrame, moment) -> DataFrame:
    """The state of every invoice as of a moment; invoices without a state then are absent."""
    at = moment if isinstance(moment, Column) else F.lit(moment).cast("timestamp")
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).drop("valid_from", "valid_to")


def unexplained_reextracts(invoices: DataFrame, updates: DataFrame) -> DataFrame:
    """Re-extracted rows whose status or paid amount is not what earlier rows and messages lead to.

    Rows of one invoice with the same extraction time are each compared with
    the state before that time. Null differs from every value but null.
    """
    by_time = Window.partitionBy("invoice_num").orderBy(*_ORDER)
    earlier = _carried(by_time.rowsBetween(Window.unboundedPreceding, -1))
    entries = _entries(invoices, updates).withColumn("_expected", earlier).where("_extracted")
    # The first row of a moment follows all earlier entries and that moment's messages.
    same_time = Window.partitionBy("invoice_num", "_at").orderBy("_file").rowsBetween(Window.unboundedPreceding, 0)
    checked = entries.withColumn("_expected", F.first("_expected").over(same_time)).where(F.col("_expected").isNotNull())
    pairs = {f: (F.col("_expected").getField(f), F.col(f"_{f}").getField("value")) for f in ("status", "amount_paid")}
    differs = ~pairs["status"][0].eqNullSafe(pairs["status"][1]) | ~pairs["amount_paid"][0].eqNullSafe(pairs["amount_paid"][1])
    found = checked.where(differs).select(
        "invoice_num",
        F.col("_file").alias("source_file"),
        F.col("_at").alias("extracted_at"),
        pairs["status"][0].alias("expected_status"),
        pairs["status"][1].alias("extract_status"),
        pairs["amount_paid"][0].alias("expected_amount_paid"),
        pairs["amount_paid"][1].alias("extract_amount_paid"),
    )
    return found.distinct()
