"""Current invoice state: one row per invoice number, and message upserts.

Extracts repeat rows (double loads) and re-extract open items with a newer
state. The current state keeps, per invoice number, the row of the latest
extract. Payment and status messages are then applied field by field, the
newest non-null value winning, which makes the result independent of message
order, redelivery and batching.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.schema import EXTRACT_COLUMNS
from ledgerlens.sources.sizing import partition_by

# Invoice fields that payment and status messages may change.
MESSAGE_FIELDS = ["status", "payment_date", "amount_paid", "payment_method", "payment_block"]


def invoice_current_state(invoices: DataFrame) -> DataFrame:
    """The latest-extracted row per invoice_num (ties: greatest source_file).

    Rows are counted, then dealt out by invoice number before they are sorted,
    so that each sort fits into memory. Columns that the caller does not use
    are not shuffled.
    """
    columns = [c for c in EXTRACT_COLUMNS if c in invoices.columns]
    newest_first = Window.partitionBy("invoice_num").orderBy(F.desc("extracted_at"), F.desc("source_file"))
    dealt = partition_by(invoices.select(*columns), invoices.count(), "invoice_num")
    ranked = dealt.withColumn("_rank", F.row_number().over(newest_first))
    return ranked.where("_rank = 1").select(*columns)


def distinct_messages(updates: DataFrame) -> DataFrame:
    """One row per update_id; redeliveries are identical copies."""
    return updates.dropDuplicates(["update_id"])


def apply_field_updates(state: DataFrame, field_updates: DataFrame) -> DataFrame:
    """Apply per-invoice newest field values (``_new_<field>``, last_update_id)."""
    columns = list(state.columns)
    joined = state.join(field_updates, "invoice_num", "left")
    out = []
    for c in columns:
        if c in MESSAGE_FIELDS:
            out.append(F.coalesce(F.col(f"_new_{c}"), F.col(c)).cast(state.schema[c].dataType).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out, F.col("last_update_id").cast("bigint").alias("last_update_id"))


def payment_update_merge(state: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert messages into the current state; unknown invoices are not inserted.

    One pass: the state (one row per invoice, already partitioned by
    invoice_num after its own aggregation) is left-joined to the messages on
    invoice_num and aggregated on the same key, so neither side is shuffled
    twice and the state is computed once.
    """
    columns = list(state.columns)
    messages = distinct_messages(partition_by(updates, updates.count(), "update_id")).select(
        "invoice_num",
        F.col("event_time").alias("_m_event_time"),
        F.col("update_id").alias("_m_update_id"),
        *[F.col(f).alias(f"_m_{f}") for f in MESSAGE_FIELDS],
    )
    joined = state.join(messages, "invoice_num", "left")
    newer = F.col("_m_event_time") > F.col("extracted_at")
    order = F.struct("_m_event_time", "_m_update_id")
    merged = joined.groupBy("invoice_num").agg(
        # The same on all rows of an invoice; one by one, so that unused columns can be left out.
        *[F.first(c).alias(c) for c in columns if c != "invoice_num"],
        *[
            F.max_by(F.col(f"_m_{f}"), F.when(newer & F.col(f"_m_{f}").isNotNull(), order)).alias(f"_new_{f}")
            for f in MESSAGE_FIELDS
        ],
        F.max_by(F.col("_m_update_id"), F.when(newer, order)).alias("last_update_id"),
    )
    out = []
    for c in columns:
        current = F.col(c)
        if c in MESSAGE_FIELDS:
            current = F.coalesce(F.col(f"_new_{c}"), current).cast(state.schema[c].dataType)
        out.append(current.alias(c))
    return merged.select(*out, F.col("last_update_id").cast("bigint").alias("last_update_id"))


def payment_update_orphans(invoices: DataFrame, updates: DataFrame) -> DataFrame:
    """Messages naming an invoice number that no extract contains."""
    known = invoices.select("invoice_num").distinct()
    return distinct_messages(updates).join(known, "invoice_num", "left_anti").select(
        "update_id", "invoice_num", "event_time", "received_at"
    )
