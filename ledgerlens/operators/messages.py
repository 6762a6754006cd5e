"""Event-history views over payment and status messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.current_state import distinct_messages

MICROS_PER_HOUR = 3_600_000_000.0
# Messages more than this much older than the newest event time already seen
# are too late for the hourly volume counts.
LATENESS_LIMIT_HOURS = 24


def _hours_between(later, earlier):
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(MICROS_PER_HOUR)


def _invoice_timeline():
    return Window.partitionBy("invoice_num").orderBy("event_time", "update_id")


def status_change_history(updates: DataFrame) -> DataFrame:
    """Each message with the invoice's previous status and the hours since it."""
    timeline = _invoice_timeline()
    previous_time = F.lag("event_time").over(timeline)
    return distinct_messages(updates).select(
        "update_id",
        "invoice_num",
        "event_time",
        "status",
        F.lag("status").over(timeline).alias("previous_status"),
        _hours_between(F.col("event_time"), previous_time).alias("hours_since_previous"),
    )


def block_resolution_time(updates: DataFrame) -> DataFrame:
    """For each Blocked message, the first later message that leaves Blocked."""
    # Newest first, so that each row's frame grows by one row and is not read anew.
    newest_first = Window.partitionBy("invoice_num").orderBy(F.desc("event_time"), F.desc("update_id"))
    later = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    resolving = F.when(
        F.col("status").isNotNull() & (F.col("status") != "Blocked"),
        F.struct(F.col("event_time").alias("at"), F.col("status").alias("status")),
    )
    resolved = distinct_messages(updates).select(
        "update_id",
        "invoice_num",
        "event_time",
        "status",
        F.last(resolving, ignorenulls=True).over(later).alias("_resolution"),
    )
    return resolved.where(F.col("status") == "Blocked").select(
        "update_id",
        "invoice_num",
        F.col("event_time").alias("blocked_at"),
        F.col("_resolution.at").alias("resolved_at"),
        F.col("_resolution.status").alias("resolved_status"),
        _hours_between(F.col("_resolution.at"), F.col("event_time")).alias("hours_blocked"),
    )


def blocked_reason_aging(updates: DataFrame) -> DataFrame:
    """How long invoices stay blocked for payment, per block code.

    A block is a run of an invoice's consecutive Blocked messages with one
    code; null is a code of its own. It lasts until the invoice's next message
    with a status, or, still open, until the newest message of all.
    """
    msgs = distinct_messages(updates)
    newest = msgs.agg(F.max("event_time")).scalar()
    blocked = F.col("status") == "Blocked"
    state = F.struct(blocked.alias("blocked"), F.when(blocked, F.col("payment_block")).alias("code"))
    told = msgs.where(F.col("status").isNotNull()).withColumn("_state", state)
    changes = told.withColumn("_before", F.lag("_state").over(_invoice_timeline()))
    changes = changes.where(~F.col("_state").eqNullSafe(F.col("_before")))
    changes = changes.withColumn("_until", F.lead("event_time").over(_invoice_timeline()))
    micros = F.unix_micros(F.coalesce("_until", newest)) - F.unix_micros("event_time")
    ended = F.col("_until").isNotNull()
    hour = F.lit(MICROS_PER_HOUR)
    # Some million blocks of a month each exceed a 64-bit sum of microseconds.
    exact = F.col("_micros").cast("decimal(20,0)")
    total = F.sum(exact).cast("double")
    total_ended = F.sum(F.when(F.col("_ended"), exact)).cast("double")
    return (
        changes.where(blocked)
        .withColumns({"_micros": micros, "_ended": ended})
        .groupBy("payment_block")
        .agg(
            F.count("*").alias("blocks"),
            F.count_if(~F.col("_ended")).alias("open_blocks"),
            (total / hour).alias("total_hours"),
            (total / hour / F.count("*")).alias("avg_hours"),
            (F.max("_micros") / hour).alias("longest_hours"),
            (total_ended / hour / F.nullif(F.count_if("_ended"), F.lit(0))).alias("avg_hours_ended"),
        )
        .orderBy(F.desc("avg_hours"), F.col("payment_block").asc_nulls_last())
    )


def mark_late_messages(
    updates: DataFrame,
    lateness_hours: int = LATENESS_LIMIT_HOURS,
    bucket: str = "minute",
    prior_high_water=None,
) -> DataFrame:
    """Add ``too_late``: event_time is more than the limit before the newest
    event_time among messages received strictly earlier.

    ``prior_high_water`` is the newest event time of messages received before
    all of ``updates`` (for continuing from earlier micro-batches).

    Messages are first reduced to one row per arrival time, so a bulk delivery
    is one row. The running maximum over these is split in two: a per-bucket
    maximum (one row per arrival minute, a small table) with a prefix maximum
    over earlier buckets, and a window inside each bucket for earlier
    arrivals of the same minute. No step orders all messages in one task.
    """
    msgs = distinct_messages(updates)
    arrivals = msgs.groupBy("received_at").agg(F.max("event_time").alias("_newest"))
    arrivals = arrivals.withColumn("_bucket", F.date_trunc(bucket, F.col("received_at")))
    earlier_buckets = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    prefix = arrivals.groupBy("_bucket").agg(F.max("_newest").alias("_bucket_max"))
    prefix = prefix.select("_bucket", F.max("_bucket_max").over(earlier_buckets).alias("_prior_max"))
    earlier_in_bucket = Window.partitionBy("_bucket").orderBy("received_at").rowsBetween(Window.unboundedPreceding, -1)
    arrivals = arrivals.withColumn("_within_max", F.max("_newest").over(earlier_in_bucket)).join(prefix, "_bucket")
    arrivals = arrivals.select("received_at", F.greatest("_prior_max", "_within_max").alias("_high_water"))
    msgs = msgs.join(arrivals, "received_at", "left").select(*msgs.columns, "_high_water")
    high_water = F.col("_high_water")
    if prior_high_water is not None:
        high_water = F.greatest(high_water, F.lit(prior_high_water).cast("timestamp"))
    too_late = F.coalesce(
        F.col("event_time") < high_water - F.expr(f"INTERVAL {int(lateness_hours)} HOURS"),
        F.lit(False),
    )
    return msgs.withColumn("too_late", too_late).drop("_high_water")


def update_volume_by_hour(updates: DataFrame, lateness_hours: int = LATENESS_LIMIT_HOURS) -> DataFrame:
    """Counted messages per event-time hour and status, late arrivals dropped."""
    counted = mark_late_messages(updates, lateness_hours).where(~F.col("too_late"))
    return (
        counted.groupBy(F.window("event_time", "1 hour").getField("start").alias("window_start"), "status")
        .agg(F.count(F.lit(1)).alias("updates"))
        .orderBy("window_start", F.col("status").asc_nulls_last())
    )
