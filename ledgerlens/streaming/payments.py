"""Continuous payment-message merging and hourly message volumes.

The merge is a streaming aggregation keyed by invoice number: for each
message field, the value of the newest message (by event time, then update
id) that sets it. That aggregate is associative and idempotent, so messages
may arrive in any order, late or twice, and any batching gives the same
state. Spark keeps the per-invoice aggregate in its state store; each
micro-batch appends the invoices whose aggregate changed to a changelog, and
the current-state table is the starting state with each invoice's latest
changelog row applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.operators.current_state import (
    MESSAGE_FIELDS,
    apply_field_updates,
    distinct_messages,
    invoice_current_state,
)
from ledgerlens.operators.messages import LATENESS_LIMIT_HOURS
from ledgerlens.schema import MONEY
from ledgerlens.sources.keyed import read_by_invoice, write_by_invoice
from ledgerlens.streaming.common import read_or_none, run_to_completion, start

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("invoice_num", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("payment_date", T.StringType()),
        T.StructField("amount_paid", MONEY),
        T.StructField("payment_method", T.StringType()),
        T.StructField("payment_block", T.StringType()),
        T.StructField("changed_by", T.StringType()),
    ]
)


def read_message_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages landing as Parquet files, read with a declared schema."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


class PaymentMergeJob:
    """Paths and steps of the continuous merge under one state folder."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.base = f"{state_dir}/base"
        self.base_ready = f"{state_dir}/base_ready"
        self.changelog = f"{state_dir}/changelog"
        self.compacted = f"{state_dir}/changelog_compacted"
        self.orphans = f"{state_dir}/orphans"
        self.merge_checkpoint = f"{state_dir}/checkpoints/merge"
        self.orphan_checkpoint = f"{state_dir}/checkpoints/orphans"

    def prepare_base(self, invoices: DataFrame) -> None:
        """Write the starting state (one row per invoice) once per state folder."""
        if read_or_none(self.spark, self.base_ready) is not None:
            return
        write_by_invoice(invoice_current_state(invoices), self.base, invoices.count())
        self.spark.range(1).write.mode("overwrite").parquet(self.base_ready)

    def start(
        self,
        messages: DataFrame,
        available_now: bool = True,
        processing_time: str | None = None,
    ):
        """Start the merge and orphan queries; returns both StreamingQuery handles."""
        # By path: the streaming join fails over the bucketed table.
        base = self.spark.read.parquet(self.base)
        state_keys = base.select("invoice_num", F.col("extracted_at").alias("_state_extracted_at"))
        order = F.struct("event_time", "update_id")
        newest = (
            messages.join(state_keys, "invoice_num")
            .where(F.col("event_time") > F.col("_state_extracted_at"))
            .groupBy("invoice_num")
            .agg(
                *[
                    F.max_by(F.col(f), F.when(F.col(f).isNotNull(), order)).alias(f"_new_{f}")
                    for f in MESSAGE_FIELDS
                ],
                F.max_by(F.col("update_id"), order).alias("last_update_id"),
            )
        )
        changelog = self.changelog

        def append_changes(batch: DataFrame, batch_id: int) -> None:
            # Overwriting this batch's own folder makes a replay idempotent.
            batch.write.mode("overwrite").parquet(f"{changelog}/batch={batch_id}")

        merge = start(
            newest.writeStream.outputMode("update").foreachBatch(append_changes),
            self.merge_checkpoint,
            available_now,
            processing_time,
        )
        orphans = messages.join(base.select("invoice_num"), "invoice_num", "left_anti").select(
            "update_id", "invoice_num", "event_time", "received_at"
        )
        routed = start(
            orphans.writeStream.format("parquet").option("path", self.orphans).outputMode("append"),
            self.orphan_checkpoint,
            available_now,
            processing_time,
        )
        return merge, routed

    def run_available(self, messages: DataFrame) -> None:
        for query in self.start(messages, available_now=True):
            run_to_completion(query)

    def _latest_changes(self) -> DataFrame | None:
        """Newest aggregate row per invoice: the newest compaction plus later batches."""
        log = read_or_none(self.spark, self.changelog)
        snapshot = read_or_none(self.spark, self.compacted)
        upto = None
        if snapshot is not None:
            upto = snapshot.agg(F.max("upto")).first()[0]
            snapshot = snapshot.where(F.col("upto") == upto).drop("upto")
        if log is not None and upto is not None:
            log = log.where(F.col("batch") > upto)
        parts = [p for p in (snapshot, log) if p is not None]
        if not parts:
            return None
        rows = parts[0]
        for part in parts[1:]:
            rows = rows.unionByName(part)
        fields = [c for c in rows.columns if c not in ("invoice_num", "batch")]
        return (
            rows.groupBy("invoice_num")
            .agg(F.max_by(F.struct(*fields), F.col("batch")).alias("_r"))
            .select("invoice_num", "_r.*")
        )

    def compact(self) -> None:
        """Fold the changelog into one snapshot row per invoice.

        Readers then read the snapshot plus only the batches after it, so the
        cost of reading the current state stops growing with history. Batch
        folders covered by a snapshot can be dropped by an operator.
        """
        log = read_or_none(self.spark, self.changelog)
        if log is None:
            return
        upto = log.agg(F.max("batch")).first()[0]
        latest = self._latest_changes()
        latest.withColumn("batch", F.lit(upto)).write.mode("overwrite").parquet(
            f"{self.compacted}/upto={upto}"
        )

    def current_state(self) -> DataFrame:
        """One row per invoice: the starting state with its newest message fields."""
        base = read_by_invoice(self.spark, self.base)
        latest = self._latest_changes()
        if latest is None:
            return base.withColumn("last_update_id", F.lit(None).cast("bigint"))
        return apply_field_updates(base, latest)

    def orphan_messages(self) -> DataFrame:
        found = read_or_none(self.spark, self.orphans)
        if found is None:
            return self.spark.createDataFrame(
                [], "update_id bigint, invoice_num string, event_time timestamp, received_at timestamp"
            )
        return distinct_messages(found)


def update_volume_stream(messages: DataFrame, lateness_hours: int = LATENESS_LIMIT_HOURS) -> DataFrame:
    """Hourly message counts per status with a lateness watermark.

    Spark advances the watermark between micro-batches, so a message is
    dropped once its hour closed more than ``lateness_hours`` before the
    newest event time of earlier batches; state stays bounded by that limit.
    """
    return (
        messages.withWatermark("event_time", f"{int(lateness_hours)} hours")
        .dropDuplicatesWithinWatermark(["update_id"])
        .groupBy(F.window("event_time", "1 hour"), "status")
        .agg(F.count(F.lit(1)).alias("updates"))
        .select(F.col("window.start").alias("window_start"), "status", "updates")
    )


def start_update_volume(
    messages: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str | None = None,
):
    """Emit each hourly window once no later message can change it (append mode)."""
    writer = (
        update_volume_stream(messages)
        .writeStream.format("parquet")
        .option("path", output_dir)
        .outputMode("append")
    )
    return start(writer, checkpoint_dir, available_now, processing_time)
