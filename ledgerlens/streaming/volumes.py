"""Hourly status-message volumes, streamed with an exact lateness rule.

A message is too late when its event time is more than the limit before the
newest event time among messages received strictly earlier. Spark's
watermark only advances between micro-batches, so this job applies the rule
itself in each batch: it carries the high-water event time from earlier
batches, and within the batch uses the same per-arrival-minute running
maximum as the batch operator.

State stays bounded by the lateness limit: the ids already counted are kept
only while a redelivery could still count, and per-window counts only until
the window can no longer change, at which point it is emitted once. Every
output is written under its batch id, so a replayed batch rewrites the same
files and a restart neither loses nor double counts messages. Of the state that
a run writes, only the last two batches stay: the latest, and the one that a
replay of it starts from.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.current_state import distinct_messages
from ledgerlens.operators.messages import LATENESS_LIMIT_HOURS, mark_late_messages
from ledgerlens.streaming.common import delete_folder, read_or_none, run_to_completion, start

WINDOW = dt.timedelta(hours=1)


class UpdateVolumeJob:
    def __init__(self, spark: SparkSession, state_dir: str, lateness_hours: int = LATENESS_LIMIT_HOURS):
        self.spark = spark
        self.lateness = dt.timedelta(hours=lateness_hours)
        self.lateness_hours = lateness_hours
        self.progress = f"{state_dir}/progress"
        self.seen = f"{state_dir}/seen"
        self.open = f"{state_dir}/open_windows"
        self.emitted = f"{state_dir}/emitted"
        self.checkpoint = f"{state_dir}/checkpoints/volume"
        self._written: list[int] = []  # batches whose state this run wrote and has not dropped

    def _previous(self, path: str, batch_id: int):
        """State written by the latest earlier batch (None before the first)."""
        found = read_or_none(self.spark, path)
        if found is None:
            return None
        earlier = found.where(F.col("batch") < batch_id)
        last = earlier.agg(F.max("batch")).first()[0]
        if last is None:
            return None
        return earlier.where(F.col("batch") == last).drop("batch")

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        progress = self._previous(self.progress, batch_id)
        prior = progress.first()["high_water"] if progress is not None else None
        messages = distinct_messages(batch)
        seen = self._previous(self.seen, batch_id)
        if seen is not None:
            messages = messages.join(seen.select("update_id"), "update_id", "left_anti")
        messages = messages.persist()
        try:
            newest = messages.agg(F.max("event_time")).first()[0]
            high_water = max([t for t in (prior, newest) if t is not None], default=None)
            marked = mark_late_messages(messages, self.lateness_hours, prior_high_water=prior)
            counts = (
                marked.where(~F.col("too_late"))
                .groupBy(F.window("event_time", "1 hour").getField("start").alias("window_start"), "status")
                .agg(F.count(F.lit(1)).alias("updates"))
            )
            previous_open = self._previous(self.open, batch_id)
            if previous_open is not None:
                counts = counts.unionByName(previous_open)
            windows = counts.groupBy("window_start", "status").agg(F.sum("updates").cast("bigint").alias("updates"))
            if high_water is not None:
                final = F.col("window_start") + F.expr("INTERVAL 1 HOUR") <= F.lit(high_water - self.lateness)
            else:
                final = F.lit(False)
            windows = windows.withColumn("_final", final).persist()
            windows.where(F.col("_final")).drop("_final").write.mode("overwrite").parquet(
                f"{self.emitted}/batch={batch_id}"
            )
            windows.where(~F.col("_final")).drop("_final").write.mode("overwrite").parquet(
                f"{self.open}/batch={batch_id}"
            )
            windows.unpersist()
            # Ids whose redelivery could still be counted: not yet too late.
            ids = messages.select("update_id", "event_time")
            if seen is not None:
                ids = ids.unionByName(seen)
            if high_water is not None:
                ids = ids.where(F.col("event_time") >= F.lit(high_water - self.lateness))
            ids.write.mode("overwrite").parquet(f"{self.seen}/batch={batch_id}")
            spark.createDataFrame([(high_water,)], "high_water timestamp").write.mode("overwrite").parquet(
                f"{self.progress}/batch={batch_id}"
            )
        finally:
            messages.unpersist()
        self._written.append(batch_id)
        while len(self._written) > 2:
            old = self._written.pop(0)
            for state in (self.open, self.seen, self.progress):
                delete_folder(spark, f"{state}/batch={old}")

    def start(self, messages: DataFrame, available_now: bool = True, processing_time: str | None = None):
        return start(messages.writeStream.foreachBatch(self.process_batch), self.checkpoint, available_now, processing_time)

    def run_available(self, messages: DataFrame) -> None:
        run_to_completion(self.start(messages))

    def emitted_windows(self) -> DataFrame:
        found = read_or_none(self.spark, self.emitted)
        if found is None:
            return self.spark.createDataFrame([], "window_start timestamp, status string, updates bigint")
        return found.drop("batch")

    def all_windows(self) -> DataFrame:
        """Emitted windows plus those still open after the latest batch."""
        out = self.emitted_windows()
        still_open = self._previous(self.open, 1 << 62)
        if still_open is not None:
            out = out.unionByName(still_open)
        return out.orderBy("window_start", F.col("status").asc_nulls_last())
