"""Continuous invoice enrichment with KPI and Red-alert upkeep.

Extract rows stream in as files land. Most derived columns depend on the row
alone, but the duplicate-risk flag (and the labels built on it) depends on
the vendor's previous invoice, so a row posted long before it arrives can
change the flag of the invoice that follows it. Such a change stays inside
one vendor and at most ``duplicate_days`` after the late row's posting date.

So each row is enriched and written once, with all that depends on it alone.
The few columns that duplicate risk and alerts need are kept a second time,
partitioned by (vendor bucket, posting month). For each micro-batch the job
works out which partitions the batch can affect (the rows' own month and the
month ``duplicate_days`` later, for their vendor bucket), sweeps exactly those
again (reading the previous month too, for predecessors) and replaces their
part of the table of findings: the rows at duplicate risk and the Red alerts.
Readers of the enriched table get flags and labels from there. Replaying a
batch writes the same rows and findings again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_SETTINGS, Settings
from ledgerlens.operators.duplicates import add_duplicate_risk
from ledgerlens.operators.enrich import ROW_LEVEL_COLUMNS, add_labels, enrich_row_level
from ledgerlens.plans.kpis import combine_partials, finish_kpis, kpi_partials
from ledgerlens.schema import DERIVED_COLUMNS, EXTRACT_COLUMNS, EXTRACT_SCHEMA, REQUIRED_COLUMNS, require_columns
from ledgerlens.sources.sizing import broadcast_if_bounded
from ledgerlens.streaming.common import read_or_none, run_to_completion, start, write_partitions

VENDOR_BUCKETS = 64
NO_VENDOR_BUCKET = -1
ALERT_COLUMNS = [
    "invoice_num",
    "source_file",
    "vendor_num",
    "issue_type",
    "outstanding_amount_usd",
    "days_open_as_of_snapshot",
]
PARTITIONS = ["_bucket", "_month"]
# What tells rows of the enriched table apart, also exact repeats.
ROW_ID = ["_batch", "_row"]
# What duplicate risk, labels and alerts are worked out from.
SWEPT_COLUMNS = [
    "vendor_num",
    "posting_date",
    "invoice_num",
    "invoice_amount",
    "extracted_at",
    "source_file",
    "status",
    "is_overdue",
    "late_payment_flag",
    "missed_discount_flag",
    "blocked_over_30_days",
    "in_review_over_15_days",
    "outstanding_amount_usd",
    "days_open_as_of_snapshot",
    "_exception",
    "_row",
]


def _bucket(col, buckets: int):
    return F.when(col.isNull(), F.lit(NO_VENDOR_BUCKET)).otherwise(
        F.pmod(F.xxhash64(col), F.lit(buckets))
    ).cast("int")


def _month_key(date_col):
    return F.date_format(F.trunc(date_col, "month"), "yyyy-MM")


def _previous_month(key: str) -> str:
    year, month = int(key[:4]), int(key[5:7])
    return f"{year - (month == 1):04d}-{(month - 2) % 12 + 1:02d}"


def _in_partitions(pairs) -> F.Column:
    """Whether a row's (bucket, month) is among ``pairs``: one lookup, also for many pairs."""
    key = F.concat_ws("|", F.col("_bucket").cast("string"), F.col("_month"))
    return key.isin([str(b) if m is None else f"{b}|{m}" for b, m in pairs])


def read_extract_stream(
    spark: SparkSession, landing: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Extract rows landing as Parquet files, read with the declared schema."""
    reader = spark.readStream.schema(EXTRACT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


class InvoiceStreamJob:
    """Paths and micro-batch logic of the continuous enrichment."""

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        settings: Settings = DEFAULT_SETTINGS,
        vendor_buckets: int = VENDOR_BUCKETS,
    ):
        self.spark = spark
        self.settings = settings
        self.vendor_buckets = vendor_buckets
        self.rows = f"{state_dir}/rows"
        self.swept = f"{state_dir}/swept"
        self.kpi_partials = f"{state_dir}/kpi_partials_by_batch"
        self.findings = f"{state_dir}/findings"
        self.checkpoint = f"{state_dir}/checkpoints/enrich"

    def validate(self, landing: str) -> None:
        """Fail before starting if landed files lack a required column."""
        require_columns(EXTRACT_SCHEMA, REQUIRED_COLUMNS, "extract stream schema")
        existing = read_or_none(self.spark, landing)
        if existing is not None:
            require_columns(existing, REQUIRED_COLUMNS, f"extract files in {landing}")

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        rows = enrich_row_level(batch.select(*EXTRACT_COLUMNS), self.settings)
        # Labels as they are without duplicate risk.
        unflagged = add_labels(rows.withColumn("duplicate_risk_flag", F.lit(False)))
        rows = unflagged.select(
            *EXTRACT_COLUMNS, *ROW_LEVEL_COLUMNS, F.col("is_exception").alias("_exception"), F.monotonically_increasing_id().alias("_row")
        )
        path = f"{self.rows}/_batch={batch_id}"
        rows.write.mode("overwrite").parquet(path)
        rows = spark.read.schema(rows.schema).parquet(path)
        partials = rows.withColumn("is_exception", F.col("_exception")).agg(*kpi_partials())
        partials.write.mode("overwrite").parquet(f"{self.kpi_partials}/_batch={batch_id}")

        posted = F.col("posting_date")
        swept = rows.select(
            *SWEPT_COLUMNS,
            _bucket(F.col("vendor_num"), self.vendor_buckets).alias("_bucket"),
            _month_key(posted).alias("_month"),
            F.lit(batch_id).cast("long").alias("_batch"),
        )
        write_partitions(swept, self.swept, *PARTITIONS, "_batch")

        # Partitions whose rows can change: each row's own month and every
        # month its possible successors (up to duplicate_days later) fall in.
        # Steps of half the window hit every month in between, as a month is
        # at least 28 days long.
        span = self.settings.duplicate_days
        later = F.array(*[_month_key(F.date_add(posted, offset)) for offset in (0, span // 2, span)])
        months = F.when(F.col("_bucket") == NO_VENDOR_BUCKET, F.array("_month")).otherwise(later)
        touched = swept.select("_bucket", F.explode(months).alias("_month")).distinct().collect()
        targets = {(r["_bucket"], r["_month"]) for r in touched}
        if not targets:
            return
        # Predecessors within duplicate_days of a month's first rows lie in
        # the previous month, or two back when the previous one is short.
        # Of those look-back months only rows close enough to the bucket's
        # earliest rewritten month are read.
        earliest = {}
        for bucket, month in targets:
            if month is not None and bucket != NO_VENDOR_BUCKET:
                earliest[bucket] = min(month, earliest.get(bucket, month))
        lookback = set()
        for bucket, month in targets:
            if month is not None and bucket != NO_VENDOR_BUCKET:
                before = _previous_month(month)
                lookback.update({(bucket, before), (bucket, _previous_month(before))})
        lookback -= targets
        window = self.settings.duplicate_days + 1
        wanted = _in_partitions(targets)
        if lookback:
            starts = [F.lit(x) for bucket, month in earliest.items() for x in (bucket, dt.date.fromisoformat(f"{month}-01"))]
            start_day = F.try_element_at(F.create_map(*starts), F.col("_bucket").cast("int"))
            near = posted >= F.date_sub(start_day, window)
            wanted = wanted | (_in_partitions(lookback) & near)

        landed = spark.read.schema(swept.schema).parquet(self.swept).where(wanted & (F.col("_batch") <= batch_id))
        flagged = add_labels(add_duplicate_risk(landed, self.settings).where(_in_partitions(targets)))
        columns = [*ALERT_COLUMNS, "urgency_level", "duplicate_risk_flag", "_exception", *ROW_ID, *PARTITIONS]
        found = flagged.where(F.col("duplicate_risk_flag") | (F.col("urgency_level") == "Red")).select(*columns)
        # One empty row per swept partition, so that one whose findings were
        # all withdrawn is replaced too.
        markers = spark.createDataFrame(sorted(targets, key=str), "_bucket int, _month string")
        write_partitions(found.unionByName(markers, allowMissingColumns=True), self.findings, *PARTITIONS)

    def start(self, extracts: DataFrame, available_now: bool = True, processing_time: str | None = None):
        writer = extracts.writeStream.foreachBatch(self.process_batch)
        return start(writer, self.checkpoint, available_now, processing_time)

    def run_available(self, landing: str, max_files_per_trigger: int | None = None) -> None:
        self.validate(landing)
        run_to_completion(self.start(read_extract_stream(self.spark, landing, max_files_per_trigger)))

    def enriched_rows(self) -> DataFrame:
        rows = self.spark.read.parquet(self.rows).withColumn("_batch", F.col("_batch").cast("long"))
        risky = self.spark.read.parquet(self.findings).where("duplicate_risk_flag").select(*ROW_ID, "duplicate_risk_flag")
        risky = broadcast_if_bounded(risky, risky.count(), 64)
        flagged = rows.join(risky, ROW_ID, "left").withColumn("duplicate_risk_flag", F.coalesce("duplicate_risk_flag", F.lit(False)))
        return add_labels(flagged).select(*EXTRACT_COLUMNS, *DERIVED_COLUMNS)

    def kpi_summary(self) -> DataFrame:
        partials = combine_partials(self.spark.read.parquet(self.kpi_partials))
        # Duplicate risk makes exceptions of rows that are none without it.
        more = self.spark.read.parquet(self.findings).agg(F.count_if(F.col("duplicate_risk_flag") & ~F.col("_exception")).alias("_more"))
        return finish_kpis(partials.crossJoin(more).withColumn("total_exceptions", F.col("total_exceptions") + F.col("_more")))

    def red_alerts(self) -> DataFrame:
        return self.spark.read.parquet(self.findings).where(F.col("urgency_level") == "Red").select(*ALERT_COLUMNS)


__all__ = ["InvoiceStreamJob", "read_extract_stream"]
