"""Batch jobs: the enrichment job and the report bundle job.

Both write under a caller-given folder and overwrite their earlier output,
so a rerun after a stop produces the same tables.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_SETTINGS, Settings
from ledgerlens.operators.current_state import invoice_current_state, payment_update_merge, payment_update_orphans
from ledgerlens.operators.duplicates import duplicate_invoice_numbers
from ledgerlens.operators.quality import unrecognized_currencies_for_rates
from ledgerlens.operators.state_history import invoice_state_history
from ledgerlens.plans.kpis import kpi_summary
from ledgerlens.plans.reports import REPORT_TITLES, REPORTS
from ledgerlens.schema import REQUIRED_COLUMNS, require_columns
from ledgerlens.sources.export_files import csv_ingest, rejected_files
from ledgerlens.sources.keyed import write_by_invoice
from ledgerlens.sources.sinks import write_enriched_export

log = logging.getLogger("ledgerlens")

ENRICHED = "enriched"
KPIS = "kpi_summary"
UNRECOGNIZED = "unrecognized_currencies"
REPEATED_NUMBERS = "duplicate_invoice_numbers"
MANIFEST = "manifest"


class MissingEnrichmentError(FileNotFoundError):
    pass


def run_enrichment(
    spark: SparkSession,
    invoices: DataFrame,
    out_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> dict:
    """Validate, enrich and write invoices, with currency warnings and KPIs.

    Writes ``enriched`` (ordered export), ``unrecognized_currencies`` and
    ``kpi_summary`` (computed from the written enriched rows) under out_dir.
    Returns the paths.
    """
    require_columns(invoices, REQUIRED_COLUMNS, "invoice input")
    paths = {name: f"{out_dir}/{name}" for name in (ENRICHED, UNRECOGNIZED, KPIS)}
    unknown = unrecognized_currencies_for_rates(invoices, settings.fx_rates.keys())
    unknown.write.mode("overwrite").parquet(paths[UNRECOGNIZED])
    # One row per distinct unknown code. Every code is named, however many there are.
    for row in spark.read.parquet(paths[UNRECOGNIZED]).orderBy(F.col("row_count").desc(), "currency").toLocalIterator():
        log.warning("currency without a reporting rate converted at 1.0: %r (%d rows)", row["currency"], row["row_count"])
    write_enriched_export(invoices, paths[ENRICHED], settings)
    enriched = spark.read.parquet(paths[ENRICHED])
    kpi_summary(enriched).write.mode("overwrite").parquet(paths[KPIS])
    return paths


def load_enriched(spark: SparkSession, enriched_path: str) -> DataFrame:
    try:
        return spark.read.parquet(enriched_path)
    except Exception as exc:  # missing input: say which step makes it
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise MissingEnrichmentError(
                f"enriched invoices not found at {enriched_path}; run the enrichment job first"
            ) from exc
        raise


def run_report_bundle(spark: SparkSession, enriched_path: str, bundle_dir: str) -> dict:
    """Reload enriched invoices, write the eight reports and a row-count manifest.

    Repeated invoice numbers are reported (all rows kept). Each report reads
    only the columns it needs from the enriched Parquet table.
    """
    enriched = load_enriched(spark, enriched_path)
    repeated_path = f"{bundle_dir}/{REPEATED_NUMBERS}"
    duplicate_invoice_numbers(enriched).write.mode("overwrite").parquet(repeated_path)
    repeats = spark.read.parquet(repeated_path)
    if repeats.limit(1).count():
        log.warning("invoice numbers occur on more than one row; all rows are kept")
    paths = {}
    counts = []
    for name, report in REPORTS.items():
        path = f"{bundle_dir}/reports/{name}"
        # Kept while it is written, so the manifest's row count does not
        # compute or read the report a second time.
        result = report(enriched).persist()
        try:
            result.write.mode("overwrite").parquet(path)
            counts.append((name, REPORT_TITLES[name], result.count()))
        finally:
            result.unpersist()
        paths[name] = path
    # Eight (name, title, count) values: the manifest itself, not report data.
    manifest = spark.createDataFrame(counts, "report string, title string, row_count bigint")
    paths[MANIFEST] = f"{bundle_dir}/{MANIFEST}"
    manifest.coalesce(1).write.mode("overwrite").parquet(paths[MANIFEST])
    return paths


def read_manifest(spark: SparkSession, manifest_path: str) -> DataFrame:
    order = F.array_position(F.array(*[F.lit(n) for n in REPORT_TITLES]), F.col("report"))
    return spark.read.parquet(manifest_path).orderBy(order).select(
        "report", "title", F.col("row_count").cast("bigint")
    )


CURRENT_STATE = "current_state"
MERGED_STATE = "merged_state"
ORPHANS = "orphan_messages"
HISTORY = "state_history"


def write_current_state(spark: SparkSession, invoices: DataFrame, out_dir: str) -> DataFrame:
    """Write the current-state table, one row per invoice_num, and return it as read back."""
    return write_by_invoice(invoice_current_state(invoices), f"{out_dir}/{CURRENT_STATE}", invoices.count())


def run_current_state(
    spark: SparkSession, invoices: DataFrame, updates: DataFrame, out_dir: str
) -> dict:
    """Write the current-state table, the message-merged state and orphan messages.

    The tables are keyed by invoice_num and computed from all rows read so far,
    so a rerun over the same input (or after a stop) writes the same tables
    and a rerun with added extract files or messages brings them up to date.
    """
    paths = {name: f"{out_dir}/{name}" for name in (CURRENT_STATE, MERGED_STATE, ORPHANS)}
    state = write_current_state(spark, invoices, out_dir)
    payment_update_merge(state, updates).write.mode("overwrite").parquet(paths[MERGED_STATE])
    payment_update_orphans(state, updates).write.mode("overwrite").parquet(paths[ORPHANS])
    orphans = spark.read.parquet(paths[ORPHANS]).count()
    if orphans:
        log.warning("%d messages name an invoice that no extract contains; see %s", orphans, paths[ORPHANS])
    return paths


def run_state_history(spark: SparkSession, invoices: DataFrame, updates: DataFrame, out_dir: str) -> DataFrame:
    """Write the history of all invoice states and return it as read back. A rerun writes the same table."""
    invoice_state_history(invoices, updates).write.mode("overwrite").parquet(f"{out_dir}/{HISTORY}")
    return spark.read.parquet(f"{out_dir}/{HISTORY}")


REJECTED = "rejected_files"


def report_rejected_files(spark: SparkSession, lines: DataFrame, out_dir: str) -> str:
    """Write the export files that lack required columns, with those columns, and warn of them. Returns the table's path."""
    path = f"{out_dir}/{REJECTED}"
    rejected_files(lines).write.mode("overwrite").parquet(path)
    rejected = spark.read.parquet(path)
    count = rejected.count()
    if count:
        first = rejected.orderBy("file_name").first()
        log.warning("%d export files are skipped, as %s without %s; all are listed in %s", count, first.file_name, ", ".join(first.missing_columns), path)
    return path


def run_csv_ingest(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Typed rows of the accepted export files; the rejected ones are reported first."""
    report_rejected_files(spark, lines, out_dir)
    return csv_ingest(lines)
