"""Sinks for enriched invoices: the ordered export and the SQL view."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_SETTINGS, Settings
from ledgerlens.operators.enrich import enrich

# Name under which enriched invoices are exposed to SQL.
SQL_VIEW_NAME = "ap_data"



def export_order():
    """Posting date ascending with NULLs last, then invoice number."""
    return [F.col("posting_date").asc_nulls_last(), F.col("invoice_num").asc_nulls_last()]


def write_enriched_export(invoices: DataFrame, path: str, settings: Settings = DEFAULT_SETTINGS) -> None:
    """Enrich invoices and write all columns, ordered by posting date (NULLs last), invoice number.

    A range shuffle on the sort keys gives each task a contiguous slice, so
    part files are in order across files and within each file, and Parquet
    min/max statistics on posting_date let date filters skip files. Any
    earlier export at ``path`` is replaced.
    """
    enrich(invoices, settings, order_by=export_order()).write.mode("overwrite").parquet(path)


def read_enriched_export(spark: SparkSession, path: str, ordered: bool = True) -> DataFrame:
    """Read an export back; with ``ordered`` the rows come in export order.

    The files hold consecutive ranges of sorted rows, so reading them one after
    the other gives that order without sorting again.
    """
    df = spark.read.parquet(path)
    if not ordered:
        return df
    names = sorted(file.rsplit("/", 1)[-1] for file in df.inputFiles())
    return reduce(DataFrame.union, [spark.read.schema(df.schema).parquet(f"{path}/{name}") for name in names])


def register_sql_view(enriched: DataFrame, name: str = SQL_VIEW_NAME) -> DataFrame:
    """Expose enriched invoices to SQL as ``ap_data``, replacing any earlier view.

    Booleans stay booleans, so ad-hoc SQL filters read ``WHERE is_overdue``.
    """
    enriched.createOrReplaceTempView(name)
    return enriched.sparkSession.table(name)
