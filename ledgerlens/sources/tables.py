"""Readers for the AP lake tables.

A folder holds one Parquet dataset per table (``ap_invoices``,
``payment_updates``, ``export_lines``, ``fx_rates``). Only the columns a plan
uses are read: Spark prunes the scan and pushes filters into it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.schema import EXTRACT_COLUMNS


def table_path(tables_dir: str, name: str) -> str:
    """Path of a table: ``<dir>/<name>.parquet`` if present, else ``<dir>/<name>``."""
    candidate = os.path.join(tables_dir, f"{name}.parquet")
    if "://" in tables_dir or os.path.exists(candidate):
        return candidate
    return os.path.join(tables_dir, name)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice extract rows: the 27 raw columns plus source_file, extracted_at."""
    df = read_table(spark, tables_dir, "ap_invoices")
    extra = [c for c in df.columns if c not in EXTRACT_COLUMNS]
    return df.select(*[c for c in EXTRACT_COLUMNS if c in df.columns], *extra)


def payment_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "payment_updates")


def export_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "export_lines")


def fx_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fx_rates")
