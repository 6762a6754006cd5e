"""Data-quality checks on raw extract rows.

Each check returns a table of findings instead of printing, so it can be
written, alerted on or joined to the data it describes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import parse_date
from ledgerlens.schema import DATE_COLUMNS, KNOWN_STATUSES


def unrecognized_currencies(invoices: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Currency values with no reporting rate (converted at 1.0), with row counts.

    Codes are matched exactly, so 'usd' and ' EUR' are unrecognised; a NULL
    currency is listed as its own row. Counting happens before the rate
    table is consulted, so the join sees one row per distinct currency.
    """
    counts = invoices.groupBy("currency").agg(F.count(F.lit(1)).alias("row_count"))
    codes = fx_rates.select(F.col("currency_code").alias("currency")).distinct()
    return counts.join(codes, "currency", "left_anti").select("currency", "row_count")


def unrecognized_currencies_for_rates(invoices: DataFrame, rate_codes) -> DataFrame:
    """As :func:`unrecognized_currencies`, for a fixed list of rate codes."""
    known = F.col("currency").isin(list(rate_codes))
    return (
        invoices.groupBy("currency")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(~F.coalesce(known, F.lit(False)))
    )


def unknown_status_values(invoices: DataFrame) -> DataFrame:
    """Status texts outside the seven known ones (exact match), with row counts."""
    known = F.coalesce(F.col("status").isin(KNOWN_STATUSES), F.lit(False))
    return (
        invoices.groupBy("status")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(~known)
    )


def date_parse_failures(invoices: DataFrame) -> DataFrame:
    """Raw date texts that do not parse, per date column, with row counts.

    The five columns are unpivoted into (column_name, raw_value) pairs and
    counted in one aggregation; blank texts are not failures.
    """
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"))
            for c in DATE_COLUMNS
        ]
    )
    unpivoted = invoices.select(F.inline(pairs))
    failing = unpivoted.where(
        F.col("raw_value").isNotNull()
        & (F.trim(F.col("raw_value")) != "")
        & parse_date(F.col("raw_value")).isNull()
    )
    return failing.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("row_count"))
