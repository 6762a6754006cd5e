"""Headline KPIs: one row of measures over enriched invoices.

The measures are plain aggregates, so they are computed in one scan with
map-side partial aggregation; grouping by a snapshot column gives the same
row for many snapshots in the same single pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.numeric import money_sum, rounded_pct, rounded_ratio
from ledgerlens.schema import MONEY_SUM

KPI_COLUMNS = [
    "total_invoices",
    "total_spend_usd",
    "overdue_invoices",
    "overdue_exposure_usd",
    "avg_days_to_pay",
    "discount_eligible",
    "discounts_captured",
    "discounts_missed",
    "discount_matured",
    "discount_capture_rate_pct",
    "missed_discount_usd",
    "po_based",
    "first_pass_matches",
    "first_pass_rate_pct",
    "total_exceptions",
]


def _zero_sum(col):
    return F.coalesce(money_sum(col), F.lit(0).cast(MONEY_SUM))


def kpi_partials():
    """Additive per-group partial measures; see :func:`finish_kpis`."""
    return [
        F.count(F.lit(1)).alias("total_invoices"),
        _zero_sum(F.col("invoice_amount_usd")).alias("total_spend_usd"),
        F.count_if(F.col("is_overdue")).alias("overdue_invoices"),
        _zero_sum(F.when(F.col("is_overdue"), F.col("outstanding_amount_usd"))).alias("overdue_exposure_usd"),
        F.coalesce(F.sum("days_to_pay"), F.lit(0)).cast("bigint").alias("_days_to_pay_sum"),
        F.count("days_to_pay").alias("_days_to_pay_n"),
        F.count_if(F.col("is_discount_eligible")).alias("discount_eligible"),
        F.count_if(F.col("discount_captured_calc")).alias("discounts_captured"),
        F.count_if(F.col("discount_missed_calc")).alias("discounts_missed"),
        _zero_sum(F.col("missed_discount_value")).alias("missed_discount_usd"),
        F.count_if(F.col("is_po_based")).alias("po_based"),
        F.count_if(F.col("first_pass_match")).alias("first_pass_matches"),
        F.count_if(F.col("is_exception")).alias("total_exceptions"),
    ]


PARTIAL_COLUMNS = [
    "total_invoices",
    "total_spend_usd",
    "overdue_invoices",
    "overdue_exposure_usd",
    "_days_to_pay_sum",
    "_days_to_pay_n",
    "discount_eligible",
    "discounts_captured",
    "discounts_missed",
    "missed_discount_usd",
    "po_based",
    "first_pass_matches",
    "total_exceptions",
]


def combine_partials(partials: DataFrame, *keys) -> DataFrame:
    """Add up partial measures (e.g. per vendor bucket) into one row per key."""
    aggs = []
    for c in PARTIAL_COLUMNS:
        agg = F.sum(c)
        if c in ("total_spend_usd", "overdue_exposure_usd", "missed_discount_usd"):
            agg = F.coalesce(agg.cast(MONEY_SUM), F.lit(0).cast(MONEY_SUM))
        else:
            agg = F.coalesce(agg, F.lit(0)).cast("bigint")
        aggs.append(agg.alias(c))
    grouped = partials.groupBy(*keys) if keys else partials
    return grouped.agg(*aggs)


def finish_kpis(partials: DataFrame, *keys) -> DataFrame:
    """Turn partial measures into the published KPI columns."""
    matured = F.col("discounts_captured") + F.col("discounts_missed")
    return partials.select(
        *keys,
        F.col("total_invoices").cast("bigint").alias("total_invoices"),
        "total_spend_usd",
        F.col("overdue_invoices").cast("bigint").alias("overdue_invoices"),
        "overdue_exposure_usd",
        rounded_ratio(F.col("_days_to_pay_sum"), F.col("_days_to_pay_n"), 1).alias("avg_days_to_pay"),
        F.col("discount_eligible").cast("bigint").alias("discount_eligible"),
        F.col("discounts_captured").cast("bigint").alias("discounts_captured"),
        F.col("discounts_missed").cast("bigint").alias("discounts_missed"),
        matured.cast("bigint").alias("discount_matured"),
        rounded_pct(F.col("discounts_captured"), matured, 0).alias("discount_capture_rate_pct"),
        "missed_discount_usd",
        F.col("po_based").cast("bigint").alias("po_based"),
        F.col("first_pass_matches").cast("bigint").alias("first_pass_matches"),
        rounded_pct(F.col("first_pass_matches"), F.col("po_based"), 0).alias("first_pass_rate_pct"),
        F.col("total_exceptions").cast("bigint").alias("total_exceptions"),
    )


def kpi_summary(enriched: DataFrame) -> DataFrame:
    """One row: spend, overdue exposure, days to pay, discounts, PO match, exceptions.

    Sums of nothing are 0.00; averages and rates with a zero denominator are NULL.
    """
    return finish_kpis(enriched.agg(*kpi_partials()))


def kpis_by_snapshot(enriched_multi: DataFrame, snapshot_col: str = "snapshot_date") -> DataFrame:
    """The KPI row per snapshot for rows enriched under several snapshots."""
    partials = enriched_multi.groupBy(snapshot_col).agg(*kpi_partials())
    return finish_kpis(partials, snapshot_col).orderBy(snapshot_col)


def currency_mix(enriched: DataFrame) -> DataFrame:
    """Invoices per non-null document currency (exact text), most frequent first."""
    return (
        enriched.where(F.col("currency").isNotNull())
        .groupBy("currency")
        .agg(F.count(F.lit(1)).alias("invoice_count"))
        .orderBy(F.col("invoice_count").desc(), F.col("currency"))
    )
