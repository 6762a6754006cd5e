"""One-pass approximate summaries with bounded error.

These use Spark's mergeable sketches (quantile summaries, HyperLogLog++) so
each task builds a small sketch and only sketches are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Quantile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# HyperLogLog++ relative standard deviation.
DISTINCT_RSD = 0.01
# Share of total spend above which a vendor is a heavy hitter.
HEAVY_HITTER_SHARE = 0.01


def approx_days_to_pay_quantiles(enriched: DataFrame) -> DataFrame:
    paid = enriched.where((F.col("status") == "Paid") & F.col("days_to_pay").isNotNull())
    quantiles = F.percentile_approx("days_to_pay", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        paid.groupBy("expense_type")
        .agg(F.count(F.lit(1)).alias("paid_invoices"), quantiles.alias("_q"))
        .select(
            "expense_type",
            "paid_invoices",
            F.col("_q")[0].cast("int").alias("p50_days"),
            F.col("_q")[1].cast("int").alias("p90_days"),
        )
    )


def approx_distinct_vendors_by_month(enriched: DataFrame) -> DataFrame:
    rows = enriched.where(F.col("posting_date").isNotNull() & F.col("vendor_num").isNotNull())
    return (
        rows.groupBy(F.trunc("posting_date", "month").alias("posting_month"))
        .agg(
            F.count(F.lit(1)).alias("invoices"),
            F.approx_count_distinct("vendor_num", DISTINCT_RSD).alias("vendors_approx"),
        )
        .orderBy("posting_month")
    )


def approx_top_vendors_by_spend(enriched: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Vendors whose USD spend is at least ``share`` of the total.

    Per-vendor sums are combined map-side (one row per vendor per task), so
    the pass costs one small shuffle; the grand total is a scalar subquery
    over the same per-vendor table. Sums are exact, which is within any
    approximation bound.
    """
    per_vendor = enriched.groupBy("vendor_num").agg(F.sum("invoice_amount_usd").alias("_spend"))
    grand = per_vendor.agg(F.sum("_spend")).scalar()
    return per_vendor.where(
        F.col("vendor_num").isNotNull() & (F.col("_spend") >= F.lit(share) * grand)
    ).select(
        "vendor_num",
        F.col("_spend").cast("double").alias("spend_usd_approx"),
        (F.col("_spend").cast("double") * 100.0 / grand.cast("double")).alias("share_pct_approx"),
    )
