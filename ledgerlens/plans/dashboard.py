"""Dashboard datasets: volume, vendors, aging, status, exposure, payment
performance and worklists, all built from enriched invoices.

All are grouped aggregates with map-side partial aggregation, or filtered
projections; none moves invoice-level rows through a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_SETTINGS, Settings
from ledgerlens.functions.logic import not_equal_null_safe
from ledgerlens.functions.numeric import money_sum, rounded_pct, rounded_ratio, round_money
from ledgerlens.schema import AGING_BUCKETS, MONEY_SUM

TOP_OVERDUE_PER_VENDOR = 3


def _month(col_name: str = "posting_date"):
    return F.trunc(F.col(col_name), "month")


def _open_items(enriched: DataFrame) -> DataFrame:
    """Rows that still owe money and are not voided."""
    return enriched.where(
        not_equal_null_safe(F.col("status"), "Voided") & (F.col("outstanding_amount") > 0)
    )


def _zero(col):
    return F.coalesce(col, F.lit(0).cast(MONEY_SUM))


def monthly_invoice_volume(enriched: DataFrame) -> DataFrame:
    return (
        enriched.groupBy(_month().alias("posting_month"))
        .agg(
            F.count(F.lit(1)).alias("invoices"),
            money_sum(F.col("invoice_amount_usd")).alias("spend_usd"),
        )
        .select(
            "posting_month",
            F.date_format("posting_month", "MMM yyyy").alias("month_label"),
            "invoices",
            "spend_usd",
        )
        .orderBy(F.col("posting_month").asc_nulls_last())
    )


def vendor_activity(enriched: DataFrame) -> DataFrame:
    not_voided = not_equal_null_safe(F.col("status"), "Voided")
    return (
        enriched.groupBy("vendor_num", "vendor_name")
        .agg(
            F.count(F.lit(1)).alias("invoices"),
            money_sum(F.col("invoice_amount_usd")).alias("spend_usd"),
            money_sum(F.col("amount_paid_usd")).alias("paid_usd"),
            money_sum(F.when(not_voided, F.col("outstanding_amount_usd"))).alias("open_balance_usd"),
            F.count_if(F.col("is_exception")).alias("exceptions"),
        )
        .orderBy(
            F.col("spend_usd").desc_nulls_last(),
            F.col("vendor_num").asc_nulls_last(),
            F.col("vendor_name").asc_nulls_last(),
        )
    )


def _bucket_rank(col):
    rank = None
    for i, bucket in enumerate(AGING_BUCKETS):
        rank = F.when(col == bucket, i) if rank is None else rank.when(col == bucket, i)
    return rank.otherwise(len(AGING_BUCKETS))


def aging_summary(enriched: DataFrame) -> DataFrame:
    return (
        _open_items(enriched)
        .groupBy("aging_bucket")
        .agg(
            F.count(F.lit(1)).alias("invoices"),
            money_sum(F.col("outstanding_amount_usd")).alias("outstanding_usd"),
        )
        .orderBy(_bucket_rank(F.col("aging_bucket")))
    )


def payment_status_summary(enriched: DataFrame) -> DataFrame:
    return (
        enriched.groupBy("status")
        .agg(
            F.count(F.lit(1)).alias("invoices"),
            money_sum(F.col("invoice_amount_usd")).alias("amount_usd"),
            money_sum(F.col("outstanding_amount_usd")).alias("outstanding_usd"),
        )
        .orderBy(F.col("invoices").desc(), F.col("status").asc_nulls_last())
    )


def overdue_exposure(enriched: DataFrame) -> DataFrame:
    return (
        enriched.where(F.col("is_overdue"))
        .groupBy(F.col("vendor_name").alias("vendor"))
        .agg(
            F.count(F.lit(1)).alias("overdue_invoices"),
            money_sum(F.col("outstanding_amount_usd")).alias("exposure_usd"),
            F.max("days_past_due").cast("int").alias("oldest_days_past_due"),
        )
        .orderBy(F.col("exposure_usd").desc_nulls_last(), F.col("vendor").asc_nulls_last())
    )


def on_time_performance(enriched: DataFrame) -> DataFrame:
    return (
        enriched.where(F.col("status") == "Paid")
        .groupBy(_month().alias("posting_month"))
        .agg(
            F.count(F.lit(1)).alias("paid"),
            F.count_if(F.col("late_payment_flag")).alias("late"),
            rounded_ratio(F.sum("days_to_pay"), F.count("days_to_pay"), 1).alias("avg_days_to_pay"),
        )
        .select(
            "posting_month",
            "paid",
            (F.col("paid") - F.col("late")).alias("on_time"),
            "late",
            rounded_pct(F.col("paid") - F.col("late"), F.col("paid"), 1).alias("on_time_rate_pct"),
            "avg_days_to_pay",
        )
        .orderBy(F.col("posting_month").asc_nulls_last())
    )


def review_blocked_monitor(enriched: DataFrame) -> DataFrame:
    """Blocked and In Review worklist: most urgent first, then oldest."""
    return (
        enriched.where(F.col("status").isin("Blocked", "In Review"))
        .orderBy(
            F.col("urgency_sort").asc_nulls_last(),
            F.col("days_open_as_of_snapshot").desc_nulls_last(),
            F.col("invoice_num").asc_nulls_last(),
        )
        .select(
            "invoice_num",
            "vendor_name",
            "status",
            "blocked_over_30_days",
            "in_review_over_15_days",
            "issue_type",
            "urgency_level",
            "days_open_as_of_snapshot",
            "outstanding_amount_usd",
        )
    )


def aging_by_vendor(enriched: DataFrame) -> DataFrame:
    """Open USD balance per vendor in each aging bucket (one row per vendor)."""
    names = ["current_usd", "days_0_30_usd", "days_31_60_usd", "days_61_90_usd", "days_90_plus_usd"]
    sums = [
        _zero(money_sum(F.when(F.col("aging_bucket") == bucket, F.col("outstanding_amount_usd")))).alias(name)
        for bucket, name in zip(AGING_BUCKETS, names)
    ]
    grouped = _open_items(enriched).groupBy("vendor_num").agg(
        *sums, F.count(F.lit(1)).alias("open_invoices")
    )
    total = sum((F.col(n) for n in names[1:]), F.col(names[0]))
    return grouped.select(
        "vendor_num", *names, total.cast(MONEY_SUM).alias("total_open_usd"), "open_invoices"
    ).orderBy(F.col("total_open_usd").desc(), F.col("vendor_num").asc_nulls_last())


def aging_rollup(enriched: DataFrame) -> DataFrame:
    """Open balance by company, cost centre and bucket with subtotals.

    Levels: 0 (company, cost centre, bucket), 1 (company, bucket),
    2 (bucket), 3 (grand total). One shuffle for all four levels.
    """
    sets = [
        ["company_code", "cost_center", "aging_bucket"],
        ["company_code", "aging_bucket"],
        ["aging_bucket"],
        [],
    ]
    grouped = (
        _open_items(enriched)
        .groupingSets(sets, "company_code", "cost_center", "aging_bucket")
        .agg(
            F.grouping_id().alias("_gid"),
            F.count(F.lit(1)).alias("invoices"),
            money_sum(F.col("outstanding_amount_usd")).alias("outstanding_usd"),
        )
    )
    # grouping_id bits: company 4, cost centre 2, bucket 1 (set when rolled up).
    level = (
        F.when(F.col("_gid") == 0, 0)
        .when(F.col("_gid") == 2, 1)
        .when(F.col("_gid") == 6, 2)
        .otherwise(3)
    )
    return grouped.select(
        level.cast("int").alias("grouping_level"),
        "company_code",
        "cost_center",
        "aging_bucket",
        "invoices",
        "outstanding_usd",
    ).orderBy("grouping_level", "company_code", "cost_center", _bucket_rank(F.col("aging_bucket")))


def currency_exposure(enriched: DataFrame) -> DataFrame:
    return (
        _open_items(enriched)
        .groupBy("currency", "fx_rate_used")
        .agg(
            F.count(F.lit(1)).alias("invoices"),
            money_sum(F.col("outstanding_amount")).alias("outstanding_amount"),
            money_sum(F.col("outstanding_amount_usd")).alias("outstanding_usd"),
        )
        .orderBy(F.col("outstanding_usd").desc_nulls_last(), F.col("currency").asc_nulls_last())
    )


def monthly_spend_by_currency(enriched: DataFrame) -> DataFrame:
    return (
        enriched.groupBy(_month().alias("posting_month"), "currency")
        .agg(
            F.count(F.lit(1)).alias("invoices"),
            money_sum(F.col("invoice_amount")).alias("amount"),
            money_sum(F.col("invoice_amount_usd")).alias("amount_usd"),
        )
        .orderBy(F.col("posting_month").asc_nulls_last(), F.col("currency").asc_nulls_last())
    )


def payments_by_day(enriched: DataFrame) -> DataFrame:
    """Cash out per payment date and method, including payments after the snapshot."""
    return (
        enriched.where(
            F.col("status").isin("Paid", "Partially Paid") & F.col("payment_date").isNotNull()
        )
        .groupBy("payment_date", "payment_method")
        .agg(
            F.count(F.lit(1)).alias("invoices"),
            money_sum(F.col("amount_paid_usd")).alias("paid_usd"),
        )
        .orderBy("payment_date", F.col("payment_method").asc_nulls_last())
    )


def pending_discounts(enriched: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Discount offers still open at the snapshot, with days left and USD value."""
    snapshot = F.lit(settings.snapshot_date).cast("date")
    return enriched.where(
        F.col("is_discount_eligible")
        & ~F.col("discount_captured_calc")
        & ~F.col("discount_missed_calc")
        & (F.col("discount_due_date") >= snapshot)
    ).select(
        "invoice_num",
        "source_file",
        "vendor_num",
        "discount_due_date",
        F.datediff(F.col("discount_due_date"), snapshot).cast("int").alias("days_left"),
        round_money(F.col("discount_amount") * F.col("fx_rate_used")).alias("discount_value_usd"),
    )


def top_overdue_per_vendor(enriched: DataFrame, top: int = TOP_OVERDUE_PER_VENDOR) -> DataFrame:
    """The most overdue invoices of each vendor.

    ``row_number() <= top`` lets Spark insert a partial per-task group limit
    before the shuffle, so a dominant vendor ships at most ``top`` rows per
    task rather than all of its overdue invoices.
    """
    ranked = Window.partitionBy("vendor_num").orderBy(
        F.col("days_past_due").desc(),
        F.col("outstanding_amount_usd").desc(),
        F.col("invoice_num").asc(),
        F.col("source_file").asc(),
    )
    return (
        enriched.where(F.col("is_overdue") & F.col("vendor_num").isNotNull())
        .select(
            "vendor_num",
            F.row_number().over(ranked).alias("rank"),
            "invoice_num",
            "source_file",
            "days_past_due",
            "outstanding_amount_usd",
        )
        .where(F.col("rank") <= top)
    )
