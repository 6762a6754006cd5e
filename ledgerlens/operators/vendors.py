"""Vendor master-data views: name variants, linked vendor numbers, scorecards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.numeric import money_sum, rounded_pct
from ledgerlens.operators.components import connected_components
from ledgerlens.schema import MONEY_SUM


def normalized_name(col):
    """Vendor name without edge white space (Unicode) and lower-cased."""
    return F.lower(F.regexp_replace(col, r"(?U)^\s+|\s+$", ""))


def vendor_name_variants(invoices: DataFrame) -> DataFrame:
    """Normalized names with several spellings or several vendor numbers.

    Rows are first counted per (normalized name, number, spelling), so the
    final grouping only sees distinct combinations.
    """
    combos = (
        invoices.where(F.col("vendor_name").isNotNull())
        .groupBy(normalized_name(F.col("vendor_name")).alias("normalized_name"), "vendor_num", "vendor_name")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    grouped = combos.groupBy("normalized_name").agg(
        F.array_sort(F.collect_set("vendor_num")).alias("vendor_nums"),
        F.array_sort(F.collect_set("vendor_name")).alias("name_variants"),
        F.sum("_rows").cast("bigint").alias("row_count"),
    )
    return grouped.where((F.size("vendor_nums") >= 2) | (F.size("name_variants") >= 2))


def vendor_name_clusters(invoices: DataFrame) -> DataFrame:
    """Connected groups of vendor numbers linked through shared normalized names.

    Vendor numbers and names are the nodes of one graph. The leading digit
    keeps the two apart and sorts numbers first, so that the smallest node of
    a group is its smallest vendor number.
    """
    vendors = invoices.where(F.col("vendor_num").isNotNull())
    number = F.concat(F.lit("0"), "vendor_num")
    name = F.concat(F.lit("1"), normalized_name(F.col("vendor_name")))
    edges = vendors.select(number.alias("a"), F.coalesce(name, number).alias("b")).distinct()
    groups = connected_components(edges).where(F.col("node").startswith("0"))
    groups = groups.select(F.substr("node", F.lit(2)).alias("vendor_num"), F.substr("component", F.lit(2)).alias("cluster_id"))
    sizes = groups.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return groups.join(sizes, "cluster_id").select("vendor_num", "cluster_id", "cluster_size")


def first_pass_by_vendor(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy("vendor_num").agg(
        F.count_if(F.col("is_po_based")).alias("po_based"),
        F.count_if(F.col("first_pass_match")).alias("first_pass"),
        F.count_if(F.col("has_po_exception")).alias("po_exceptions"),
    ).select(
        "vendor_num",
        "po_based",
        "first_pass",
        "po_exceptions",
        rounded_pct(F.col("first_pass"), F.col("po_based"), 0).alias("first_pass_rate_pct"),
    )


def vendor_scorecard(enriched: DataFrame) -> DataFrame:
    """One row per vendor number: spend, lateness, discounts, PO match, exposure."""
    overdue_usd = F.when(F.col("is_overdue"), F.col("outstanding_amount_usd"))
    grouped = enriched.groupBy("vendor_num").agg(
        F.count(F.lit(1)).alias("invoices"),
        money_sum(F.col("invoice_amount_usd")).alias("spend_usd"),
        F.count_if(F.col("status") == "Paid").alias("paid"),
        F.count_if(F.col("late_payment_flag")).alias("_late"),
        F.count_if(F.col("discount_captured_calc")).alias("discounts_captured"),
        F.count_if(F.col("discount_missed_calc")).alias("discounts_missed"),
        F.count_if(F.col("is_po_based")).alias("_po_based"),
        F.count_if(F.col("first_pass_match")).alias("_first_pass"),
        F.coalesce(money_sum(overdue_usd), F.lit(0).cast(MONEY_SUM)).alias("overdue_exposure_usd"),
        F.count_if(F.col("is_exception")).alias("exceptions"),
    )
    return grouped.select(
        "vendor_num",
        "invoices",
        "spend_usd",
        "paid",
        rounded_pct(F.col("_late"), F.col("paid"), 1).alias("late_rate_pct"),
        "discounts_captured",
        "discounts_missed",
        rounded_pct(F.col("_first_pass"), F.col("_po_based"), 0).alias("first_pass_rate_pct"),
        "overdue_exposure_usd",
        "exceptions",
    )


def vendor_payment_terms_drift(invoices: DataFrame) -> DataFrame:
    """Invoices whose payment terms differ from their vendor's usual terms.

    A vendor's usual terms are its most frequent non-null payment_terms
    (ties go to the alphabetically first). Counting happens per (vendor,
    terms) before anything is joined back, and the join back to invoices has
    one row per vendor on its small side, so a dominant vendor's rows are
    never gathered beyond what adaptive execution's skew handling splits.
    """
    usable = invoices.where(F.col("vendor_num").isNotNull() & F.col("payment_terms").isNotNull())
    counts = usable.groupBy("vendor_num", "payment_terms").agg(F.count(F.lit(1)).alias("_n"))
    # One row per (vendor, terms): rank within the vendor by frequency, then
    # alphabetically, and keep the vendor's total for the usual terms' share.
    per_vendor = Window.partitionBy("vendor_num")
    ranked = (
        counts.withColumn("_vendor_rows", F.sum("_n").over(per_vendor))
        .withColumn("_rank", F.row_number().over(
            per_vendor.orderBy(F.col("_n").desc(), F.col("payment_terms").asc())
        ))
        .where(F.col("_rank") == 1)
    )
    usual = ranked.select(
        "vendor_num",
        F.col("payment_terms").alias("usual_terms"),
        rounded_pct(F.col("_n"), F.col("_vendor_rows"), 1).alias("usual_share_pct"),
    )
    return usable.join(usual, "vendor_num").where(F.col("payment_terms") != F.col("usual_terms")).select(
        "invoice_num", "source_file", "vendor_num", "payment_terms", "usual_terms", "usual_share_pct"
    )
