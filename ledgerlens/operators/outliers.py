"""Invoices whose amount is far from what their vendor usually bills."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEAST_INVOICES = 10
FACTOR = 10


def exact_medians(rows: DataFrame, groups: list[str], value: str, least_rows: int = 1) -> DataFrame:
    """The groups with at least ``least_rows`` rows, each with its number of ``rows`` and exact ``median``.

    Positive decimal values of two places are first counted by their number of digits and
    leading digits. Running counts over those classes tell in which one the
    middle lies; only values of that class are then counted one by one. So a
    group of any size is never gathered or sorted in one task.
    """
    text = (F.col(value) * 100).cast("decimal(38,0)").cast("string")
    # More digits mean a larger value; equal numbers of digits compare as text.
    classed = rows.select(*groups, F.col(value).alias("_value"), F.struct(F.length(text).alias("digits"), F.substring(text, 1, 3).alias("leading")).alias("_class"))
    same = lambda a, b: [F.col(f"{a}.{g}").eqNullSafe(F.col(f"{b}.{g}")) for g in groups]
    whole = Window.partitionBy(*groups)
    upto = lambda order: whole.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    classes = classed.groupBy(*groups, "_class").agg(F.count("*").alias("_n"))
    classes = classes.withColumns({"_before": F.coalesce(F.sum("_n").over(upto("_class")), F.lit(0)), "rows": F.sum("_n").over(whole)})
    # Places of the two middle values, counted from 0; one and the same for an odd number.
    low, high = F.floor((F.col("rows") - 1) / 2), F.floor(F.col("rows") / 2)
    holds = lambda place: (F.col("_before") <= place) & (place < F.col("_before") + F.col("_n"))
    middle = classes.where((F.col("rows") >= least_rows) & (holds(low) | holds(high))).select(*groups, "_class", "_before", "rows")
    near = classed.alias("a").join(middle.alias("b"), [*same("a", "b"), F.col("a._class") == F.col("b._class")]).select("a.*", "b._before", "b.rows")
    values = near.groupBy(*groups, "_class", "_before", "rows", "_value").agg(F.count("*").alias("_n"))
    inside = Window.partitionBy(*groups, "_class").orderBy("_value").rowsBetween(Window.unboundedPreceding, -1)
    values = values.withColumn("_before", F.col("_before") + F.coalesce(F.sum("_n").over(inside), F.lit(0)))
    least = F.max(F.when(holds(low), F.col("_value")))
    most = F.max(F.when(holds(high), F.col("_value")))
    return values.groupBy(*groups, "rows").agg(((least + most) / 2).cast("decimal(19,3)").alias("median"))


def amount_outliers(current: DataFrame, least_invoices: int = LEAST_INVOICES, factor: int = FACTOR) -> DataFrame:
    """Current invoices of ``factor`` times their vendor's median amount or more, or of that part of it or less.

    A vendor's invoices are compared per currency code, a missing code being
    one of its own. Only positive amounts count.
    """
    rows = current.where(F.col("vendor_num").isNotNull() & (F.col("invoice_amount") > 0)).select("invoice_num", "vendor_num", "currency", "invoice_amount")
    medians = exact_medians(rows, ["vendor_num", "currency"], "invoice_amount", least_invoices)
    joined = rows.alias("i").join(medians.alias("m"), (F.col("i.vendor_num") == F.col("m.vendor_num")) & F.col("i.currency").eqNullSafe(F.col("m.currency")))
    far = (F.col("invoice_amount") >= factor * F.col("median")) | (F.col("invoice_amount") * factor <= F.col("median"))
    ratio = F.col("invoice_amount").cast("double") / F.col("median").cast("double")
    return joined.where(far).select("i.invoice_num", "i.vendor_num", "i.currency", "invoice_amount", F.col("median").alias("median_amount"), ratio.alias("ratio"))
