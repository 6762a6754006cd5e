"""Duplicate detection: adjacent-invoice duplicate risk, reference groups,
repeated loads and repeated invoice numbers.

Duplicate risk compares each invoice with the vendor's immediately preceding
invoice (by posting date, then invoice number, amount, extract time, file).
One sorted sweep over each vendor's invoices gives the predecessor. The sweep
of a vendor with very many invoices is cut into ranges of about equal size,
even within one posting day; the last invoice of each range is carried into
the next. Rows that can never be flagged (no vendor or posting date) are
spread over salted partitions instead of piling into one NULL-key partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_SETTINGS, Settings
from ledgerlens.functions.logic import flag
from ledgerlens.sources.sizing import partition_by, partition_by_range

# Tie-break order after posting_date for "the previous invoice of a vendor".
PREDECESSOR_ORDER = ["invoice_num", "invoice_amount", "extracted_at", "source_file"]
# Least number of partitions that spread rows which cannot be flagged; the
# session's shuffle partition count is used when larger.
MIN_UNKEYED_SALT_BUCKETS = 64
# A vendor with more rows than this is swept in ranges of about so many rows.
RANGE_ROWS = 1_000_000
# Ranges at most, over all vendors that are cut; beyond that, ranges grow.
MAX_RANGES = 512
SAMPLES_PER_RANGE = 40


def _salt_buckets(df: DataFrame) -> int:
    configured = df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")
    try:
        return max(MIN_UNKEYED_SALT_BUCKETS, int(configured))
    except ValueError:
        return MIN_UNKEYED_SALT_BUCKETS


def _range_cuts(df: DataFrame, range_rows: int) -> dict:
    """For each vendor with more than ``range_rows`` rows, where its sweep is cut: (posting_date, invoice_num) in order.

    Cuts are read off a sample of bounded size. Where they fall changes the
    size of the ranges, never the result.
    """
    counts = df.where(F.col("vendor_num").isNotNull()).groupBy("vendor_num").count()
    large = {r[0]: r[1] for r in counts.where(F.col("count") > range_rows).orderBy(F.desc("count"), "vendor_num").limit(MAX_RANGES).collect()}
    if not large:
        return {}
    total = sum(large.values())
    range_rows = max(range_rows, total // MAX_RANGES)
    wanted = SAMPLES_PER_RANGE * -(-total // range_rows)
    own = df.where(F.col("vendor_num").isin(list(large)) & F.col("posting_date").isNotNull())
    sample = own.select("vendor_num", "posting_date", F.coalesce("invoice_num", F.lit("")).alias("number")).sample(min(1.0, wanted / total), seed=7)
    keys = {vendor: [] for vendor in large}
    for vendor, day, number in sample.limit(4 * wanted).collect():
        keys[vendor].append((day, number))
    cuts = {}
    for vendor, found in keys.items():
        found.sort()
        ranges = min(len(found), -(-large[vendor] // range_rows))
        cuts[vendor] = sorted({found[k * len(found) // ranges] for k in range(1, ranges)})
    return {vendor: found for vendor, found in cuts.items() if found}


def _range_number(cuts: dict):
    """How many of its vendor's cuts a row has reached."""
    kind = "struct<posting_date: date, number: string>"
    listed = [x for vendor, found in cuts.items() for x in (F.lit(vendor), F.array(*[F.struct(F.lit(d), F.lit(n)).cast(kind) for d, n in found]))]
    key = F.struct(F.col("posting_date"), F.coalesce("invoice_num", F.lit(""))).cast(kind)
    return F.coalesce(F.size(F.filter(F.try_element_at(F.create_map(*listed), F.col("vendor_num")), lambda cut: cut <= key)), F.lit(0))


def add_duplicate_risk(
    df: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    keep_predecessor: bool = False,
    range_rows: int = RANGE_ROWS,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Add ``duplicate_risk_flag`` (never NULL).

    A row is flagged when the previous row of the same non-null vendor_num has
    the same non-null invoice_amount and was posted 0 to ``duplicate_days``
    days earlier. With ``keep_predecessor`` the matched row's invoice_num,
    source_file and the day gap are kept as ``dup_earlier_invoice``,
    ``dup_earlier_source_file`` and ``dup_days_apart`` (NULL when unflagged).

    Vendors' row counts are read first, to cut the sweep of those with more
    than ``range_rows`` and to sort in memory. Where ``df`` is costly to compute, ``counted`` may be
    the rows it comes from, dates parsed: cuts never change the result.
    """
    columns = list(df.columns)
    order = ["posting_date", *[c for c in PREDECESSOR_ORDER if c in columns]]
    keyed = flag(F.col("vendor_num").isNotNull() & F.col("posting_date").isNotNull())
    counted = df if counted is None else counted
    cuts = _range_cuts(counted, range_rows)
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in order]), F.lit(_salt_buckets(df))).cast("int")
    part = F.when(keyed, _range_number(cuts) if cuts else F.lit(0)).otherwise(-1 - salt)
    rows = df.withColumns({"_dr_part": part, "_dr_carried": F.lit(False)})
    if cuts:
        # At most MAX_RANGES rows for all vendors together.
        own = rows.where(keyed & F.col("vendor_num").isin(list(cuts))).groupBy("vendor_num", "_dr_part").agg(F.max(F.struct(*order)).alias("_dr_last"))
        following = F.lead("_dr_part").over(Window.partitionBy("vendor_num").orderBy("_dr_part"))
        carried = own.select("vendor_num", following.alias("_dr_part"), "_dr_last.*", F.lit(True).alias("_dr_carried")).where("_dr_part is not null")
        rows = rows.unionByName(carried, allowMissingColumns=True)
    rows = partition_by(rows, counted.count(), "vendor_num", "_dr_part")
    sweep = Window.partitionBy("vendor_num", "_dr_part").orderBy(*order)
    joined = rows.withColumn("_dr_previous", F.lag(F.struct(*order)).over(sweep)).where("not _dr_carried")

    previous = F.col("_dr_previous")
    gap = F.datediff(F.col("posting_date"), previous.getField("posting_date"))
    risk = flag(
        keyed
        & (previous.getField("invoice_amount") == F.col("invoice_amount"))
        & gap.between(0, settings.duplicate_days)
    )
    out = joined.withColumn("duplicate_risk_flag", risk)
    extra = []
    if keep_predecessor:
        matched = F.col("duplicate_risk_flag")
        out = out.withColumns(
            {
                "dup_earlier_invoice": F.when(matched, previous.getField("invoice_num")),
                "dup_earlier_source_file": F.when(matched, previous.getField("source_file"))
                if "source_file" in order
                else F.lit(None).cast("string"),
                "dup_days_apart": F.when(matched, gap).cast("int"),
            }
        )
        extra = ["dup_earlier_invoice", "dup_earlier_source_file", "dup_days_apart"]
    return out.select(*columns, "duplicate_risk_flag", *extra)


def sort_with_duplicate_risk(df: DataFrame, order_by: list, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Sort ``df`` and add ``duplicate_risk_flag``, shuffling whole rows only once.

    Only the columns that tell duplicate risk are dealt out by vendor. Each row
    flagged there leaves a mark, which is sorted in among the whole rows. Rows
    equal in all these columns are copies: as many are flagged as have marks.
    """
    columns = list(df.columns)
    key = ["vendor_num", "posting_date", *[c for c in PREDECESSOR_ORDER if c in columns]]
    marks = add_duplicate_risk(df.select(*key), settings).where("duplicate_risk_flag").select(*key, F.lit(True).alias("_dr_mark"))
    rows = df.withColumn("_dr_mark", F.lit(False)).unionByName(marks, allowMissingColumns=True)
    # Marks come first, so the n-th row after n marks is the last one flagged.
    copies = Window.partitionBy(*key).orderBy(F.desc("_dr_mark")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    risk = F.row_number().over(copies) <= 2 * F.count_if("_dr_mark").over(copies)
    flagged = partition_by_range(rows, df.count(), *order_by).withColumn("duplicate_risk_flag", risk)
    return flagged.where("not _dr_mark").select(*columns, "duplicate_risk_flag").orderBy(*order_by)


def duplicate_risk_pairs(enriched_with_predecessor: DataFrame) -> DataFrame:
    """One row per flagged invoice with the earlier invoice it matched.

    Expects the output of ``enrich(..., keep_predecessor=True)``.
    """
    df = enriched_with_predecessor
    return df.where(F.col("duplicate_risk_flag")).select(
        "vendor_num",
        F.col("invoice_num").alias("later_invoice"),
        F.col("source_file").alias("later_source_file"),
        F.col("dup_earlier_invoice").alias("earlier_invoice"),
        F.col("dup_earlier_source_file").alias("earlier_source_file"),
        "invoice_amount",
        F.col("dup_days_apart").alias("days_apart"),
    )


def duplicate_invoice_numbers(invoices: DataFrame) -> DataFrame:
    """Invoice numbers carried by two or more rows, most repeated first."""
    return (
        invoices.groupBy("invoice_num")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
        .orderBy(F.col("row_count").desc(), F.col("invoice_num"))
    )


def exact_repeat_rows(invoices: DataFrame) -> DataFrame:
    """Rows loaded more than once, identical in every column, with the number of copies.

    Only rows whose invoice number and file repeat are compared in full.
    """
    keys = ["invoice_num", "source_file"]
    repeated = invoices.groupBy(*keys).count().where("count > 1").select(*keys)
    return (
        invoices.join(repeated, keys, "left_semi")
        .groupBy(*invoices.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select(*keys, "copies")
    )


def duplicate_reference_groups(invoices: DataFrame) -> DataFrame:
    """Same vendor, vendor reference and amount under two or more invoice numbers."""
    keys = ["vendor_num", "invoice_reference", "invoice_amount"]
    distinct_numbers = (
        invoices.where(
            F.col("vendor_num").isNotNull()
            & F.col("invoice_reference").isNotNull()
            & F.col("invoice_amount").isNotNull()
        )
        .select(*keys, "invoice_num")
        .distinct()
    )
    return (
        distinct_numbers.groupBy(*keys)
        .agg(
            F.array_sort(F.collect_list("invoice_num")).alias("invoice_nums"),
            F.count(F.lit(1)).alias("invoice_count"),
        )
        .where(F.col("invoice_count") >= 2)
    )
