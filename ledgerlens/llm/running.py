"""Running totals over groups of any size, without one task per group.

A window over a whole group puts the group into one task. Here the order is
cut into buckets: each bucket is summed on its own, and a small table with one
row per (group, bucket) carries what lies before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def total_before(
    df: DataFrame, groups: list[str], bucket: str, order: list[str], value: Column, name: str, facts: DataFrame | None = None
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same group that come earlier.

    ``bucket`` must not decrease along ``order``. Neither it nor a group column may be null.
    ``facts`` (one row per group) is joined to the small table, so that no row of ``df``
    is dealt out by its group alone.
    """
    df = df.withColumn("_value", value)
    whole = Window.partitionBy(*groups) if groups else Window.partitionBy(F.lit(0))
    before = whole.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carried = df.groupBy(*groups, bucket).agg(F.sum("_value").alias("_sum"))
    carried = carried.select(*groups, bucket, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_carried"))
    if facts is not None:
        carried = carried.join(facts, groups)
    inside = Window.partitionBy(*groups, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("_inside", F.coalesce(F.sum("_value").over(inside), F.lit(0)))
    return (
        df.join(carried, [*groups, bucket])
        .withColumn(name, F.col("_carried") + F.col("_inside"))
        .drop("_value", "_carried", "_inside")
    )


def random_key(seed: int, *parts: Column) -> Column:
    """A repeatable random whole number from 0 to 2**62 - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *parts), 2)


def key_bucket(key: Column, buckets: int) -> Column:
    """The bucket, of equal ranges, that a ``random_key`` falls in."""
    return F.least(F.floor(key / F.lit(2.0**62) * buckets), F.lit(buckets - 1)).cast("int")


def stratum(source: Column) -> Column:
    """A source's name as a key that is never null and sorts by code point, null last."""
    return F.when(source.isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), source.cast("string")))
