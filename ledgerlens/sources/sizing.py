"""Broadcasts and shuffle partitions sized by row counts.

A side is broadcast only when a count proves it small: its row count times a
per-row byte bound must stay under the limit. Otherwise the join stays a
shuffle join, which adaptive execution may still switch at run time from
measured sizes, and whose skewed partitions it can split.

Whole invoice rows are sorted after a shuffle. They are dealt into so many
partitions that each is sorted in memory, however large the table is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest broadcast this library will request.
MAX_BROADCAST_BYTES = 64 * 1024 * 1024
# Rows that one task sorts: some 300 MB of whole invoice rows. Far smaller
# partitions would be more than 200 for a large table, and then Spark sorts
# (and spills) rows before the shuffle too.
PARTITION_ROWS = 750_000


def broadcast_if_bounded(df: DataFrame, rows: int, bytes_per_row: int) -> DataFrame:
    """Broadcast ``df`` when ``rows * bytes_per_row`` fits the limit."""
    if rows * bytes_per_row <= MAX_BROADCAST_BYTES:
        return F.broadcast(df)
    return df


def shuffle_partitions(spark: SparkSession, rows: int) -> int:
    """The session's number of shuffle partitions, or more where ``rows`` need them."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // PARTITION_ROWS))


def _fixed_count(df: DataFrame, rows: int) -> list[int]:
    """A number of partitions only where the session's will not do, as adaptive execution merges no partitions then."""
    needed = shuffle_partitions(df.sparkSession, rows)
    return [needed] if needed > shuffle_partitions(df.sparkSession, 0) else []


def partition_by(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Deal out the ``rows`` rows of ``df`` by ``keys``, in partitions that fit into memory."""
    return df.repartition(*_fixed_count(df, rows), *keys)


def partition_by_range(df: DataFrame, rows: int, *order) -> DataFrame:
    """Like :func:`partition_by`, in consecutive ranges of ``order``."""
    return df.repartitionByRange(*_fixed_count(df, rows), *order)
