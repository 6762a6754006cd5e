"""Tables kept in buckets by invoice number.

Joins and groupings on invoice_num read such a table without shuffling it.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.sources.sizing import shuffle_partitions

KEY = "invoice_num"


def _table_name(path: str) -> str:
    return f"by_invoice_{hashlib.sha1(path.encode()).hexdigest()[:16]}"


def write_by_invoice(df: DataFrame, path: str, rows: int = 0) -> DataFrame:
    """Write ``df`` to ``path`` in buckets by invoice_num, replacing what is there, and return the table.

    ``rows`` is the number of rows that ``df`` was made from: many rows get more
    buckets, so that a task can sort one in memory. The files are plain Parquet.
    The session's catalog knows the buckets under a name made from the path.
    """
    spark = df.sparkSession
    name = _table_name(path)
    buckets = shuffle_partitions(spark, rows)
    df.write.mode("overwrite").bucketBy(buckets, KEY).sortBy(KEY).option("path", path).saveAsTable(name)
    return spark.table(name)


def read_by_invoice(spark: SparkSession, path: str) -> DataFrame:
    """A table from :func:`write_by_invoice`; a session whose catalog lacks it reads the files without their buckets."""
    name = _table_name(path)
    return spark.table(name) if spark.catalog.tableExists(name) else spark.read.parquet(path)
