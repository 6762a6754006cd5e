"""Intermediate tables in the cluster's shared folder.

A result that several later steps read is written once as Parquet where every
executor can reach it. That also cuts the lineage: a lost executor costs a
re-read, not a recomputation.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.workspace import shared_dir

_written: list[str] = []


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new scratch folder and return it as read back."""
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/ledgerlens/scratch/{name}-{uuid.uuid4().hex}"
    schema = df.schema
    df.write.parquet(path)
    _written.append(path)
    return spark.read.schema(schema).parquet(path)


def clear(spark: SparkSession) -> None:
    """Delete the scratch tables this process wrote, once their results are no longer needed."""
    jvm = spark.sparkContext._jvm
    while _written:
        path = jvm.org.apache.hadoop.fs.Path(_written.pop())
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def share_package(spark: SparkSession) -> None:
    """Let Python workers import this package from the folder that the driver has it in.

    Where executors do not see that folder, ship the package with ``--py-files``.
    """
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    known = [p for p in spark.sparkContext.environment.get("PYTHONPATH", "").split(os.pathsep) if p]
    if root not in known:
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join([root, *known])
