"""Shared helpers for the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

DYNAMIC = {"partitionOverwriteMode": "dynamic"}


def write_partitions(df: DataFrame, path: str, *partition_cols: str) -> None:
    """Replace exactly the partitions present in ``df``; leave the others.

    The rebalance hint lets adaptive execution gather each partition's rows
    into few files, splitting only partitions that are too large for one.
    """
    df = df.hint("rebalance", *partition_cols)
    df.write.mode("overwrite").options(**DYNAMIC).partitionBy(*partition_cols).parquet(path)


def read_or_none(spark: SparkSession, path: str):
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job wrote itself."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def run_to_completion(query: StreamingQuery) -> StreamingQuery:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
    return query


def start(writer, checkpoint_dir: str, available_now: bool, processing_time: str | None):
    writer = writer.option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
