"""Continuous loading of raw CSV export files.

Export files land as Parquet batches of text lines (file_name, line_no,
line), each file arriving whole. Every micro-batch skips files already
processed by earlier batches, checks each new file's header, writes the
rejected files with their missing columns, appends the accepted files' typed
rows and records the processed file names. All three outputs are written per
batch id, so a replayed batch replaces its own output and never loads a file
twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.sources.export_files import file_headers, parse_export_lines, required_columns
from ledgerlens.streaming.common import read_or_none, run_to_completion, start

LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)


def read_line_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


class CsvIngestJob:
    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.loaded = f"{state_dir}/loaded"
        self.rejected = f"{state_dir}/rejected"
        self.processed = f"{state_dir}/processed"
        self.checkpoint = f"{state_dir}/checkpoints/csv"

    def process_batch(self, lines: DataFrame, batch_id: int) -> None:
        spark = self.spark
        done = read_or_none(spark, self.processed)
        if done is not None:
            earlier = done.where(F.col("batch") < batch_id).select("file_name")
            lines = lines.join(earlier, "file_name", "left_anti")
        lines = lines.persist()
        try:
            checks = required_columns(lines).persist()
            checks.where(~F.col("accepted")).select("file_name", "missing_columns").write.mode(
                "overwrite"
            ).parquet(f"{self.rejected}/batch={batch_id}")
            headers = (
                file_headers(lines)
                .join(checks.where(F.col("accepted")).select("file_name"), "file_name")
                .select("file_name", "header")
            )
            files, width = headers.agg(F.count(F.lit(1)), F.max(F.size("header"))).first()
            rows = parse_export_lines(lines, headers, int(width or 1), int(files))
            rows.write.mode("overwrite").parquet(f"{self.loaded}/batch={batch_id}")
            checks.select("file_name").write.mode("overwrite").parquet(f"{self.processed}/batch={batch_id}")
            checks.unpersist()
        finally:
            lines.unpersist()

    def start(self, lines: DataFrame, available_now: bool = True, processing_time: str | None = None):
        return start(lines.writeStream.foreachBatch(self.process_batch), self.checkpoint, available_now, processing_time)

    def run_available(self, landing: str, max_files_per_trigger: int | None = None) -> None:
        run_to_completion(self.start(read_line_stream(self.spark, landing, max_files_per_trigger)))

    def loaded_rows(self) -> DataFrame:
        return self.spark.read.parquet(self.loaded).drop("batch")

    def rejected_files(self) -> DataFrame:
        found = read_or_none(self.spark, self.rejected)
        if found is None:
            return self.spark.createDataFrame([], "file_name string, missing_columns array<string>")
        return found.drop("batch")
