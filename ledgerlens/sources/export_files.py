"""Raw CSV invoice export files, held as one row per text line.

Each ``file_name`` is one headered, comma-separated export. Headers differ
between files (reordered columns, extra notes, missing columns), so fields
are bound to the invoice layout by header name per file. Files missing a
required column are rejected whole and reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.schema import RAW_LAYOUT, REQUIRED_COLUMNS, MissingColumnsError
from ledgerlens.sources.sizing import broadcast_if_bounded

# Field texts that mean "missing" in export files.
CSV_MISSING_TOKENS = ["", "NA", "N/A", "n/a", "null", "NULL"]
# CSV dialect of the exports: comma-separated, double quotes, doubled quotes
# inside a quoted field, blanks kept as written.
CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def file_headers(lines: DataFrame) -> DataFrame:
    """(file_name, header) for every file; header is NULL when line 1 is absent."""
    files = lines.select("file_name").distinct()
    headers = lines.where(F.col("line_no") == 1).select(
        "file_name", F.split(F.col("line"), ",").alias("header")
    )
    return files.join(headers, "file_name", "left")


def required_columns(lines: DataFrame, required=REQUIRED_COLUMNS) -> DataFrame:
    """Per file: the required columns its header lacks, and whether it is accepted."""
    header = F.coalesce(F.col("header"), F.array().cast("array<string>"))
    wanted = F.array(*[F.lit(c) for c in required])
    missing = F.filter(wanted, lambda c: ~F.array_contains(header, c))
    return file_headers(lines).select(
        "file_name",
        missing.alias("missing_columns"),
        (F.size(missing) == 0).alias("accepted"),
    )


def _typed(value, data_type):
    # Strict (ANSI) casts: a non-numeric amount fails the job rather than
    # silently becoming NULL.
    return value.cast(data_type)


# Upper bound of one header row in bytes (file name plus column names).
HEADER_ROW_BYTES = 4096


def parse_export_lines(
    lines: DataFrame, headers: DataFrame, max_fields: int, header_rows: int | None = None
) -> DataFrame:
    """Bind the data lines of the given files to the invoice layout.

    ``headers`` holds (file_name, header) for the files to load, one row each;
    ``max_fields`` bounds the number of fields read per line. When the number
    of header rows is known and small they are broadcast, so a very large
    file is not funnelled into one task by the join.
    """
    schema = ", ".join(f"_c{i} string" for i in range(max(max_fields, 1)))
    if header_rows is not None:
        headers = broadcast_if_bounded(headers, header_rows, HEADER_ROW_BYTES)
    data = lines.where(F.col("line_no") > 1).join(headers, "file_name")
    parsed = data.select(
        "file_name",
        "line_no",
        "header",
        F.from_csv(F.col("line"), schema, CSV_OPTIONS).alias("_f"),
    )
    fields = F.array(*[F.col("_f").getField(f"_c{i}") for i in range(max(max_fields, 1))])
    parsed = parsed.select("file_name", "line_no", "header", fields.alias("_fields"))
    out = []
    for name, data_type in RAW_LAYOUT:
        position = F.array_position(F.col("header"), name)
        raw = F.when(position > 0, F.element_at(F.col("_fields"), position.cast("int")))
        value = F.when(~raw.isin(CSV_MISSING_TOKENS), raw)
        out.append(_typed(value, data_type).alias(name))
    return parsed.select("file_name", F.col("line_no").cast("int"), *out)


def csv_ingest(lines: DataFrame) -> DataFrame:
    """Typed invoice rows from every accepted export file.

    Date columns stay text for :func:`ledgerlens.functions.dates.parse_date`.
    """
    checks = required_columns(lines)
    headers = (
        file_headers(lines)
        .join(checks.where(F.col("accepted")).select("file_name"), "file_name")
        .select("file_name", "header")
    )
    files, width = headers.agg(F.count(F.lit(1)), F.max(F.size("header"))).first()
    return parse_export_lines(lines, headers, int(width or 1), int(files))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """(file_name, line_no, line, modified) of the text files under ``path``.

    A large file is read in blocks by several tasks: lines are numbered within
    each block, then moved on by the lines of the blocks before it.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_modification_time").alias("modified"),
        F.monotonically_increasing_id().alias("_at"),
        F.col("value").alias("line"),
    )
    blocks = lines.groupBy("file_name", "_block").agg(F.count(F.lit(1)).alias("_lines"))
    before = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("file_name", "_block", F.coalesce(F.sum("_lines").over(before), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("file_name", "_block").orderBy("_at"))
    numbered = lines.withColumn("_within", within).join(blocks, ["file_name", "_block"])
    return numbered.select("file_name", (F.col("_before") + F.col("_within")).alias("line_no"), "line", "modified")


def load_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Invoice rows from the CSV files under ``path``, with ``source_file`` and ``extracted_at``.

    Columns are found by each file's own header; a file that lacks a required
    one fails the load. ``extracted_at`` is the time the file was last changed.
    """
    lines = read_lines(spark, path)
    rejected = rejected_files(lines).first()
    if rejected is not None:
        raise MissingColumnsError(rejected.missing_columns, rejected.file_name)
    times = lines.groupBy("file_name").agg(F.max("modified").alias("extracted_at"))
    rows = csv_ingest(lines.drop("modified")).join(times, "file_name")
    return rows.select(*[name for name, _ in RAW_LAYOUT], F.col("file_name").alias("source_file"), "extracted_at")


def rejected_files(lines: DataFrame) -> DataFrame:
    return required_columns(lines).where(~F.col("accepted")).select("file_name", "missing_columns")


__all__ = [
    "csv_ingest",
    "file_headers",
    "load_csv_files",
    "parse_export_lines",
    "read_lines",
    "rejected_files",
    "required_columns",
]
