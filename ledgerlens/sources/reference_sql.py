"""DuckDB reference SQL for the export-file header check."""

from ledgerlens.schema import REQUIRED_COLUMNS

_REQUIRED_LIST = "[" + ", ".join(f"'{c}'" for c in REQUIRED_COLUMNS) + "]"

REQUIRED_COLUMNS_SQL = f"""
WITH files AS (SELECT DISTINCT file_name FROM export_lines),
headers AS (SELECT file_name, string_split(line, ',') AS header FROM export_lines WHERE line_no = 1),
checked AS (
    SELECT f.file_name,
           list_filter({_REQUIRED_LIST}, lambda c: NOT list_contains(coalesce(h.header, []), c)) AS missing_columns
    FROM files f LEFT JOIN headers h ON f.file_name = h.file_name
)
SELECT file_name, missing_columns, len(missing_columns) = 0 AS accepted FROM checked
"""
