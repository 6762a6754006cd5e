"""Lenient parsing of ERP date text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd, optionally followed by a space or 'T' and HH:mm or HH:mm:ss.
# The time of day must be a valid clock time; it is dropped after matching.
DATE_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?)?\z"


def parse_date(text: Column) -> Column:
    """Date of a raw text, or NULL when it is not a real ISO calendar day.

    Surrounding spaces are ignored. Other layouts (2025/03/04, 31/12/2024),
    impossible days (2025-02-30) and words give NULL instead of an error, so
    one bad extract value never fails a job. Typed date or timestamp input is
    cast to a date. The pattern fixes the layout, so a plain cast reads the day;
    it is several times as fast as a date formatter.
    """
    trimmed = F.trim(text.cast("string"))
    day = F.substring(trimmed, 1, 10).try_cast("date")
    return F.when(trimmed.rlike(DATE_TEXT_PATTERN) & (F.year(day) >= 1), day)
