"""Helpers for operators that carry a table's own columns through."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of anything but blank, tab, line feed, vertical tab, form feed, carriage return.
WORD = r"[^\x20\x09-\x0D]+"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; every other letter stays as it is."""
    return F.translate(text, _UPPER, _LOWER)


def packed(df: DataFrame, **named: Column) -> DataFrame:
    """``df`` as one struct column ``row`` beside the named columns.

    Whatever columns the table has, none can clash with a working column.
    """
    return df.select(F.struct("*").alias("row"), *[c.alias(name) for name, c in named.items()])


def unpacked(df: DataFrame, *added: str) -> DataFrame:
    """Undo ``packed``: the row's own columns, then the added ones.

    An added column replaces an own column of the same name.
    """
    own = [f for f in df.schema["row"].dataType.names if f.lower() not in {a.lower() for a in added}]
    return df.select(*[F.col("row").getField(f).alias(f) for f in own], *added)


def partitions(df: DataFrame) -> int:
    """How many ways this session deals out a shuffle; working buckets follow it."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
