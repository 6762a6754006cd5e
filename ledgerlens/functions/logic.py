"""Two-valued flags over Spark's three-valued logic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware "some character that is not white space" (tabs count as blank).
_VISIBLE = r"(?U)\S"


def flag(condition: Column) -> Column:
    """A condition as a never-NULL boolean: unknown counts as false.

    Conditions are built from AND/OR of comparisons only, so NULL -> false
    here equals treating every comparison with a missing value as false.
    """
    return F.coalesce(condition, F.lit(False))


def not_equal_null_safe(col: Column, value) -> Column:
    """True when col is not value; a NULL col counts as different."""
    return ~col.eqNullSafe(F.lit(value))


def has_visible_text(col: Column) -> Column:
    """True when the text holds at least one non-white-space character."""
    return flag(col.rlike(_VISIBLE))
