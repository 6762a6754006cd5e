"""Column-expression helpers: every one is a native Spark expression, so the
operators built from them stay inside whole-stage code generation."""

from ledgerlens.functions.dates import parse_date
from ledgerlens.functions.logic import flag, has_visible_text, not_equal_null_safe
from ledgerlens.functions.numeric import (
    money,
    round_money,
    rounded_ratio,
    to_cents,
)

__all__ = [
    "flag",
    "has_visible_text",
    "money",
    "not_equal_null_safe",
    "parse_date",
    "round_money",
    "rounded_ratio",
    "to_cents",
]
