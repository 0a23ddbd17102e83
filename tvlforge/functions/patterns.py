"""Case-insensitive name patterns: ``%`` matches any run, ``_`` one character."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _escape_char(pattern: str) -> str:
    # A private-use character absent from the pattern, so that every other
    # character, backslash included, stands for itself.
    code = 0xE000
    while chr(code) in pattern:
        code += 1
    return chr(code)


def name_matches(name: Column, pattern: str) -> Column:
    """True when the whole ``name`` matches ``pattern`` ignoring case (Unicode lower-casing)."""
    return F.ilike(name, F.lit(pattern), F.lit(_escape_char(pattern)))


def same_name_ignoring_case(name: Column, other: str | Column) -> Column:
    """Equality after lower-casing both sides."""
    other_col = other if isinstance(other, Column) else F.lit(other)
    return F.lower(name) == F.lower(other_col)
