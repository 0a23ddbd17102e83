"""Deterministic surrogate keys: the same name gets the same key on every run and executor."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(natural: Column) -> Column:
    """The 64-bit dimension key of a natural key (xxHash64)."""
    return F.xxhash64(natural)
