"""Dimensions: calendar days, protocols and assets, get-or-create.

Keys are deterministic, so a name gets the same key on every run and on every
executor without a sequence: ``time_id`` is ``yyyyMMdd`` and protocol and
asset ids are the 64-bit xxHash of the natural key.  Existing rows are never
updated; new ones are inserted when their natural key is absent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tvlforge.functions.calendar import calendar_attributes, time_id, utc_date
from tvlforge.functions.keys import surrogate_key
from tvlforge.operators.registry import unit_symbols


def calendar_days(start, end) -> DataFrame:
    """Calendar dimension rows for every day from ``start`` to ``end`` inclusive; a reversed range is empty.

    ``start`` and ``end`` are dates, date texts or scalar date columns.
    """
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    s = start if isinstance(start, Column) else F.lit(start).cast("date")
    e = end if isinstance(end, Column) else F.lit(end).cast("date")
    days = spark.range(1).select(F.explode(F.when(s <= e, F.sequence(s, e))).alias("d"))
    return days.select(*calendar_attributes(F.col("d")))


def run_days(feeds: list[DataFrame]) -> DataFrame:
    """Per UTC day of any run in the feeds: date, time_id and the number of distinct runs that day."""
    runs = None
    for f in feeds:
        r = f.select("fetched_at").distinct()
        runs = r if runs is None else runs.unionByName(r)
    return runs.distinct().groupBy(utc_date(F.col("fetched_at")).alias("date")).agg(F.count(F.lit(1)).alias("runs")).select(
        "date", time_id(F.col("date")).alias("time_id"), "runs"
    )




def protocol_dimension(names: DataFrame, protocol_registry: DataFrame) -> DataFrame:
    """Protocol rows for distinct names (exact text), with registry attributes where known."""
    reg = protocol_registry.select("protocol_name", "protocol_segment", "chain")
    n = names.select("protocol_name").where(F.col("protocol_name").isNotNull()).distinct()
    return n.join(reg, "protocol_name", "left").select(
        "protocol_name", surrogate_key(F.col("protocol_name")).alias("protocol_id"), "protocol_segment", "chain"
    )


def asset_dimension(token_registry: DataFrame, units: DataFrame) -> DataFrame:
    """Asset rows: the registry tokens first, then every other unit seen, registering itself.

    ADA is ``lovelace``; a registry unit maps to its symbol; any other unit gets
    symbol, name and policy id equal to the unit text and a null fingerprint.
    """
    seeded = token_registry.select(
        "asset_symbol",
        "asset_name",
        F.col("policy_id").alias("asset_policy_id"),
        F.col("asset_name_hex").alias("asset_fingerprint"),
    )
    known = unit_symbols(token_registry)
    seen = units.select("unit").where(F.col("unit").isNotNull()).distinct()
    unknown = seen.join(known, "unit", "left_anti").select(
        F.col("unit").alias("asset_symbol"),
        F.col("unit").alias("asset_name"),
        F.col("unit").alias("asset_policy_id"),
        F.lit(None).cast("string").alias("asset_fingerprint"),
    )
    new = unknown.join(seeded.select("asset_symbol"), "asset_symbol", "left_anti")
    allrows = seeded.unionByName(new)
    return allrows.select(
        "asset_symbol",
        surrogate_key(F.col("asset_symbol")).alias("asset_id"),
        "asset_name",
        "asset_policy_id",
        "asset_fingerprint",
    )
