"""Registry helpers.

Registries (protocols, tokens) are small dimension tables.  Joins carry no
broadcast hints: Spark broadcasts a side whose measured size is below its
threshold and shuffles it otherwise.  Registry rows needed once
per run are attached as a scalar array rather than by a cross join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def as_array(df: DataFrame, *cols: str) -> Column:
    """All rows of a small DataFrame as one array of structs, usable in any row (a scalar subquery)."""
    return df.select(F.coalesce(F.collect_list(F.struct(*cols)), F.array())).scalar()


def tracked_tokens(token_registry: DataFrame) -> DataFrame:
    """Tokens with a price-feed id."""
    return token_registry.where(F.col("coin_id").isNotNull())


def unit_symbols(token_registry: DataFrame) -> DataFrame:
    """On-chain unit -> asset symbol: ``lovelace`` is ADA; a registry unit is policy id + hex name."""
    units = token_registry.where(F.col("policy_id").isNotNull() & F.col("asset_name_hex").isNotNull()).select(
        F.concat("policy_id", "asset_name_hex").alias("unit"), "asset_symbol"
    )
    return units.unionByName(token_registry.sparkSession.createDataFrame([("lovelace", "ADA")], "unit string, asset_symbol string"))


def asset_of(unit: Column, symbol: Column) -> Column:
    """Asset name of a unit: its registry symbol, else the unit text itself."""
    return F.coalesce(symbol, unit)
