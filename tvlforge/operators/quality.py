"""Warehouse rules as a violations report: not null, unique keys, foreign keys and lengths."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


MAX_TEXT = 255


def fact_violations(
    table: str,
    df: DataFrame,
    not_null: list[str],
    key: list[str],
    address_col: str,
    protocol_registry: DataFrame,
    token_registry: DataFrame,
) -> DataFrame:
    """All rule violations of one fact, one row per rule and column with any; the fact is read once.

    Rows are counted per key first (nulls equal), which is all that the rules on key columns need.
    """
    others = [c for c in not_null if c not in key]
    groups = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n"), *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in others])
    for c, registry in (("protocol_name", protocol_registry), ("asset_symbol", token_registry)):
        groups = groups.join(registry.select(c, F.lit(True).alias(f"known_{c}")).distinct(), c, "left")

    def rows(condition):
        return F.when(condition, F.col("n"))

    rules = [("not_null", c, F.col(f"null_{c}") if c in others else rows(F.col(c).isNull())) for c in not_null]
    rules.append(("length", address_col, rows(F.length(address_col) > MAX_TEXT)))
    rules.append(("unique", ",".join(key), F.col("n") - 1))
    rules += [("foreign_key", c, rows(F.col(c).isNotNull() & F.col(f"known_{c}").isNull())) for c in ("protocol_name", "asset_symbol")]
    totals = groups.agg(*[F.sum(count).alias(f"rule_{i}") for i, (_, _, count) in enumerate(rules)])
    found = [
        F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column_name"), F.col(f"rule_{i}").alias("violations"))
        for i, (rule, column, _) in enumerate(rules)
    ]
    return totals.select(F.lit(table).alias("table_name"), F.inline(F.array(*found))).where("violations > 0")


def constraint_check(tvl: DataFrame, wallets: DataFrame, protocol_registry: DataFrame, token_registry: DataFrame) -> DataFrame:
    """Violations in the stored TVL and wallet facts: table_name, rule, column_name, violations."""
    t = fact_violations(
        "tvl_snapshots",
        tvl,
        ["protocol_name", "snapshot_date", "tvl_usd"],
        ["protocol_name", "asset_symbol", "snapshot_date", "address"],
        "address",
        protocol_registry,
        token_registry,
    )
    w = fact_violations(
        "wallet_snapshots",
        wallets,
        ["protocol_name", "asset_symbol", "snapshot_date", "wallet_address", "balance_usd"],
        ["protocol_name", "asset_symbol", "snapshot_date", "wallet_address"],
        "wallet_address",
        protocol_registry,
        token_registry,
    )
    return t.unionByName(w)
