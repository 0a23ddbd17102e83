"""Shared pieces of the runnable queries: inputs, data-derived defaults and the run warehouse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tvlforge.schemas import FEED_TABLES
from tvlforge.sinks.warehouse import Warehouse, run_warehouse
from tvlforge.sources.tables import Inputs


def inputs(spark: SparkSession, data_dir: str) -> Inputs:
    return Inputs(spark, data_dir)


def feeds(i: Inputs) -> dict[str, DataFrame]:
    return {t: getattr(i, t) for t in FEED_TABLES}


def latest_day(*facts: DataFrame) -> Column:
    """The newest snapshot_date of the facts, as a scalar column."""
    cols = [f.select(F.max("snapshot_date")).scalar() for f in facts]
    return cols[0] if len(cols) == 1 else F.greatest(*cols)


def earliest_day(*facts: DataFrame) -> Column:
    cols = [f.select(F.min("snapshot_date")).scalar() for f in facts]
    return cols[0] if len(cols) == 1 else F.least(*cols)


def first_protocol(i: Inputs) -> str | None:
    """The registry protocol that sorts first (a one-value lookup in a fixed, small registry)."""
    return i.protocol_registry.agg(F.min("protocol_name")).first()[0]


def stored_tvl_fact(i: Inputs) -> DataFrame:
    """The stored TVL history in the warehouse's fact layout."""
    return i.tvl_snapshots.select(
        "protocol_name", "asset_symbol", "address", "tvl_usd", F.lit(None).cast("boolean").alias("priced"), "data_source",
        "snapshot_date",
    )


def stored_wallet_fact(i: Inputs) -> DataFrame:
    return i.wallet_snapshots.select(
        "protocol_name", "asset_symbol", "wallet_address", "balance_usd", F.lit(None).cast("int").alias("rank"),
        "data_source", "snapshot_date",
    )


HISTORY = {"tvl_fact": stored_tvl_fact, "wallet_fact": stored_wallet_fact}


def job_warehouse(spark: SparkSession, label: str, i: Inputs, warehouse: Warehouse | None = None, history: tuple[str, ...] = ()) -> Warehouse:
    """The given warehouse, or a fresh one for this run, after the facts in ``history`` took in their stored rows."""
    wh = warehouse or run_warehouse(spark, label)
    for table in history:
        wh.take_history(table, HISTORY[table](i))
    return wh
