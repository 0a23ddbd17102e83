"""Lending yields: unpivot of readings and the daily APY snapshot with quarantine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tvlforge.functions.calendar import utc_date
from tvlforge.functions.numbers import double_to_decimal
from tvlforge.operators.ordering import with_position
from tvlforge.schemas import APY

SOURCE = "Estimated"
APY_LIMIT = 100  # decimal(10,8) holds magnitudes below 100


def metrics_unpivot(lending_rates: DataFrame) -> DataFrame:
    """One row per reading and non-null measure: supply_apy and borrow_apy as (metric_name, metric_value)."""
    long = lending_rates.unpivot(
        ["protocol_name", "asset_symbol", "pool", "observed_at"], ["supply_apy", "borrow_apy"], "metric_name", "metric_value"
    )
    return long.where(F.col("metric_value").isNotNull())


def apy_candidates(lending_rates: DataFrame) -> DataFrame:
    """Supply and borrow candidates with pool names '<pool> - Supply' / '<pool> - Borrow'.

    Columns: protocol_name, asset_symbol, snapshot_date, pool_name, observed_at,
    value (the double), apy_value (decimal, null when it does not fit) and ``fits``.
    """
    pool = F.trim(F.col("pool"), F.lit(" \t\n\r"))
    sides = lending_rates.select(
        "protocol_name",
        "asset_symbol",
        "observed_at",
        F.explode(
            F.array(
                F.struct(F.concat(pool, F.lit(" - Supply")).alias("pool_name"), F.col("supply_apy").alias("value")),
                F.struct(F.concat(pool, F.lit(" - Borrow")).alias("pool_name"), F.col("borrow_apy").alias("value")),
            )
        ).alias("c"),
    ).select("protocol_name", "asset_symbol", "observed_at", "c.pool_name", "c.value")
    rounded = double_to_decimal(F.col("value"), 38, 8)
    fits = F.coalesce(F.abs(rounded) < F.lit(APY_LIMIT), F.lit(False))
    return sides.where(F.col("value").isNotNull()).select(
        "protocol_name",
        "asset_symbol",
        utc_date(F.col("observed_at")).alias("snapshot_date"),
        "pool_name",
        "observed_at",
        "value",
        F.when(fits, rounded.cast(APY)).alias("apy_value"),
        fits.alias("fits"),
    )


def apy_daily(candidates: DataFrame) -> DataFrame:
    """Per protocol, asset, day and pool name the earliest fitting reading (ties: the smaller value)."""
    ok = candidates.where("fits")
    first = ok.groupBy("protocol_name", "asset_symbol", "snapshot_date", "pool_name").agg(
        F.min(F.struct("observed_at", "apy_value")).alias("f")
    )
    return first.select(
        "protocol_name", "asset_symbol", "snapshot_date", "pool_name", F.col("f.apy_value").alias("apy_value"),
        F.lit(SOURCE).alias("data_source"),
    )


def yield_comparison(daily: DataFrame, as_of: Column, days: int = 7) -> DataFrame:
    """Lending pools by their mean supply yield over the ``days`` days ending on ``as_of``, best first."""
    recent = daily.where((F.col("snapshot_date") > F.date_sub(as_of, days)) & (F.col("snapshot_date") <= as_of))
    supply = F.when(F.col("pool_name").endswith(" - Supply"), F.col("apy_value"))
    borrow = F.when(F.col("pool_name").endswith(" - Borrow"), F.col("apy_value"))
    pools = recent.groupBy("protocol_name", "asset_symbol", F.regexp_replace("pool_name", " - (Supply|Borrow)$", "").alias("pool")).agg(
        (F.sum(supply).cast("double") / F.nullif(F.count(supply), F.lit(0))).alias("supply_apy"),
        (F.sum(borrow).cast("double") / F.nullif(F.count(borrow), F.lit(0))).alias("borrow_apy"),
        F.count(supply).alias("supply_days"),
    )
    order = [F.col("supply_apy").desc_nulls_last(), F.col("protocol_name"), F.col("asset_symbol"), F.col("pool")]
    return with_position(pools, order).select(
        F.col("position").cast("int").alias("position"), "protocol_name", "asset_symbol", "pool", "supply_apy", "borrow_apy", "supply_days"
    )
