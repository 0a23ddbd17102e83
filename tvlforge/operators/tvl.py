"""TVL producers and their union into one fact.

Protocol totals (address ``Overall``, null asset) and per-address rows share
the fact but are separate grains: nothing here sums across them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tvlforge.functions.calendar import utc_date
from tvlforge.functions.numbers import double_to_decimal
from tvlforge.operators.registry import as_array
from tvlforge.schemas import TVL
from tvlforge.sources.feeds import protocol_tvl_values

OVERALL = "Overall"
FEED_SOURCE = "DefiLlama"
MANUAL_SOURCE = "Manual"
LENDING_SOURCE = "Dummy Data"

TVL_COLUMNS = ["protocol_name", "snapshot_date", "address", "asset_symbol", "tvl_usd", "priced", "data_source"]


def _feed_protocols(protocol_registry: DataFrame) -> DataFrame:
    return protocol_registry.where(F.col("feed_id").isNotNull()).select("protocol_name", "feed_id")


def _manual_protocols(protocol_registry: DataFrame):
    return as_array(protocol_registry.where(F.col("feed_id").isNull()), "protocol_name")


def protocol_totals_per_run(tvl_responses: DataFrame, protocol_registry: DataFrame) -> DataFrame:
    """Per run and registry protocol its total: the feed value, or a manual zero without a feed.

    A failed or junk response gives no row for that protocol and run.
    Columns: fetched_at, protocol_name, address, asset_symbol, tvl_usd, data_source.
    """
    values = protocol_tvl_values(tvl_responses)
    fed = values.join(_feed_protocols(protocol_registry), "feed_id").select(
        "fetched_at", "protocol_name", "tvl_usd", F.lit(FEED_SOURCE).alias("data_source")
    )
    runs = tvl_responses.select("fetched_at").distinct()
    manual = runs.select("fetched_at", F.explode(_manual_protocols(protocol_registry)).alias("p")).select(
        "fetched_at", "p.protocol_name", F.lit(0).cast(TVL).alias("tvl_usd"), F.lit(MANUAL_SOURCE).alias("data_source")
    )
    return fed.unionByName(manual).select(
        "fetched_at",
        "protocol_name",
        F.lit(OVERALL).alias("address"),
        F.lit(None).cast("string").alias("asset_symbol"),
        "tvl_usd",
        "data_source",
    )


def protocol_tvl_daily(tvl_responses: DataFrame, protocol_registry: DataFrame) -> DataFrame:
    """One ``Overall`` row per protocol and day: the day's earliest usable feed value, or a manual zero."""
    values = protocol_tvl_values(tvl_responses)
    fed = (
        values.join(_feed_protocols(protocol_registry), "feed_id")
        .groupBy("protocol_name", utc_date(F.col("fetched_at")).alias("snapshot_date"))
        .agg(F.min_by("tvl_usd", F.struct("fetched_at", "response_id")).alias("tvl_usd"))
        .withColumn("data_source", F.lit(FEED_SOURCE))
    )
    days = tvl_responses.select(utc_date(F.col("fetched_at")).alias("snapshot_date")).distinct()
    manual = days.select("snapshot_date", F.explode(_manual_protocols(protocol_registry)).alias("p")).select(
        "p.protocol_name", "snapshot_date", F.lit(0).cast(TVL).alias("tvl_usd"), F.lit(MANUAL_SOURCE).alias("data_source")
    )
    return fed.unionByName(manual).select(
        "protocol_name",
        "snapshot_date",
        F.lit(OVERALL).alias("address"),
        F.lit(None).cast("string").alias("asset_symbol"),
        F.col("tvl_usd").cast(TVL).alias("tvl_usd"),
        "data_source",
    )


def lending_pool_tvl(pool_values: DataFrame) -> DataFrame:
    """Per protocol, pool address, asset and day the earliest reading (ties: the smaller value)."""
    r = pool_values.where(F.col("tvl_usd").isNotNull())
    first = r.groupBy(
        "protocol_name", utc_date(F.col("observed_at")).alias("snapshot_date"), "address", "asset_symbol"
    ).agg(F.min(F.struct("observed_at", "tvl_usd")).alias("f"))
    return first.select(
        "protocol_name",
        "snapshot_date",
        "address",
        "asset_symbol",
        double_to_decimal(F.col("f.tvl_usd"), 38, 8).alias("tvl_usd"),
        F.lit(LENDING_SOURCE).alias("data_source"),
    )


def first_producer_wins(producers: list[DataFrame]) -> DataFrame:
    """Union of producers' TVL rows; per key (null-safe) the earliest producer wins.

    Producers are ranked by their position in the list, or by their own
    ``producer`` column when they carry one.
    """
    ranked = [
        p.select(
            *[F.col(c) if c in p.columns else F.lit(None).cast("boolean").alias(c) for c in TVL_COLUMNS],
            (F.col("producer") if "producer" in p.columns else F.lit(i)).alias("_producer"),
        )
        for i, p in enumerate(producers)
    ]
    allrows = reduce(lambda a, b: a.unionByName(b), ranked)
    keys = ["protocol_name", "snapshot_date", "address", "asset_symbol"]
    won = allrows.groupBy(*keys).agg(F.min_by(F.struct("tvl_usd", "priced", "data_source"), "_producer").alias("w"))
    return won.select(*keys, "w.tvl_usd", "w.priced", "w.data_source")


def total_reconciliation(tvl: DataFrame) -> DataFrame:
    """Per protocol and day: address rows (count, exact sum) beside the Overall rows (count, min, max)."""
    is_total = F.coalesce(F.col("address") == OVERALL, F.lit(False))
    return tvl.groupBy("protocol_name", "snapshot_date").agg(
        F.count(F.when(~is_total, 1)).alias("address_rows"),
        F.sum(F.when(~is_total, F.col("tvl_usd"))).cast(TVL).alias("address_sum_usd"),
        F.count(F.when(is_total, 1)).alias("total_rows"),
        F.min(F.when(is_total, F.col("tvl_usd"))).cast(TVL).alias("total_min_usd"),
        F.max(F.when(is_total, F.col("tvl_usd"))).cast(TVL).alias("total_max_usd"),
    )


def collateral_by_asset(cdp_rows: DataFrame) -> DataFrame:
    """Per protocol, day and asset: positions, total collateral and its unpriced part."""
    return cdp_rows.groupBy("protocol_name", "snapshot_date", "asset_symbol").agg(
        F.countDistinct("address").alias("positions"),
        F.sum("tvl_usd").cast(TVL).alias("collateral_usd"),
        F.coalesce(F.sum(F.when(~F.col("priced"), F.col("tvl_usd"))), F.lit(0)).cast(TVL).alias("unpriced_usd"),
    )


def unpriced_share(rows: DataFrame) -> DataFrame:
    """Per protocol and day: on-chain TVL, the part on a placeholder price, and its percentage."""
    agg = rows.groupBy("protocol_name", "snapshot_date").agg(
        F.sum("tvl_usd").cast(TVL).alias("total_usd"),
        F.coalesce(F.sum(F.when(~F.col("priced"), F.col("tvl_usd"))), F.lit(0)).cast(TVL).alias("unpriced_usd"),
    )
    pct = F.when(F.col("total_usd") != 0, F.lit(100.0) * F.col("unpriced_usd").cast("double") / F.col("total_usd").cast("double"))
    return agg.withColumn("unpriced_pct", pct)
