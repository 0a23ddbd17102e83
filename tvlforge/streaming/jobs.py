"""Streaming versions of the load jobs; at the end each fact equals its batch job over the whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tvlforge.operators import apy as A
from tvlforge.operators import tvl as T
from tvlforge.operators import valuation as V
from tvlforge.operators import wallets as W
from tvlforge.plans import facts as _facts
from tvlforge.plans.common import inputs
from tvlforge.plans.facts import daily_prices, raw_quotes
from tvlforge.sinks.warehouse import Warehouse, run_warehouse
from tvlforge.sources import feeds as S
from tvlforge.streaming.ingest import LandingZone, run_streams


def _warehouse(spark: SparkSession, label: str, warehouse: Warehouse | None) -> Warehouse:
    return warehouse or run_warehouse(spark, label)


def streaming_price_ingest(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None, source_dir: str | None = None) -> DataFrame:
    """Fold price polls into the raw log (exactly once) and the daily price fact as they land.

    ``source_dir`` is where the streamed tables arrive (default: ``data_dir``).
    """
    i = inputs(spark, data_dir)
    wh = _warehouse(spark, "streaming_price_ingest", warehouse)
    zone = LandingZone(wh)

    def on_days(days):
        landed = zone.read("price_responses", days)
        wh.insert_new("raw_prices", raw_quotes(landed, i.token_registry), ("response_id", "coin_id"))
        wh.quarantine(S.response_rejects({"price_responses": landed}))
        wh.replace_days("price_fact", daily_prices(landed, i.token_registry), days)

    run_streams(spark, wh, source_dir or data_dir, {"price_responses": "fetched_at"}, on_days)
    return wh.read("price_fact").select("asset_symbol", "snapshot_date", "price_usd", "observed_at", "data_source")


def streaming_apy_ingest(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None, source_dir: str | None = None) -> DataFrame:
    """Fold lending-rate readings into the daily APY fact as they arrive; unfit rates are quarantined."""
    wh = _warehouse(spark, "streaming_apy_ingest", warehouse)
    zone = LandingZone(wh)

    def on_days(days):
        cand = A.apy_candidates(zone.read("lending_rates", days)).checkpoint()
        wh.replace_days("apy_fact", A.apy_daily(cand), days)
        unfit = cand.where(~F.col("fits")).drop("apy_value", "fits")
        wh.add_to_report("apy_quarantine", unfit.subtract(wh.read_report("apy_quarantine")) if wh.exists("reports/apy_quarantine") else unfit.distinct())

    run_streams(spark, wh, source_dir or data_dir, {"lending_rates": "observed_at"}, on_days)
    return wh.read("apy_fact").select("protocol_name", "asset_symbol", "snapshot_date", "pool_name", "apy_value", "data_source")


def streaming_wallet_ingest(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None, source_dir: str | None = None) -> DataFrame:
    """Fold holder and price polls into the daily top-wallet fact as they land."""
    i = inputs(spark, data_dir)
    wh = _warehouse(spark, "streaming_wallet_ingest", warehouse)
    zone = LandingZone(wh)

    def on_days(days):
        fit, _ = W.wallet_candidates(
            zone.read("holder_responses", days), zone.read("price_responses", days), i.token_registry, i.protocol_registry
        )
        wh.replace_days("wallet_fact", W.daily_top_wallets(fit), days)

    sources = {"holder_responses": "fetched_at", "price_responses": "fetched_at"}
    run_streams(spark, wh, source_dir or data_dir, sources, on_days)
    return wh.read("wallet_fact").select(
        "protocol_name", "asset_symbol", "snapshot_date", "wallet_address", "balance_usd", "rank", "data_source"
    )


def streaming_tvl_ingest(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None, source_dir: str | None = None) -> DataFrame:
    """Fold every TVL producer's polls and readings into the TVL fact as they land."""
    i = inputs(spark, data_dir)
    wh = _warehouse(spark, "streaming_tvl_ingest", warehouse)
    zone = LandingZone(wh)

    def on_days(days):
        tvl = zone.read("tvl_responses", days)
        holders = zone.read("holder_responses", days)
        utxos = zone.read("utxo_responses", days)
        pools = zone.read("pool_responses", days)
        prices = zone.read("price_responses", days)
        readings = zone.read("pool_values", days)
        wh.quarantine(
            S.response_rejects(
                {"tvl_responses": tvl, "holder_responses": holders, "utxo_responses": utxos, "pool_responses": pools, "price_responses": prices}
            )
        )
        rows = T.first_producer_wins(
            [
                T.protocol_tvl_daily(tvl, i.protocol_registry),
                V.onchain_tvl(holders, S.pool_list_entries(pools), utxos, prices, i.token_registry, i.protocol_registry),
                T.lending_pool_tvl(readings).withColumn("producer", F.lit(3)),
            ]
        )
        wh.replace_days("tvl_fact", rows, days)

    sources = {
        "tvl_responses": "fetched_at",
        "holder_responses": "fetched_at",
        "pool_responses": "fetched_at",
        "price_responses": "fetched_at",
        "utxo_responses": "fetched_at",
        "pool_values": "observed_at",
    }
    run_streams(spark, wh, source_dir or data_dir, sources, on_days)
    return wh.read("tvl_fact").select(*T.TVL_COLUMNS)


# Reference SQL: at the end of a stream each fact equals its batch job over the whole tables.
STREAMING_PRICE_INGEST_SQL = _facts.TOKEN_PRICES_JOB_SQL
STREAMING_APY_INGEST_SQL = _facts.APY_SNAPSHOTS_JOB_SQL
STREAMING_TVL_INGEST_SQL = _facts.TVL_SOURCE_UNION_SQL
STREAMING_WALLET_INGEST_SQL = _facts.TOP_WALLETS_JOB_SQL
