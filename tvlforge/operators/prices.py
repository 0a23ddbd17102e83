"""Price quotes: tracked tokens, missing quotes, metadata and the run's ADA price."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tvlforge.operators.registry import as_array, tracked_tokens
from tvlforge.schemas import MONEY
from tvlforge.sources.feeds import price_quotes


def tracked_quotes(price_responses: DataFrame, token_registry: DataFrame) -> DataFrame:
    """Quotes of tracked tokens with a numeric price: fetched_at, asset_symbol, coin_id, price_usd."""
    quotes = price_quotes(price_responses).where(F.col("price_usd").isNotNull())
    tokens = tracked_tokens(token_registry).select("asset_symbol", "coin_id")
    return quotes.join(tokens, "coin_id").select("fetched_at", "asset_symbol", "coin_id", "price_usd")


def token_metadata(price_responses: DataFrame, token_registry: DataFrame) -> DataFrame:
    """Tracked quotes with the token's policy id and hex name (null where it has none)."""
    meta = token_registry.select("asset_symbol", "policy_id", "asset_name_hex")
    return tracked_quotes(price_responses, token_registry).join(meta, "asset_symbol", "left").select(
        "fetched_at", "asset_symbol", "coin_id", "price_usd", "policy_id", "asset_name_hex"
    )


def missing_quotes(price_responses: DataFrame, token_registry: DataFrame) -> DataFrame:
    """Per run (any status) the tracked tokens without a usable numeric quote."""
    runs = price_responses.select("fetched_at").distinct()
    quoted = (
        price_quotes(price_responses)
        .where(F.col("price_usd").isNotNull())
        .groupBy("fetched_at")
        .agg(F.collect_set("coin_id").alias("quoted"))
    )
    tokens = as_array(tracked_tokens(token_registry), "asset_symbol", "coin_id")
    per_run = runs.join(quoted, "fetched_at", "left").select("fetched_at", "quoted", F.explode(tokens).alias("t"))
    lacking = ~F.coalesce(F.array_contains("quoted", F.col("t.coin_id")), F.lit(False))
    return per_run.where(lacking).select("fetched_at", "t.asset_symbol", "t.coin_id")


def token_price_per_run(price_responses: DataFrame, token_registry: DataFrame) -> DataFrame:
    """Per run and tracked token its usable quote: fetched_at, asset_symbol, price_usd (one per run)."""
    q = tracked_quotes(price_responses, token_registry)
    return q.groupBy("fetched_at", "asset_symbol").agg(F.min("price_usd").alias("price_usd"))


def ada_price_per_run(price_responses: DataFrame, token_registry: DataFrame) -> DataFrame:
    """Per run with a usable ADA quote: fetched_at, ada_price_usd."""
    ada = token_registry.where(F.col("asset_symbol") == "ADA").select("coin_id")
    q = price_quotes(price_responses).where(F.col("price_usd").isNotNull()).join(ada, "coin_id", "left_semi")
    return q.groupBy("fetched_at").agg(F.min_by("price_usd", "response_id").alias("ada_price_usd"))


def run_prices(runs: DataFrame, price_responses: DataFrame, token_registry: DataFrame) -> DataFrame:
    """Each run's ADA price, 0 when it has no usable quote; ``priced`` tells which."""
    p = ada_price_per_run(price_responses, token_registry)
    return runs.select("fetched_at").distinct().join(p, "fetched_at", "left").select(
        "fetched_at",
        F.coalesce(F.col("ada_price_usd"), F.lit(0)).cast(MONEY).alias("ada_price_usd"),
        F.col("ada_price_usd").isNotNull().alias("priced"),
    )
