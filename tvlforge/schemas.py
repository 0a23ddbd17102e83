"""Explicit schemas of the input tables and of the warehouse tables.

Inputs are never schema-inferred.  Warehouse facts keep natural keys
(protocol_name, asset_symbol, snapshot_date) so they can be read without the
dimensions; the dimensions carry the surrogate keys.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TVL = DecimalType(38, 8)
MONEY = DecimalType(20, 8)
APY = DecimalType(10, 8)
QUANTITY = DecimalType(38, 0)


def _s(*fields: tuple) -> StructType:
    return StructType([StructField(n, t, nullable) for n, t, nullable in fields])


ENVELOPE = _s(
    ("response_id", LongType(), True),
    ("fetched_at", TimestampType(), True),
    ("landed_at", TimestampType(), True),
    ("request_key", StringType(), True),
    ("page", IntegerType(), True),
    ("status", IntegerType(), True),
    ("body", StringType(), True),
)

FEED_TABLES = (
    "price_responses",
    "tvl_responses",
    "holder_responses",
    "pool_responses",
    "utxo_responses",
)

INPUTS: dict[str, StructType] = {
    "protocol_registry": _s(
        ("protocol_name", StringType(), True),
        ("protocol_segment", StringType(), True),
        ("chain", StringType(), True),
        ("feed_id", StringType(), True),
        ("debt_unit", StringType(), True),
    ),
    "token_registry": _s(
        ("asset_symbol", StringType(), True),
        ("coin_id", StringType(), True),
        ("asset_name", StringType(), True),
        ("policy_id", StringType(), True),
        ("asset_name_hex", StringType(), True),
        ("decimals", IntegerType(), True),
    ),
    **{name: ENVELOPE for name in FEED_TABLES},
    "lending_rates": _s(
        ("protocol_name", StringType(), True),
        ("asset_symbol", StringType(), True),
        ("pool", StringType(), True),
        ("observed_at", TimestampType(), True),
        ("supply_apy", DoubleType(), True),
        ("borrow_apy", DoubleType(), True),
    ),
    "pool_values": _s(
        ("protocol_name", StringType(), True),
        ("asset_symbol", StringType(), True),
        ("address", StringType(), True),
        ("observed_at", TimestampType(), True),
        ("tvl_usd", DoubleType(), True),
    ),
    "tvl_snapshots": _s(
        ("protocol_name", StringType(), True),
        ("asset_symbol", StringType(), True),
        ("snapshot_date", DateType(), True),
        ("address", StringType(), True),
        ("tvl_usd", TVL, True),
        ("data_source", StringType(), True),
    ),
    "wallet_snapshots": _s(
        ("protocol_name", StringType(), True),
        ("asset_symbol", StringType(), True),
        ("snapshot_date", DateType(), True),
        ("wallet_address", StringType(), True),
        ("balance_usd", MONEY, True),
        ("data_source", StringType(), True),
    ),
}

# Warehouse tables.  Facts are partitioned by ``snapshot_date`` (the raw price
# log by ``observed_date``); the partition column is listed last.
# ``was_stored`` marks rows taken over from an older store, which no load changes.  Facts carry
# their natural keys and the dimension keys derived from them (see
# ``operators.dimensions``), so they join to the dimensions without lookups.
WAREHOUSE: dict[str, StructType] = {
    "dim_time": _s(
        ("time_id", IntegerType(), False),
        ("date", DateType(), False),
        ("year", ShortType(), False),
        ("month", ShortType(), False),
        ("day", ShortType(), False),
        ("day_of_week", ShortType(), False),
        ("day_name", StringType(), False),
        ("month_name", StringType(), False),
        ("quarter", ShortType(), False),
        ("week_of_year", ShortType(), False),
    ),
    "dim_protocol": _s(
        ("protocol_id", LongType(), False),
        ("protocol_name", StringType(), False),
        ("protocol_segment", StringType(), True),
        ("chain", StringType(), True),
    ),
    "dim_asset": _s(
        ("asset_id", LongType(), False),
        ("asset_symbol", StringType(), False),
        ("asset_name", StringType(), True),
        ("asset_policy_id", StringType(), True),
        ("asset_fingerprint", StringType(), True),
    ),
    "raw_prices": _s(
        ("response_id", LongType(), False),
        ("coin_id", StringType(), False),
        ("price_usd", MONEY, False),
        ("observed_at", TimestampType(), False),
        ("observed_date", DateType(), False),
    ),
    "tvl_fact": _s(
        ("protocol_id", LongType(), True),
        ("asset_id", LongType(), True),
        ("time_id", IntegerType(), True),
        ("protocol_name", StringType(), False),
        ("asset_symbol", StringType(), True),
        ("address", StringType(), True),
        ("tvl_usd", TVL, False),
        ("priced", BooleanType(), True),
        ("data_source", StringType(), True),
        ("was_stored", BooleanType(), True),
        ("snapshot_date", DateType(), False),
    ),
    "price_fact": _s(
        ("asset_id", LongType(), True),
        ("time_id", IntegerType(), True),
        ("asset_symbol", StringType(), False),
        ("price_usd", MONEY, False),
        ("observed_at", TimestampType(), False),
        ("data_source", StringType(), True),
        ("snapshot_date", DateType(), False),
    ),
    "apy_fact": _s(
        ("protocol_id", LongType(), True),
        ("asset_id", LongType(), True),
        ("time_id", IntegerType(), True),
        ("protocol_name", StringType(), False),
        ("asset_symbol", StringType(), True),
        ("pool_name", StringType(), True),
        ("apy_value", APY, False),
        ("data_source", StringType(), True),
        ("snapshot_date", DateType(), False),
    ),
    "wallet_fact": _s(
        ("protocol_id", LongType(), True),
        ("asset_id", LongType(), True),
        ("time_id", IntegerType(), True),
        ("protocol_name", StringType(), False),
        ("asset_symbol", StringType(), False),
        ("wallet_address", StringType(), False),
        ("balance_usd", MONEY, False),
        ("rank", IntegerType(), True),
        ("data_source", StringType(), True),
        ("was_stored", BooleanType(), True),
        ("snapshot_date", DateType(), False),
    ),
    "risk_fact": _s(
        ("protocol_id", LongType(), True),
        ("time_id", IntegerType(), True),
        ("protocol_name", StringType(), False),
        ("metric_name", StringType(), False),
        ("metric_value", MONEY, False),
        ("data_source", StringType(), True),
        ("snapshot_date", DateType(), False),
    ),
}

WAREHOUSE["quarantine"] = _s(
    ("table_name", StringType(), False),
    ("response_id", LongType(), False),
    ("fetched_at", TimestampType(), True),
    ("request_key", StringType(), True),
    ("status", IntegerType(), True),
    ("reason", StringType(), False),
    ("snapshot_date", DateType(), True),
)

# Which landed records the facts already hold: ``record_id`` is the response id, or a hash of a
# reading that has none, and ``snapshot_date`` the day of its run.
WAREHOUSE["loaded"] = _s(
    ("feed", StringType(), False),
    ("record_id", LongType(), False),
    ("snapshot_date", DateType(), False),
)

PARTITION_COLUMN = {name: "snapshot_date" for name in WAREHOUSE if name.endswith("_fact") or name in ("quarantine", "loaded")}
PARTITION_COLUMN["raw_prices"] = "observed_date"

FACT_KEYS = {
    "quarantine": ("table_name", "response_id"),
    "loaded": ("feed", "record_id", "snapshot_date"),
    "dim_time": ("date",),
    "dim_protocol": ("protocol_name",),
    "dim_asset": ("asset_symbol",),
    "tvl_fact": ("protocol_name", "snapshot_date", "address", "asset_symbol"),
    "price_fact": ("asset_symbol", "snapshot_date"),
    "apy_fact": ("protocol_name", "asset_symbol", "snapshot_date", "pool_name"),
    "wallet_fact": ("protocol_name", "asset_symbol", "snapshot_date", "wallet_address"),
    "risk_fact": ("protocol_name", "snapshot_date", "metric_name"),
}
