"""On-chain collateral: holder UTxOs, debt-token filter and USD valuation.

Bulky UTxO bodies never move: they are parsed where they are read, copies are
dropped on the parsed amounts, and amounts are summed per run, address and unit
before any join with owners or prices, so later shuffles carry one row per holding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tvlforge.functions.calendar import utc_date
from tvlforge.functions.numbers import lovelace_usd
from tvlforge.operators.prices import ada_price_per_run
from tvlforge.operators.registry import as_array, asset_of, unit_symbols
from tvlforge.schemas import MONEY, TVL
from tvlforge.sources.feeds import holder_entries, usable_responses, utxo_amounts, utxo_quantities

SOURCE = "Blockfrost/CoinGecko"


def debt_units(protocol_registry: DataFrame) -> DataFrame:
    """CDP protocols and their debt unit."""
    return protocol_registry.where(F.col("debt_unit").isNotNull()).select("protocol_name", "debt_unit")


def cdp_owners(holder_responses: DataFrame, protocol_registry: DataFrame) -> DataFrame:
    """Per run the holders of each CDP protocol's debt unit: fetched_at, address, protocol_name, debt_unit."""
    holders = holder_entries(holder_responses).select("fetched_at", "unit", "address")
    cdp = debt_units(protocol_registry)
    return holders.join(cdp, holders["unit"] == cdp["debt_unit"]).select("fetched_at", "address", "protocol_name", "debt_unit")


def holder_utxo_responses(utxo_responses: DataFrame, holder_responses: DataFrame) -> DataFrame:
    """Usable UTxO responses whose address held a unit in the same run: response_id, fetched_at, address, page, unit."""
    holders = holder_entries(holder_responses).select("fetched_at", "unit", "address")
    u = usable_responses("utxo_responses", utxo_responses).withColumnRenamed("request_key", "address")
    return u.join(holders, ["fetched_at", "address"]).select("response_id", "fetched_at", "address", "page", "unit")


def collateral_filter(utxo_responses: DataFrame, protocol_registry: DataFrame) -> DataFrame:
    """UTxO amounts whose unit is no registry debt unit."""
    amounts = utxo_amounts(utxo_responses)
    debt = debt_units(protocol_registry).select(F.col("debt_unit").alias("unit")).distinct()
    return amounts.join(debt, "unit", "left_anti").select(
        "response_id", "output_pos", "amount_pos", "address", "unit", "quantity"
    )


def value_amount(unit, quantity, ada_price, ada_priced):
    """USD value and ``priced`` flag of one amount (or one summed holding)."""
    is_ada = F.coalesce(unit == F.lit("lovelace"), F.lit(False))
    value = F.when(is_ada, lovelace_usd(quantity, ada_price)).otherwise(quantity.try_cast(TVL))
    return value.cast(TVL), (is_ada & ada_priced)


def collateral_valuation(utxo_responses: DataFrame, price_responses: DataFrame, token_registry: DataFrame) -> DataFrame:
    """Every UTxO amount valued in USD at its run's ADA price (null value when the quantity is not an integer)."""
    amounts = utxo_amounts(utxo_responses)
    prices = ada_price_per_run(price_responses, token_registry)
    a = amounts.join(prices, "fetched_at", "left")
    value, priced = value_amount(
        F.col("unit"), F.col("quantity"), F.coalesce(F.col("ada_price_usd"), F.lit(0)).cast(MONEY), F.col("ada_price_usd").isNotNull()
    )
    return a.select(
        "response_id", "output_pos", "amount_pos", "fetched_at", "unit", value.alias("value_usd"), priced.alias("priced")
    )


def holdings(amounts: DataFrame, combine: str = "sum") -> DataFrame:
    """Per run, address and unit the held quantity: the exact sum, or with ``combine='first'``
    the first amount in output order (page, output, amount position)."""
    a = amounts.where(F.col("quantity").isNotNull() & F.col("unit").isNotNull())
    g = a.groupBy("fetched_at", "address", "unit")
    if combine == "sum":
        return g.agg(F.try_sum("quantity").alias("quantity"))
    if combine == "first":
        at = F.col("page").cast("long") * F.lit(1 << 42) + F.col("output_pos").cast("long") * F.lit(1 << 21) + F.col("amount_pos")
        return g.agg(F.min_by("quantity", at).alias("quantity"))
    raise ValueError(combine)


def daily_tvl_rows(
    owned: DataFrame, price_responses: DataFrame, token_registry: DataFrame, extra_keys: tuple[str, ...] = (), carried: tuple[str, ...] = ()
) -> DataFrame:
    """Value per-run holdings (fetched_at, protocol_name, address, unit, quantity) and keep the day's earliest run.

    Returns protocol_name, snapshot_date, address, asset_symbol, tvl_usd, priced, data_source
    (plus ``extra_keys``, which also separate the groups, and columns ``carried`` from the chosen run).
    """
    prices = ada_price_per_run(price_responses, token_registry)
    units = unit_symbols(token_registry)
    v = owned.join(prices, "fetched_at", "left").join(units, "unit", "left")
    value, priced = value_amount(
        F.col("unit"), F.col("quantity"), F.coalesce(F.col("ada_price_usd"), F.lit(0)).cast(MONEY), F.col("ada_price_usd").isNotNull()
    )
    rows = v.select(
        "fetched_at",
        *extra_keys,
        *carried,
        "protocol_name",
        "address",
        asset_of(F.col("unit"), F.col("asset_symbol")).alias("asset_symbol"),
        value.alias("tvl_usd"),
        priced.alias("priced"),
    ).where(F.col("tvl_usd").isNotNull())
    keys = [*extra_keys, "protocol_name", utc_date(F.col("fetched_at")).alias("snapshot_date"), "address", "asset_symbol"]
    # One row per run and key, so the run time alone orders the candidates.
    first = rows.groupBy(*keys).agg(*[F.min_by(c, "fetched_at").alias(c) for c in ("tvl_usd", "priced", *carried)])
    return first.select(
        *extra_keys, "protocol_name", "snapshot_date", "address", "asset_symbol", "tvl_usd", "priced", *carried, F.lit(SOURCE).alias("data_source")
    )


def unstorable(held: DataFrame) -> DataFrame:
    """Holdings that no TVL row can show: their sum needs more than 38 digits, or its value as a placeholder does."""
    return held.where(F.col("quantity").isNull() | ((F.col("unit") != "lovelace") & F.col("quantity").try_cast(TVL).isNull()))


def cdp_tvl(
    holder_responses: DataFrame,
    utxo_responses: DataFrame,
    price_responses: DataFrame,
    token_registry: DataFrame,
    protocol_registry: DataFrame,
    combine: str = "sum",
    owners: DataFrame | None = None,
    held: DataFrame | None = None,
) -> DataFrame:
    """USD collateral per CDP holder address, asset and day (the day's earliest run wins).

    ``owners`` and ``held`` (per-run holdings) may be passed when a job already computed them.
    """
    owners = owners if owners is not None else cdp_owners(holder_responses, protocol_registry)
    held = held if held is not None else holdings(utxo_quantities(utxo_responses), combine)
    owned = held.join(owners, ["fetched_at", "address"]).where(F.col("unit") != F.col("debt_unit"))
    return daily_tvl_rows(owned.drop("debt_unit"), price_responses, token_registry)


def pool_addresses(pool_entries: DataFrame, protocol_registry: DataFrame) -> DataFrame:
    """Per run the distinct pool addresses each registry protocol's lists name: fetched_at, protocol_name, address."""
    reg = protocol_registry.select("protocol_name", F.lower("protocol_name").alias("protocol_key"))
    return (
        pool_entries.where(F.col("pool_address").isNotNull())
        .join(reg, "protocol_key")
        .select("fetched_at", "protocol_name", F.col("pool_address").alias("address"))
        .distinct()
    )


def dex_pool_tvl(
    pool_entries: DataFrame,
    utxo_responses: DataFrame,
    price_responses: DataFrame,
    token_registry: DataFrame,
    protocol_registry: DataFrame,
    pools: DataFrame | None = None,
    held: DataFrame | None = None,
) -> DataFrame:
    """USD value per DEX pool address, asset and day; no unit is dropped."""
    pools = pools if pools is not None else pool_addresses(pool_entries, protocol_registry)
    held = held if held is not None else holdings(utxo_quantities(utxo_responses))
    owned = held.join(pools, ["fetched_at", "address"])
    return daily_tvl_rows(owned, price_responses, token_registry)


CDP_PRODUCER = 1
DEX_PRODUCER = 2


def owned_holdings(
    held: DataFrame, holder_responses: DataFrame, pool_entries: DataFrame, protocol_registry: DataFrame
) -> DataFrame:
    """Per-run holdings of CDP positions (``producer`` 1, without the debt unit) and listed DEX pools (2)."""
    cdp = cdp_owners(holder_responses, protocol_registry).withColumn("producer", F.lit(CDP_PRODUCER))
    dex = (
        pool_addresses(pool_entries, protocol_registry)
        .withColumn("debt_unit", F.lit(None).cast("string"))
        .withColumn("producer", F.lit(DEX_PRODUCER))
    )
    owned = held.join(cdp.unionByName(dex), ["fetched_at", "address"])
    return owned.where(F.col("debt_unit").isNull() | (F.col("unit") != F.col("debt_unit"))).drop("debt_unit")


def onchain_tvl(
    holder_responses: DataFrame,
    pool_entries: DataFrame,
    utxo_responses: DataFrame,
    price_responses: DataFrame,
    token_registry: DataFrame,
    protocol_registry: DataFrame,
) -> DataFrame:
    """CDP and DEX pool TVL rows from one pass over the UTxO responses, tagged with ``producer`` (1 CDP, 2 DEX)."""
    held = holdings(utxo_quantities(utxo_responses))
    owned = owned_holdings(held, holder_responses, pool_entries, protocol_registry)
    return daily_tvl_rows(owned, price_responses, token_registry, ("producer",))


def undiscovered_pools(pool_responses: DataFrame, protocol_registry: DataFrame) -> DataFrame:
    """Runs and DEX protocols without a usable pool list: ``fetched_at, protocol_name``.

    DEX protocols are those that pool lists were ever asked for.  A usable list may be empty.
    """
    asked = pool_responses.select(F.col("request_key").alias("protocol_key")).distinct()
    dex = protocol_registry.withColumn("protocol_key", F.lower("protocol_name")).join(asked, "protocol_key", "left_semi")
    grid = pool_responses.select("fetched_at").distinct().select("fetched_at", F.explode(as_array(dex, "protocol_name", "protocol_key")).alias("dex"))
    usable = usable_responses("pool_responses", pool_responses).select("fetched_at", F.col("request_key").alias("protocol_key"))
    return grid.select("fetched_at", "dex.*").join(usable, ["fetched_at", "protocol_key"], "left_anti").select("fetched_at", "protocol_name")


def pool_tvl_with_fallback(
    held: DataFrame, pool_entries: DataFrame, undiscovered: DataFrame, tvl: DataFrame, price_responses: DataFrame,
    token_registry: DataFrame, protocol_registry: DataFrame,
) -> DataFrame:
    """DEX pool TVL where a run without a usable list values every address known by then, flagged ``from_known``.

    Known are the addresses of earlier usable lists and of stored TVL rows from days before the run.
    Holdings meet the known addresses by address, so a long list isn't copied to every failed run.
    """
    listed = pool_addresses(pool_entries, protocol_registry)
    stored = tvl.where((F.col("address") != "Overall") & F.col("address").isNotNull())
    seen = listed.select("protocol_name", "address", F.col("fetched_at").alias("run"), F.lit(None).cast("date").alias("day"))
    seen = seen.unionByName(stored.select("protocol_name", "address", F.lit(None).cast("timestamp").alias("run"), F.col("snapshot_date").alias("day")))
    known = seen.groupBy("protocol_name", "address").agg(F.min("run").alias("first_run"), F.min("day").alias("first_day"))
    rows = held.join(known, "address")
    rows = rows.join(listed.withColumn("listed", F.lit(True)), ["fetched_at", "protocol_name", "address"], "left")
    rows = rows.join(undiscovered.withColumn("from_known", F.lit(True)), ["fetched_at", "protocol_name"], "left")
    by_then = F.coalesce(F.col("first_run") < F.col("fetched_at"), F.lit(False)) | F.coalesce(F.col("first_day") < utc_date(F.col("fetched_at")), F.lit(False))
    rows = rows.where(F.col("listed") | (F.col("from_known") & by_then))
    rows = rows.select("fetched_at", "protocol_name", "address", "unit", "quantity", F.coalesce("from_known", F.lit(False)).alias("from_known"))
    return daily_tvl_rows(rows, price_responses, token_registry, carried=("from_known",))
