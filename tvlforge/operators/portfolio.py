"""What single addresses hold over time: balance moves of debt-token holders, and portfolios at each day's prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tvlforge.functions.calendar import utc_date
from tvlforge.functions.numbers import exact_usd, let, scaled_usd, usd
from tvlforge.operators.market import token_decimals
from tvlforge.operators.ordering import with_position
from tvlforge.operators.registry import unit_symbols
from tvlforge.operators.valuation import debt_units
from tvlforge.schemas import QUANTITY, TVL
from tvlforge.sources.feeds import holder_entries, holder_page_states, holder_read_bounds


def none() -> Column:
    """A quantity of 0."""
    return F.lit(0).cast(QUANTITY)


def complete_holder_days(holder_responses: DataFrame, protocol_registry: DataFrame) -> DataFrame:
    """Per CDP protocol and day its earliest run whose holder list was read to the end, with the days before and after.

    Columns: protocol_name, unit, snapshot_date, fetched_at, previous_date, next_date.
    """
    complete = holder_read_bounds(holder_page_states(holder_responses)).where("not truncated")
    runs = complete.join(debt_units(protocol_registry).withColumnRenamed("debt_unit", "unit"), "unit")
    days = runs.groupBy("protocol_name", "unit", utc_date(F.col("fetched_at")).alias("snapshot_date")).agg(F.min("fetched_at").alias("fetched_at"))
    order = Window.partitionBy("protocol_name").orderBy("snapshot_date")
    return days.select("*", F.lag("snapshot_date").over(order).alias("previous_date"), F.lead("snapshot_date").over(order).alias("next_date"))


def holder_moves(
    holder_responses: DataFrame, protocol_registry: DataFrame, token_registry: DataFrame, daily_prices: DataFrame
) -> DataFrame:
    """Holders whose balance of a debt token differs from the last day with a complete holder list, largest moves first.

    An address that isn't listed holds 0.  One listed without a readable quantity on either day gives
    no row.  ``change_usd`` is null without a price of that day, or where it needs more than 38 digits.
    """
    days = complete_holder_days(holder_responses, protocol_registry).checkpoint()
    listed = holder_entries(holder_responses).join(days, ["fetched_at", "unit"])
    unread = F.col("quantity").isNull()
    # Each balance counts as the new one on its own day and as the old one on the next.
    sides = F.array(
        F.struct(F.col("snapshot_date").alias("day"), none().alias("old"), F.col("quantity").alias("new"), unread.alias("unread")),
        F.struct(F.col("next_date").alias("day"), F.col("quantity").alias("old"), none().alias("new"), unread.alias("unread")),
    )
    both = listed.select("protocol_name", F.col("address").alias("wallet_address"), F.inline(sides)).where("day is not null")
    both = both.groupBy("protocol_name", "day", "wallet_address").agg(
        F.sum("old").cast(QUANTITY).alias("previous_quantity"), F.sum("new").cast(QUANTITY).alias("quantity"), F.max("unread").alias("unread")
    )
    moved = both.where("not unread and previous_quantity != quantity").withColumnRenamed("day", "snapshot_date")
    moved = moved.join(days.select("protocol_name", "unit", "snapshot_date", "previous_date").where("previous_date is not null"), ["protocol_name", "snapshot_date"])

    tokens = unit_symbols(token_registry).join(token_decimals(token_registry), "asset_symbol")
    prices = daily_prices.select("asset_symbol", "snapshot_date", "price_usd")
    rows = moved.join(tokens, "unit", "left").join(prices, ["asset_symbol", "snapshot_date"], "left")
    change = F.try_subtract("quantity", "previous_quantity").cast(QUANTITY)
    size = F.try_subtract(F.greatest("quantity", "previous_quantity"), F.least("quantity", "previous_quantity")).cast(QUANTITY)
    rows = rows.select(
        "protocol_name", "snapshot_date", "wallet_address", "previous_date", "previous_quantity", "quantity",
        scaled_usd(change, F.col("decimals"), F.col("price_usd")).cast(TVL).alias("change_usd"), size.alias("size"),
    )
    # Positions over all days, counted from each day's first, so that no day has to fit into one task.
    keys = ["protocol_name", "snapshot_date"]
    placed = with_position(rows, [F.col(keys[0]), F.col(keys[1]), F.col("size").desc_nulls_first(), F.col("wallet_address")])
    first = placed.groupBy(*keys).agg(F.min("position").alias("first"))
    return placed.join(first, keys).select(*rows.drop("size").columns, (F.col("position") - F.col("first") + 1).cast("int").alias("rank"))


def prices_by_day(daily_prices: DataFrame, last_day: Column) -> DataFrame:
    """``day, prices``: for every day up to ``last_day`` each token's newest price by then, as a map from its symbol."""
    after = F.lead("snapshot_date").over(Window.partitionBy("asset_symbol").orderBy("snapshot_date"))
    spans = daily_prices.select("asset_symbol", "price_usd", F.col("snapshot_date").alias("low"), F.least(F.date_sub(after, 1), last_day).alias("high"))
    days = spans.where("low <= high").select("asset_symbol", "price_usd", F.explode(F.sequence("low", "high")).alias("day"))
    return days.groupBy("day").agg(F.map_from_entries(F.collect_list(F.struct("asset_symbol", "price_usd"))).alias("prices"))


def address_snapshots(polled: DataFrame, token_registry: DataFrame, last_day: Column) -> DataFrame:
    """The last usable poll of each address and day, valid until the day before the next one.

    Columns: address, polled_at, low and high (days), unknown (how many held units no registry token
    has) and held (symbol, decimals and quantity of the registry tokens held, so no longer than the
    registry).  ``polled`` comes from ``polled_holdings``.
    """
    tokens = unit_symbols(token_registry).join(token_decimals(token_registry), "asset_symbol")
    rows = polled.where("reason is null").join(tokens, "unit", "left")
    is_held = F.col("unit").isNotNull() & (F.col("amounts") > 0) & F.coalesce(F.col("quantity") != 0, F.lit(True))
    known = F.col("asset_symbol").isNotNull()
    snapshots = rows.groupBy("address", "fetched_at").agg(
        F.count_if(is_held & ~known).alias("unknown"),
        F.collect_list(F.when(is_held & known, F.struct("asset_symbol", "decimals", "quantity"))).alias("held"),
    )
    last = snapshots.groupBy("address", utc_date(F.col("fetched_at")).alias("low")).agg(F.max_by(F.struct("fetched_at", "unknown", "held"), "fetched_at").alias("s"))
    after = F.lead("low").over(Window.partitionBy("address").orderBy("low"))
    return last.select("address", F.col("s.fetched_at").alias("polled_at"), "low", F.coalesce(F.date_sub(after, 1), last_day).alias("high"), "s.unknown", "s.held")


def portfolio_values(snapshots: DataFrame, prices: DataFrame) -> DataFrame:
    """One row per address and day: what its last known holdings were worth at that day's prices.

    A value that needs more than 38 digits is null.
    """
    days = snapshots.select("address", "polled_at", "unknown", "held", F.explode(F.sequence("low", "high")).alias("day")).join(prices, "day", "left")
    priced = F.transform("held", lambda h: F.struct(h["decimals"].alias("decimals"), h["quantity"].alias("quantity"), F.try_element_at("prices", h["asset_symbol"]).alias("price")))
    rows = days.withColumn("held", priced)
    worth = F.transform(F.filter("held", lambda h: h["price"].isNotNull()), lambda h: exact_usd(h["quantity"], h["decimals"], h["price"]))
    add = lambda a, w, part: F.try_add(a[part], w[part]).cast(QUANTITY).alias(part)
    total = F.aggregate(worth, F.struct(none().alias("units"), none().alias("rest")), lambda a, w: F.struct(add(a, w, "units"), add(a, w, "rest")))
    unpriced = F.col("unknown") + F.size(F.filter("held", lambda h: h["price"].isNull()))
    return rows.select("address", "day", "polled_at", let(total, lambda t: usd(t["units"], t["rest"])).cast(TVL).alias("value_usd"), unpriced.cast("long").alias("unpriced_units"))
