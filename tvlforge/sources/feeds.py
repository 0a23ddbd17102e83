"""Landed feed responses: shape checks, scans, rejects and landing reports.

Every landed response shares one envelope (response_id, fetched_at,
landed_at, request_key, page, status, body).  A *run* is one poll and is
identified by ``fetched_at``.  Landing records may be replayed, so rows with
the same ``response_id`` are copies and count once.

Bodies are parsed once, by way of a VARIANT, which keeps JSON types (so a quoted
number is not a number) and turns malformed text into null.  Parsing and shape
checks run where a row is read; copies are removed afterwards, on the parsed
values, so no body ever crosses a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tvlforge.functions.calendar import utc_date
from tvlforge.functions.numbers import integer_decimal, json_number_text, let, to_decimal
from tvlforge.schemas import MONEY, TVL

OK = 200


#: What the bodies of each feed hold.  A part of another JSON type becomes null; the TVL feed sends bare numbers.
BODIES = {
    "price_responses": "map<string, struct<usd: variant>>",
    "holder_responses": "array<struct<address: string, quantity: string>>",
    "pool_responses": "struct<data: array<struct<poolAddress: string>>>",
    "utxo_responses": "array<struct<tx_hash: string, output_index: int, amount: array<struct<unit: string, quantity: string>>>>",
}


def _all(items: Column, pred: Callable[[Column], Column]) -> Column:
    return F.coalesce(F.forall(items, pred), F.lit(False))


def is_number(v: Column) -> Column:
    t = F.schema_of_variant(v)
    return F.coalesce(t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL"), F.lit(False))


def parsed_body(table: str, body: Column | None = None) -> Column:
    """The body as the type that ``BODIES`` gives; null when it is not exactly one JSON value of that kind.

    The parser ignores what follows a value.  Inside an array, with a zero behind it, anything
    more than the one value breaks the array or moves the zero.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), F.col("body") if body is None else body, F.lit(",0]")))

    def value(w: Column) -> Column:
        single = (F.try_variant_get(w, "$[1]", "int") == 0) & F.try_variant_get(w, "$[2]", "variant").isNull()
        return F.when(single, F.try_variant_get(w, "$[0]", BODIES[table]))

    return let(wrapped, value)


def shape_ok(table: str, parsed: Column) -> Column:
    """True when a parsed body has the shape of ``table``'s feed: objects where the feed has objects, lists where it has lists."""
    if table == "price_responses":
        return _all(F.map_values(parsed), lambda quote: quote.isNotNull())
    if table == "holder_responses":
        return _all(parsed, lambda holder: holder.isNotNull())
    if table == "pool_responses":
        return _all(parsed["data"], lambda pool: pool.isNotNull())
    return _all(parsed, lambda output: output["amount"].isNotNull())


def classify(table: str, responses: DataFrame) -> DataFrame:
    """Add ``parsed`` (not for the number-only TVL feed), ``usable`` and ``reason``.

    ``reason`` is 'status' for a non-200 response, 'body' for a 200 response
    without the feed's shape, and null for a usable one.  To read usable bodies, explode
    ``usable_body()`` and drop nulls afterwards: a filter on ``usable`` would parse them again.
    """
    if table == "tvl_responses":
        df, good = responses, F.coalesce(to_decimal(json_number_text(F.col("body")), 38, 8).isNotNull(), F.lit(False))
    else:
        df, good = responses.withColumn("parsed", parsed_body(table)), shape_ok(table, F.col("parsed"))
    reason = F.when(F.col("status") != OK, F.lit("status")).when(~good, F.lit("body"))
    return df.withColumn("reason", reason).withColumn("usable", F.col("reason").isNull())


def usable_body() -> Column:
    return F.when(F.col("usable"), F.col("parsed"))


# --------------------------------------------------------------------------- scans


def price_quotes(price_responses: DataFrame) -> DataFrame:
    """One row per usable price response and coin: response_id, fetched_at, coin_id, price_usd.

    ``price_usd`` is the ``usd`` member rounded half up to 8 places; null when
    it is null, absent, not a JSON number or too large for ``decimal(20,8)``.
    """
    classified = classify("price_responses", price_responses.where(F.col("status") == OK))
    entries = classified.select("response_id", "fetched_at", F.explode_outer(usable_body()).alias("coin_id", "quote"))
    usd = F.col("quote.usd")
    return entries.where("coin_id is not null").select(
        "response_id",
        "fetched_at",
        "coin_id",
        F.when(is_number(usd), F.try_variant_get(usd, "$", "decimal(20,8)")).cast(MONEY).alias("price_usd"),
    ).distinct()


def protocol_tvl_values(tvl_responses: DataFrame) -> DataFrame:
    """One row per usable protocol-total response: response_id, fetched_at, feed_id, tvl_usd."""
    df = tvl_responses.where(F.col("status") == OK).select("response_id", "fetched_at", "request_key", "body")
    value = to_decimal(json_number_text(F.col("body")), 38, 8)
    df = df.select("response_id", "fetched_at", F.col("request_key").alias("feed_id"), value.cast(TVL).alias("tvl_usd"))
    return df.where(F.col("tvl_usd").isNotNull()).distinct()


def usable_responses(table: str, responses: DataFrame) -> DataFrame:
    """One row per usable response of a feed: response_id, fetched_at, request_key, page."""
    df = responses.where(F.col("status") == OK).select("response_id", "fetched_at", "request_key", "page", "status", "body")
    return classify(table, df).where("usable").select("response_id", "fetched_at", "request_key", "page").distinct()


def pool_list_entries(pool_responses: DataFrame) -> DataFrame:
    """One row per usable pool-list response and array element, with its 0-based position."""
    df = classify("pool_responses", pool_responses.where(F.col("status") == OK))
    entries = df.select("response_id", "fetched_at", F.col("request_key").alias("protocol_key"), F.posexplode_outer(usable_body()["data"]).alias("position", "entry"))
    return entries.where("position is not null").select(
        "response_id", "fetched_at", "protocol_key", F.col("position").cast("int").alias("position"), F.col("entry.poolAddress").alias("pool_address")
    ).distinct()


def _exploded_utxos(utxo_responses: DataFrame) -> DataFrame:
    """Every landed response by output and amount; one without any, or an unusable one, leaves a row without positions."""
    envelope = ["response_id", "fetched_at", "address", "page", "status"]
    landed = utxo_responses.select(
        "response_id", "fetched_at", F.col("request_key").alias("address"), "page", "status", F.when(F.col("status") == OK, F.col("body")).alias("body")
    )
    outputs = classify("utxo_responses", landed).select(*envelope, "reason", F.posexplode_outer(usable_body()).alias("output_pos", "output"))
    amounts = outputs.select(*envelope, "reason", "output_pos", "output.tx_hash", "output.output_index", F.posexplode_outer("output.amount").alias("amount_pos", "amount"))
    return amounts.select(
        *envelope, "reason", "output_pos", "tx_hash", "output_index", "amount_pos", "amount.unit", integer_decimal(F.col("amount.quantity")).alias("quantity")
    )


def _landed_amounts(utxo_responses: DataFrame) -> DataFrame:
    """The rows of ``utxo_amounts``, with those of replayed copies."""
    return _exploded_utxos(utxo_responses).where("amount_pos is not null").drop("status", "reason")


def utxo_amounts(utxo_responses: DataFrame) -> DataFrame:
    """One row per usable UTxO response, output and amount.

    Columns: response_id, fetched_at, address, page, output_pos, tx_hash,
    output_index, amount_pos, unit, quantity (exact ``decimal(38,0)``, null
    when not an integer text).
    """
    return _landed_amounts(utxo_responses).distinct()


def utxo_quantities(utxo_responses: DataFrame) -> DataFrame:
    """``utxo_amounts`` without transaction columns, so that sums move less."""
    return _landed_amounts(utxo_responses).drop("tx_hash", "output_index").distinct()


def polled_holdings(utxo_responses: DataFrame) -> DataFrame:
    """What each run found at each address, and what it couldn't read, from one pass over the bodies.

    Columns: fetched_at, address, unit, quantity (the exact sum; null when no quantity is readable or
    38 digits don't hold it), amounts (how many readable ones), and for an unusable response its
    reason, status and response_id.  A usable response without amounts leaves a row without a unit.
    """
    amounts = _exploded_utxos(utxo_responses).drop("page", "tx_hash", "output_index").distinct()
    unusable = lambda c: F.when(F.col("reason").isNotNull(), F.col(c)).alias(c)
    keys = ["fetched_at", "address", "unit", "reason", unusable("status"), unusable("response_id")]
    return amounts.groupBy(*keys).agg(F.try_sum("quantity").alias("quantity"), F.count("quantity").alias("amounts"))


def held_units(polled: DataFrame) -> DataFrame:
    """The holdings in ``polled_holdings``: fetched_at, address, unit, quantity (null when 38 digits don't hold it)."""
    return polled.where("unit is not null and amounts > 0").select("fetched_at", "address", "unit", "quantity")


def unusable_polls(polled: DataFrame) -> DataFrame:
    """The unusable responses in ``polled_holdings``, as ``response_rejects`` lists them."""
    return polled.where("reason is not null").select(
        F.lit("utxo_responses").alias("table_name"), "response_id", "fetched_at", F.col("address").alias("request_key"), "status", "reason"
    )


def utxo_units(utxo_responses: DataFrame) -> DataFrame:
    """Every unit in usable UTxO responses, once."""
    return _landed_amounts(utxo_responses).select("unit").distinct()


# --------------------------------------------------------------------------- holder pages


def _holder_ranked(holder_responses: DataFrame) -> DataFrame:
    """Each holder response with ``rank``: 0 usable and non-empty, 1 usable empty array, 2 anything else."""
    df = holder_responses.select("response_id", "fetched_at", F.col("request_key").alias("unit"), "page", "status", "body")
    df = classify("holder_responses", df)
    rank = (
        F.when(~F.col("usable"), F.lit(2))
        .when(F.size("parsed") == 0, F.lit(1))
        .otherwise(F.lit(0))
    )
    return df.withColumn("rank", rank)


def holder_page_states(holder_responses: DataFrame) -> DataFrame:
    """One row per run, unit and page number: state 'good', 'empty' or 'bad'.

    A page with a usable non-empty response is good; otherwise one with a
    usable empty array is empty; anything else (non-200, not an array of
    objects) is bad.  Replayed copies need no removal: the minimum ignores them.
    """
    best = _holder_ranked(holder_responses).groupBy("fetched_at", "unit", "page").agg(F.min("rank").alias("rank"))
    return best.select(
        "fetched_at",
        "unit",
        "page",
        F.element_at(F.array(F.lit("good"), F.lit("empty"), F.lit("bad")), F.col("rank") + 1).alias("state"),
    )


def holder_read_bounds(states: DataFrame) -> DataFrame:
    """Per run and unit: ``stop_page`` (first page not read) and ``truncated``.

    Reading stops before the first page number that is missing, bad or empty;
    it is truncated unless it stopped at an empty page.
    """
    pages = states.where(F.col("page") >= 1)
    present = pages.select("fetched_at", "unit", "page")
    candidates = present.select("fetched_at", "unit", (F.col("page") + 1).alias("page")).unionByName(
        present.select("fetched_at", "unit", F.lit(1).alias("page"))
    )
    missing = (
        candidates.join(present, ["fetched_at", "unit", "page"], "left_anti")
        .groupBy("fetched_at", "unit")
        .agg(F.min("page").alias("first_missing"))
    )
    stops = (
        pages.where(F.col("state") != "good")
        .groupBy("fetched_at", "unit")
        .agg(F.min_by("state", "page").alias("stop_state"), F.min("page").alias("first_stop"))
    )
    runs = states.select("fetched_at", "unit").distinct()
    b = runs.join(missing, ["fetched_at", "unit"], "left").join(stops, ["fetched_at", "unit"], "left")
    first_missing = F.coalesce(F.col("first_missing"), F.lit(1))
    stop = F.least(first_missing, F.coalesce(F.col("first_stop"), first_missing))
    at_empty = F.col("first_stop").isNotNull() & (F.col("first_stop") < first_missing) & (F.col("stop_state") == "empty")
    return b.select("fetched_at", "unit", stop.alias("stop_page"), (~at_empty).alias("truncated"))


def holder_entries(holder_responses: DataFrame) -> DataFrame:
    """Holders on the read pages, one row per run, unit and distinct address.

    Columns: fetched_at, unit, address, first_page (lowest page it is on) and
    quantity (exact integer from that page, first position on it).  Replayed
    copies of a page list the same holders and disappear in the per-address
    minimum.
    """
    ranked = _holder_ranked(holder_responses)
    entries = (
        ranked.select("fetched_at", "unit", "page", F.posexplode_outer(F.when(F.col("rank") == 0, F.col("parsed"))).alias("pos", "holder"))
        .select(
            "fetched_at",
            "unit",
            "page",
            # (page, position) packed into one long keeps the aggregation buffers fixed-width.
            (F.col("page").cast("long") * F.lit(1 << 31) + F.col("pos")).alias("at"),
            F.col("holder.address").alias("address"),
            integer_decimal(F.col("holder.quantity")).alias("quantity"),
        )
        .where(F.col("address").isNotNull())
    )
    holders = entries.groupBy("fetched_at", "unit", "address").agg(
        F.min("page").cast("int").alias("first_page"), F.min_by("quantity", "at").alias("quantity")
    )
    # Every page before the stop is read, so a holder counts when the first page naming it is.
    bounds = holder_read_bounds(holder_page_states(holder_responses))
    read = holders.join(bounds, ["fetched_at", "unit"]).where(F.col("first_page") < F.col("stop_page"))
    return read.select("fetched_at", "unit", "address", "first_page", "quantity")


# --------------------------------------------------------------------------- reports


def _classified_ids(table: str, df: DataFrame) -> DataFrame:
    """Per response_id of one table: copies, envelope columns and reason (narrow; bodies stay map-side)."""
    c = classify(table, df.select("response_id", "fetched_at", "landed_at", "request_key", "status", "body"))
    # Copies agree on every column, so grouping on all of them keeps one row per id with a fixed-width count buffer.
    return c.groupBy("response_id", "fetched_at", "landed_at", "request_key", "status", "reason").agg(
        F.count(F.lit(1)).alias("copies")
    ).withColumn("table_name", F.lit(table))


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def response_rejects(feeds: dict[str, DataFrame]) -> DataFrame:
    """Unusable landed responses, one row per table and response_id, with the reason."""
    frames = []
    for table, df in feeds.items():
        c = classify(table, df.select("response_id", "fetched_at", "request_key", "status", "body")).where(~F.col("usable"))
        c = c.select(F.lit(table).alias("table_name"), "response_id", "fetched_at", "request_key", "status", "reason")
        frames.append(c.distinct())
    return _union(frames)


def duplicate_landings(feeds: dict[str, DataFrame]) -> DataFrame:
    """Landing records present more than once: table_name, response_id, copies."""
    frames = [
        df.groupBy("response_id").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
        .select(F.lit(t).alias("table_name"), "response_id", "copies")
        for t, df in feeds.items()
    ]
    return _union(frames)


def late_landings(feeds: dict[str, DataFrame], max_lag_seconds: int = 3600) -> DataFrame:
    """Responses whose landed_at is more than ``max_lag_seconds`` after fetched_at."""
    lag_us = F.unix_micros("landed_at") - F.unix_micros("fetched_at")
    frames = []
    for t, df in feeds.items():
        late = df.select("response_id", "fetched_at", "landed_at").where(lag_us > F.lit(max_lag_seconds * 1_000_000))
        frames.append(
            late.distinct().select(
                F.lit(t).alias("table_name"),
                "response_id",
                "fetched_at",
                "landed_at",
                F.floor(lag_us / F.lit(1_000_000)).cast("bigint").alias("lag_seconds"),
            )
        )
    return _union(frames)


def feed_health_daily(feeds: dict[str, DataFrame], late_after_seconds: int = 3600) -> DataFrame:
    """Per table and UTC day of the run: responses, failed, bad_body, replays and late landings."""
    frames = []
    for t, df in feeds.items():
        ids = _classified_ids(t, df)
        lag_us = F.unix_micros("landed_at") - F.unix_micros("fetched_at")
        frames.append(
            ids.groupBy("table_name", utc_date(F.col("fetched_at")).alias("day")).agg(
                F.count(F.lit(1)).alias("responses"),
                F.count(F.when(F.col("status") != OK, 1)).alias("failed"),
                F.count(F.when(F.col("reason") == "body", 1)).alias("bad_body"),
                F.sum(F.col("copies") - 1).cast("bigint").alias("replays"),
                F.count(F.when(lag_us > F.lit(late_after_seconds * 1_000_000), 1)).alias("late"),
            )
        )
    return _union(frames)


def landing_lag_percentiles(feeds: dict[str, DataFrame], accuracy: int = 10_000) -> DataFrame:
    """Per table and UTC day of the run: responses and the 50th, 90th and 99th percentile landing lag in seconds.

    Percentiles come from Spark's mergeable quantile sketch (relative rank
    error about 1/accuracy), so a feed with many responses a day is never
    gathered into one task.  Each response counts once.
    """
    frames = []
    for t, df in feeds.items():
        ids = df.select("response_id", "fetched_at", "landed_at").distinct()
        lag = (F.unix_micros("landed_at") - F.unix_micros("fetched_at")) / F.lit(1_000_000.0)
        q = F.percentile_approx(lag, [0.5, 0.9, 0.99], accuracy)
        frames.append(
            ids.groupBy(F.lit(t).alias("table_name"), utc_date(F.col("fetched_at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("responses"), q.alias("q"))
            .select(
                "table_name",
                "day",
                "responses",
                F.col("q")[0].alias("p50_lag_seconds"),
                F.col("q")[1].alias("p90_lag_seconds"),
                F.col("q")[2].alias("p99_lag_seconds"),
            )
        )
    return _union(frames)
