"""Queries over the landed feeds: scans, rejects and landing reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tvlforge.operators import holders as H
from tvlforge.operators import monitoring as M
from tvlforge.operators import prices as P
from tvlforge.operators import validation
from tvlforge.operators import valuation as V
from tvlforge.plans.common import feeds, inputs
from tvlforge.plans.reference import HOLDERS, POOL_ENTRIES, PRICE_QUOTES, SCALED_VALUE, TVL_VALUES, UTXO_AMOUNTS, with_steps
from tvlforge.sinks.warehouse import Warehouse, run_warehouse
from tvlforge.sources import feeds as S


def _quarantined(spark: SparkSession, label: str, table: str, responses: DataFrame, warehouse: Warehouse | None) -> None:
    wh = warehouse or run_warehouse(spark, label)
    wh.quarantine(S.response_rejects({table: responses}))


def price_feed_scan(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """One quote per usable price response and coin (tracked or not); unusable responses go to quarantine."""
    i = inputs(spark, data_dir)
    _quarantined(spark, "price_feed_scan", "price_responses", i.price_responses, warehouse)
    return S.price_quotes(i.price_responses)


def protocol_tvl_scan(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """One typed TVL value per usable protocol-total response; unusable responses go to quarantine."""
    i = inputs(spark, data_dir)
    _quarantined(spark, "protocol_tvl_scan", "tvl_responses", i.tvl_responses, warehouse)
    return S.protocol_tvl_values(i.tvl_responses)


def holder_pages_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holders per run and unit, read from page 1 up to the first missing, bad or empty page."""
    return S.holder_entries(inputs(spark, data_dir).holder_responses)


def utxo_scan(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """One row per amount of every usable UTxO response, with positions; unusable responses go to quarantine."""
    i = inputs(spark, data_dir)
    _quarantined(spark, "utxo_scan", "utxo_responses", i.utxo_responses, warehouse)
    return S.utxo_amounts(i.utxo_responses)


def pool_list_scan(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Pool addresses in feed order from usable pool-list responses; unusable responses go to quarantine."""
    i = inputs(spark, data_dir)
    _quarantined(spark, "pool_list_scan", "pool_responses", i.pool_responses, warehouse)
    return S.pool_list_entries(i.pool_responses)


def response_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine list of unusable landed responses, with the reason."""
    return S.response_rejects(feeds(inputs(spark, data_dir)))


def duplicate_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing records that arrived more than once."""
    return S.duplicate_landings(feeds(inputs(spark, data_dir)))


def late_landings(spark: SparkSession, data_dir: str, max_lag_seconds: int = 3600) -> DataFrame:
    """Responses that landed more than ``max_lag_seconds`` after their run."""
    return S.late_landings(feeds(inputs(spark, data_dir)), max_lag_seconds)


def feed_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily health of each landed feed."""
    return S.feed_health_daily(feeds(inputs(spark, data_dir)))


def distinct_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct holders of each debt unit per run, with the truncation flag."""
    return H.distinct_holders(inputs(spark, data_dir).holder_responses)


def approx_distinct_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct holders of each unit per day."""
    return H.approx_daily_holders(inputs(spark, data_dir).holder_responses)


def pool_discovery_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pools named and newly named per DEX protocol and day."""
    return H.pool_discovery(inputs(spark, data_dir).pool_responses)


def holder_utxo_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTxO responses of addresses that the same run found holding a unit."""
    i = inputs(spark, data_dir)
    return V.holder_utxo_responses(i.utxo_responses, i.holder_responses)


def collateral_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTxO amounts without any registry debt unit."""
    i = inputs(spark, data_dir)
    return V.collateral_filter(i.utxo_responses, i.protocol_registry)


def collateral_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every UTxO amount in USD at its run's ADA price."""
    i = inputs(spark, data_dir)
    return V.collateral_valuation(i.utxo_responses, i.price_responses, i.token_registry)


def run_price_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ADA price each UTxO run is valued at."""
    i = inputs(spark, data_dir)
    return P.run_prices(i.utxo_responses, i.price_responses, i.token_registry)


def tracked_quotes_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes of tracked tokens, named by symbol."""
    i = inputs(spark, data_dir)
    return P.tracked_quotes(i.price_responses, i.token_registry)


def token_metadata_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracked quotes with policy id and hex name."""
    i = inputs(spark, data_dir)
    return P.token_metadata(i.price_responses, i.token_registry)


def missing_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracked tokens without a usable quote, per price poll."""
    i = inputs(spark, data_dir)
    return P.missing_quotes(i.price_responses, i.token_registry)


# --------------------------------------------------------------------------- reference SQL (DuckDB)


PRICE_FEED_SCAN_SQL = with_steps(PRICE_QUOTES) + "SELECT response_id, fetched_at, coin_id, price_usd FROM price_quotes"

PROTOCOL_TVL_SCAN_SQL = with_steps(TVL_VALUES) + "SELECT response_id, fetched_at, feed_id, tvl_usd FROM tvl_values"

HOLDER_PAGES_SCAN_SQL = with_steps(HOLDERS) + "SELECT fetched_at, unit, address, first_page, quantity FROM holder_entries"

UTXO_SCAN_SQL = with_steps(UTXO_AMOUNTS) + (
    "SELECT response_id, fetched_at, address, page, output_pos, tx_hash, output_index, amount_pos, unit, quantity FROM utxo_amounts"
)

POOL_LIST_SCAN_SQL = with_steps(POOL_ENTRIES) + "SELECT response_id, fetched_at, protocol_key, position, pool_address FROM pool_entries"

_SHAPES = {
    "price_responses": "json_type(body) = 'OBJECT' AND coalesce(list_bool_and(list_transform(map_values(from_json(body, '\"MAP(VARCHAR, JSON)\"')), lambda v: json_type(v) = 'OBJECT')), true)",
    "tvl_responses": None,
    "holder_responses": "json_type(body) = 'ARRAY' AND coalesce(list_bool_and(list_transform(from_json(body, '[\"JSON\"]'), lambda x: json_type(x) = 'OBJECT')), true)",
    "pool_responses": "json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.data') = 'ARRAY', false) AND coalesce(list_bool_and(list_transform(from_json(json_extract(body, '$.data'), '[\"JSON\"]'), lambda x: json_type(x) = 'OBJECT')), true)",
    "utxo_responses": "json_type(body) = 'ARRAY' AND coalesce(list_bool_and(list_transform(from_json(body, '[\"JSON\"]'), lambda o: json_type(o) = 'OBJECT' AND coalesce(json_type(o, '$.amount') = 'ARRAY', false))), true)",
}
_NUMBER_BODY = r"regexp_full_match(body, '[ \t\n\r]*-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?[ \t\n\r]*') AND TRY_CAST(regexp_extract(body, '(-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?)', 1) AS DECIMAL(38, 8)) IS NOT NULL"


def _shape_ok_sql(table: str) -> str:
    shape = _SHAPES[table]
    if shape is None:
        return f"coalesce({_NUMBER_BODY}, false)"
    return f"CASE WHEN json_valid(body) THEN coalesce({shape}, false) ELSE false END"


def _classified_sql(table: str) -> str:
    return (
        f"SELECT DISTINCT '{table}' AS table_name, response_id, fetched_at, landed_at, request_key, status, "
        f"CASE WHEN status <> 200 THEN 'status' WHEN NOT ({_shape_ok_sql(table)}) THEN 'body' END AS reason FROM {table}"
    )


_FEEDS = ["price_responses", "tvl_responses", "holder_responses", "pool_responses", "utxo_responses"]

RESPONSE_REJECTS_SQL = (
    "SELECT table_name, response_id, fetched_at, request_key, status, reason FROM ("
    + " UNION ALL ".join(_classified_sql(t) for t in _FEEDS)
    + ") WHERE reason IS NOT NULL"
)

DUPLICATE_LANDINGS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, response_id, count(*) AS copies FROM {t} GROUP BY response_id HAVING count(*) > 1" for t in _FEEDS
)

LATE_LANDINGS_SQL = " UNION ALL ".join(
    f"SELECT DISTINCT '{t}' AS table_name, response_id, fetched_at, landed_at, "
    f"floor((epoch_us(landed_at) - epoch_us(fetched_at)) / 1000000)::BIGINT AS lag_seconds FROM {t} "
    f"WHERE epoch_us(landed_at) - epoch_us(fetched_at) > 3600000000"
    for t in _FEEDS
)

FEED_HEALTH_DAILY_SQL = (
    "WITH ids AS ("
    + " UNION ALL ".join(
        f"SELECT table_name, response_id, any_value(fetched_at) AS fetched_at, any_value(landed_at) AS landed_at, "
        f"any_value(status) AS status, any_value(reason) AS reason, count(*) AS copies FROM "
        f"(SELECT '{t}' AS table_name, response_id, fetched_at, landed_at, status, "
        f"CASE WHEN status <> 200 THEN 'status' WHEN NOT ({_shape_ok_sql(t)}) THEN 'body' END AS reason FROM {t}) "
        f"GROUP BY table_name, response_id"
        for t in _FEEDS
    )
    + ") SELECT table_name, (fetched_at AT TIME ZONE 'UTC')::DATE AS day, count(*) AS responses, "
    "count(*) FILTER (WHERE status <> 200) AS failed, count(*) FILTER (WHERE reason = 'body') AS bad_body, "
    "sum(copies - 1)::BIGINT AS replays, "
    "count(*) FILTER (WHERE epoch_us(landed_at) - epoch_us(fetched_at) > 3600000000) AS late "
    "FROM ids GROUP BY table_name, day"
)

DISTINCT_HOLDERS_SQL = with_steps(HOLDERS) + (
    "SELECT b.fetched_at, b.unit, coalesce(c.n, 0)::BIGINT AS holders, b.truncated FROM holder_bounds b "
    "LEFT JOIN (SELECT fetched_at, unit, count(*) AS n FROM holder_entries GROUP BY ALL) c USING (fetched_at, unit)"
)

APPROX_DISTINCT_HOLDERS_SQL = with_steps(HOLDERS) + (
    "SELECT unit, (fetched_at AT TIME ZONE 'UTC')::DATE AS day, count(DISTINCT address)::BIGINT AS holders_estimate "
    "FROM holder_entries GROUP BY ALL"
)

POOL_DISCOVERY_HISTORY_SQL = with_steps(POOL_ENTRIES) + """
, days AS (SELECT DISTINCT request_key AS protocol_key, (fetched_at AT TIME ZONE 'UTC')::DATE AS day FROM pool_ok),
daily AS (
    SELECT DISTINCT protocol_key, (fetched_at AT TIME ZONE 'UTC')::DATE AS day, pool_address
    FROM pool_entries WHERE pool_address IS NOT NULL
),
firsts AS (SELECT protocol_key, pool_address, min(day) AS first_day FROM daily GROUP BY ALL)
SELECT d.protocol_key, d.day,
       (SELECT count(*) FROM daily x WHERE x.protocol_key = d.protocol_key AND x.day = d.day)::BIGINT AS pools,
       (SELECT count(*) FROM daily x JOIN firsts f USING (protocol_key, pool_address)
         WHERE x.protocol_key = d.protocol_key AND x.day = d.day AND f.first_day = d.day)::BIGINT AS new_pools
FROM days d
"""

HOLDER_UTXO_JOIN_SQL = with_steps(HOLDERS) + """
, utxo_usable AS (
    SELECT DISTINCT response_id, fetched_at, request_key AS address, page FROM utxo_responses
    WHERE status = 200 AND CASE WHEN json_valid(body) THEN coalesce(""" + _SHAPES["utxo_responses"] + """, false) ELSE false END
)
SELECT u.response_id, u.fetched_at, u.address, u.page, h.unit
FROM utxo_usable u JOIN (SELECT DISTINCT fetched_at, unit, address FROM holder_entries) h
  ON h.fetched_at = u.fetched_at AND h.address = u.address
"""

COLLATERAL_FILTER_SQL = with_steps(UTXO_AMOUNTS) + """
SELECT response_id, output_pos, amount_pos, address, unit, quantity FROM utxo_amounts
WHERE unit IS NULL OR unit NOT IN (SELECT debt_unit FROM protocol_registry WHERE debt_unit IS NOT NULL)
"""

COLLATERAL_VALUATION_SQL = with_steps(UTXO_AMOUNTS, PRICE_QUOTES) + f"""
SELECT a.response_id, a.output_pos, a.amount_pos, a.fetched_at, a.unit,
       CAST(CASE WHEN coalesce(a.unit = 'lovelace', false) THEN {SCALED_VALUE.format(q="a.quantity", d="6", p="coalesce(p.ada_price_usd, 0)")}
            ELSE CAST(a.quantity AS DECIMAL(38, 8)) END AS DECIMAL(38, 8)) AS value_usd,
       (coalesce(a.unit = 'lovelace', false) AND p.ada_price_usd IS NOT NULL) AS priced
FROM utxo_amounts a LEFT JOIN ada_price p USING (fetched_at)
"""

RUN_PRICE_JOIN_SQL = with_steps(PRICE_QUOTES) + """
SELECT r.fetched_at, CAST(coalesce(p.ada_price_usd, 0) AS DECIMAL(20, 8)) AS ada_price_usd, p.ada_price_usd IS NOT NULL AS priced
FROM (SELECT DISTINCT fetched_at FROM utxo_responses) r LEFT JOIN ada_price p USING (fetched_at)
"""

TRACKED_QUOTES_JOIN_SQL = with_steps(PRICE_QUOTES) + "SELECT fetched_at, asset_symbol, coin_id, price_usd FROM tracked_quotes"

TOKEN_METADATA_JOIN_SQL = with_steps(PRICE_QUOTES) + """
SELECT q.fetched_at, q.asset_symbol, q.coin_id, q.price_usd, t.policy_id, t.asset_name_hex
FROM tracked_quotes q JOIN token_registry t USING (asset_symbol)
"""

MISSING_QUOTES_SQL = with_steps(PRICE_QUOTES) + """
SELECT r.fetched_at, t.asset_symbol, t.coin_id
FROM (SELECT DISTINCT fetched_at FROM price_responses) r, tracked t
WHERE NOT EXISTS (SELECT 1 FROM price_quotes q WHERE q.fetched_at = r.fetched_at AND q.coin_id = t.coin_id AND q.price_usd IS NOT NULL)
"""


def landing_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing lag percentiles per feed and day, to size the streaming lateness budget."""
    return S.landing_lag_percentiles(feeds(inputs(spark, data_dir)))


def holder_churn_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holders of each debt unit gained and lost from one day with holders to the next."""
    return H.holder_churn(inputs(spark, data_dir).holder_responses)


HOLDER_CHURN_DAILY_SQL = with_steps(HOLDERS) + """,
daily AS (SELECT DISTINCT unit, (fetched_at AT TIME ZONE 'UTC')::DATE AS day, address FROM holder_entries),
days AS (
    SELECT unit, day, count(*) AS holders, lag(day) OVER (PARTITION BY unit ORDER BY day) AS previous_day
    FROM daily GROUP BY unit, day
)
SELECT d.unit, d.day, d.holders::BIGINT AS holders, d.previous_day,
       CASE WHEN d.previous_day IS NOT NULL THEN (
           SELECT count(*) FROM daily t WHERE t.unit = d.unit AND t.day = d.day
             AND NOT EXISTS (SELECT 1 FROM daily p WHERE p.unit = d.unit AND p.day = d.previous_day AND p.address = t.address)
       ) END::BIGINT AS new_holders,
       CASE WHEN d.previous_day IS NOT NULL THEN (
           SELECT count(*) FROM daily p WHERE p.unit = d.unit AND p.day = d.previous_day
             AND NOT EXISTS (SELECT 1 FROM daily t WHERE t.unit = d.unit AND t.day = d.day AND t.address = p.address)
       ) END::BIGINT AS gone_holders
FROM days d
"""


def price_candles_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open, high, low and close price of each tracked token per day, for the price chart."""
    i = inputs(spark, data_dir)
    return M.price_candles(i.price_responses, i.token_registry)


PRICE_CANDLES_DAILY_SQL = with_steps(PRICE_QUOTES) + """
SELECT asset_symbol, (fetched_at AT TIME ZONE 'UTC')::DATE AS snapshot_date, first(price_usd ORDER BY fetched_at, response_id) AS open_usd,
       max(price_usd) AS high_usd, min(price_usd) AS low_usd, last(price_usd ORDER BY fetched_at, response_id) AS close_usd, count(*) AS quotes
FROM tracked_quotes GROUP BY 1, 2
"""


def feed_value_jumps(spark: SparkSession, data_dir: str, threshold: float = 50) -> DataFrame:
    """Quotes and protocol totals that jump by more than ``threshold`` percent from the reading before them."""
    i = inputs(spark, data_dir)
    return M.value_jumps(i.price_responses, i.tvl_responses, i.token_registry, threshold)


FEED_VALUE_JUMPS_SQL = with_steps(PRICE_QUOTES, TVL_VALUES) + """
, readings AS (
    SELECT 'price' AS kind, asset_symbol AS series, response_id, fetched_at, price_usd::DECIMAL(38, 8) AS value FROM tracked_quotes
    UNION ALL SELECT 'tvl', feed_id, response_id, fetched_at, tvl_usd FROM tvl_values
),
pairs AS (
    SELECT *, lag(value) OVER (PARTITION BY kind, series ORDER BY fetched_at, response_id) AS previous_value FROM readings
)
SELECT kind, series, response_id, fetched_at, value, previous_value,
       CASE WHEN previous_value <> 0 THEN 100 * (value::DOUBLE - previous_value::DOUBLE) / abs(previous_value::DOUBLE) END AS change_pct
FROM pairs WHERE abs(value - previous_value) + abs(value - previous_value) > abs(previous_value)
"""


def feed_value_validation(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Values of every feed per day, and how many are missing, malformed, negative or too large to store.

    The ``faulty_values`` report of the warehouse has each of them with its source record.
    """
    i = inputs(spark, data_dir)
    wh = warehouse or run_warehouse(spark, "feed_value_validation")
    checked = validation.checked_values(feeds(i), i.lending_rates, i.pool_values).checkpoint()
    wh.save_report("faulty_values", validation.faulty_values(checked))
    return validation.daily_fault_counts(checked)
