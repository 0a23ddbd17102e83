"""Reference SQL (DuckDB) building blocks over the input tables, registered as views under their names.

They restate each query's rules in plain SQL, independently of the Spark
plans, so tests can compare the two.  Each constant is a ``WITH`` list of
named steps; a query's reference SQL appends its final ``SELECT``.
"""

# Usable price responses (200, a JSON object whose values are objects) and their quotes.
PRICE_QUOTES = r"""
price_ok AS (
    SELECT DISTINCT response_id, fetched_at, landed_at, body
    FROM price_responses
    WHERE status = 200
      AND CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
          THEN coalesce(list_bool_and(list_transform(
                   map_values(from_json(body, '"MAP(VARCHAR, JSON)"')), lambda v: json_type(v) = 'OBJECT')), true)
          ELSE false END
),
price_quotes AS (
    SELECT response_id, fetched_at, landed_at, e.key AS coin_id,
           CASE WHEN json_type(e.value, '$.usd') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
                THEN TRY_CAST(json_extract(e.value, '$.usd')::VARCHAR AS DECIMAL(20, 8)) END AS price_usd
    FROM (SELECT response_id, fetched_at, landed_at, unnest(map_entries(from_json(body, '"MAP(VARCHAR, JSON)"'))) AS e FROM price_ok)
),
tracked AS (
    SELECT asset_symbol, coin_id FROM token_registry WHERE coin_id IS NOT NULL
),
tracked_quotes AS (
    SELECT q.response_id, q.fetched_at, q.landed_at, t.asset_symbol, q.coin_id, q.price_usd
    FROM price_quotes q JOIN tracked t ON t.coin_id = q.coin_id
    WHERE q.price_usd IS NOT NULL
),
ada_price AS (
    SELECT q.fetched_at, arg_min(q.price_usd, q.response_id) AS ada_price_usd
    FROM price_quotes q
    WHERE q.price_usd IS NOT NULL
      AND q.coin_id IN (SELECT coin_id FROM token_registry WHERE asset_symbol = 'ADA')
    GROUP BY q.fetched_at
)"""

# Usable protocol-total responses: the whole body is one JSON number.
TVL_VALUES = r"""
tvl_values AS (
    SELECT * FROM (
        SELECT DISTINCT response_id, fetched_at, request_key AS feed_id,
               TRY_CAST(regexp_extract(body, '^[ \t\n\r]*(-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?)[ \t\n\r]*$', 1)
                        AS DECIMAL(38, 8)) AS tvl_usd
        FROM tvl_responses
        WHERE status = 200
          AND regexp_full_match(body, '[ \t\n\r]*-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?[ \t\n\r]*')
    ) WHERE tvl_usd IS NOT NULL
)"""

# Holder pages: page states, where reading stops, and the holders on the read pages.
HOLDERS = r"""
holder_rows AS (
    SELECT DISTINCT response_id, fetched_at, request_key AS unit, page, status, body FROM holder_responses
),
holder_ranked AS (
    SELECT response_id, fetched_at, unit, page,
           CASE WHEN status <> 200 OR NOT json_valid(body) OR json_type(body) <> 'ARRAY' THEN 2
                WHEN NOT coalesce(list_bool_and(list_transform(from_json(body, '["JSON"]'), lambda x: json_type(x) = 'OBJECT')), true) THEN 2
                WHEN json_array_length(body) = 0 THEN 1
                ELSE 0 END AS rnk
    FROM holder_rows
),
page_states AS (
    SELECT fetched_at, unit, page, min(rnk) AS rnk, first(response_id ORDER BY rnk, response_id) AS response_id
    FROM holder_ranked GROUP BY fetched_at, unit, page
),
present AS (SELECT DISTINCT fetched_at, unit, page FROM page_states WHERE page >= 1),
candidates AS (
    SELECT fetched_at, unit, page + 1 AS page FROM present
    UNION SELECT fetched_at, unit, 1 AS page FROM present
),
first_missing AS (
    SELECT c.fetched_at, c.unit, min(c.page) AS fm
    FROM candidates c ANTI JOIN present p ON p.fetched_at = c.fetched_at AND p.unit = c.unit AND p.page = c.page
    GROUP BY c.fetched_at, c.unit
),
first_stop AS (
    SELECT fetched_at, unit, min(page) AS fs, arg_min(rnk, page) AS srnk
    FROM page_states WHERE page >= 1 AND rnk > 0 GROUP BY fetched_at, unit
),
holder_bounds AS (
    SELECT r.fetched_at, r.unit,
           least(coalesce(m.fm, 1), coalesce(s.fs, coalesce(m.fm, 1))) AS stop_page,
           NOT coalesce(s.fs IS NOT NULL AND s.fs < coalesce(m.fm, 1) AND s.srnk = 1, false) AS truncated
    FROM (SELECT DISTINCT fetched_at, unit FROM page_states) r
    LEFT JOIN first_missing m USING (fetched_at, unit)
    LEFT JOIN first_stop s USING (fetched_at, unit)
),
read_pages AS (
    SELECT s.response_id, s.fetched_at, s.unit, s.page
    FROM page_states s JOIN holder_bounds b USING (fetched_at, unit)
    WHERE s.rnk = 0 AND s.page < b.stop_page
),
holder_items AS (
    SELECT fetched_at, unit, page, unnest(items) AS holder, unnest(range(len(items))) AS pos
    FROM (
        SELECT r.fetched_at, r.unit, r.page, from_json(h.body, '["JSON"]') AS items
        FROM read_pages r JOIN (SELECT DISTINCT response_id, body FROM holder_responses) h USING (response_id)
    )
),
holder_entries AS (
    SELECT fetched_at, unit, address, min(page)::INTEGER AS first_page, first(quantity ORDER BY page, pos) AS quantity
    FROM (
        SELECT fetched_at, unit, page, pos, holder->>'address' AS address,
               CASE WHEN regexp_full_match(holder->>'quantity', '-?[0-9]+')
                    THEN TRY_CAST(holder->>'quantity' AS DECIMAL(38, 0)) END AS quantity
        FROM holder_items
    ) WHERE address IS NOT NULL
    GROUP BY fetched_at, unit, address
)"""

# Usable UTxO responses and one row per amount.
UTXO_AMOUNTS = r"""
utxo_ok AS (
    SELECT DISTINCT response_id, fetched_at, request_key AS address, page, body
    FROM utxo_responses
    WHERE status = 200
      AND CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY'
          THEN coalesce(list_bool_and(list_transform(from_json(body, '["JSON"]'),
                   lambda o: json_type(o) = 'OBJECT' AND coalesce(json_type(o, '$.amount') = 'ARRAY', false))), true)
          ELSE false END
),
utxo_outputs AS (
    SELECT response_id, fetched_at, address, page, unnest(outs) AS output, unnest(range(len(outs)))::INTEGER AS output_pos
    FROM (SELECT *, from_json(body, '["JSON"]') AS outs FROM utxo_ok)
),
utxo_amounts_raw AS (
    SELECT response_id, fetched_at, address, page, output_pos, output->>'tx_hash' AS tx_hash,
           TRY_CAST(output->>'output_index' AS INTEGER) AS output_index,
           unnest(amts) AS amount, unnest(range(len(amts)))::INTEGER AS amount_pos
    FROM (SELECT *, from_json(json_extract(output, '$.amount'), '["JSON"]') AS amts FROM utxo_outputs)
),
utxo_amounts AS (
    SELECT response_id, fetched_at, address, page, output_pos, tx_hash, output_index, amount_pos,
           amount->>'unit' AS unit,
           CASE WHEN regexp_full_match(amount->>'quantity', '-?[0-9]+')
                THEN TRY_CAST(amount->>'quantity' AS DECIMAL(38, 0)) END AS quantity
    FROM utxo_amounts_raw
)"""

# Usable pool lists and one row per list element.
POOL_ENTRIES = r"""
pool_ok AS (
    SELECT DISTINCT response_id, fetched_at, request_key, body
    FROM pool_responses
    WHERE status = 200
      AND CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.data') = 'ARRAY', false)
          THEN coalesce(list_bool_and(list_transform(from_json(json_extract(body, '$.data'), '["JSON"]'),
                   lambda x: json_type(x) = 'OBJECT')), true)
          ELSE false END
),
pool_items AS (
    SELECT response_id, fetched_at, request_key AS protocol_key,
           unnest(items) AS item, unnest(range(len(items)))::INTEGER AS position
    FROM (SELECT *, from_json(json_extract(body, '$.data'), '["JSON"]') AS items FROM pool_ok)
),
pool_entries AS (
    SELECT response_id, fetched_at, protocol_key, position, item->>'poolAddress' AS pool_address FROM pool_items
)"""

# Exact USD value of ``q`` base units with ``d`` decimals at price ``p``, rounded half up to 8 places.
SCALED_VALUE = "round(TRY_CAST(CAST({q} AS VARCHAR) || 'E-' || CAST({d} AS VARCHAR) AS DECIMAL(25, 8)) * {p}, 8)"


def with_steps(*parts: str) -> str:
    """Join building blocks into one ``WITH`` clause."""
    return "WITH " + ",".join(p.strip("\n") for p in parts) + "\n"


# Protocol totals: per day the earliest usable feed value, or a manual zero for protocols without a feed.
PROTOCOL_DAILY = r"""
protocol_daily AS (
    SELECT r.protocol_name, (v.fetched_at AT TIME ZONE 'UTC')::DATE AS snapshot_date, 'Overall' AS address,
           NULL::VARCHAR AS asset_symbol, first(v.tvl_usd ORDER BY v.fetched_at, v.response_id) AS tvl_usd,
           'DefiLlama' AS data_source
    FROM tvl_values v JOIN protocol_registry r ON r.feed_id = v.feed_id
    GROUP BY r.protocol_name, (v.fetched_at AT TIME ZONE 'UTC')::DATE
    UNION ALL
    SELECT r.protocol_name, d.day, 'Overall', NULL::VARCHAR, CAST(0 AS DECIMAL(38, 8)), 'Manual'
    FROM protocol_registry r
    CROSS JOIN (SELECT DISTINCT (fetched_at AT TIME ZONE 'UTC')::DATE AS day FROM tvl_responses) d
    WHERE r.feed_id IS NULL
)"""

UNIT_SYMBOLS = r"""
unit_symbols AS (
    SELECT policy_id || asset_name_hex AS unit, asset_symbol FROM token_registry
    WHERE policy_id IS NOT NULL AND asset_name_hex IS NOT NULL
    UNION ALL SELECT 'lovelace', 'ADA'
)"""


def holdings_rows(name: str, owners: str, combine: str = "sum", drop_debt_unit: bool = False) -> str:
    """Steps ``<name>_rows``: value per-run holdings of ``owners`` (fetched_at, address, protocol_name[, debt_unit])
    and keep the day's earliest run per protocol, day, address and asset."""
    agg = "sum(u.quantity)" if combine == "sum" else "first(u.quantity ORDER BY u.page, u.output_pos, u.amount_pos)"
    drop = "AND h.unit <> o.debt_unit" if drop_debt_unit else ""
    value = SCALED_VALUE.format(q="h.quantity", d="6", p="coalesce(p.ada_price_usd, 0)")
    return f"""
{name}_holdings AS (
    SELECT u.fetched_at, u.address, u.unit, {agg} AS quantity
    FROM utxo_amounts u SEMI JOIN {owners} o ON o.fetched_at = u.fetched_at AND o.address = u.address
    WHERE u.quantity IS NOT NULL AND u.unit IS NOT NULL
    GROUP BY u.fetched_at, u.address, u.unit
),
{name}_valued AS (
    SELECT o.protocol_name, h.fetched_at, h.address, coalesce(s.asset_symbol, h.unit) AS asset_symbol,
           CASE WHEN h.unit = 'lovelace' THEN {value} ELSE TRY_CAST(h.quantity AS DECIMAL(38, 8)) END AS tvl_usd,
           (h.unit = 'lovelace' AND p.ada_price_usd IS NOT NULL) AS priced
    FROM {name}_holdings h
    JOIN {owners} o ON o.fetched_at = h.fetched_at AND o.address = h.address
    LEFT JOIN ada_price p ON p.fetched_at = h.fetched_at
    LEFT JOIN unit_symbols s ON s.unit = h.unit
    WHERE true {drop}
),
{name}_rows AS (
    SELECT protocol_name, (fetched_at AT TIME ZONE 'UTC')::DATE AS snapshot_date, address, asset_symbol,
           CAST(first(tvl_usd ORDER BY fetched_at) AS DECIMAL(38, 8)) AS tvl_usd,
           first(priced ORDER BY fetched_at) AS priced, 'Blockfrost/CoinGecko' AS data_source
    FROM {name}_valued WHERE tvl_usd IS NOT NULL
    GROUP BY protocol_name, (fetched_at AT TIME ZONE 'UTC')::DATE, address, asset_symbol
)"""


CDP_OWNERS = r"""
cdp_owners AS (
    SELECT DISTINCT h.fetched_at, h.address, r.protocol_name, r.debt_unit
    FROM holder_entries h JOIN protocol_registry r ON r.debt_unit = h.unit
)"""

POOL_OWNERS = r"""
pool_owners AS (
    SELECT DISTINCT e.fetched_at, e.pool_address AS address, r.protocol_name
    FROM pool_entries e JOIN protocol_registry r ON lower(r.protocol_name) = e.protocol_key
    WHERE e.pool_address IS NOT NULL
)"""

LENDING_ROWS = r"""
lending_rows AS (
    SELECT protocol_name, (observed_at AT TIME ZONE 'UTC')::DATE AS snapshot_date, address, asset_symbol,
           TRY_CAST(CAST(first(tvl_usd ORDER BY observed_at, tvl_usd) AS VARCHAR) AS DECIMAL(38, 8)) AS tvl_usd,
           'Dummy Data' AS data_source
    FROM pool_values WHERE tvl_usd IS NOT NULL
    GROUP BY protocol_name, (observed_at AT TIME ZONE 'UTC')::DATE, address, asset_symbol
)"""

# Top holders: per run and CDP protocol, holder balances in USD at the run's quote of the debt token.
HOLDER_BALANCES = r"""
debt_tokens AS (
    SELECT r.protocol_name, r.debt_unit AS unit, t.asset_symbol, t.decimals
    FROM protocol_registry r JOIN token_registry t ON t.policy_id || t.asset_name_hex = r.debt_unit
),
token_run_price AS (SELECT fetched_at, asset_symbol, min(price_usd) AS price_usd FROM tracked_quotes GROUP BY ALL),
holder_balances AS (
    SELECT h.fetched_at, d.protocol_name, d.asset_symbol, h.address AS wallet_address,
           """ + SCALED_VALUE.format(q="h.quantity", d="coalesce(d.decimals, 0)", p="p.price_usd") + r""" AS balance_usd
    FROM holder_entries h
    JOIN debt_tokens d ON d.unit = h.unit
    JOIN token_run_price p ON p.fetched_at = h.fetched_at AND p.asset_symbol = d.asset_symbol
    WHERE h.quantity IS NOT NULL
)"""

# Yields: supply and borrow candidates per reading, rounded to 8 places.
APY_CANDIDATES = r"""
apy_sides AS (
    SELECT protocol_name, asset_symbol, observed_at, trim(pool, ' ' || chr(9) || chr(10) || chr(13)) || ' - Supply' AS pool_name,
           supply_apy AS value FROM lending_rates WHERE supply_apy IS NOT NULL
    UNION ALL
    SELECT protocol_name, asset_symbol, observed_at, trim(pool, ' ' || chr(9) || chr(10) || chr(13)) || ' - Borrow',
           borrow_apy FROM lending_rates WHERE borrow_apy IS NOT NULL
),
apy_candidates AS (
    SELECT *, (observed_at AT TIME ZONE 'UTC')::DATE AS snapshot_date,
           TRY_CAST(CAST(value AS VARCHAR) AS DECIMAL(38, 8)) AS v8
    FROM apy_sides
)"""
