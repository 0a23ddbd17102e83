"""Read queries and risk analytics over the stored snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tvlforge.operators import apy as A
from tvlforge.operators import quality as Q
from tvlforge.operators import reads as RD
from tvlforge.operators import risk as R
from tvlforge.operators import tvl as T
from tvlforge.plans.common import first_protocol, inputs, latest_day
from tvlforge.plans.facts import ALL_TVL_STEPS, APY_SNAPSHOTS_JOB_SQL, CDP_TVL_STEPS, cdp_tvl_rows, onchain_tvl_rows
from tvlforge.plans.reference import TVL_VALUES, with_steps
from tvlforge.session import shared_dir


def _day(value, default):
    return F.lit(value).cast("date") if value is not None else default


def tvl_volatility(spark: SparkSession, data_dir: str, as_of=None, days: int = 7) -> DataFrame:
    """Sample standard deviation of each registry protocol's stored TVL rows over the trailing days."""
    i = inputs(spark, data_dir)
    return R.tvl_volatility(i.tvl_snapshots, i.protocol_registry, _day(as_of, latest_day(i.tvl_snapshots)), days)


def wallet_totals(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Row count and exact total balance of each registry protocol's stored wallet history."""
    i = inputs(spark, data_dir)
    return R.wallet_totals(i.wallet_snapshots, i.protocol_registry, _day(as_of, latest_day(i.wallet_snapshots)))


def whale_concentration(spark: SparkSession, data_dir: str, as_of=None, k: int = 10, scope: str = "all") -> DataFrame:
    """Share in percent of each protocol's stored balances held by its k largest balance rows."""
    i = inputs(spark, data_dir)
    return R.whale_concentration(
        i.wallet_snapshots, i.protocol_registry, _day(as_of, latest_day(i.wallet_snapshots)), k, scope
    )


def top_k_balance_sum(spark: SparkSession, data_dir: str, as_of=None, k: int = 10) -> DataFrame:
    """Exact sum of each protocol's k largest stored wallet balance rows."""
    i = inputs(spark, data_dir)
    return R.top_k_balance_sum(i.wallet_snapshots, _day(as_of, latest_day(i.wallet_snapshots)), k)


def trailing_days_filter(spark: SparkSession, data_dir: str, as_of=None, days: int = 7) -> DataFrame:
    """Stored TVL rows of the trailing window of days ending on ``as_of``."""
    i = inputs(spark, data_dir)
    return R.trailing_days(i.tvl_snapshots, _day(as_of, latest_day(i.tvl_snapshots)), days)


def _pattern(i, pattern):
    return pattern if pattern is not None else (first_protocol(i) or "%")


def tvl_time_series(spark: SparkSession, data_dir: str, pattern: str | None = None) -> DataFrame:
    """Every stored TVL row of the protocols matching a pattern, oldest first (default: the first registry protocol)."""
    i = inputs(spark, data_dir)
    return RD.tvl_time_series(i.tvl_snapshots, _pattern(i, pattern))


def tvl_series_response(spark: SparkSession, data_dir: str, pattern: str | None = None) -> DataFrame:
    """The chart endpoint's list for a pattern: one row, or none without data."""
    i = inputs(spark, data_dir)
    p = _pattern(i, pattern)
    return RD.tvl_series_response(RD.tvl_time_series(i.tvl_snapshots, p), p)


def _risk_rows(i, date_from, date_to):
    tvl, wallets = i.tvl_snapshots, i.wallet_snapshots
    hi = _day(date_to, latest_day(tvl, wallets))
    lo = _day(date_from, F.date_sub(hi, 6))
    return R.metric_rows(R.risk_history(tvl, wallets, i.protocol_registry, lo, hi), "as_of")


def recent_risk_metrics(spark: SparkSession, data_dir: str, name: str | None = None, date_from=None, date_to=None) -> DataFrame:
    """The ten newest risk rows of one protocol, from the risk job run for each day of a range.

    Defaults: the first registry protocol and the week ending on the newest stored day.
    """
    i = inputs(spark, data_dir)
    n = name if name is not None else first_protocol(i)
    recent = RD.recent_risk_metrics(_risk_rows(i, date_from, date_to), n)
    return recent.select("position", "metric_name", "metric_value", "ts")


def risk_metrics_response(spark: SparkSession, data_dir: str, name: str | None = None, date_from=None, date_to=None) -> DataFrame:
    """The risk endpoint's nested body for one protocol."""
    i = inputs(spark, data_dir)
    n = name if name is not None else first_protocol(i)
    return RD.risk_metrics_response(RD.recent_risk_metrics(_risk_rows(i, date_from, date_to), n), n)


def latest_tvl(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest stored TVL row of each protocol."""
    return RD.latest_tvl(inputs(spark, data_dir).tvl_snapshots)


def known_pool_addresses(spark: SparkSession, data_dir: str, protocol_name: str | None = None, limit: int = 50) -> DataFrame:
    """Up to ``limit`` stored addresses of a protocol (default: the first protocol that has any)."""
    i = inputs(spark, data_dir)
    tvl = i.tvl_snapshots
    if protocol_name is None:
        with_addr = tvl.where(F.col("address").isNotNull() & (F.col("address") != T.OVERALL))
        name = with_addr.select(F.min("protocol_name")).scalar()
    else:
        name = F.lit(protocol_name)
    return RD.known_pool_addresses(tvl, name, limit)


def warehouse_scan(spark: SparkSession, data_dir: str, protocol_name: str | None = None, date_from=None, date_to=None) -> DataFrame:
    """Typed read of one protocol's stored TVL rows in a date range (default: first registry protocol, all dates)."""
    i = inputs(spark, data_dir)
    name = protocol_name if protocol_name is not None else first_protocol(i)
    return RD.warehouse_scan(i.tvl_snapshots, name, date_from, date_to)


def dimension_semi_join(spark: SparkSession, data_dir: str, segment: str | None = None, date_from=None, date_to=None) -> DataFrame:
    """Stored TVL rows of one segment's protocols in a date range (default: the first segment, all dates)."""
    i = inputs(spark, data_dir)
    seg = F.lit(segment) if segment is not None else i.protocol_registry.select(F.min("protocol_segment")).scalar()
    return RD.dimension_semi_join(i.tvl_snapshots, i.protocol_registry, seg, date_from, date_to)


def protocol_name_match(spark: SparkSession, data_dir: str, pattern: str = "%") -> DataFrame:
    """Registry protocols whose name matches a pattern, ignoring case."""
    return RD.protocol_name_match(inputs(spark, data_dir).protocol_registry, pattern)


def tvl_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily protocol totals beside the sum of address rows."""
    return T.total_reconciliation(inputs(spark, data_dir).tvl_snapshots)


def collateral_by_asset_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total CDP collateral per protocol, asset and day, with positions."""
    return T.collateral_by_asset(cdp_tvl_rows(spark, data_dir))


def unpriced_collateral_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of daily on-chain TVL resting on a placeholder price."""
    return T.unpriced_share(onchain_tvl_rows(inputs(spark, data_dir)).drop("producer"))


def metrics_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lending-rate readings as separate supply and borrow rows."""
    return A.metrics_unpivot(inputs(spark, data_dir).lending_rates)


def tvl_source_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run the total of every registry protocol: feed value, or a manual zero."""
    i = inputs(spark, data_dir)
    return T.protocol_totals_per_run(i.tvl_responses, i.protocol_registry)


def constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse rule violations in the stored TVL and wallet facts."""
    i = inputs(spark, data_dir)
    return Q.constraint_check(i.tvl_snapshots, i.wallet_snapshots, i.protocol_registry, i.token_registry)


# --------------------------------------------------------------------------- reference SQL (DuckDB)

_TVL_AS_OF = "(SELECT max(snapshot_date) FROM tvl_snapshots)"
_WALLET_AS_OF = "(SELECT max(snapshot_date) FROM wallet_snapshots)"
_FIRST_PROTOCOL = "(SELECT min(protocol_name) FROM protocol_registry)"
_TVL_COLS = "protocol_name, asset_symbol, snapshot_date, address, tvl_usd, data_source"

TVL_VOLATILITY_SQL = f"""
WITH w AS (
    SELECT protocol_name, count(*) AS n, stddev_samp(tvl_usd::DOUBLE) AS sd FROM tvl_snapshots
    WHERE snapshot_date > {_TVL_AS_OF} - 7 AND snapshot_date <= {_TVL_AS_OF} GROUP BY protocol_name
)
SELECT r.protocol_name, coalesce(w.n, 0)::BIGINT AS rows, CASE WHEN coalesce(w.n, 0) < 2 THEN 0.0 ELSE w.sd END AS tvl_volatility
FROM protocol_registry r LEFT JOIN w USING (protocol_name)
"""

WALLET_TOTALS_SQL = f"""
WITH w AS (
    SELECT protocol_name, count(*) AS n, sum(balance_usd) AS total FROM wallet_snapshots
    WHERE snapshot_date <= {_WALLET_AS_OF} GROUP BY protocol_name
)
SELECT r.protocol_name, coalesce(w.n, 0)::BIGINT AS rows, CAST(coalesce(w.total, 0) AS DECIMAL(38, 8)) AS total_balance_usd
FROM protocol_registry r LEFT JOIN w USING (protocol_name)
"""

WHALE_CONCENTRATION_SQL = f"""
WITH ranked AS (
    SELECT protocol_name, balance_usd, row_number() OVER (PARTITION BY protocol_name ORDER BY balance_usd DESC) AS rn
    FROM wallet_snapshots WHERE snapshot_date <= {_WALLET_AS_OF}
),
agg AS (SELECT protocol_name, sum(balance_usd) AS total, sum(balance_usd) FILTER (WHERE rn <= 10) AS top FROM ranked GROUP BY 1)
SELECT r.protocol_name,
       CASE WHEN a.total IS NULL OR a.total <= 0 THEN 0.0 ELSE 100.0 * a.top::DOUBLE / a.total::DOUBLE END AS whale_concentration_pct
FROM protocol_registry r LEFT JOIN agg a USING (protocol_name)
"""

TOP_K_BALANCE_SUM_SQL = f"""
WITH ranked AS (
    SELECT protocol_name, balance_usd, row_number() OVER (PARTITION BY protocol_name ORDER BY balance_usd DESC) AS rn
    FROM wallet_snapshots WHERE snapshot_date <= {_WALLET_AS_OF}
)
SELECT protocol_name, count(*)::BIGINT AS rows_used, CAST(sum(balance_usd) AS DECIMAL(38, 8)) AS top_k_sum
FROM ranked WHERE rn <= 10 GROUP BY protocol_name
"""

TRAILING_DAYS_FILTER_SQL = f"""
SELECT {_TVL_COLS} FROM tvl_snapshots WHERE snapshot_date > {_TVL_AS_OF} - 7 AND snapshot_date <= {_TVL_AS_OF}
"""

TVL_TIME_SERIES_SQL = f"""
SELECT row_number() OVER (ORDER BY snapshot_date, protocol_name NULLS FIRST, address NULLS FIRST,
                                   asset_symbol NULLS FIRST, tvl_usd NULLS FIRST)::BIGINT AS position,
       protocol_name, timezone('UTC', snapshot_date::TIMESTAMP) AS ts, address, asset_symbol, tvl_usd
FROM tvl_snapshots WHERE lower(protocol_name) LIKE lower({_FIRST_PROTOCOL})
"""

TVL_SERIES_RESPONSE_SQL = f"""
WITH s AS ({TVL_TIME_SERIES_SQL})
SELECT {_FIRST_PROTOCOL} AS pattern,
       list({{'timestamp': strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S') || '+00:00', 'tvl': tvl_usd::DOUBLE}} ORDER BY position) AS points
FROM s HAVING count(*) > 0
"""

_RISK_GRID = """
bounds AS (SELECT greatest((SELECT max(snapshot_date) FROM tvl_snapshots), (SELECT max(snapshot_date) FROM wallet_snapshots)) AS hi),
days AS (SELECT unnest(generate_series(hi - 6, hi, INTERVAL 1 DAY))::DATE AS as_of FROM bounds),
grid AS (SELECT r.protocol_name, d.as_of FROM protocol_registry r CROSS JOIN days d),
vol AS (
    SELECT g.protocol_name, g.as_of, count(t.tvl_usd) AS n, stddev_samp(t.tvl_usd::DOUBLE) AS sd
    FROM grid g LEFT JOIN tvl_snapshots t
      ON t.protocol_name = g.protocol_name AND t.snapshot_date > g.as_of - 7 AND t.snapshot_date <= g.as_of
    GROUP BY g.protocol_name, g.as_of
),
wr AS (
    SELECT g.protocol_name, g.as_of, w.balance_usd,
           row_number() OVER (PARTITION BY g.protocol_name, g.as_of ORDER BY w.balance_usd DESC) AS rn
    FROM grid g JOIN wallet_snapshots w ON w.protocol_name = g.protocol_name AND w.snapshot_date <= g.as_of
),
conc AS (
    SELECT protocol_name, as_of, sum(balance_usd) AS total, sum(balance_usd) FILTER (WHERE rn <= 10) AS top
    FROM wr GROUP BY protocol_name, as_of
),
wide AS (
    SELECT g.protocol_name, g.as_of,
           CASE WHEN coalesce(v.n, 0) < 2 THEN 0.0 ELSE v.sd END AS tvl_volatility,
           CASE WHEN c.total IS NULL OR c.total <= 0 THEN 0.0 ELSE 100.0 * c.top::DOUBLE / c.total::DOUBLE END AS whale_concentration_pct
    FROM grid g LEFT JOIN vol v USING (protocol_name, as_of) LEFT JOIN conc c USING (protocol_name, as_of)
),
risk_rows AS (
    SELECT protocol_name, as_of AS snapshot_date, 'tvl_volatility' AS metric_name, CAST(tvl_volatility AS DECIMAL(20, 8)) AS metric_value FROM wide
    UNION ALL
    SELECT protocol_name, as_of, 'whale_concentration_pct', CAST(whale_concentration_pct AS DECIMAL(20, 8)) FROM wide
),
recent AS (
    SELECT row_number() OVER (ORDER BY snapshot_date DESC, metric_name)::INTEGER AS position, metric_name,
           metric_value::DOUBLE AS metric_value, timezone('UTC', snapshot_date::TIMESTAMP) AS ts, snapshot_date
    FROM risk_rows WHERE lower(protocol_name) = lower((SELECT min(protocol_name) FROM protocol_registry))
    ORDER BY snapshot_date DESC, metric_name LIMIT 10
)"""

RECENT_RISK_METRICS_SQL = "WITH " + _RISK_GRID + "\nSELECT position, metric_name, metric_value, ts FROM recent"

RISK_METRICS_RESPONSE_SQL = "WITH " + _RISK_GRID + f"""
SELECT {_FIRST_PROTOCOL} AS protocol,
       list({{'metric': metric_name, 'value': metric_value, 'timestamp': strftime(snapshot_date, '%Y-%m-%d') || 'T00:00:00+00:00'}}
            ORDER BY position) AS metrics
FROM recent HAVING count(*) > 0
"""

LATEST_TVL_SQL = f"""
SELECT {_TVL_COLS} FROM (
    SELECT *, row_number() OVER (
        PARTITION BY protocol_name
        ORDER BY snapshot_date DESC, coalesce(data_source = 'Manual', false), NOT coalesce(address = 'Overall', false),
                 address NULLS FIRST, asset_symbol NULLS FIRST, tvl_usd DESC) AS rn
    FROM tvl_snapshots
) WHERE rn = 1
"""

KNOWN_POOL_ADDRESSES_SQL = """
WITH p AS (SELECT min(protocol_name) AS name FROM tvl_snapshots WHERE address IS NOT NULL AND address <> 'Overall'),
a AS (
    SELECT DISTINCT address FROM tvl_snapshots
    WHERE protocol_name = (SELECT name FROM p) AND address IS NOT NULL AND address <> 'Overall'
    ORDER BY address LIMIT 50
)
SELECT row_number() OVER (ORDER BY address)::INTEGER AS position, address FROM a
"""

WAREHOUSE_SCAN_SQL = f"SELECT {_TVL_COLS} FROM tvl_snapshots WHERE protocol_name = {_FIRST_PROTOCOL}"

DIMENSION_SEMI_JOIN_SQL = f"""
SELECT {_TVL_COLS} FROM tvl_snapshots
WHERE protocol_name IN (
    SELECT protocol_name FROM protocol_registry
    WHERE protocol_segment = (SELECT min(protocol_segment) FROM protocol_registry)
)
"""

PROTOCOL_NAME_MATCH_SQL = "SELECT protocol_name FROM protocol_registry WHERE lower(protocol_name) LIKE lower('%')"

TVL_TOTAL_RECONCILIATION_SQL = """
SELECT protocol_name, snapshot_date,
       count(*) FILTER (WHERE address IS DISTINCT FROM 'Overall') AS address_rows,
       CAST(sum(tvl_usd) FILTER (WHERE address IS DISTINCT FROM 'Overall') AS DECIMAL(38, 8)) AS address_sum_usd,
       count(*) FILTER (WHERE address = 'Overall') AS total_rows,
       CAST(min(tvl_usd) FILTER (WHERE address = 'Overall') AS DECIMAL(38, 8)) AS total_min_usd,
       CAST(max(tvl_usd) FILTER (WHERE address = 'Overall') AS DECIMAL(38, 8)) AS total_max_usd
FROM tvl_snapshots GROUP BY protocol_name, snapshot_date
"""

METRICS_UNPIVOT_SQL = """
SELECT protocol_name, asset_symbol, pool, observed_at, 'supply_apy' AS metric_name, supply_apy AS metric_value
FROM lending_rates WHERE supply_apy IS NOT NULL
UNION ALL
SELECT protocol_name, asset_symbol, pool, observed_at, 'borrow_apy', borrow_apy FROM lending_rates WHERE borrow_apy IS NOT NULL
"""

CONSTRAINT_CHECK_SQL = """
WITH checks AS (
    SELECT 'tvl_snapshots' AS table_name, 'not_null' AS rule, 'protocol_name' AS column_name, count(*) FILTER (WHERE protocol_name IS NULL) AS violations FROM tvl_snapshots
    UNION ALL SELECT 'tvl_snapshots', 'not_null', 'snapshot_date', count(*) FILTER (WHERE snapshot_date IS NULL) FROM tvl_snapshots
    UNION ALL SELECT 'tvl_snapshots', 'not_null', 'tvl_usd', count(*) FILTER (WHERE tvl_usd IS NULL) FROM tvl_snapshots
    UNION ALL SELECT 'tvl_snapshots', 'length', 'address', count(*) FILTER (WHERE length(address) > 255) FROM tvl_snapshots
    UNION ALL SELECT 'tvl_snapshots', 'unique', 'protocol_name,asset_symbol,snapshot_date,address', coalesce(sum(n - 1), 0)
        FROM (SELECT count(*) AS n FROM tvl_snapshots GROUP BY protocol_name, asset_symbol, snapshot_date, address)
    UNION ALL SELECT 'tvl_snapshots', 'foreign_key', 'protocol_name', count(*) FROM tvl_snapshots
        WHERE protocol_name IS NOT NULL AND protocol_name NOT IN (SELECT protocol_name FROM protocol_registry WHERE protocol_name IS NOT NULL)
    UNION ALL SELECT 'tvl_snapshots', 'foreign_key', 'asset_symbol', count(*) FROM tvl_snapshots
        WHERE asset_symbol IS NOT NULL AND asset_symbol NOT IN (SELECT asset_symbol FROM token_registry WHERE asset_symbol IS NOT NULL)
    UNION ALL SELECT 'wallet_snapshots', 'not_null', 'protocol_name', count(*) FILTER (WHERE protocol_name IS NULL) FROM wallet_snapshots
    UNION ALL SELECT 'wallet_snapshots', 'not_null', 'asset_symbol', count(*) FILTER (WHERE asset_symbol IS NULL) FROM wallet_snapshots
    UNION ALL SELECT 'wallet_snapshots', 'not_null', 'snapshot_date', count(*) FILTER (WHERE snapshot_date IS NULL) FROM wallet_snapshots
    UNION ALL SELECT 'wallet_snapshots', 'not_null', 'wallet_address', count(*) FILTER (WHERE wallet_address IS NULL) FROM wallet_snapshots
    UNION ALL SELECT 'wallet_snapshots', 'not_null', 'balance_usd', count(*) FILTER (WHERE balance_usd IS NULL) FROM wallet_snapshots
    UNION ALL SELECT 'wallet_snapshots', 'length', 'wallet_address', count(*) FILTER (WHERE length(wallet_address) > 255) FROM wallet_snapshots
    UNION ALL SELECT 'wallet_snapshots', 'unique', 'protocol_name,asset_symbol,snapshot_date,wallet_address', coalesce(sum(n - 1), 0)
        FROM (SELECT count(*) AS n FROM wallet_snapshots GROUP BY protocol_name, asset_symbol, snapshot_date, wallet_address)
    UNION ALL SELECT 'wallet_snapshots', 'foreign_key', 'protocol_name', count(*) FROM wallet_snapshots
        WHERE protocol_name IS NOT NULL AND protocol_name NOT IN (SELECT protocol_name FROM protocol_registry WHERE protocol_name IS NOT NULL)
    UNION ALL SELECT 'wallet_snapshots', 'foreign_key', 'asset_symbol', count(*) FROM wallet_snapshots
        WHERE asset_symbol IS NOT NULL AND asset_symbol NOT IN (SELECT asset_symbol FROM token_registry WHERE asset_symbol IS NOT NULL)
)
SELECT table_name, rule, column_name, violations::BIGINT AS violations FROM checks WHERE violations > 0
"""

COLLATERAL_BY_ASSET_DAILY_SQL = CDP_TVL_STEPS + """
SELECT protocol_name, snapshot_date, asset_symbol, count(DISTINCT address)::BIGINT AS positions,
       CAST(sum(tvl_usd) AS DECIMAL(38, 8)) AS collateral_usd,
       CAST(coalesce(sum(tvl_usd) FILTER (WHERE NOT priced), 0) AS DECIMAL(38, 8)) AS unpriced_usd
FROM cdp_rows GROUP BY protocol_name, snapshot_date, asset_symbol
"""

UNPRICED_COLLATERAL_SHARE_SQL = ALL_TVL_STEPS + """
, onchain AS (SELECT * FROM cdp_rows UNION ALL SELECT * FROM dex_rows),
agg AS (
    SELECT protocol_name, snapshot_date, CAST(sum(tvl_usd) AS DECIMAL(38, 8)) AS total_usd,
           CAST(coalesce(sum(tvl_usd) FILTER (WHERE NOT priced), 0) AS DECIMAL(38, 8)) AS unpriced_usd
    FROM onchain GROUP BY protocol_name, snapshot_date
)
SELECT protocol_name, snapshot_date, total_usd, unpriced_usd,
       CASE WHEN total_usd <> 0 THEN 100.0 * unpriced_usd::DOUBLE / total_usd::DOUBLE END AS unpriced_pct
FROM agg
"""

TVL_SOURCE_FALLBACK_SQL = with_steps(TVL_VALUES) + """
SELECT v.fetched_at, r.protocol_name, 'Overall' AS address, NULL::VARCHAR AS asset_symbol, v.tvl_usd, 'DefiLlama' AS data_source
FROM tvl_values v JOIN protocol_registry r ON r.feed_id = v.feed_id
UNION ALL
SELECT t.fetched_at, r.protocol_name, 'Overall', NULL::VARCHAR, CAST(0 AS DECIMAL(38, 8)), 'Manual'
FROM (SELECT DISTINCT fetched_at FROM tvl_responses) t CROSS JOIN protocol_registry r WHERE r.feed_id IS NULL
"""


def tvl_daily_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-over-day change of each protocol's stored Overall total."""
    return RD.tvl_daily_change(inputs(spark, data_dir).tvl_snapshots)


TVL_DAILY_CHANGE_SQL = """
WITH daily AS (
    SELECT protocol_name, snapshot_date,
           first(tvl_usd ORDER BY coalesce(data_source = 'Manual', false), tvl_usd DESC) AS tvl_usd
    FROM tvl_snapshots WHERE address = 'Overall' GROUP BY protocol_name, snapshot_date
),
prev AS (
    SELECT *, lag(snapshot_date) OVER (PARTITION BY protocol_name ORDER BY snapshot_date) AS previous_date,
           lag(tvl_usd) OVER (PARTITION BY protocol_name ORDER BY snapshot_date) AS previous_tvl_usd
    FROM daily
)
SELECT protocol_name, snapshot_date, tvl_usd, previous_date, previous_tvl_usd,
       CAST(tvl_usd - previous_tvl_usd AS DECIMAL(38, 8)) AS change_usd,
       CASE WHEN previous_tvl_usd <> 0
            THEN 100.0 * (tvl_usd::DOUBLE - previous_tvl_usd::DOUBLE) / previous_tvl_usd::DOUBLE END AS change_pct
FROM prev
"""


def lending_yield_comparison(spark: SparkSession, data_dir: str, as_of=None, days: int = 7) -> DataFrame:
    """Lending pools by their average yield over recent days, best supply yield first (default: up to the newest day)."""
    shared_dir(spark)
    daily = A.apy_daily(A.apy_candidates(inputs(spark, data_dir).lending_rates))
    return A.yield_comparison(daily, _day(as_of, latest_day(daily)), days)


LENDING_YIELD_COMPARISON_SQL = f"""
WITH daily AS ({APY_SNAPSHOTS_JOB_SQL}),
recent AS (
    SELECT protocol_name, asset_symbol, left(pool_name, -9) AS pool, right(pool_name, 6) AS side, apy_value
    FROM daily WHERE snapshot_date > (SELECT max(snapshot_date) FROM daily) - 7
),
pools AS (
    SELECT protocol_name, asset_symbol, pool, sum(apy_value) FILTER (side = 'Supply')::DOUBLE / count(*) FILTER (side = 'Supply') AS supply_apy,
           sum(apy_value) FILTER (side = 'Borrow')::DOUBLE / count(*) FILTER (side = 'Borrow') AS borrow_apy,
           count(*) FILTER (side = 'Supply') AS supply_days
    FROM recent GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY supply_apy DESC NULLS LAST, protocol_name, asset_symbol, pool)::INTEGER AS position, * FROM pools
"""
