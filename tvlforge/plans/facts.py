"""Load jobs: landed feeds and stub feeds into the warehouse facts.

Each job computes its rows as one lazy plan, materialises them once with a
reliable checkpoint, then merges them into its fact (stored rows win, or the
latest quote wins for prices), writes its quarantine and run reports, and
applies retention.  The job's rows are returned.  Without a warehouse
argument a fresh one is made below the session's shared folder.  A job first
takes the stored history of its fact into the warehouse, once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tvlforge.functions.calendar import utc_date
from tvlforge.operators import apy as A
from tvlforge.operators import holders as H
from tvlforge.operators import prices as P
from tvlforge.operators import risk as R
from tvlforge.operators import tvl as T
from tvlforge.operators import valuation as V
from tvlforge.operators import wallets as W
from tvlforge.operators.dimensions import asset_dimension, protocol_dimension
from tvlforge.operators.registry import tracked_tokens
from tvlforge.plans.common import inputs, job_warehouse, latest_day
from tvlforge.plans.reference import (
    APY_CANDIDATES,
    CDP_OWNERS,
    HOLDER_BALANCES,
    HOLDERS,
    LENDING_ROWS,
    POOL_ENTRIES,
    POOL_OWNERS,
    PRICE_QUOTES,
    PROTOCOL_DAILY,
    TVL_VALUES,
    UNIT_SYMBOLS,
    UTXO_AMOUNTS,
    holdings_rows,
    with_steps,
)
from tvlforge.schemas import MONEY
from tvlforge.sinks.warehouse import Warehouse
from tvlforge.sources import feeds as S
from tvlforge.sources.tables import Inputs

PRICE_SOURCE = "CoinGecko"


def _retention(wh: Warehouse, table: str, retention_days: int, as_of) -> int:
    if retention_days <= 0:
        return 0
    day = as_of if as_of is not None else wh.read(table).agg(F.max("snapshot_date")).first()[0]
    return wh.prune(table, day, retention_days)


def _quarantine(wh: Warehouse, table: str, responses: DataFrame) -> None:
    wh.quarantine(S.response_rejects({table: responses}))


def _polled(wh: Warehouse, utxo_responses: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per-run holdings from the job's one read of the UTxO bodies.

    Unusable responses of the given run/address pairs go to the quarantine, and their holdings that
    are too large for a TVL row to the ``unstorable_holdings`` report.
    """
    polled = S.polled_holdings(utxo_responses).join(pairs.select("fetched_at", "address").distinct(), ["fetched_at", "address"], "left_semi").checkpoint()
    wh.quarantine(S.unusable_polls(polled))
    held = S.held_units(polled)
    wh.save_report("unstorable_holdings", V.unstorable(held))
    return held


# ------------------------------------------------------------------ prices


def raw_quotes(price_responses: DataFrame, token_registry: DataFrame) -> DataFrame:
    """Usable tracked quotes for the raw log: response_id, coin_id, price_usd, observed_at, observed_date."""
    q = S.price_quotes(price_responses).where(F.col("price_usd").isNotNull())
    coins = tracked_tokens(token_registry).select("coin_id").distinct()
    return q.join(coins, "coin_id", "left_semi").select(
        "response_id", "coin_id", "price_usd", F.col("fetched_at").alias("observed_at"),
        utc_date(F.col("fetched_at")).alias("observed_date"),
    )


def daily_prices(price_responses: DataFrame, token_registry: DataFrame) -> DataFrame:
    """Per tracked token and UTC day the quote of the day's latest run."""
    q = S.price_quotes(price_responses).where(F.col("price_usd").isNotNull())
    tokens = tracked_tokens(token_registry).select("asset_symbol", "coin_id")
    t = q.join(tokens, "coin_id")
    last = t.groupBy("asset_symbol", utc_date(F.col("fetched_at")).alias("snapshot_date")).agg(
        F.max_by(F.struct("price_usd", "fetched_at"), F.struct("fetched_at", "response_id")).alias("q")
    )
    return last.select(
        "asset_symbol", "snapshot_date", F.col("q.price_usd").cast(MONEY).alias("price_usd"),
        F.col("q.fetched_at").alias("observed_at"), F.lit(PRICE_SOURCE).alias("data_source"),
    )


def token_prices_job(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None, retention_days: int = 0, as_of=None) -> DataFrame:
    """Landed price polls -> raw quote log and one USD price per tracked token and day (latest poll wins)."""
    i = inputs(spark, data_dir)
    wh = job_warehouse(spark, "token_prices_job", i, warehouse)
    wh.insert_new("dim_asset", asset_dimension(i.token_registry, spark.createDataFrame([], "unit string")))
    wh.insert_new("raw_prices", raw_quotes(i.price_responses, i.token_registry), ("response_id", "coin_id"))
    _quarantine(wh, "price_responses", i.price_responses)
    wh.save_report("price_missing_quotes", P.missing_quotes(i.price_responses, i.token_registry))
    rows = daily_prices(i.price_responses, i.token_registry).checkpoint()
    wh.upsert_latest("price_fact", rows, ["observed_at"])
    _retention(wh, "price_fact", retention_days, as_of)
    return rows


def raw_price_append(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Append usable tracked quotes to the raw log (twice, to show that a repeat adds nothing) and read it back."""
    i = inputs(spark, data_dir)
    wh = job_warehouse(spark, "raw_price_append", i, warehouse)
    for _ in range(2):
        wh.insert_new("raw_prices", raw_quotes(i.price_responses, i.token_registry), ("response_id", "coin_id"))
    return wh.read("raw_prices").select("coin_id", "price_usd", "observed_at")


def _cut_default(price_responses: DataFrame):
    r = price_responses.agg(F.min("landed_at").alias("lo"), F.max("landed_at").alias("hi"))
    mid = F.timestamp_micros(((F.unix_micros("lo") + F.unix_micros("hi")) / 2).cast("long"))
    return r.select(mid).scalar()


def upsert_latest(spark: SparkSession, data_dir: str, cut=None, warehouse: Warehouse | None = None) -> DataFrame:
    """Stored daily prices from polls landed before ``cut``, then a later batch merged in (newest quote wins).

    ``cut`` defaults to the middle of the landing span.
    """
    i = inputs(spark, data_dir)
    wh = job_warehouse(spark, "upsert_latest", i, warehouse)
    c = F.lit(cut).cast("timestamp") if cut is not None else _cut_default(i.price_responses)
    early = i.price_responses.where(F.col("landed_at") < c)
    late = i.price_responses.where(~(F.col("landed_at") < c))
    wh.upsert_latest("price_fact", daily_prices(early, i.token_registry), ["observed_at"])
    wh.upsert_latest("price_fact", daily_prices(late, i.token_registry), ["observed_at"])
    return wh.read("price_fact").select("asset_symbol", "snapshot_date", "price_usd", "observed_at", "data_source")


# ------------------------------------------------------------------ TVL


def protocol_tvl_job(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None, retention_days: int = 0, as_of=None) -> DataFrame:
    """One Overall TVL row per registry protocol and day from the protocol-total feed or a manual zero."""
    i = inputs(spark, data_dir)
    wh = job_warehouse(spark, "protocol_tvl_job", i, warehouse, ("tvl_fact",))
    wh.insert_new("dim_protocol", protocol_dimension(i.protocol_registry, i.protocol_registry))
    _quarantine(wh, "tvl_responses", i.tvl_responses)
    rows = T.protocol_tvl_daily(i.tvl_responses, i.protocol_registry).checkpoint()
    wh.insert_new("tvl_fact", rows)
    _retention(wh, "tvl_fact", retention_days, as_of)
    return rows


def cdp_tvl_rows(spark: SparkSession, data_dir: str, combine: str = "sum") -> DataFrame:
    i = inputs(spark, data_dir)
    return V.cdp_tvl(i.holder_responses, i.utxo_responses, i.price_responses, i.token_registry, i.protocol_registry, combine)


def cdp_tvl_job(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None, retention_days: int = 0, as_of=None, combine: str = "sum"
) -> DataFrame:
    """USD collateral per CDP holder address, asset and day."""
    i = inputs(spark, data_dir)
    wh = job_warehouse(spark, "cdp_tvl_job", i, warehouse, ("tvl_fact",))
    bounds = S.holder_read_bounds(S.holder_page_states(i.holder_responses))
    wh.save_report("holder_truncated_runs", bounds.where("truncated"))
    _quarantine(wh, "holder_responses", i.holder_responses)
    owners = V.cdp_owners(i.holder_responses, i.protocol_registry).checkpoint()
    held = _polled(wh, i.utxo_responses, owners)
    rows = V.cdp_tvl(
        i.holder_responses, i.utxo_responses, i.price_responses, i.token_registry, i.protocol_registry, combine, owners,
        held if combine == "sum" else None,
    ).checkpoint()
    wh.insert_new("dim_asset", asset_dimension(i.token_registry, rows.select(F.col("asset_symbol").alias("unit"))))
    wh.insert_new("tvl_fact", rows)
    _retention(wh, "tvl_fact", retention_days, as_of)
    return rows


def cdp_tvl_first_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """CDP collateral counting only the first amount of each asset per run and address (the legacy per-amount insert)."""
    return cdp_tvl_rows(spark, data_dir, combine="first")


def dex_pool_tvl_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    i = inputs(spark, data_dir)
    return V.dex_pool_tvl(
        S.pool_list_entries(i.pool_responses), i.utxo_responses, i.price_responses, i.token_registry, i.protocol_registry
    )


def dex_pool_tvl_job(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None, retention_days: int = 0, as_of=None) -> DataFrame:
    """USD value per DEX pool address, asset and day."""
    i = inputs(spark, data_dir)
    wh = job_warehouse(spark, "dex_pool_tvl_job", i, warehouse, ("tvl_fact",))
    wh.save_report("address_registry", H.address_registry(i.pool_responses, i.protocol_registry))
    _quarantine(wh, "pool_responses", i.pool_responses)
    entries = S.pool_list_entries(i.pool_responses)
    pools = V.pool_addresses(entries, i.protocol_registry).checkpoint()
    held = _polled(wh, i.utxo_responses, pools)
    rows = V.dex_pool_tvl(
        entries, i.utxo_responses, i.price_responses, i.token_registry, i.protocol_registry, pools, held
    ).checkpoint()
    wh.insert_new("tvl_fact", rows)
    _retention(wh, "tvl_fact", retention_days, as_of)
    return rows


def lending_pool_tvl_job(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None, retention_days: int = 0, as_of=None) -> DataFrame:
    """Lending pool TVL readings -> TVL fact, first reading of the day wins."""
    i = inputs(spark, data_dir)
    wh = job_warehouse(spark, "lending_pool_tvl_job", i, warehouse, ("tvl_fact",))
    rows = T.lending_pool_tvl(i.pool_values).checkpoint()
    wh.insert_new("tvl_fact", rows)
    _retention(wh, "tvl_fact", retention_days, as_of)
    return rows


def onchain_tvl_rows(i: Inputs) -> DataFrame:
    """CDP and DEX pool rows from one pass over the UTxO bodies, with their ``producer`` tag."""
    return V.onchain_tvl(
        i.holder_responses, S.pool_list_entries(i.pool_responses), i.utxo_responses, i.price_responses, i.token_registry,
        i.protocol_registry,
    )


def tvl_source_union_rows(i: Inputs) -> DataFrame:
    # Producer order: protocol totals (0), CDP (1), DEX pools (2), lending pools (3).
    return T.first_producer_wins(
        [
            T.protocol_tvl_daily(i.tvl_responses, i.protocol_registry),
            onchain_tvl_rows(i),
            T.lending_pool_tvl(i.pool_values).withColumn("producer", F.lit(3)),
        ]
    )


def tvl_source_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """One TVL fact from the protocol-total, CDP, DEX pool and lending pool producers (earlier producer wins a key)."""
    return tvl_source_union_rows(inputs(spark, data_dir))


def insert_if_absent(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Merge the protocol-total rows into the stored TVL history, stored rows winning; a repeat changes nothing."""
    i = inputs(spark, data_dir)
    wh = job_warehouse(spark, "insert_if_absent", i, warehouse, ("tvl_fact",))
    batch = T.protocol_tvl_daily(i.tvl_responses, i.protocol_registry)
    for _ in range(2):
        wh.insert_new("tvl_fact", batch)
    return wh.read("tvl_fact").select("protocol_name", "asset_symbol", "snapshot_date", "address", "tvl_usd", "data_source")


# ------------------------------------------------------------------ yields, wallets, risk


def apy_snapshots_job(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None, retention_days: int = 0, as_of=None) -> DataFrame:
    """Daily supply and borrow APY rows per lending pool; rates that do not fit are quarantined."""
    i = inputs(spark, data_dir)
    wh = job_warehouse(spark, "apy_snapshots_job", i, warehouse)
    cand = A.apy_candidates(i.lending_rates).checkpoint()
    wh.save_report("apy_quarantine", cand.where(~F.col("fits")).drop("apy_value", "fits"))
    rows = A.apy_daily(cand).checkpoint()
    wh.insert_new("apy_fact", rows)
    _retention(wh, "apy_fact", retention_days, as_of)
    return rows.select("protocol_name", "asset_symbol", "snapshot_date", "pool_name", "apy_value", "data_source")


def top_wallet_rows(i: Inputs, k: int = 10) -> DataFrame:
    balances = W.holder_balances(i.holder_responses, i.price_responses, i.token_registry, i.protocol_registry)
    return W.daily_top_wallets(W.split_fitting(balances)[0], k)


def top_wallets_job(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None, retention_days: int = 0, as_of=None, k: int = 10) -> DataFrame:
    """Daily top-k holders in USD of each CDP debt token, from the day's first run with holder pages."""
    i = inputs(spark, data_dir)
    wh = job_warehouse(spark, "top_wallets_job", i, warehouse, ("wallet_fact",))
    balances = W.holder_balances(i.holder_responses, i.price_responses, i.token_registry, i.protocol_registry).checkpoint()
    fit, bad = W.split_fitting(balances)
    wh.save_report("wallet_quarantine", bad)
    rows = W.daily_top_wallets(fit, k).checkpoint()
    wh.insert_new("wallet_fact", rows)
    _retention(wh, "wallet_fact", retention_days, as_of)
    return rows


def top_holders(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k largest holders in USD of each CDP debt token in every run."""
    i = inputs(spark, data_dir)
    return W.top_holders(i.holder_responses, i.price_responses, i.token_registry, i.protocol_registry, k)


def store_risk(wh: Warehouse, rows: DataFrame) -> None:
    """Insert risk rows; metrics of 10^12 or more don't fit the fact and go to the ``unstorable_metrics`` report."""
    wh.save_report("unstorable_metrics", rows.where("metric_value is null"))
    wh.insert_new("risk_fact", rows.where("metric_value is not null"))


def risk_metrics_job(spark: SparkSession, data_dir: str, as_of=None, warehouse: Warehouse | None = None, retention_days: int = 0) -> DataFrame:
    """TVL volatility and whale concentration for every registry protocol as of a day (default: the newest stored day)."""
    i = inputs(spark, data_dir)
    tvl, wallets = i.tvl_snapshots, i.wallet_snapshots
    day = F.lit(as_of).cast("date") if as_of is not None else latest_day(tvl, wallets)
    rows = R.risk_metrics(tvl, wallets, i.protocol_registry, day).checkpoint()
    wh = job_warehouse(spark, "risk_metrics_job", i, warehouse)
    store_risk(wh, rows)
    _retention(wh, "risk_fact", retention_days, as_of)
    return rows


def risk_metrics_history(spark: SparkSession, data_dir: str, date_from=None, date_to=None, warehouse: Warehouse | None = None) -> DataFrame:
    """Both metrics for every protocol and day of a range (default: the stored span), each day seeing data up to itself."""
    from tvlforge.plans.common import earliest_day

    i = inputs(spark, data_dir)
    tvl, wallets = i.tvl_snapshots, i.wallet_snapshots
    lo = F.lit(date_from).cast("date") if date_from is not None else earliest_day(tvl, wallets)
    hi = F.lit(date_to).cast("date") if date_to is not None else latest_day(tvl, wallets)
    wide = R.risk_history(tvl, wallets, i.protocol_registry, lo, hi).checkpoint()
    wh = job_warehouse(spark, "risk_metrics_history", i, warehouse)
    store_risk(wh, R.metric_rows(wide, "as_of"))
    return wide




# --------------------------------------------------------------------------- reference SQL (DuckDB)


_TVL_OUT = "protocol_name, snapshot_date, address, asset_symbol, tvl_usd"

_DAILY_PRICES = """
daily_prices AS (
    SELECT asset_symbol, (fetched_at AT TIME ZONE 'UTC')::DATE AS snapshot_date,
           first(price_usd ORDER BY fetched_at DESC, response_id DESC) AS price_usd, max(fetched_at) AS observed_at,
           'CoinGecko' AS data_source
    FROM tracked_quotes GROUP BY asset_symbol, (fetched_at AT TIME ZONE 'UTC')::DATE
)"""

TOKEN_PRICES_JOB_SQL = with_steps(PRICE_QUOTES, _DAILY_PRICES) + (
    "SELECT asset_symbol, snapshot_date, price_usd, observed_at, data_source FROM daily_prices"
)

RAW_PRICE_APPEND_SQL = with_steps(PRICE_QUOTES) + "SELECT coin_id, price_usd, fetched_at AS observed_at FROM tracked_quotes"

UPSERT_LATEST_SQL = with_steps(PRICE_QUOTES) + """,
cut AS (
    SELECT make_timestamp((epoch_us(min(landed_at)) + epoch_us(max(landed_at))) // 2) AS c FROM price_responses
),
parts AS (
    SELECT q.*, CASE WHEN timezone('UTC', q.landed_at) < (SELECT c FROM cut) THEN 0 ELSE 1 END AS batch FROM tracked_quotes q
),
daily AS (
    SELECT batch, asset_symbol, (fetched_at AT TIME ZONE 'UTC')::DATE AS snapshot_date,
           first(price_usd ORDER BY fetched_at DESC, response_id DESC) AS price_usd, max(fetched_at) AS observed_at
    FROM parts GROUP BY batch, asset_symbol, (fetched_at AT TIME ZONE 'UTC')::DATE
)
SELECT asset_symbol, snapshot_date, first(price_usd ORDER BY observed_at DESC, batch DESC) AS price_usd,
       max(observed_at) AS observed_at, 'CoinGecko' AS data_source
FROM daily GROUP BY asset_symbol, snapshot_date
"""

PROTOCOL_TVL_JOB_SQL = with_steps(TVL_VALUES, PROTOCOL_DAILY) + (
    "SELECT protocol_name, snapshot_date, address, asset_symbol, tvl_usd, data_source FROM protocol_daily"
)

CDP_TVL_STEPS = with_steps(HOLDERS, UTXO_AMOUNTS, PRICE_QUOTES, UNIT_SYMBOLS, CDP_OWNERS, holdings_rows("cdp", "cdp_owners", "sum", True))
CDP_FIRST_AMOUNT_STEPS = with_steps(
    HOLDERS, UTXO_AMOUNTS, PRICE_QUOTES, UNIT_SYMBOLS, CDP_OWNERS, holdings_rows("cdp", "cdp_owners", "first", True)
)
DEX_POOL_TVL_STEPS = with_steps(POOL_ENTRIES, UTXO_AMOUNTS, PRICE_QUOTES, UNIT_SYMBOLS, POOL_OWNERS, holdings_rows("dex", "pool_owners"))
ALL_TVL_STEPS = with_steps(
    TVL_VALUES,
    PROTOCOL_DAILY,
    HOLDERS,
    UTXO_AMOUNTS,
    POOL_ENTRIES,
    PRICE_QUOTES,
    UNIT_SYMBOLS,
    CDP_OWNERS,
    POOL_OWNERS,
    holdings_rows("cdp", "cdp_owners", "sum", True),
    holdings_rows("dex", "pool_owners"),
    LENDING_ROWS,
)

CDP_TVL_JOB_SQL = CDP_TVL_STEPS + f"SELECT {_TVL_OUT}, priced, data_source FROM cdp_rows"

CDP_TVL_FIRST_AMOUNT_SQL = CDP_FIRST_AMOUNT_STEPS + f"SELECT {_TVL_OUT}, priced, data_source FROM cdp_rows"

DEX_POOL_TVL_JOB_SQL = DEX_POOL_TVL_STEPS + f"SELECT {_TVL_OUT}, priced, data_source FROM dex_rows"

LENDING_POOL_TVL_JOB_SQL = with_steps(LENDING_ROWS) + f"SELECT {_TVL_OUT}, data_source FROM lending_rows WHERE tvl_usd IS NOT NULL"

TVL_SOURCE_UNION_SQL = ALL_TVL_STEPS + f"""
, producers AS (
    SELECT {_TVL_OUT}, NULL::BOOLEAN AS priced, data_source, 0 AS producer FROM protocol_daily
    UNION ALL SELECT {_TVL_OUT}, priced, data_source, 1 FROM cdp_rows
    UNION ALL SELECT {_TVL_OUT}, priced, data_source, 2 FROM dex_rows
    UNION ALL SELECT {_TVL_OUT}, NULL::BOOLEAN, data_source, 3 FROM lending_rows WHERE tvl_usd IS NOT NULL
)
SELECT protocol_name, snapshot_date, address, asset_symbol,
       first(tvl_usd ORDER BY producer) AS tvl_usd, first(priced ORDER BY producer) AS priced,
       first(data_source ORDER BY producer) AS data_source
FROM producers GROUP BY protocol_name, snapshot_date, address, asset_symbol
"""

INSERT_IF_ABSENT_SQL = with_steps(TVL_VALUES, PROTOCOL_DAILY) + """
SELECT protocol_name, asset_symbol, snapshot_date, address, tvl_usd, data_source FROM tvl_snapshots
UNION ALL
SELECT p.protocol_name, p.asset_symbol, p.snapshot_date, p.address, p.tvl_usd, p.data_source FROM protocol_daily p
WHERE NOT EXISTS (
    SELECT 1 FROM tvl_snapshots s
    WHERE s.protocol_name IS NOT DISTINCT FROM p.protocol_name AND s.asset_symbol IS NOT DISTINCT FROM p.asset_symbol
      AND s.snapshot_date IS NOT DISTINCT FROM p.snapshot_date AND s.address IS NOT DISTINCT FROM p.address
)
"""

APY_SNAPSHOTS_JOB_SQL = with_steps(APY_CANDIDATES) + """
SELECT protocol_name, asset_symbol, snapshot_date, pool_name,
       CAST(first(v8 ORDER BY observed_at, v8) AS DECIMAL(10, 8)) AS apy_value, 'Estimated' AS data_source
FROM apy_candidates WHERE abs(v8) < 100
GROUP BY protocol_name, asset_symbol, snapshot_date, pool_name
"""

TOP_HOLDERS_SQL = with_steps(HOLDERS, PRICE_QUOTES, HOLDER_BALANCES) + """
SELECT fetched_at, protocol_name, rank::INTEGER AS rank, wallet_address, CAST(balance_usd AS DECIMAL(38, 8)) AS balance_usd
FROM (
    SELECT *, row_number() OVER (PARTITION BY fetched_at, protocol_name ORDER BY balance_usd DESC, wallet_address) AS rank
    FROM holder_balances WHERE balance_usd IS NOT NULL
) WHERE rank <= 10
"""

TOP_WALLETS_JOB_SQL = with_steps(HOLDERS, PRICE_QUOTES, HOLDER_BALANCES) + """,
ranked AS (
    SELECT *, (fetched_at AT TIME ZONE 'UTC')::DATE AS snapshot_date,
           row_number() OVER (PARTITION BY fetched_at, protocol_name ORDER BY balance_usd DESC, wallet_address) AS rank
    FROM holder_balances WHERE balance_usd IS NOT NULL AND abs(balance_usd) < 1000000000000
),
first_run AS (SELECT protocol_name, snapshot_date, min(fetched_at) AS fetched_at FROM ranked WHERE rank <= 10 GROUP BY ALL)
SELECT r.protocol_name, r.asset_symbol, r.snapshot_date, r.wallet_address, CAST(r.balance_usd AS DECIMAL(20, 8)) AS balance_usd,
       r.rank::INTEGER AS rank, 'Blockfrost/CoinGecko' AS data_source
FROM ranked r JOIN first_run f USING (protocol_name, snapshot_date, fetched_at)
WHERE r.rank <= 10
"""

_RISK_DAY = """
risk_day AS (SELECT greatest((SELECT max(snapshot_date) FROM tvl_snapshots), (SELECT max(snapshot_date) FROM wallet_snapshots)) AS as_of),
vol AS (
    SELECT protocol_name, count(*) AS n, stddev_samp(tvl_usd::DOUBLE) AS sd FROM tvl_snapshots, risk_day
    WHERE snapshot_date > as_of - 7 AND snapshot_date <= as_of GROUP BY protocol_name
),
ranked_wallets AS (
    SELECT protocol_name, balance_usd, row_number() OVER (PARTITION BY protocol_name ORDER BY balance_usd DESC) AS rn
    FROM wallet_snapshots, risk_day WHERE snapshot_date <= as_of
),
conc AS (SELECT protocol_name, sum(balance_usd) AS total, sum(balance_usd) FILTER (WHERE rn <= 10) AS top FROM ranked_wallets GROUP BY 1),
wide AS (
    SELECT r.protocol_name, (SELECT as_of FROM risk_day) AS as_of,
           CASE WHEN coalesce(v.n, 0) < 2 THEN 0.0 ELSE v.sd END AS tvl_volatility,
           CASE WHEN c.total IS NULL OR c.total <= 0 THEN 0.0 ELSE 100.0 * c.top::DOUBLE / c.total::DOUBLE END AS whale_concentration_pct
    FROM protocol_registry r LEFT JOIN vol v USING (protocol_name) LEFT JOIN conc c USING (protocol_name)
)"""

RISK_METRICS_JOB_SQL = "WITH " + _RISK_DAY + """
SELECT protocol_name, as_of AS snapshot_date, 'tvl_volatility' AS metric_name, CAST(tvl_volatility AS DECIMAL(20, 8)) AS metric_value,
       'Internal Calculation' AS data_source FROM wide
UNION ALL
SELECT protocol_name, as_of, 'whale_concentration_pct', CAST(whale_concentration_pct AS DECIMAL(20, 8)), 'Internal Calculation' FROM wide
"""

RISK_METRICS_HISTORY_SQL = """
WITH bounds AS (
    SELECT least((SELECT min(snapshot_date) FROM tvl_snapshots), (SELECT min(snapshot_date) FROM wallet_snapshots)) AS lo,
           greatest((SELECT max(snapshot_date) FROM tvl_snapshots), (SELECT max(snapshot_date) FROM wallet_snapshots)) AS hi
),
days AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS as_of FROM bounds),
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
conc AS (SELECT protocol_name, as_of, sum(balance_usd) AS total, sum(balance_usd) FILTER (WHERE rn <= 10) AS top FROM wr GROUP BY ALL)
SELECT g.protocol_name, g.as_of,
       CASE WHEN coalesce(v.n, 0) < 2 THEN 0.0 ELSE v.sd END AS tvl_volatility,
       CASE WHEN c.total IS NULL OR c.total <= 0 THEN 0.0 ELSE 100.0 * c.top::DOUBLE / c.total::DOUBLE END AS whale_concentration_pct
FROM grid g LEFT JOIN vol v USING (protocol_name, as_of) LEFT JOIN conc c USING (protocol_name, as_of)
"""
