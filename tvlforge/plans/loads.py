"""Loads into a lasting warehouse: what is new, and what the facts were before this library kept them.

Every fact row depends only on the runs (or readings) of its own UTC day.  So a load
looks up which landed records the warehouse doesn't know yet, rebuilds the facts of their
days from everything that landed for those days, and writes the days that come out
different.  A late response thus reopens its day, and a repeated load finds nothing new.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tvlforge.functions.calendar import utc_date, utc_midnight
from tvlforge.operators import apy as A
from tvlforge.operators import prices as P
from tvlforge.operators import reads as Q
from tvlforge.operators import risk as R
from tvlforge.operators.dimensions import asset_dimension, calendar_days, protocol_dimension, run_days
from tvlforge.plans import facts as J
from tvlforge.plans.common import HISTORY, feeds, inputs, job_warehouse, latest_day
from tvlforge.schemas import FEED_TABLES, TVL, WAREHOUSE
from tvlforge.sinks.warehouse import Warehouse, run_warehouse
from tvlforge.sources import feeds as S
from tvlforge.sources.tables import RUN_TIME, Inputs, Landed


class Fact(NamedTuple):
    table: str
    feeds: tuple[str, ...]
    rows: Callable[[Inputs], DataFrame]


FACTS = {
    "prices": Fact("price_fact", ("price_responses",), lambda i: J.daily_prices(i.price_responses, i.token_registry)),
    "tvl": Fact("tvl_fact", (*FEED_TABLES, "pool_values"), J.tvl_source_union_rows),
    "apy": Fact("apy_fact", ("lending_rates",), lambda i: A.apy_daily(A.apy_candidates(i.lending_rates))),
    "wallets": Fact("wallet_fact", ("holder_responses", "price_responses"), J.top_wallet_rows),
}
REPORT = "fact string, snapshot_date date, rows_added bigint, rows_removed bigint, rows_changed bigint, rows_total bigint"


def landed_records(i: Inputs) -> DataFrame:
    """``feed, record_id, snapshot_date`` of every landed record; bodies aren't read."""
    frames = []
    for feed, run_time in RUN_TIME.items():
        rows = getattr(i, feed)
        record = F.col("response_id") if "response_id" in rows.columns else F.xxhash64(*rows.columns)
        frames.append(rows.select(F.lit(feed).alias("feed"), record.alias("record_id"), utc_date(F.col(run_time)).alias("snapshot_date")))
    return reduce(lambda a, b: a.unionByName(b), frames).distinct()


def load_new(wh: Warehouse, spark: SparkSession, data_dir: str, before: Column | None = None) -> DataFrame:
    """Bring facts up to date with all records that landed (before a time, if given); return what changed per fact and day.

    The records are noted as loaded at the end, so a load that was stopped starts over and ends the same.
    """
    new = wh.new_rows("loaded", landed_records(Landed(spark, data_dir, before))).checkpoint()
    days: dict[str, set[date]] = {}
    for r in new.select("feed", "snapshot_date").distinct().collect():  # bounded by feeds times calendar days
        days.setdefault(r.feed, set()).add(r.snapshot_date)
    reports = [spark.createDataFrame([], REPORT)]
    for name, fact in FACTS.items():
        touched = sorted(set().union(*(days.get(f, set()) for f in fact.feeds)))
        if not touched:
            continue
        i = Landed(spark, data_dir, before, touched)
        report = wh.replace_days(fact.table, fact.rows(i), touched)
        reports.append(report.select(F.lit(name).alias("fact"), "snapshot_date", "rows_added", "rows_removed", "rows_changed", "rows_total"))
    landed = {f: getattr(Landed(spark, data_dir, before, sorted(d)), f) for f, d in days.items() if f in FEED_TABLES}
    if landed:
        wh.quarantine(S.response_rejects(landed))
    if polls := landed.get("price_responses"):
        tokens = inputs(spark, data_dir).token_registry
        wh.insert_new("raw_prices", J.raw_quotes(polls, tokens), ("response_id", "coin_id"))
        wh.add_to_report("price_missing_quotes", P.missing_quotes(polls, tokens))
    if pages := landed.get("holder_responses"):
        wh.add_to_report("holder_truncated_runs", S.holder_read_bounds(S.holder_page_states(pages)).where("truncated"))
    wh.append("loaded", new)
    return reduce(lambda a, b: a.unionByName(b), reports)


def incremental_warehouse_load(spark: SparkSession, data_dir: str, cut=None, warehouse: Warehouse | None = None) -> DataFrame:
    """Load newly landed records into the price, TVL, yield and wallet facts; return the rows added, removed and changed per fact and day.

    Without a warehouse a fresh one first gets everything that landed before ``cut`` (default: the
    start of the newest day with a price poll).  A given warehouse knows what it holds, and ``cut`` is not used.
    """
    if warehouse is None:
        warehouse = run_warehouse(spark, "incremental_warehouse_load")
        newest_day = inputs(spark, data_dir).price_responses.select(utc_midnight(utc_date(F.max("fetched_at")))).scalar()
        load_new(warehouse, spark, data_dir, newest_day if cut is None else F.lit(cut).cast("timestamp"))
    return load_new(warehouse, spark, data_dir)


def newest_total_day(i: Inputs) -> date | None:
    """The newest UTC day with a poll of protocol totals."""
    return i.tvl_responses.select(utc_date(F.max("fetched_at"))).first()[0]


def warehouse_history_load(spark: SparkSession, data_dir: str, as_of=None, retention_days: int = 30, warehouse: Warehouse | None = None) -> DataFrame:
    """Take in the stored TVL and wallet history, load the landed feeds, and apply retention to old and new rows alike.

    Returns the rows of both facts as the warehouse holds them; the ``retention`` report has the
    number of deleted rows per fact.  ``as_of`` defaults to the newest day with a poll of protocol totals.
    """
    i = inputs(spark, data_dir)
    wh = job_warehouse(spark, "warehouse_history_load", i, warehouse, tuple(HISTORY))
    load_new(wh, spark, data_dir)
    day = as_of or newest_total_day(i)
    deleted = [(t, wh.prune(t, day, retention_days) if day else 0) for t in HISTORY]
    wh.save_report("retention", spark.createDataFrame(deleted, "table_name string, deleted bigint"))
    return stored_values(wh)


def stored_values(wh: Warehouse) -> DataFrame:
    """TVL and wallet rows of a warehouse in one layout."""
    parts = (("tvl", "tvl_fact", "address", "tvl_usd"), ("wallets", "wallet_fact", "wallet_address", "balance_usd"))
    frames = [
        wh.read(table).select(
            F.lit(fact).alias("fact"), "protocol_name", "asset_symbol", "snapshot_date", F.col(address).alias("address"),
            F.col(value).cast(TVL).alias("value_usd"), "data_source", F.coalesce("was_stored", F.lit(False)).alias("was_stored"),
        )
        for fact, table, address, value in parts
    ]
    return frames[0].unionByName(frames[1])


def protocol_overview(spark: SparkSession, data_dir: str, as_of=None, warehouse: Warehouse | None = None) -> DataFrame:
    """The summary row of every registry protocol, read from the warehouse after the landed feeds are loaded.

    ``as_of`` defaults to the newest day with a poll of protocol totals.
    """
    i = inputs(spark, data_dir)
    wh = job_warehouse(spark, "protocol_overview", i, warehouse, tuple(HISTORY))
    load_new(wh, spark, data_dir)
    return Q.protocol_overview(wh.read("tvl_fact"), wh.read("wallet_fact"), i.protocol_registry, as_of or newest_total_day(i))


def daily_warehouse_load(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None, retention_days: int = 0) -> DataFrame:
    """Load what landed since the last time into every fact and dimension, then compute the day's risk metrics; safe to repeat.

    Returns one row per table with its row count after the load.  Dimension keys come from names, so
    facts needn't wait for their dimensions.
    """
    i = inputs(spark, data_dir)
    wh = job_warehouse(spark, "daily_warehouse_load", i, warehouse, tuple(HISTORY))
    load_new(wh, spark, data_dir)
    tvl, wallets, yields = (wh.read(t) for t in ("tvl_fact", "wallet_fact", "apy_fact"))
    names = reduce(lambda a, b: a.unionByName(b), [df.select("protocol_name") for df in (i.protocol_registry, tvl, wallets, yields)])
    wh.insert_new("dim_protocol", protocol_dimension(names, i.protocol_registry))
    assets = reduce(lambda a, b: a.unionByName(b), [df.select(F.col("asset_symbol").alias("unit")) for df in (tvl, wallets, yields)])
    wh.insert_new("dim_asset", asset_dimension(i.token_registry, assets))
    runs = run_days(list(feeds(i).values())).select(F.col("date").alias("snapshot_date"))
    days = reduce(lambda a, b: a.unionByName(b), [df.select("snapshot_date") for df in (tvl, wallets, yields, runs)])
    span = days.agg(F.min("snapshot_date").alias("lo"), F.max("snapshot_date").alias("hi"))
    wh.insert_new("dim_time", calendar_days(span.select("lo").scalar(), span.select("hi").scalar()))
    as_of = spark.range(1).select(latest_day(tvl, wallets)).first()[0]
    J.store_risk(wh, R.risk_metrics(tvl, wallets, i.protocol_registry, as_of).checkpoint())
    for table in (fact.table for fact in FACTS.values()):
        wh.prune(table, as_of, retention_days)
    counts = [(t, wh.read(t).count()) for t in WAREHOUSE]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
