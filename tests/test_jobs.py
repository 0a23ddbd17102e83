"""Whole-job properties: repeating a load changes nothing, estimates stay within bounds, results ignore partitioning."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

from pyspark.sql import functions as F

from tests.compare import diff, rows_of_spark
from tvlforge.plans import facts, loads
from tvlforge.sinks.warehouse import run_warehouse
from tvlforge.sources.feeds import holder_entries
from tvlforge.sources.tables import Inputs


def test_daily_load_is_safe_to_repeat(spark, sf0001):
    wh = run_warehouse(spark, "test-daily")
    first = {r.table_name: r.row_count for r in loads.daily_warehouse_load(spark, sf0001, warehouse=wh).collect()}
    second = {r.table_name: r.row_count for r in loads.daily_warehouse_load(spark, sf0001, warehouse=wh).collect()}
    assert first == second
    assert first["tvl_fact"] > 0 and first["price_fact"] > 0 and first["risk_fact"] > 0
    # every fact row reaches its dimensions through the derived keys
    for fact in ("tvl_fact", "wallet_fact", "risk_fact", "apy_fact"):
        rows = wh.read(fact)
        assert rows.join(wh.read("dim_protocol"), "protocol_id", "left_anti").count() == 0
        assert rows.join(wh.read("dim_time"), "time_id", "left_anti").count() == 0
    assets = wh.read("tvl_fact").where("asset_id IS NOT NULL")
    assert assets.join(wh.read("dim_asset"), "asset_id", "left_anti").count() == 0


def test_results_do_not_depend_on_partitioning(spark, sf001):
    before = rows_of_spark(facts.cdp_tvl_rows(spark, sf001))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = rows_of_spark(facts.cdp_tvl_rows(spark, sf001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert not diff(before, after)


def test_risk_job_keeps_stored_rows(spark, sf0001):
    wh = run_warehouse(spark, "test-risk")
    rows = facts.risk_metrics_job(spark, sf0001, warehouse=wh).collect()
    again = facts.risk_metrics_job(spark, sf0001, warehouse=wh).collect()
    assert rows and sorted(rows) == sorted(again)
    assert wh.read("risk_fact").count() == len(rows)


def test_lag_percentiles_close_to_exact(spark, sf001):
    from tvlforge.plans import feeds

    got = {(r.table_name, r.day): r for r in feeds.landing_lag_percentiles(spark, sf001).collect()}
    i = Inputs(spark, sf001)
    assert got
    for table in ("price_responses", "tvl_responses", "utxo_responses"):
        df = getattr(i, table).select("response_id", "fetched_at", "landed_at").distinct()
        lags = (
            df.select(F.to_date("fetched_at").alias("day"), ((F.unix_micros("landed_at") - F.unix_micros("fetched_at")) / 1e6).alias("lag"))
            .groupBy("day")
            .agg(F.sort_array(F.collect_list("lag")).alias("lags"))
            .collect()
        )
        for r in lags:
            values = r.lags
            row = got[(table, r.day)]
            assert row.responses == len(values)
            # the sketch returns a value whose rank is within 1/accuracy of the asked rank
            for p, v in ((0.5, row.p50_lag_seconds), (0.9, row.p90_lag_seconds), (0.99, row.p99_lag_seconds)):
                assert v in values
                rank = sum(1 for x in values if x <= v)
                assert abs(rank - p * len(values)) <= max(1, 0.01 * len(values)) + 1


def test_results_do_not_depend_on_session_time_zone(spark, sf001):
    from tvlforge.plans import analytics, feeds

    checks = [
        lambda: facts.token_prices_job(spark, sf001),
        lambda: analytics.tvl_series_response(spark, sf001),
        lambda: analytics.risk_metrics_response(spark, sf001),
        lambda: feeds.feed_health_daily(spark, sf001),
    ]
    utc = [rows_of_spark(c()) for c in checks]
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        # collect in UTC again so only the computation, not the display, sees the other zone
        frames = [c() for c in checks]
        spark.conf.set("spark.sql.session.timeZone", old)
        shifted = [rows_of_spark(f) for f in frames]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    for a, b in zip(utc, shifted):
        assert not diff(a, b)


def exchanged_columns(df) -> list[str]:
    """The input columns of every exchange in the plan."""
    text = df._jdf.queryExecution().explainString(df._sc._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    return re.findall(r"\) (?:Broadcast)?Exchange\nInput \[\d+\]: \[(.*)\]", text)


def test_no_exchange_carries_response_bodies(spark, sf001):
    from tvlforge.sources import feeds as S

    i = Inputs(spark, sf001)
    plans = [
        facts.cdp_tvl_rows(spark, sf001), facts.dex_pool_tvl_rows(spark, sf001), facts.onchain_tvl_rows(i),
        facts.top_holders(spark, sf001), S.utxo_amounts(i.utxo_responses), S.utxo_units(i.utxo_responses),
    ]
    for df in plans:
        columns = exchanged_columns(df)
        assert columns and not [c for c in columns if re.search(r"\b(body|parsed)#", c)]


def test_building_a_plan_starts_no_job(spark, sf001):
    spark.sparkContext.setJobGroup("plan-only", "building a plan")
    try:
        facts.cdp_tvl_rows(spark, sf001)
        facts.top_holders(spark, sf001)
        assert not list(spark.sparkContext.statusTracker().getJobIdsForGroup("plan-only"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_cdp_job_quarantines_its_own_failed_utxo_responses(spark, sf001):
    from tvlforge.operators import valuation as V
    from tvlforge.sources import feeds as S

    i = Inputs(spark, sf001)
    wh = run_warehouse(spark, "test-cdp-quarantine")
    facts.cdp_tvl_job(spark, sf001, warehouse=wh)
    got = rows_of_spark(
        wh.read("quarantine").where("table_name = 'utxo_responses'")
        .select("table_name", "response_id", "fetched_at", "request_key", "status", "reason")
    )
    owners = V.cdp_owners(i.holder_responses, i.protocol_registry).select("fetched_at", F.col("address").alias("request_key")).distinct()
    want = rows_of_spark(
        S.response_rejects({"utxo_responses": i.utxo_responses}).join(owners, ["fetched_at", "request_key"], "left_semi")
        .select("table_name", "response_id", "fetched_at", "request_key", "status", "reason")
    )
    assert got and not diff(got, want)


def test_scans_quarantine_unusable_responses_once(spark, sf001):
    from tvlforge.plans import feeds
    from tvlforge.sources import feeds as S

    i = Inputs(spark, sf001)
    wh = run_warehouse(spark, "test-scan-quarantine")
    for _ in range(2):
        feeds.protocol_tvl_scan(spark, sf001, warehouse=wh).collect()
        feeds.pool_list_scan(spark, sf001, warehouse=wh).collect()
    got = rows_of_spark(wh.read("quarantine").select("table_name", "response_id", "fetched_at", "request_key", "status", "reason"))
    want = rows_of_spark(S.response_rejects({"tvl_responses": i.tvl_responses, "pool_responses": i.pool_responses}))
    assert got and not diff(got, want)


def test_init_with_reset_empties_tables(spark):
    wh = run_warehouse(spark, "test-init")
    wh.init()
    schema = "protocol_name string, asset_symbol string, address string, tvl_usd decimal(38,8), priced boolean, data_source string, snapshot_date date"
    wh.append("tvl_fact", spark.createDataFrame([("Vaultly", None, "Overall", Decimal(1), None, "Test", dt.date(2024, 1, 1))], schema))
    assert wh.read("tvl_fact").count() == 1
    wh.init()
    assert wh.read("tvl_fact").count() == 1
    wh.init(reset=True)
    assert wh.read("tvl_fact").count() == 0


def test_job_retention_prunes_stored_and_new_rows(spark, sf001):
    wh = run_warehouse(spark, "test-job-retention")
    rows = facts.lending_pool_tvl_job(spark, sf001, warehouse=wh, retention_days=20, as_of="2025-03-12").checkpoint()
    cutoff = F.lit("2025-02-20").cast("date")
    stored = Inputs(spark, sf001).tvl_snapshots
    kept = wh.read("tvl_fact")
    assert rows.where(F.col("snapshot_date") < cutoff).count() and stored.where(F.col("snapshot_date") < cutoff).count()
    assert kept.where(F.col("snapshot_date") < cutoff).count() == 0
    assert kept.where("was_stored").count() == stored.where(F.col("snapshot_date") >= cutoff).count()
