"""Queries with non-default parameters, and rules the shipped tables do not trigger."""

from __future__ import annotations

import datetime as dt
from tests.builders import protocols, tokens, tvl_rows, wallet_rows
from tests.compare import diff, duck, rows_of_duck, rows_of_spark
from tvlforge.operators.quality import constraint_check
from tvlforge.plans import analytics

D = dt.date


def test_pattern_and_scope_parameters(spark, sf001):
    con = duck(sf001)
    got = rows_of_spark(analytics.tvl_time_series(spark, sf001, pattern="%OO%"))
    want = rows_of_duck(
        con,
        "SELECT row_number() OVER (ORDER BY snapshot_date, protocol_name, address NULLS FIRST, asset_symbol NULLS FIRST, "
        "tvl_usd)::BIGINT, protocol_name, timezone('UTC', snapshot_date::TIMESTAMP), address, asset_symbol, tvl_usd "
        "FROM tvl_snapshots WHERE lower(protocol_name) LIKE '%oo%'",
    )
    assert got and not diff(got, want)
    latest = dict(analytics.whale_concentration(spark, sf001, as_of="2025-03-01", k=3, scope="latest").collect())
    want_latest = dict(
        con.sql(
            "WITH w AS (SELECT * FROM wallet_snapshots WHERE snapshot_date <= DATE '2025-03-01'), "
            "d AS (SELECT protocol_name, max(snapshot_date) AS m FROM w GROUP BY 1), "
            "r AS (SELECT w.protocol_name, balance_usd, row_number() OVER (PARTITION BY w.protocol_name ORDER BY balance_usd DESC) rn "
            "FROM w JOIN d ON d.protocol_name = w.protocol_name AND w.snapshot_date = d.m) "
            "SELECT p.protocol_name, CASE WHEN sum(balance_usd) > 0 THEN 100.0 * sum(balance_usd) FILTER (WHERE rn <= 3)::DOUBLE "
            "/ sum(balance_usd)::DOUBLE ELSE 0.0 END FROM protocol_registry p LEFT JOIN r USING (protocol_name) GROUP BY 1"
        ).fetchall()
    )
    assert latest.keys() == want_latest.keys()
    for name, value in latest.items():
        assert abs(value - want_latest[name]) < 1e-9


def test_constraint_rules_on_made_up_violations(spark):
    long_address = "addr_test_" + "x" * 300  # invented, longer than the 255-character limit
    tvl = tvl_rows(
        spark,
        [
            ("Vaultly", None, D(2024, 1, 1), "Overall", 1),
            ("Vaultly", None, D(2024, 1, 1), "Overall", 2),
            ("Ghost", "ADA", D(2024, 1, 1), long_address, 3),
            ("Vaultly", "NOPE", D(2024, 1, 2), "addr_test_1", 4),
        ],
    )
    wallets = wallet_rows(spark, [("Vaultly", D(2024, 1, 1), "w1", 1)])
    nulls = spark.createDataFrame([("Vaultly", None, D(2024, 1, 3), "a", None, "x")], tvl.schema)
    got = {
        (r.table_name, r.rule, r.column_name): r.violations
        for r in constraint_check(tvl.unionByName(nulls), wallets, protocols(spark), tokens(spark)).collect()
    }
    assert got == {
        ("tvl_snapshots", "not_null", "tvl_usd"): 1,
        ("tvl_snapshots", "unique", "protocol_name,asset_symbol,snapshot_date,address"): 1,
        ("tvl_snapshots", "length", "address"): 1,
        ("tvl_snapshots", "foreign_key", "protocol_name"): 1,
        ("tvl_snapshots", "foreign_key", "asset_symbol"): 1,
    }
