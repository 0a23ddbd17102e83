"""Loads into a lasting warehouse: only what is new, stored history included, the same after reopening."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from tests.compare import diff, rows_of_spark
from tvlforge.plans import facts, loads
from tvlforge.sinks.warehouse import Warehouse, day_changes, run_warehouse
from tvlforge.sources.tables import Inputs, Landed

TVL_ROW = "protocol_name string, asset_symbol string, address string, tvl_usd decimal(38,8), data_source string, snapshot_date date"


def fact_rows(spark, rows):
    return spark.createDataFrame([(p, a, w, Decimal(v), "Test", dt.date(2024, 1, d)) for p, a, w, v, d in rows], TVL_ROW)


def values(wh):
    return sorted((r.snapshot_date.day, r.address, int(r.tvl_usd), bool(r.was_stored)) for r in wh.read("tvl_fact").collect())


def test_history_is_taken_once_and_wins(spark):
    wh = run_warehouse(spark, "test-history")
    wh.insert_new("tvl_fact", fact_rows(spark, [("P", None, "Overall", 7, 1), ("P", "ADA", "x", 8, 1), ("P", "ADA", "x", 9, 2)]))
    old = fact_rows(spark, [("P", None, "Overall", 1, 1), ("P", None, "Overall", 2, 1), ("P", "ADA", "y", 3, 3)])
    assert wh.take_history("tvl_fact", old) and not wh.take_history("tvl_fact", old)
    want = [(1, "Overall", 1, True), (1, "Overall", 2, True), (1, "x", 8, False), (2, "x", 9, False), (3, "y", 3, True)]
    assert values(wh) == want == values(Warehouse(spark, wh.root))
    wh.insert_new("tvl_fact", fact_rows(spark, [("P", None, "Overall", 5, 1), ("P", "ADA", "z", 5, 3)]))
    assert values(wh) == [*want, (3, "z", 5, False)]
    assert wh.prune("tvl_fact", dt.date(2024, 1, 4), 1) == 4
    assert values(Warehouse(spark, wh.root)) == want[4:] + [(3, "z", 5, False)]


def test_replaced_days_report_and_write_only_differences(spark):
    wh = run_warehouse(spark, "test-replace")
    wh.take_history("tvl_fact", fact_rows(spark, [("P", "ADA", "old", 1, 2)]))
    first = fact_rows(spark, [("P", None, "a", 1, 1), ("P", "ADA", "b", 2, 2), ("P", "ADA", "c", 3, 3), ("P", "ADA", "d", 3, 4)])
    days = [dt.date(2024, 1, d) for d in (1, 2, 3, 4)]
    assert wh.replace_days("tvl_fact", first, days).count() == 4
    first_day = lambda: {f for f in wh.read("tvl_fact").inputFiles() if "snapshot_date=2024-01-01" in f}
    files = first_day()
    second = fact_rows(spark, [("P", None, "a", 1, 1), ("P", "ADA", "b", 5, 2), ("P", "ADA", "old", 9, 2), ("P", "ADA", "e", 3, 4), ("P", "ADA", "d", 3, 4)])
    report = {r.snapshot_date.day: tuple(r)[1:] for r in wh.replace_days("tvl_fact", second, days).select("snapshot_date", "rows_added", "rows_removed", "rows_changed", "rows_total").collect()}
    assert report == {2: (0, 0, 1, 1), 3: (0, 1, 0, 0), 4: (1, 0, 0, 2)}
    assert values(wh) == [(1, "a", 1, False), (2, "b", 5, False), (2, "old", 1, True), (4, "d", 3, False), (4, "e", 3, False)]
    assert files and files == first_day()
    assert wh.replace_days("tvl_fact", second, days).count() == 0


def test_incremental_load_equals_a_full_load(spark, sf0001):
    cut = "2025-02-10 12:00:00"
    report = loads.incremental_warehouse_load(spark, sf0001, cut=cut)
    early, whole = Landed(spark, sf0001, F.lit(cut).cast("timestamp")), Inputs(spark, sf0001)
    want = []
    keys = {"prices": ("asset_symbol",), "tvl": ("protocol_name", "address", "asset_symbol"), "apy": ("protocol_name", "asset_symbol", "pool_name"), "wallets": ("protocol_name", "asset_symbol", "wallet_address")}
    for name, fact in loads.FACTS.items():
        changes = day_changes(fact.rows(early), fact.rows(whole), "snapshot_date", ("snapshot_date", *keys[name]))
        want += rows_of_spark(changes.select(F.lit(name), "snapshot_date", "rows_added", "rows_removed", "rows_changed", "rows_total"))
    assert want and not diff(rows_of_spark(report), want)


def test_repeated_and_reopened_load_changes_nothing(spark, sf0001):
    wh = run_warehouse(spark, "test-repeat")
    assert loads.incremental_warehouse_load(spark, sf0001, warehouse=wh).count() > 0
    again = Warehouse(spark, wh.root)
    tables = ("tvl_fact", "price_fact", "apy_fact", "wallet_fact", "raw_prices", "quarantine")
    before = {t: sorted(again.read(t).inputFiles()) for t in tables}
    assert loads.incremental_warehouse_load(spark, sf0001, warehouse=again).count() == 0
    assert before == {t: sorted(again.read(t).inputFiles()) for t in tables}
    columns = ["protocol_name", "snapshot_date", "address", "asset_symbol", "tvl_usd", "priced", "data_source"]
    assert not diff(rows_of_spark(again.read("tvl_fact").select(*columns)), rows_of_spark(facts.tvl_source_union(spark, sf0001)))


def test_history_load_and_overview_agree_after_reopening(spark, sf0001):
    wh = run_warehouse(spark, "test-overview")
    rows = rows_of_spark(loads.warehouse_history_load(spark, sf0001, retention_days=0, warehouse=wh))
    i = Inputs(spark, sf0001)
    assert sum(r[0] == "tvl" and r[-1] for r in rows) == i.tvl_snapshots.count()
    assert sum(r[0] == "wallets" and r[-1] for r in rows) == i.wallet_snapshots.count()
    first = rows_of_spark(loads.protocol_overview(spark, sf0001, warehouse=wh))
    assert len(first) == i.protocol_registry.count()
    assert not diff(first, rows_of_spark(loads.protocol_overview(spark, sf0001, warehouse=Warehouse(spark, wh.root))))
    assert not diff(first, rows_of_spark(loads.protocol_overview(spark, sf0001)))
    assert not diff(rows, rows_of_spark(loads.warehouse_history_load(spark, sf0001, retention_days=0, warehouse=Warehouse(spark, wh.root))))
    assert os.path.isdir(wh.root)
