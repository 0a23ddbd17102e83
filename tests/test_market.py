"""Hand-computed market values, positions, price stress, change attribution and pool fallback."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal as D

from tests.builders import DEBT, RUN1, protocols, responses, tokens, tvl_rows
from tvlforge.operators import valuation as V
from tvlforge.plans.facts import daily_prices, store_risk
from tvlforge.schemas import INPUTS
from tvlforge.sinks.warehouse import run_warehouse
from tvlforge.sources import feeds as S

OTHER = "bb" * 28 + "4f54"  # a made-up unit that no registry token has
DAY = dt.date(2024, 1, 30)


def prices(spark, *runs):
    """``(run, ada, debt)``: one price response per run; None leaves a coin out."""
    body = lambda ada, debt: json.dumps({k: {"usd": v} for k, v in (("coin-ada", ada), ("coin-debt", debt)) if v is not None})
    return responses(spark, [(i, run, None, None, 200, body(a, d)) for i, (run, a, d) in enumerate(runs, 1)])


def utxos(*amounts):
    return json.dumps([{"tx_hash": "t", "output_index": 0, "amount": [{"unit": u, "quantity": str(q)} for u, q in amounts]}])


def holders(*rows):
    return json.dumps([{"address": a, "quantity": str(q)} for a, q in rows])


def position_inputs(spark, outputs, debt=100_000_000, ada=1.0):
    pages = responses(spark, [(10, RUN1, DEBT, 1, 200, holders(("a1", debt), ("a2", "x"), ("a3", 5))), (11, RUN1, DEBT, 2, 200, "[]")])
    polls = responses(spark, [(20 + i, RUN1, "a1", 1 + i, 200, b) for i, b in enumerate(outputs)])
    return pages, S.polled_holdings(polls), prices(spark, (RUN1, ada, 1.0)), tokens(spark), protocols(spark)


def test_failed_pool_list_falls_back_and_an_empty_one_does_not(spark):
    run = lambda n: dt.datetime(2024, 1, n, 12)
    pool = lambda *a: json.dumps({"data": [{"poolAddress": x} for x in a]})
    lists = responses(spark, [
        (1, run(1), "swapper", None, 200, pool("p1")), (2, run(2), "swapper", None, 500, "down"), (3, run(3), "swapper", None, 200, pool()),
        (4, run(4), "swapper", None, 200, '{"data":null}'), (5, run(5), "swapper", None, 200, pool("p2")), (6, run(6), "vaultly", None, 404, "no"),
    ])
    addresses = ["p1", "p2", "old", "new", "Overall"]
    polls = responses(spark, [(100 * d + k, run(d), a, 1, 200, utxos(("lovelace", 10**6))) for d in range(1, 7) for k, a in enumerate(addresses)])
    stored = tvl_rows(spark, [("Swapper", "ADA", run(1).date(), "old", 1), ("Swapper", "ADA", run(4).date(), "new", 1), ("Swapper", None, run(1).date(), "Overall", 1), ("Vaultly", "ADA", run(1).date(), "new", 1)])
    undiscovered = V.undiscovered_pools(lists, protocols(spark))
    assert {(r.fetched_at.day, r.protocol_name) for r in undiscovered.collect()} == {(2, "Swapper"), (4, "Swapper"), (6, "Swapper")} | {(d, "Vaultly") for d in range(1, 7)}
    held = S.held_units(S.polled_holdings(polls))
    rows = V.pool_tvl_with_fallback(held, S.pool_list_entries(lists), undiscovered, stored, prices(spark, (run(1), 0.5, None)), tokens(spark), protocols(spark)).collect()
    swapper = {(r.snapshot_date.day, r.address): r.from_known for r in rows if r.protocol_name == "Swapper"}
    assert swapper == {(1, "p1"): False, (5, "p2"): False} | {(d, a): True for d, known in ((2, "p1 old"), (4, "p1 old"), (6, "p1 p2 old new")) for a in known.split()}
    assert {(r.snapshot_date.day, r.address) for r in rows if r.protocol_name == "Vaultly"} == {(d, "new") for d in range(2, 7)}
    assert {r.tvl_usd for r in rows if r.snapshot_date.day == 1} == {D("0.5")}


def test_holdings_beyond_38_digits_are_reported_not_lost(spark):
    large = "9" * 38
    polls = responses(spark, [(1, RUN1, "a", 1, 200, utxos((DEBT, large), (DEBT, large), (OTHER, large), ("lovelace", 5))), (2, RUN1, "b", 1, 500, "x"), (3, RUN1, "c", 1, 200, "[]")])
    polled = S.polled_holdings(polls.unionByName(polls)).checkpoint()
    held = S.held_units(polled)
    assert {(r.unit, r.quantity) for r in held.collect()} == {(DEBT, None), (OTHER, D(large)), ("lovelace", D(5))}
    assert {r.unit for r in V.unstorable(held).collect()} == {DEBT, OTHER}
    assert [(r.response_id, r.request_key, r.reason) for r in S.unusable_polls(polled).collect()] == [(2, "b", "status")]
    assert polls.schema == INPUTS["utxo_responses"]


def test_metrics_too_large_for_the_fact_are_reported(spark):
    wh = run_warehouse(spark, "test-large-metrics")
    rows = [("P", DAY, "tvl_volatility", None, "Test"), ("P", DAY, "whale_concentration_pct", D(5), "Test")]
    store_risk(wh, spark.createDataFrame(rows, "protocol_name string, snapshot_date date, metric_name string, metric_value decimal(20,8), data_source string"))
    assert [r.metric_name for r in wh.read("risk_fact").collect()] == ["whale_concentration_pct"]
    assert [r.metric_name for r in wh.read_report("unstorable_metrics").collect()] == ["tvl_volatility"]
