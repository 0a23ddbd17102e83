"""Hand-computed cases for the operators' boundaries."""

from __future__ import annotations

import datetime as dt
import json
import random
import statistics
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tests.builders import DEBT, RUN1, RUN2, protocols, responses, tokens, tvl_rows, wallet_rows
from tvlforge.functions.numbers import integer_decimal, json_number_text, scaled_usd, to_decimal
from tvlforge.functions.patterns import name_matches
from tvlforge.operators import risk as R
from tvlforge.operators import tvl as T
from tvlforge.operators import valuation as V
from tvlforge.operators.apy import apy_candidates
from tvlforge.operators.dimensions import calendar_days
from tvlforge.operators.ordering import with_position
from tvlforge.operators.reads import recent_risk_metrics
from tvlforge.schemas import INPUTS
from tvlforge.sinks.warehouse import run_warehouse
from tvlforge.sources.feeds import holder_entries, holder_page_states, holder_read_bounds

D = dt.date


# ------------------------------------------------------------------ numbers


def test_json_number_shapes(spark):
    texts = ["12", " -1.5e+3\n", "0.123456785", "1.8477e+06", "null", "", '"12"', "01", "1.", "+1", "abc"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(to_decimal(json_number_text(F.col("t")), 38, 8)).collect()]
    assert got[:4] == [Decimal("12"), Decimal("-1500"), Decimal("0.12345679"), Decimal("1847700")]
    assert got[4:] == [None] * 7


def test_integer_text(spark):
    df = spark.createDataFrame([("18446744073709551617",), ("12.5",), ("7",), (None,), ("1" * 40,)], "t string")
    got = [r[0] for r in df.select(integer_decimal(F.col("t"))).collect()]
    assert got == [Decimal("18446744073709551617"), None, Decimal(7), None, None]


@pytest.mark.parametrize(
    "quantity,decimals,price",
    [
        (2_500_000, 6, "0.40"),
        (18446744073709551617, 6, "0.73419771"),
        (99999999999999999, 8, "1234.56789999"),
        (123456789, 0, "0.00000001"),
        (5, 6, "0.5"),
        (10**20 + 1, 6, "9.99999999"),
    ],
)
def test_scaled_usd_is_exact(spark, quantity, decimals, price):
    df = spark.createDataFrame([(Decimal(quantity), decimals, Decimal(price))], "q decimal(38,0), d int, p decimal(20,8)")
    got = df.select(scaled_usd(F.col("q"), F.col("d"), F.col("p"))).first()[0]
    exact = (Decimal(quantity) * Decimal(price) / Decimal(10) ** decimals).quantize(Decimal("1e-8"), ROUND_HALF_UP)
    assert got == exact


# ------------------------------------------------------------------ risk metrics


def test_volatility_sample_stddev_and_window(spark):
    tvl = tvl_rows(
        spark,
        [
            ("Vaultly", None, D(2024, 1, 30), "Overall", 100),
            ("Vaultly", None, D(2024, 1, 24), "Overall", 200),
            ("Vaultly", "ADA", D(2024, 1, 28), "addr_test_1", 300),
            ("Vaultly", None, D(2024, 1, 23), "Overall", 10_000),
            ("Vaultly", None, D(2024, 1, 31), "Overall", 10_000),
            ("Swapper", None, D(2024, 1, 29), "Overall", 5),
        ],
    )
    got = {r.protocol_name: (r.rows, r.tvl_volatility) for r in R.tvl_volatility(tvl, protocols(spark), D(2024, 1, 30)).collect()}
    assert got["Vaultly"] == (3, pytest.approx(100.0))
    assert got["Swapper"] == (1, 0.0)
    assert got["Manualia"] == (0, 0.0)


def test_concentration_cases(spark):
    reg = protocols(spark)
    twelve = wallet_rows(spark, [("Vaultly", D(2024, 1, 1), f"w{i}", i) for i in range(1, 13)])
    got = {r[0]: r[1] for r in R.whale_concentration(twelve, reg, D(2024, 1, 30)).collect()}
    assert round(got["Vaultly"], 8) == 96.15384615
    assert got["Swapper"] == 0.0

    for days, expected in [(1, 100.0), (2, 77.95691641), (10, 34.14171521)]:
        rows = [
            ("Vaultly", D(2024, 1, 1) + dt.timedelta(days=d), f"w{i}", Decimal(100000) / i)
            for d in range(days)
            for i in range(1, 11)
        ]
        w = wallet_rows(spark, rows)
        got = {r[0]: r[1] for r in R.whale_concentration(w, reg, D(2024, 1, 30)).collect()}
        assert round(got["Vaultly"], 8) == pytest.approx(expected, abs=1e-8)

    zeros = wallet_rows(spark, [("Vaultly", D(2024, 1, 1), "w1", 0), ("Swapper", D(2024, 1, 1), "w2", -5)])
    got = {r[0]: r[1] for r in R.whale_concentration(zeros, reg, D(2024, 1, 30)).collect()}
    assert got == {"Vaultly": 0.0, "Swapper": 0.0, "Manualia": 0.0}


def test_concentration_latest_scope_and_history_agree(spark):
    reg = protocols(spark)
    rows = [("Vaultly", D(2024, 1, d), f"w{i}", i * d) for d in (1, 2, 3) for i in range(1, 15)]
    w = wallet_rows(spark, rows)
    latest = dict(R.whale_concentration(w, reg, D(2024, 1, 2), scope="latest").collect())
    assert latest["Vaultly"] == pytest.approx(100.0 * sum(range(5, 15)) / sum(range(1, 15)))
    tvl = tvl_rows(spark, [("Vaultly", None, D(2024, 1, d), "Overall", 100 * d) for d in (1, 2, 3)])
    hist = R.risk_history(tvl, w, reg, D(2024, 1, 1), D(2024, 1, 3)).collect()
    for day in (D(2024, 1, 1), D(2024, 1, 2), D(2024, 1, 3)):
        single = {r.protocol_name: r for r in R.whale_concentration(w, reg, day).collect()}
        vol = {r.protocol_name: r for r in R.tvl_volatility(tvl, reg, day).collect()}
        for h in [h for h in hist if h.as_of == day]:
            assert h.whale_concentration_pct == pytest.approx(single[h.protocol_name].whale_concentration_pct)
            assert h.tvl_volatility == pytest.approx(vol[h.protocol_name].tvl_volatility)


def test_daily_backfill_matches_brute_force(spark):
    rng = random.Random(9)
    days = [D(2024, 1, 1) + dt.timedelta(days=n) for n in range(40)]
    t = [("Vaultly", None, rng.choice(days), "a", 10**19 + rng.randint(0, 10**6)) for _ in range(150)] + [("Swapper", None, days[9], "a", 3), ("Swapper", None, days[15], "a", 9)]
    w = [(p, rng.choice(days[3:]), f"w{n}", rng.randint(-5, 1000)) for n, p in enumerate(["Vaultly"] * 200 + ["Swapper"] * 4)]
    hist = R.risk_history(tvl_rows(spark, t), wallet_rows(spark, w), protocols(spark), days[5], days[30], k=3).collect()
    assert len(hist) == 26 * 3
    for h in hist:
        recent = [v for p, _, d, _, v in t if p == h.protocol_name and h.as_of - dt.timedelta(days=7) < d <= h.as_of]
        want = statistics.stdev(recent) if len(recent) > 1 else 0
        assert h.tvl_volatility == pytest.approx(want, rel=1e-2 if max(recent, default=0) > 10**18 else 1e-9), h
        held = sorted((b for p, d, _, b in w if p == h.protocol_name and d <= h.as_of), reverse=True)
        assert h.whale_concentration_pct == pytest.approx(100 * sum(held[:3]) / sum(held) if sum(held) > 0 else 0), h
    assert R.risk_history(tvl_rows(spark, t), wallet_rows(spark, w), protocols(spark), days[5], days[4]).count() == 0


def test_top_k_uses_exactly_k_rows_with_ties(spark):
    w = wallet_rows(spark, [("Vaultly", D(2024, 1, 1), f"w{i}", 5) for i in range(15)])
    r = R.top_k_balance_sum(w, D(2024, 1, 30), 10).first()
    assert (r.rows_used, r.top_k_sum) == (10, Decimal("50"))


def test_recent_risk_metrics_six_days_give_five(spark):
    rows = [
        ("Vaultly", D(2024, 1, d), m, Decimal(d))
        for d in range(1, 7)
        for m in ("tvl_volatility", "whale_concentration_pct")
    ]
    df = spark.createDataFrame(rows, "protocol_name string, snapshot_date date, metric_name string, metric_value decimal(20,8)")
    got = recent_risk_metrics(df, "VAULTLY").collect()
    assert [r.position for r in got] == list(range(1, 11))
    assert {r.snapshot_date for r in got} == {D(2024, 1, d) for d in range(2, 7)}
    assert got[0].metric_name == "tvl_volatility" and got[0].snapshot_date == D(2024, 1, 6)


# ------------------------------------------------------------------ holders and valuation


def _holder_page(addresses):
    return json.dumps([{"address": a, "quantity": "1000000"} for a in addresses])


def test_holder_pages_stop_at_first_bad_page(spark):
    h = responses(
        spark,
        [
            (1, RUN1, DEBT, 1, 200, _holder_page(["a", "b"])),
            (2, RUN1, DEBT, 2, 200, _holder_page(["b", "c"])),
            (3, RUN1, DEBT, 3, 504, "<html>timeout</html>"),
            (4, RUN1, DEBT, 4, 200, _holder_page(["d"])),
            (5, RUN2, DEBT, 1, 200, _holder_page(["x"])),
            (6, RUN2, DEBT, 2, 200, "[]"),
            (6, RUN2, DEBT, 2, 200, "[]"),
        ],
    )
    got = sorted((r.fetched_at, r.address, r.first_page) for r in holder_entries(h).collect())
    assert got == [(RUN1, "a", 1), (RUN1, "b", 1), (RUN1, "c", 2), (RUN2, "x", 1)]
    bounds = {r.fetched_at: (r.stop_page, r.truncated) for r in holder_read_bounds(holder_page_states(h)).collect()}
    assert bounds == {RUN1: (3, True), RUN2: (2, False)}


def test_missing_page_truncates(spark):
    h = responses(spark, [(1, RUN1, DEBT, 1, 200, _holder_page(["a"])), (2, RUN1, DEBT, 3, 200, _holder_page(["z"]))])
    assert [r.address for r in holder_entries(h).collect()] == ["a"]
    assert holder_read_bounds(holder_page_states(h)).first().truncated is True


def _utxo(amounts_per_output):
    return json.dumps(
        [
            {"tx_hash": f"tx{i}", "output_index": i, "amount": [{"unit": u, "quantity": str(q)} for u, q in amounts]}
            for i, amounts in enumerate(amounts_per_output)
        ]
    )


def _prices(spark, rows):
    return responses(spark, [(900 + i, f, None, None, 200, json.dumps({"coin-ada": {"usd": p}})) for i, (f, p) in enumerate(rows)])


def test_collateral_valuation_and_debt_filter(spark):
    other = "bb" * 28 + "4f54484552"
    h = responses(spark, [(1, RUN1, DEBT, 1, 200, _holder_page(["addr_holder"])), (2, RUN1, DEBT, 2, 200, "[]")])
    u = responses(spark, [(10, RUN1, "addr_holder", 1, 200, _utxo([[("lovelace", 2_500_000), (other, 7), (DEBT, 9)]]))])
    rows = V.cdp_tvl(h, u, _prices(spark, [(RUN1, 0.40)]), tokens(spark), protocols(spark)).collect()
    got = {r.asset_symbol: (r.tvl_usd, r.priced) for r in rows}
    assert got == {"ADA": (Decimal("1.00000000"), True), other: (Decimal("7.00000000"), False)}


def test_unpriced_lovelace_is_zero(spark):
    u = responses(spark, [(10, RUN1, "addr_x", 1, 200, _utxo([[("lovelace", 5_000_000)]]))])
    p = responses(spark, [(900, RUN1, None, None, 500, '{"error": "made up"}')])
    r = V.collateral_valuation(u, p, tokens(spark)).first()
    assert (r.value_usd, r.priced) == (Decimal("0E-8"), False)


def test_sum_versus_first_amount_and_same_day_repoll(spark):
    h = responses(
        spark,
        [
            (1, RUN1, DEBT, 1, 200, _holder_page(["addr_h"])),
            (2, RUN1, DEBT, 2, 200, "[]"),
            (3, RUN2, DEBT, 1, 200, _holder_page(["addr_h"])),
            (4, RUN2, DEBT, 2, 200, "[]"),
        ],
    )
    u = responses(
        spark,
        [
            (10, RUN1, "addr_h", 1, 200, _utxo([[("lovelace", 1_000_000)], [("lovelace", 3_000_000)]])),
            (11, RUN2, "addr_h", 1, 200, _utxo([[("lovelace", 1_000_000)], [("lovelace", 3_000_000)]])),
        ],
    )
    p = _prices(spark, [(RUN1, 0.5), (RUN2, 0.9)])
    summed = V.cdp_tvl(h, u, p, tokens(spark), protocols(spark)).collect()
    first = V.cdp_tvl(h, u, p, tokens(spark), protocols(spark), combine="first").collect()
    assert [r.tvl_usd for r in summed] == [Decimal("2.00000000")]
    assert [r.tvl_usd for r in first] == [Decimal("0.50000000")]


# ------------------------------------------------------------------ totals, merges, retention


def test_protocol_totals_manual_and_failed_feed(spark):
    t = responses(
        spark,
        [(1, RUN1, "swapper-feed", None, 500, '{"error": "made up"}'), (2, RUN2, "swapper-feed", None, 200, " 12.5 ")],
    )
    per_run = sorted((r.fetched_at, r.protocol_name, r.tvl_usd, r.data_source) for r in T.protocol_totals_per_run(t, protocols(spark)).collect())
    assert per_run == [
        (RUN1, "Manualia", Decimal("0E-8"), "Manual"),
        (RUN1, "Vaultly", Decimal("0E-8"), "Manual"),
        (RUN2, "Manualia", Decimal("0E-8"), "Manual"),
        (RUN2, "Swapper", Decimal("12.50000000"), "DefiLlama"),
        (RUN2, "Vaultly", Decimal("0E-8"), "Manual"),
    ]
    daily = {r.protocol_name: r.tvl_usd for r in T.protocol_tvl_daily(t, protocols(spark)).collect()}
    assert daily == {"Manualia": Decimal("0E-8"), "Vaultly": Decimal("0E-8"), "Swapper": Decimal("12.50000000")}


def test_insert_if_absent_null_key_is_idempotent(spark):
    wh = run_warehouse(spark, "test-insert")
    row = [("Swapper", None, "Overall", Decimal(10), None, "Test", D(2024, 1, 30))]
    schema = "protocol_name string, asset_symbol string, address string, tvl_usd decimal(38,8), priced boolean, data_source string, snapshot_date date"
    assert wh.insert_new("tvl_fact", spark.createDataFrame(row, schema)) == 1
    again = [("Swapper", None, "Overall", Decimal(20), None, "Test", D(2024, 1, 30))]
    assert wh.insert_new("tvl_fact", spark.createDataFrame(again, schema)) == 0
    assert [r.tvl_usd for r in wh.read("tvl_fact").collect()] == [Decimal("10.00000000")]


def test_upsert_latest_keeps_newest_quote(spark):
    from tvlforge.plans.facts import daily_prices, raw_quotes

    p1 = _prices(spark, [(RUN1, 0.40)])
    p2 = responses(spark, [(950, RUN2, None, None, 200, json.dumps({"coin-ada": {"usd": 0.45}}))])
    wh = run_warehouse(spark, "test-upsert")
    wh.upsert_latest("price_fact", daily_prices(p2, tokens(spark)), ["observed_at"])
    wh.upsert_latest("price_fact", daily_prices(p1, tokens(spark)), ["observed_at"])
    assert [r.price_usd for r in wh.read("price_fact").collect()] == [Decimal("0.45000000")]
    both = p1.unionByName(p2)
    for _ in range(2):
        wh.insert_new("raw_prices", raw_quotes(both, tokens(spark)), ("response_id", "coin_id"))
    assert wh.read("raw_prices").count() == 2


def test_retention_cutoff_and_emptied_dates(spark):
    wh = run_warehouse(spark, "test-retention")
    rows = [
        ("Vaultly", None, "Overall", Decimal(1), None, "Test", D(2024, 1, 22)),
        ("Vaultly", None, "Overall", Decimal(2), None, "Test", D(2024, 1, 23)),
        ("Swapper", None, "Overall", Decimal(3), None, "Test", D(2024, 1, 22)),
    ]
    schema = "protocol_name string, asset_symbol string, address string, tvl_usd decimal(38,8), priced boolean, data_source string, snapshot_date date"
    wh.append("tvl_fact", spark.createDataFrame(rows, schema))
    assert wh.prune("tvl_fact", D(2024, 1, 30), 0) == 0
    assert wh.prune("tvl_fact", D(2024, 1, 30), 7, "Vaultly") == 1
    assert sorted((r.protocol_name, r.snapshot_date) for r in wh.read("tvl_fact").collect()) == [
        ("Swapper", D(2024, 1, 22)),
        ("Vaultly", D(2024, 1, 23)),
    ]
    assert wh.prune("tvl_fact", D(2024, 1, 30), 7) == 1
    assert [r.snapshot_date for r in wh.read("tvl_fact").collect()] == [D(2024, 1, 23)]


def test_apy_out_of_range_is_quarantined(spark):
    rows = [("Manualia", "ADA", " pool1 ", dt.datetime(2024, 1, 30, 1), 100.0, 0.08), ("Manualia", "ADA", "pool1", dt.datetime(2024, 1, 30, 2), 0.03, None)]
    c = apy_candidates(spark.createDataFrame(rows, INPUTS["lending_rates"])).collect()
    fits = {(r.pool_name, r.value): r.fits for r in c}
    assert fits == {("pool1 - Supply", 100.0): False, ("pool1 - Borrow", 0.08): True, ("pool1 - Supply", 0.03): True}


# ------------------------------------------------------------------ calendar, patterns, positions


def test_calendar_attributes(spark):
    days = {r.date: r for r in calendar_days("2021-01-03", "2021-01-03").unionByName(calendar_days("2024-12-30", "2024-12-30")).collect()}
    a, b = days[D(2021, 1, 3)], days[D(2024, 12, 30)]
    assert (a.day_name, a.day_of_week, a.week_of_year, a.year, a.time_id) == ("Sunday", 0, 53, 2021, 20210103)
    assert (b.day_name, b.day_of_week, b.week_of_year, b.year, b.month_name) == ("Monday", 1, 1, 2024, "December")
    assert calendar_days("2024-01-02", "2024-01-01").count() == 0


def test_name_patterns(spark):
    names = spark.createDataFrame([("Minswap",), ("MINSWAP",), ("Tidepool",), ("a\\b",), ("axb",)], "n string")

    def match(p):
        return sorted(r.n for r in names.where(name_matches(F.col("n"), p)).collect())

    assert match("min%") == ["MINSWAP", "Minswap"]
    assert match("tidepool") == ["Tidepool"]
    assert match("tide") == []
    assert match("a_b") == ["a\\b", "axb"]
    assert match("a\\b") == ["a\\b"]


def test_global_positions_are_consecutive(spark):
    df = spark.range(0, 5000, 1, 7).select(((F.col("id") * 7919) % 5000).alias("k"))
    got = with_position(df, [F.col("k").asc()], partitions=5).select("position", "k").collect()
    assert sorted((r.position, r.k) for r in got) == [(i + 1, i) for i in range(5000)]


# ------------------------------------------------------------------ plan shape


def test_plans_stay_in_the_jvm_and_push_down(spark, sf0001):
    from tvlforge.plans import analytics, facts

    def plan(df):
        mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
        return df._jdf.queryExecution().explainString(mode)

    cdp = plan(facts.cdp_tvl_rows(spark, sf0001))
    assert "BatchEvalPython" not in cdp and "ArrowEvalPython" not in cdp
    top = analytics.top_k_balance_sum(spark, sf0001)
    assert "WindowGroupLimit" in plan(top)
    scan = plan(analytics.warehouse_scan(spark, sf0001, "Vaultly", "2025-01-10", "2025-01-20"))
    assert "EqualTo(protocol_name,Vaultly)" in scan and "GreaterThanOrEqual(snapshot_date,2025-01-10)" in scan


def test_every_amount_gets_a_row_even_without_integer_quantity(spark):
    body = json.dumps([{"tx_hash": "tx0", "output_index": 0, "amount": [{"unit": "lovelace", "quantity": "12.5"}, {"unit": "lovelace", "quantity": "2000000"}]}])
    u = responses(spark, [(10, RUN1, "addr_x", 1, 200, body)])
    rows = sorted(V.collateral_valuation(u, _prices(spark, [(RUN1, 0.5)]), tokens(spark)).collect(), key=lambda r: r.amount_pos)
    assert [(r.value_usd, r.priced) for r in rows] == [(None, True), (Decimal("1.00000000"), True)]


# ------------------------------------------------------------------ feed monitoring
