"""Hand-computed balance moves, portfolio values and value checks."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal as D

from tests.builders import DEBT, RUN1, protocols, responses, tokens
from tvlforge.operators import portfolio as P
from tvlforge.plans.facts import daily_prices
from tvlforge.sources import feeds as S

DAY = RUN1.date()
ONE = dt.timedelta(days=1)


def quotes(spark, *runs):
    return responses(spark, [(i, at, None, None, 200, json.dumps({k: {"usd": v} for k, v in q.items()})) for i, (at, q) in enumerate(runs)])


def test_balance_moves_between_complete_days(spark):
    page = lambda *rows: json.dumps([{"address": a, "quantity": q} for a, q in rows])
    runs = [
        (RUN1, [page(("a", "5000000"), ("b", "7"), ("c", "1"), ("d", "x"), ("same", "3")), "[]"]),
        (RUN1 + ONE, [page(("a", "1"))]),  # cut short, so this day is skipped
        (RUN1 + 2 * ONE, [page(("a", "2000000"), ("b", "9"), ("d", "4"), ("e", "1"), ("same", "3")), "[]"]),
        (RUN1 + 2 * ONE + dt.timedelta(hours=1), [page(("a", "8")), "[]"]),  # not the day's first run
        (RUN1 + 3 * ONE, ["[]"]),
    ]
    pages = responses(spark, [(100 * i + n, at, DEBT, n, 200, body) for i, (at, bodies) in enumerate(runs) for n, body in enumerate(bodies, 1)])
    prices = daily_prices(quotes(spark, (RUN1 + 2 * ONE, {"coin-debt": 0.5})), tokens(spark))
    rows = P.holder_moves(pages, protocols(spark), tokens(spark), prices).collect()
    found = {(r.snapshot_date, r["rank"]): (r.wallet_address, r.previous_date, r.previous_quantity, r.quantity, r.change_usd) for r in rows}
    second, third = DAY + 2 * ONE, DAY + 3 * ONE
    assert len(rows) == 9 and found == {
        (second, 1): ("a", DAY, 5_000_000, 2_000_000, D("-1.50000000")), (second, 2): ("b", DAY, 7, 9, D("0.00000100")),
        (second, 3): ("c", DAY, 1, 0, D("-0.00000050")), (second, 4): ("e", DAY, 0, 1, D("0.00000050")),
        (third, 1): ("a", second, 2_000_000, 0, None), (third, 2): ("b", second, 9, 0, None), (third, 3): ("d", second, 4, 0, None),
        (third, 4): ("same", second, 3, 0, None), (third, 5): ("e", second, 1, 0, None),
    }


def test_portfolios_follow_prices_between_polls(spark):
    output = lambda *amounts: json.dumps([{"tx_hash": "t", "output_index": 0, "amount": [{"unit": u, "quantity": q} for u, q in amounts]}])
    polls = responses(spark, [
        (1, RUN1, "a", 1, 200, output(("lovelace", "2000000"), ("other", "5"), ("gone", "0"), ("bad", "x"))),
        (2, RUN1, "a", 2, 200, output(("lovelace", "500000"), (DEBT, "1000000"))), (2, RUN1, "a", 2, 200, output(("lovelace", "500000"), (DEBT, "1000000"))),
        (3, RUN1 + 2 * ONE, "a", 1, 200, "[]"), (4, RUN1 + ONE, "b", 1, 200, output(("lovelace", "1000000"))), (5, RUN1 + 3 * ONE, "b", 1, 500, None),
    ])
    prices = daily_prices(quotes(spark, (RUN1, {"coin-ada": 0.4}), (RUN1 + ONE, {"coin-ada": 0.5, "coin-debt": 2})), tokens(spark))
    last_day = polls.selectExpr("max(to_date(fetched_at))").scalar()
    snapshots = P.address_snapshots(S.polled_holdings(polls), tokens(spark), last_day)
    rows = P.portfolio_values(snapshots, P.prices_by_day(prices, last_day)).collect()
    found = {(r.address, (r.day - DAY).days): (r.polled_at, r.value_usd, r.unpriced_units) for r in rows}
    assert len(rows) == 7 and found == {
        ("a", 0): (RUN1, D(1), 2), ("a", 1): (RUN1, D("3.25"), 1), ("a", 2): (RUN1 + 2 * ONE, D(0), 0), ("a", 3): (RUN1 + 2 * ONE, D(0), 0),
        **{("b", n): (RUN1 + ONE, D("0.5"), 0) for n in (1, 2, 3)},
    }
