"""Properties checked on generated inputs against brute-force Python versions."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.builders import protocols, wallet_rows
from tvlforge.operators import risk as R

balances = st.lists(st.integers(min_value=0, max_value=10**12), min_size=0, max_size=25)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=balances, k=st.integers(min_value=1, max_value=12))
def test_concentration_matches_brute_force_and_stays_in_range(spark, values, k):
    rows = [("Vaultly", dt.date(2024, 1, 1 + i % 5), f"w{i}", Decimal(v) / 100) for i, v in enumerate(values)]
    w = wallet_rows(spark, rows) if rows else spark.createDataFrame([], wallet_rows(spark, [("x", dt.date(2024, 1, 1), "w", 1)]).schema)
    got = dict(R.whale_concentration(w, protocols(spark), dt.date(2024, 1, 30), k).collect())["Vaultly"]
    amounts = sorted((Decimal(v) / 100 for v in values), reverse=True)
    total = sum(amounts)
    want = 0.0 if total <= 0 else 100.0 * float(sum(amounts[:k])) / float(total)
    assert 0.0 <= got <= 100.0 + 1e-9
    assert abs(got - want) <= 1e-9 * max(1.0, want)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.integers(min_value=0, max_value=10**10), min_size=1, max_size=20), k=st.integers(1, 8))
def test_top_k_sum_is_exact(spark, values, k):
    rows = [("Vaultly", dt.date(2024, 1, 2), f"w{i}", Decimal(v) / 10**8) for i, v in enumerate(values)]
    got = R.top_k_balance_sum(wallet_rows(spark, rows), dt.date(2024, 1, 30), k).first()
    amounts = sorted((Decimal(v) / 10**8 for v in values), reverse=True)[:k]
    assert got.rows_used == len(amounts)
    assert got.top_k_sum == sum(amounts).quantize(Decimal("1e-8"), ROUND_HALF_UP)
