"""Small made-up inputs for operator tests (addresses, units and prices are invented)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tvlforge.schemas import ENVELOPE, INPUTS

RUN1 = dt.datetime(2024, 1, 30, 10, 0, 0)
RUN2 = dt.datetime(2024, 1, 30, 16, 0, 0)
DEBT = "aa" * 28 + "44454254"  # invented debt-token unit


def responses(spark, rows):
    """rows: (response_id, fetched_at, request_key, page, status, body); landed one minute after the run."""
    full = [(rid, f, f + dt.timedelta(minutes=1), key, page, status, body) for rid, f, key, page, status, body in rows]
    return spark.createDataFrame(full, ENVELOPE)


def protocols(spark, rows=None):
    rows = rows or [
        ("Vaultly", "CDP", "Cardano", None, DEBT),
        ("Swapper", "DEX", "Cardano", "swapper-feed", None),
        ("Manualia", "Lending Pool", None, None, None),
    ]
    return spark.createDataFrame(rows, INPUTS["protocol_registry"])


def tokens(spark):
    rows = [
        ("ADA", "coin-ada", "Cardano", None, None, 6),
        ("DEBT", "coin-debt", "Debt Token", "aa" * 28, "44454254", 6),
    ]
    return spark.createDataFrame(rows, INPUTS["token_registry"])


def tvl_rows(spark, rows):
    """rows: (protocol, asset, date, address, tvl)."""
    full = [(p, a, d, addr, Decimal(str(v)), "Test") for p, a, d, addr, v in rows]
    return spark.createDataFrame(full, INPUTS["tvl_snapshots"])


def wallet_rows(spark, rows):
    """rows: (protocol, date, wallet, balance)."""
    full = [(p, "DEBT", d, w, Decimal(str(b)).quantize(Decimal("1e-8")), "Test") for p, d, w, b in rows]
    return spark.createDataFrame(full, INPUTS["wallet_snapshots"])
