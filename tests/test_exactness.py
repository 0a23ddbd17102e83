"""Hand-computed values of large holdings, and landed bodies with something after their JSON value."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql import functions as F

from tvlforge.functions.numbers import scaled_usd
from tvlforge.sources.feeds import parsed_body, shape_ok


def test_values_of_very_large_and_very_small_holdings(spark):
    cases = [
        ("200000000000000000", 0, "0.00000100"), ("1", 8, "0.50000000"), ("3", 8, "0.50000000"), ("123456789012345678901234567", 8, "1234567.87654321"),
        ("99999999999999999999999999", 0, "0.99999999"), ("0", 6, "1.00000000"), ("1999999", 6, "999999999999.99999999"),
        ("15", 10, "100000000.00000000"), ("5", 9, "1.00000000"), ("-5", 9, "1.00000000"), ("4999999999", 18, "1.00000000"), ("5000000000", 18, "1.00000000"),
        ("-93823128354762896748433392507593165546", 14, "7355.90480129"), ("12345678901234567890123456789012345678", 24, "123456789012.12345678"),
        ("500000000000000000000000000000000001", 36, "0.00000001"), ("15", 10, "-100000000.00000000"),
    ]
    rows = spark.createDataFrame([(i, q, d, p) for i, (q, d, p) in enumerate(cases)], "i int, q string, d int, p string")
    value = scaled_usd(F.col("q").cast("decimal(38,0)"), F.col("d"), F.col("p").cast("decimal(20,8)"))
    found = {r.i: r.v for r in rows.select("i", value.alias("v")).collect()}
    with localcontext(prec=80):
        for i, (q, d, p) in enumerate(cases):
            want = (Decimal(q).scaleb(-d) * Decimal(p)).quantize(Decimal("1e-8"), ROUND_HALF_UP)
            assert found[i] == want, cases[i]
    assert found[0] == Decimal("200000000000.00000000")


@pytest.mark.parametrize(
    ("table", "good"),
    [
        ("price_responses", '{"tok-ada":{"usd":1.5}}'), ("holder_responses", '[{"address":"a","quantity":"1"}]'),
        ("pool_responses", '{"data":[{"poolAddress":"p"}]}'), ("utxo_responses", '[{"tx_hash":"t","output_index":0,"amount":[]}]'),
    ],
)
def test_a_body_is_one_json_value(spark, table, good):
    # Deliberately corrupted bodies, made up for the test.
    bodies = [good, f"  {good}\n", f"{good} <html>cut", f"{good}{good}", f"{good},{good}", f"{good},0", f"{good}]", f"{good}],[0", good[:-1], ""]
    rows = spark.createDataFrame(list(enumerate(bodies)), "i int, body string").withColumn("v", parsed_body(table))
    usable = {r.i for r in rows.where(shape_ok(table, F.col("v"))).collect()}
    assert usable == {0, 1}
