"""Streaming ingest: rows arriving in chunks, out of run order, replayed, and across a restart end equal to the batch job."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import diff, rows_of_spark
from tvlforge.plans import facts
from tvlforge.sinks.warehouse import run_warehouse
from tvlforge.streaming import jobs as streaming


def _chunks(spark, src_dir: str, table: str, out_dir: str, parts: int, order_col: str) -> list[str]:
    """Split a table into ``parts`` files by arrival order (latest arrivals first, so late rows come last)."""
    df = spark.read.parquet(os.path.join(src_dir, f"{table}.parquet"))
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(F.col(order_col).desc())))
    paths = []
    for i in range(1, parts + 1):
        p = os.path.join(out_dir, f"chunk{i}")
        ranked.where(F.col("_part") == i).drop("_part").write.parquet(p)
        paths.append(p)
    return paths


def _feed(spark, paths, dest):
    for p in paths:
        spark.read.parquet(p).write.mode("append").parquet(dest)


def test_price_stream_equals_batch_across_restart(spark, sf001):
    work = tempfile.mkdtemp(prefix="tvlforge-stream-")
    chunks = _chunks(spark, sf001, "price_responses", work, 3, "fetched_at")
    source = os.path.join(work, "source")
    arrivals = os.path.join(source, "price_responses")
    wh = run_warehouse(spark, "test-stream-prices")
    # first two chunks, then a stop; a restart picks up the rest plus a replay of chunk 1
    _feed(spark, chunks[:2], arrivals)
    streaming.streaming_price_ingest(spark, sf001, warehouse=wh, source_dir=source)
    _feed(spark, [chunks[2], chunks[0]], arrivals)
    got = streaming.streaming_price_ingest(spark, sf001, warehouse=wh, source_dir=source)
    want = facts.token_prices_job(spark, sf001)
    assert not diff(rows_of_spark(got), rows_of_spark(want))
    raw = wh.read("raw_prices")
    assert raw.count() == raw.select("response_id", "coin_id").distinct().count()


def test_apy_stream_earliest_reading_wins_even_when_last(spark, sf001):
    work = tempfile.mkdtemp(prefix="tvlforge-stream-")
    chunks = _chunks(spark, sf001, "lending_rates", work, 4, "observed_at")
    source = os.path.join(work, "source")
    wh = run_warehouse(spark, "test-stream-apy")
    for c in chunks:
        _feed(spark, [c], os.path.join(source, "lending_rates"))
        got = streaming.streaming_apy_ingest(spark, sf001, warehouse=wh, source_dir=source)
    want = facts.apy_snapshots_job(spark, sf001)
    assert not diff(rows_of_spark(got), rows_of_spark(want))


def test_tvl_stream_equals_batch_union_across_restart(spark, sf001):
    work = tempfile.mkdtemp(prefix="tvlforge-stream-")
    source = os.path.join(work, "source")
    wh = run_warehouse(spark, "test-stream-tvl")
    tables = {
        "tvl_responses": "landed_at",
        "holder_responses": "landed_at",
        "pool_responses": "landed_at",
        "price_responses": "landed_at",
        "utxo_responses": "landed_at",
        "pool_values": "observed_at",
    }
    chunks = {t: _chunks(spark, sf001, t, os.path.join(work, t), 2, c) for t, c in tables.items()}
    # newest arrivals first, then a stop; after the restart the older half lands, plus a replay
    for t in tables:
        _feed(spark, chunks[t][:1], os.path.join(source, t))
    streaming.streaming_tvl_ingest(spark, sf001, warehouse=wh, source_dir=source)
    for t in tables:
        _feed(spark, chunks[t][1:] + chunks[t][:1], os.path.join(source, t))
    got = streaming.streaming_tvl_ingest(spark, sf001, warehouse=wh, source_dir=source)
    want = facts.tvl_source_union(spark, sf001)
    assert not diff(rows_of_spark(got), rows_of_spark(want))


def test_wallet_stream_equals_batch_across_restart(spark, sf001):
    work = tempfile.mkdtemp(prefix="tvlforge-stream-")
    source = os.path.join(work, "source")
    wh = run_warehouse(spark, "test-stream-wallets")
    tables = ["holder_responses", "price_responses"]
    chunks = {t: _chunks(spark, sf001, t, os.path.join(work, t), 2, "landed_at") for t in tables}
    for t in tables:
        _feed(spark, chunks[t][:1], os.path.join(source, t))
    streaming.streaming_wallet_ingest(spark, sf001, warehouse=wh, source_dir=source)
    for t in tables:
        _feed(spark, chunks[t][1:] + chunks[t][:1], os.path.join(source, t))
    got = streaming.streaming_wallet_ingest(spark, sf001, warehouse=wh, source_dir=source)
    want = facts.top_wallets_job(spark, sf001)
    assert not diff(rows_of_spark(got), rows_of_spark(want))
