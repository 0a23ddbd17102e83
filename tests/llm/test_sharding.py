from __future__ import annotations

import random

from tests.llm.corpus import documents, odd_texts, words
from tvlforge.llm.sharding import assign_shards


def test_every_shard_fits_and_prefixes_do_not_overlap(spark):
    rng = random.Random(1)
    texts = [" ".join(words(rng, rng.choice([1, 10, 80]))) for _ in range(600)] + odd_texts() + ["copy " * 20] * 300
    ids = list(range(len(texts) - 300)) + [7] * 300
    limit = 3_000
    rows = assign_shards(documents(spark, texts, ids=ids), limit).collect()
    assert sorted(r.doc_id for r in rows) == sorted(ids)
    assert sum(r.doc_bytes for r in rows) == sum(len((t or "").encode()) for t in texts)
    shards: dict[str, list[int]] = {}
    for r in rows:
        shards.setdefault(r.shard, []).append(r.doc_bytes)
    for r in rows:
        assert r.shard_bytes == sum(shards[r.shard]) and r.shard_docs == len(shards[r.shard]) and r.shard_bits == len(r.shard)
        assert r.shard_bytes <= limit or r.shard_docs == 1
    small = sorted(s for s, sizes in shards.items() if sizes[0] <= limit)
    assert not any(b.startswith(a) for a, b in zip(small, small[1:], strict=False))


def test_one_shard_and_empty_table(spark):
    assert {r.shard for r in assign_shards(documents(spark, ["a", "b", None])).collect()} == {""}
    assert assign_shards(documents(spark, [])).count() == 0
