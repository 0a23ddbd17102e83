from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa

from tests.llm.corpus import documents, odd_texts, words
from tvlforge.llm import near_dedup
from tvlforge.llm.near_dedup import components, drop_near_duplicates, near_duplicates


def shingles(text, k):
    w = [bytes(x) for x in (text or "").encode().lower().split()]
    return {tuple(w[i : i + k]) for i in range(len(w) - k + 1)} if len(w) >= k else {tuple(w)} if w else set()


def expected(texts, k):
    sets, up = [shingles(t, k) for t in texts], list(range(len(texts)))

    def top(i):
        while up[i] != i:
            i = up[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if both and 100 * both >= 80 * (len(a) + len(sets[j]) - both):
                x, y = sorted((top(i), top(j)))
                up[y] = x
    return {i: (len(s), top(i)) for i, s in enumerate(sets)}


def test_groups_match_brute_force(spark, monkeypatch):
    rng = random.Random(8)
    texts = odd_texts() + ["same words here", "Same  words here"]
    for size in (6, 30, 120, 300):
        for _ in range(6):
            base = words(rng, size)
            for _ in range(rng.choice([1, 3, 25])):
                own = list(base)
                for _ in range(rng.randint(0, max(1, size // 40))):
                    own[rng.randrange(len(own))] = "changed"
                texts.append(" ".join(own))
    # A chain: each text is close to the next, and the ends are far apart.
    base = words(rng, 100)
    for i in range(30):
        texts.append(" ".join(base[2 * i :] + words(random.Random(i), 2 * i)[:0] + [f"new{j}" for j in range(2 * i)]))
    monkeypatch.setattr(near_dedup, "BLOCK_BYTES", 20_000)
    want = expected(texts, 4)
    rows = near_duplicates(documents(spark, texts).repartition(6), shingle=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark, ["a b c d e f", "A b c d e f", None, "", "g"], ids=[5, 3, 1, None, None])
    out = drop_near_duplicates(docs)
    assert out.columns == docs.columns and sorted((r.doc_id or 0, r.text) for r in out.collect() if r.text) == [(0, "g"), (3, "A b c d e f")]
    assert out.count() == 4 and near_duplicates(documents(spark, [])).count() == 0


def test_components_of_chains_and_cycles(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(100, 140)] + [(1, 2), (2, 3), (3, 1), (9, 9)]
    rng.shuffle(links)
    found = {r.doc_id: r.component_id for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 141)} | {1: 1, 2: 1, 3: 1}


def test_estimate_is_corrected_for_chance():
    rng = np.random.default_rng(1)
    a, b = rng.integers(0, 256, (2, 4000, 80), dtype=np.uint8)
    assert abs(near_dedup.similarity(a, b).mean()) < 0.01 and (near_dedup.similarity(a, a) == 1).all()


def test_blocks_link_on_full_hashes_only():
    high = [np.arange(a, a + 10, dtype=np.uint64) << np.uint64(32) for a in (0, 100)]
    # Documents 1 and 3 share 8 of 12 shingles and the upper half of one more; 2 and 4 share all.
    other = np.sort(high[0] + np.array([0] * 8 + [1, 1 << 40], dtype=np.uint64))
    sets = [high[0], high[1], other, high[1]]
    rows = {"doc_id": [1, 2, 3, 4], "component_id": [1, 1, 3, 3], "n_shingles": [10] * 4, "block": [0, 0, 1, 1], "one": [0] * 4, "two": [1] * 4}
    table = pa.table(rows | {"packed": [bytes(80)] * 4, "shingles": [s.tobytes() for s in sets]})
    assert near_dedup.across(80)(table).to_pylist() == [{"a": 2, "b": 4}]


def test_a_task_holds_little_more_than_its_batch():
    text = " ".join(words(random.Random(4), 2000))
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(450)), "text": [f"{i} {text}" for i in range(450)]})
    run = near_dedup.sketch(5)
    list(run([batch.slice(0, 1)]))
    tracemalloc.start()
    rows = sum(part.num_rows for part in run([batch]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == 450 and batch.nbytes > 4 << 20 and peak < 24 << 20, peak
