from __future__ import annotations

import random
from fractions import Fraction

from tests.llm.corpus import documents, odd_texts, words
from tvlforge.llm.mixing import fill, mix_plan, mix_sources


def test_targets_stop_at_three_times_a_source():
    assert fill([100, 100, 100], [5, 2, 1], 3) == [Fraction(1500, 8), Fraction(600, 8), Fraction(300, 8)]
    # 5/8 of 1010 is above 3 * 10; what is left goes 2 : 1.
    assert fill([10, 500, 500], [5, 2, 1], 3) == [30, Fraction(1960, 3), Fraction(980, 3)]
    assert fill([0, 0], [5, 2], 3) == [0, 0] and fill([], [], 3) == []


def test_words_taken_come_near_targets(spark):
    rng = random.Random(5)
    sources = ["b"] * 400 + ["a"] * 150 + [None] * 60 + ["z"] * 5 + ["a"] * len(odd_texts())
    texts = [" ".join(words(rng, rng.choice([1, 5, 40, 200]))) for _ in range(615)] + odd_texts()
    docs = documents(spark, texts, sources)
    rows = mix_plan(docs.repartition(7)).collect()
    assert len(rows) == len(texts)
    sizes = {i: len((t or "").encode().split()) for i, t in enumerate(texts)}
    order = ["a", "b", "z", None]
    totals = {s: sum(sizes[i] for i, x in enumerate(sources) if x == s) for s in order}
    targets = dict(zip(order, fill([totals[s] for s in order], [5, 2, 1, 5], 3), strict=True))
    for r in rows:
        assert r["size"] == sizes[r.doc_id] and r.source_size == totals[r.source] and abs(r.target - targets[r.source]) < 1e-6
        assert r.taken == r.copies * r["size"] and 0 <= r.copies <= 3
    for s in order:
        largest = max(sizes[i] for i, x in enumerate(sources) if x == s)
        assert abs(sum(r.taken for r in rows if r.source == s) - targets[s]) <= 2 * largest
    again = {(r.doc_id, r.taken) for r in mix_plan(docs.repartition(3)).collect()}
    assert again == {(r.doc_id, r.taken) for r in rows}


def test_mixed_corpus_repeats_whole_documents(spark):
    docs = documents(spark, ["a b", "a b", "c d e", "f"] * 5, ["a", "a", "b", None] * 5, [1, 1, 2, None] * 5)
    planned = sum(r.copies for r in mix_plan(docs).collect())
    out = mix_sources(docs)
    assert out.columns == docs.columns and abs(out.count() - planned) <= 3
    assert mix_sources(documents(spark, [])).count() == 0
