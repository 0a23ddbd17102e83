from __future__ import annotations

import hashlib
import random
import re

from tests.llm.corpus import documents, odd_texts, words
from tvlforge.llm.decontaminate import drop_contaminated, find_overlaps

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text: str | None) -> list[str]:
    return WORD.findall("".join(c.lower() if c < "\x80" else c for c in text or ""))


def expected(texts, items, window=10):
    for text in texts:
        own, hit, found = split(text), set(), []
        for item_id, item in items:
            w, n = split(item), 0
            size = min(window, len(w))
            runs = {tuple(w[i : i + size]) for i in range(len(w) - size + 1)} if w else set()
            for i in range(len(own) - size + 1):
                if tuple(own[i : i + size]) in runs:
                    hit.update(range(i, i + size))
                    n += 1
            found += [str(item_id)] * bool(n)
        yield len(own), len(hit), len(set(found)), hashlib.sha256(",".join(sorted(set(found))).encode()).hexdigest()


def test_hits_match_brute_force(spark):
    rng = random.Random(11)
    few = ["ab", "cd", "ef"]
    items = [(i, " ".join(words(rng, 30))) for i in range(12)] + [(20, "Short item here"), (21, "one"), (22, ""), (23, None), (24, " ".join(rng.choices(few, k=40))), (5, "twice used id " * 5)]
    texts = odd_texts()
    for _ in range(150):
        parts = [" ".join(words(rng, rng.randint(0, 15)))]
        for _ in range(rng.randint(0, 3)):
            w = split(rng.choice(items)[1]) or ["x"]
            a = rng.randint(0, len(w) - 1)
            parts += [("  ,. ").join(w[a : a + rng.choice([3, 9, 10, 11, 30])]).upper(), " ".join(words(rng, 3))]
        texts.append("-".join(parts))
    texts += [" ".join(rng.choices(few, k=60)) for _ in range(30)]
    docs, bench = documents(spark, texts).repartition(4), spark.createDataFrame(items, "item_id long, text string")
    rows = {r.doc_id: r for r in find_overlaps(docs, bench).collect()}
    want = list(expected(texts, items))
    assert sum(w[1] > 0 for w in want) > 50
    for i, w in enumerate(want):
        assert (rows[i].n_words, rows[i].n_hit, rows[i].n_items, rows[i].items_sha256) == w, texts[i]
    kept = {r.doc_id for r in drop_contaminated(docs, bench).collect()}
    assert kept == {i for i, w in enumerate(want) if not w[1]}


def test_empty_tables_and_null_ids(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    docs = documents(spark, ["a b", None], ids=[None, None])
    assert [r.n_hit for r in find_overlaps(docs, none).collect()] == [0, 0]
    assert find_overlaps(documents(spark, []), none).count() == 0
    assert [r.text for r in drop_contaminated(docs, spark.createDataFrame([(1, "a b")], "item_id long, text string")).collect()] == [None]
