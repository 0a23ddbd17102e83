from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from tests.llm.corpus import documents, odd_texts, words
from tvlforge.llm.periodic_runs import find_runs, periodic_runs, run_digests

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(w: list) -> list[tuple[int, int, int]]:
    """Every maximal stretch per period; a stretch already found with a smaller period has that as its smallest."""
    found, n = [], len(w)
    for p in range(1, n // 4 + 1):
        i = 0
        while i + p < n:
            j = i
            while j + p < n and w[j] == w[j + p]:
                j += 1
            length = j - i + p
            if j > i and length >= max(6, 4 * p) and not any(s <= i and i + length <= s + m and p % q == 0 for s, m, q in found):
                found.append((i, length, p))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_match_brute_force_on_nested_repeats():
    rng = random.Random(3)
    for _ in range(1500):
        few = rng.randint(1, 6)
        w: list[int] = []
        while len(w) < rng.choice([20, 120, 500]):
            part = [rng.randint(0, few) for _ in range(rng.choice([1, 2, 3, 5, 8, 9, 15, 16, 17, 31, 40]))]
            if rng.random() < 0.3:
                part = (part * rng.randint(2, 6))[: rng.randint(3, 200)] + part[:1]
            w += part * rng.choice([1, 1, 2, 3, 4, 5, 7]) + part[: rng.randint(0, len(part))]
        hashes = np.random.default_rng(1).integers(0, 1 << 63, few + 1, dtype=np.uint64)[w]
        assert find_runs(hashes, len(w)) == brute_force(w), w


def test_texts_and_digests(spark):
    rng = random.Random(4)
    texts = odd_texts() + ["x x x x x", "x x x x x x", "A a A a A a A a", "b\xa0c b\xa0c\tb\xa0c b\xa0c b\xa0c b\xa0c"]
    for _ in range(60):
        part = words(rng, rng.randint(1, 90))
        texts.append(" ".join(words(rng, rng.randint(0, 9)) + part * rng.randint(1, 6) + part[:3]) + rng.choice(["", "\n", " tail"]))
    docs = documents(spark, texts).repartition(3)
    rows, digests = ({r.doc_id: r for r in f(docs).collect()} for f in (periodic_runs, run_digests))
    assert len(rows) == len(texts)
    for i, t in enumerate(texts):
        w = WORD.findall(t or "")
        want = brute_force(w) if len(w) < 5000 else [(0, len(w), 2)]
        assert [tuple(r) for r in rows[i].runs] == want
        gone = {k for s, n, p in want for k in range(s + p, s + n)}
        text = " ".join(x for k, x in enumerate(w) if k not in gone)
        assert rows[i].collapsed == text and rows[i].n_words == len(w)
        d = digests[i]
        top = min(want, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None, None, None))
        assert (d.start, d.length, d.period, d.n_runs) == (*top, len(want))
        assert d.exponent_milli == (1000 * top[1] // top[2] if want else None)
        assert d.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in want).encode()).hexdigest()
        assert d.collapsed_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert run_digests(documents(spark, [])).count() == 0


def test_runs_end_with_their_text(spark):
    # Each text would go on with a single character if it went on at all; between them, they try every one.
    last = [chr(i) if chr(i).isprintable() and chr(i) != " " else "z" for i in range(1, 128)]
    docs = documents(spark, [" ".join([c, "bb", "cc"] * 4) for c in last]).coalesce(1)
    for r in periodic_runs(docs).collect():
        assert [tuple(x) for x in r.runs] == [(0, 12, 3)]
        assert r.collapsed == f"{last[r.doc_id]} bb cc"
