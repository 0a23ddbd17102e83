from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from tests.llm.corpus import documents, odd_texts
from tvlforge.llm.collocations import SCORE, TABLE_BITS, collocations, count_pairs, count_triples, cut_suffixes, frequent_grams


def expected(rows: list[tuple[str, str | None]], least: int, absorbed: int, top: int) -> list[tuple]:
    counts: dict[str, Counter] = {}
    for lang, text in rows:
        f = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", "".join(c.lower() if c < "\x80" else c for c in text or "")):
            w = re.findall(r"[^\x20\x09]+", piece)
            f.update(tuple(w[i : i + k]) for k in range(1, 6) for i in range(len(w) - k + 1))
    out = []
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        gone = {p[i : i + k] for p, b in often.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * b >= absorbed * f[p[i : i + k]]}
        found = []
        for p, a in often.items():
            if p not in gone:
                score, _, l, r = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def test_phrases_match_brute_force(spark):
    rng = random.Random(8)
    few = ["the", "of", "New", "york", "é", "x\xa0y", "a", "b", "c", "d"]
    texts = odd_texts() + ["a b a b a b a b", "One two. one two, ONE two", "tab\ttab tab\x0btab tab"]
    for _ in range(200):
        texts.append("".join(rng.choice(few + ["new york city"] * 3) + rng.choice([" "] * 12 + [", ", ".", "\n", "\t"]) for _ in range(rng.randint(0, 80))))
    langs = [rng.choice(["en", "de", None, "und"]) for _ in texts]
    docs = documents(spark, texts).drop("lang").join(spark.createDataFrame(list(enumerate(langs)), "doc_id long, lang string"), "doc_id")
    for least, absorbed, top in ((12, 100, 2000), (5, 60, 40)):
        got = sorted(tuple(r) for r in collocations(docs, least=least, absorbed=absorbed, top=top).collect())
        want = expected(list(zip(langs, texts, strict=True)), least, absorbed, top)
        assert got == want and len(want) > 50


def test_scores_beyond_64_bits_and_empty_tables(spark):
    score = spark.sql(f"select {SCORE} from values (30000000000L, 50000000000000L, 40000000000L, 70000000000L) t(a, n, l, r)")
    assert score.first()[0] == 1000 * 3 * 10**10 * 5 * 10**13 // (4 * 10**10 * 7 * 10**10)
    assert collocations(documents(spark, [])).count() == 0
    assert collocations(documents(spark, [None, "", "."])).count() == 0


def test_rare_triples_of_frequent_pairs_stay_behind(spark):
    texts = ["aa bb", "bb cc"] * 5 + ["aa bb cc"] + ["dd ee ff gg"] * 5 + ["dd ee ff"]
    docs = spark.createDataFrame([("en", t) for t in texts], "lang string, text string")
    pairs = frequent_grams(docs, count_pairs(np.full(1 << (TABLE_BITS - 6), ~np.uint64(0))), 5)
    triples = frequent_grams(docs, count_triples(pairs), 5)
    sent = docs.mapInArrow(cut_suffixes(pairs, triples, 5), "lang string, phrase string, n long")
    counts: Counter = Counter()
    for r in sent.collect():
        counts[r.phrase] += r.n
    assert counts == {"aa bb": 6, "bb cc": 6, "dd ee": 6, "ee ff": 6, "ff gg": 5, "dd ee ff gg": 5, "dd ee ff": 1, "ee ff gg": 5}


def test_each_suffix_leaves_a_task_once():
    batch = pa.RecordBatch.from_pydict({"lang": ["en", "de"], "text": ["aa bb cc", "aa bb"]})
    full = np.full(1 << (TABLE_BITS - 6), ~np.uint64(0))
    sent = [tuple(r.values()) for part in cut_suffixes(full, full, 5)([batch] * 7) for r in part.to_pylist()]
    assert sorted(sent) == [("de", "aa bb", 7), ("en", "aa bb", 7), ("en", "aa bb cc", 7), ("en", "bb cc", 7)]
