from __future__ import annotations

import hashlib
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import documents, odd_texts
from tvlforge.llm.exact_dedup import RadixTrie, exact_duplicates


@settings(max_examples=60, deadline=None)
@given(st.lists(st.binary(max_size=6), max_size=60), st.sampled_from([300, 1500, 1 << 20]))
def test_trie_groups_equal_strings_even_when_it_spills(texts, limit):
    trie = RadixTrie(min, limit)
    want = {}
    for i, t in enumerate(texts):
        trie.add(t, (i, 1))
        want[t] = (min(want.get(t, (i, 0))[0], i), want.get(t, (i, 0))[1] + 1)
    got = list(trie.groups())
    assert len(got) == len(want) and dict(got) == want


def test_text_that_splits_an_edge_at_the_limit_is_kept():
    trie = RadixTrie(min, 1500)
    texts = [b"ab", b"cd", b"ef", b"gh", b"ij", b"kl", b"mn", b"ac", b"ac"]
    for i, t in enumerate(texts):
        trie.add(t, (i, 1))
    assert trie.spilled
    assert dict(trie.groups()) == {t: (i, 1) for i, t in enumerate(texts[:7])} | {b"ac": (7, 2)}


def test_groups_match_brute_force(spark):
    rng = random.Random(3)
    texts = odd_texts() + [rng.choice(["one text", "another text", "one text "]) for _ in range(300)]
    rows = exact_duplicates(documents(spark, texts).repartition(5), keep="max").collect()
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(t or "", []).append(i)
    assert len(rows) == len(texts)
    for r in rows:
        own = groups[texts[r.doc_id] or ""]
        assert (r.keep_id, r.group_size, r.kept) == (max(own), len(own), r.doc_id == max(own))
        assert r.text_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()


def test_null_ids_lose_and_empty_table_is_fine(spark):
    rows = exact_duplicates(documents(spark, ["a", "a", "b"], ids=[None, 4, None])).collect()
    assert {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in rows} == {(None, 4, 2, False), (4, 4, 2, True), (None, None, 1, True)}
    assert exact_duplicates(documents(spark, [])).count() == 0


def test_memory_limit_holds_for_texts_with_a_common_beginning():
    trie, most = RadixTrie(min, 5000), 0
    texts = [b"<html><body>" + hashlib.sha256(str(i % 400).encode()).digest() for i in range(500)]
    for i, t in enumerate(texts):
        trie.add(t, (i, 1))
        most = max(most, trie.used)
    assert most < 6000 and trie.spilled
    assert dict(trie.groups()) == {t: (i, 1 + (i < 100)) for i, t in enumerate(texts[:400])}
