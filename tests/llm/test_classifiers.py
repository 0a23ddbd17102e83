from __future__ import annotations

import os

import numpy as np
import pytest

from tests.llm.corpus import documents, odd_texts
from tvlforge.llm import quality, toxicity
from tvlforge.llm.words import NOT_ALNUM, Words


def tables(spark, folder):
    return [spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "labels")]


@pytest.mark.parametrize(("scores", "label", "least"), [(quality.quality_scores, "quality", 0.95), (toxicity.toxicity_scores, "toxic", 0.95)])
def test_held_out_accuracy(spark, data_root, scores, label, least):
    docs, labels = tables(spark, os.path.join(data_root, "sf0.1"))
    rows = scores(docs, labels).join(labels, "doc_id").where(f"held_out and {label} is not null").collect()
    good = [r.predicted == r[label] for r in rows]
    assert len(good) > 500 and np.mean(good) >= least
    ones = [r.predicted for r in rows if r[label] == 1]
    assert np.mean(ones) >= 0.9


@pytest.mark.parametrize("scores", [quality.quality_scores, toxicity.toxicity_scores])
def test_odd_texts_and_missing_labels(spark, data_root, scores):
    docs, labels = tables(spark, os.path.join(data_root, "sf0.001"))
    odd = documents(spark, odd_texts(), ids=[None, *range(10_000, 9_999 + len(odd_texts()))])
    rows = scores(docs.unionByName(odd.select(docs.columns)), labels).where("doc_id is null or doc_id >= 10000").collect()
    assert len(rows) == len(odd_texts()) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in rows)
    assert scores(odd, labels.where("false")).count() == len(odd_texts()) and scores(odd.where("false"), labels).count() == 0


def test_low_quality_documents_go_and_columns_stay(spark, data_root):
    docs, labels = tables(spark, os.path.join(data_root, "sf0.01"))
    wide = docs.selectExpr("*", "'x' as score")
    kept = quality.drop_low_quality(wide, labels)
    assert kept.columns == wide.columns
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    rows = [r for r in labels.where("quality is not null").collect()]
    assert np.mean([(r.doc_id in ids) == r.quality for r in rows]) > 0.93


def test_isotonic_rises_and_keeps_the_mean():
    good, n = np.array([1.0, 0, 3, 1, 4]), np.array([2.0, 2, 3, 3, 4])
    out = quality.isotonic(good, n)
    assert (np.diff(out) >= 0).all() and abs((out * n).sum() - good.sum()) < 1e-9


def test_rare_terms_count_by_their_evidence(spark):
    # Made-up words for the test: 39 of 2,000 toxic documents hold the first, two the second.
    toxic = ["zumpel day"] * 39 + ["krabolt day"] * 2 + ["a day"] * 1959
    rows = [(1, t) for t in toxic] + [(0, "a day")] * 4000
    assert toxicity.learn_lexicon(spark.createDataFrame(rows, "label int, text string")) == ([b"zumpel"], [])


def test_toxic_documents_are_found_in_every_language(spark, data_root):
    docs, labels = tables(spark, os.path.join(data_root, "sf0.1"))
    rows = toxicity.toxicity_scores(docs, labels).join(labels.where("toxic = 1"), "doc_id").join(docs.select("doc_id", "lang"), "doc_id")
    found = {r.lang: r.share for r in rows.where("held_out").groupBy("lang").agg({"predicted": "avg"}).toDF("lang", "share").collect()}
    assert len(found) == 4 and min(found.values()) >= 0.85, found


def edits(a: bytes, b: bytes) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i, *[0] * len(b)], row
        for j, y in enumerate(b, 1):
            row[j] = min(last[j] + 1, row[j - 1] + 1, last[j - 1] + (x != y))
    return row[-1]


def test_automaton_finds_words_within_one_edit():
    terms, stems = [b"idiot", b"scum", b"rotter"], [b"gren"]
    found = toxicity.build_automaton(terms, stems)
    texts = [b"idiot idiott idot iidiot xdiot diot idixtx scum scam rotter roter otter gren grenade gre ren rottter zzz", b"idio"]
    words = Words(texts, NOT_ALNUM)
    own = b" ".join(texts).split()
    for word, kind in zip(own, found.match(words).tolist(), strict=True):
        exact = word in terms or word.startswith(b"gren")
        near = any(len(t) >= toxicity.FUZZY_FROM and edits(word, t) <= 1 for t in terms)
        assert kind == (toxicity.EXACT if exact else toxicity.NEAR if near else toxicity.NONE), word


def test_inflected_words_may_have_one_edit_in_their_stem():
    terms, stems = [b"idiom"], [b"idioti", b"gren"]
    found = toxicity.build_automaton(terms, stems)
    own = b"idiotic idiotically idotically idiiotical idxotically xidiotic ixxotically idiom idiomatic idiots idio grxnade diotically zzz".split()
    kinds = found.match(Words([b" ".join(own)], NOT_ALNUM)).tolist()
    for word, kind in zip(own, kinds, strict=True):
        exact = word in terms or word.startswith(tuple(stems))
        near = edits(word, terms[0]) <= 1 or any(edits(word[:n], stems[0]) <= 1 for n in range(len(word) + 1))
        assert kind == (toxicity.EXACT if exact else toxicity.NEAR if near else toxicity.NONE), word


def test_quotation_counts_apart():
    found = toxicity.build_automaton([b"idiot"], [])
    plain, marked, reported = toxicity.count_hits([b"you are an idiot today", 'he wrote "an idiot" there'.encode(), b"the word idiot is old"], found).tolist()
    assert plain == [1, 0, 0, 0] and marked == [0, 0, 1, 0] and reported == [0, 0, 1, 0]
