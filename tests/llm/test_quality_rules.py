from __future__ import annotations

import random
import re
from collections import Counter

from tests.llm.corpus import documents, odd_texts, words
from tvlforge.llm.quality_rules import Rule, judge

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(text: str | None) -> tuple[int, int, int, int, int, bool]:
    text = text or ""
    w = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    runs = [tuple(w[i : i + 5]) for i in range(len(w) - 4)]
    twice = {r for r, n in Counter(runs).items() if n > 1}
    covered = {i + j for i, r in enumerate(runs) if r in twice for j in range(5)}
    failed = len(w) < 10 or 100 * len(covered) > 20 * len(w)
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed


def test_measures_match_brute_force(spark):
    rng = random.Random(5)
    texts = odd_texts() + ["a b c d e " * 3, "a a a a a a", "a a a a a", "one\ntwo\none\n \n \none ", "# * $ % & | < > 😀", "x\x1fy z\x0bq\x0cr\rs"]
    for _ in range(150):
        few = words(rng, rng.choice([2, 4, 60]))
        texts.append("".join(rng.choice(few) + rng.choice([" ", "  ", "\t", "\n", " # "]) for _ in range(rng.randint(0, 120))))
    rows = {r.doc_id: r for r in judge(documents(spark, texts).repartition(3)).collect()}
    assert len(rows) == len(texts)
    for i, t in enumerate(texts):
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == expected(t), t
        assert r.kept == (not r.failed) and not (r.base_failed and r.kept)


def test_each_rule_speaks_for_itself(spark):
    plain = "the cat and the dog of this house are in a garden by that river with an old tree"
    texts = [plain, "too few words", plain.replace(" ", " | "), "catta doggo housa gardi rivva treeo stona birdi fisho frogi newta", "x" * 400 + " of the " + "y" * 400 + " and a b c d e f g"]
    rows = {r.doc_id: r.failed for r in judge(documents(spark, texts)).collect()}
    assert rows[0] == [] and rows[1][0] == "too short" and rows[2] == ["mostly symbols"] and rows[3] == ["no function words"] and rows[4] == ["odd word length"]


def test_own_table_of_rules(spark):
    own = [Rule("no lines wanted", "n_lines", most=1)]
    good = " ".join(f"w{i}" for i in range(12))
    rows = {r.doc_id: r.failed for r in judge(documents(spark, [good, good + "\nmore", None]), own).collect()}
    assert rows == {0: [], 1: ["no lines wanted"], 2: ["too short"]}
    assert judge(documents(spark, [])).count() == 0
    assert judge(documents(spark, ["a", "a"], ids=[None, None])).count() == 2


def test_runs_without_user_functions(spark):
    plan = judge(documents(spark, ["a"]))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Exchange" not in plan
