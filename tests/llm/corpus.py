"""Small documents for the tests, made up here, odd ones among them."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, row string"


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 6))) for _ in range(n)]


def documents(spark, texts: list[str | None], sources: list[str | None] | None = None, ids: list[int | None] | None = None):
    """A documents table with two extra columns whose names operators use themselves."""
    ids = ids or list(range(len(texts)))
    sources = sources or ["a"] * len(texts)
    rows = [(i, t, None, s, None, "x", "y") for i, t, s in zip(ids, texts, sources, strict=True)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts() -> list[str | None]:
    return [None, "", " ", "\n\t", "a", "ÀÉ é", "x" * 50_000, "tie tie", "tie tie", "Tie tie", "a b " * 20_000, "  z", "\0 nul"]
