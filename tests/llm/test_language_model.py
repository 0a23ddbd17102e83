from __future__ import annotations

import math
import os
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import documents, odd_texts
from tvlforge.llm import language_model as lm


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokens(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b" "]


def test_base_scores_match_word_counts(spark, path, monkeypatch):
    monkeypatch.setattr(lm, "CHUNK_BYTES", 2_000)
    texts = odd_texts() + ["the cat sat", "The dog sat", "a new word"] * 10
    rows = lm.score_texts(documents(spark, texts).repartition(3), path).collect()
    held = [zlib.crc32(str(i).encode()) % 7 == 2 for i in range(len(texts))]
    counts = Counter(w for t, h in zip(texts, held, strict=True) if not h for w in tokens(t))
    n, v = sum(counts.values()), len(counts)
    assert len(rows) == len(texts) and any(held)
    for r in rows:
        own = tokens(texts[r.doc_id])
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[r.doc_id], len(own), sum(counts[w] > 0 for w in own), n)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in own), rel_tol=1e-9)
        assert math.isfinite(r.score) and r.score < 0
    assert lm.score_texts(documents(spark, []), path).count() == 0


def test_model_beats_word_counts_on_held_out_texts(spark, path, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.1", "documents.parquet"))
    total = lm.score_texts(docs, path).where("held_out").selectExpr("sum(score)", "sum(base_score)").first()
    assert total[0] > total[1]


def chunk_of(texts: list[str], path: str) -> tuple[lm.Chunk, dict]:
    ids = pa.array(range(len(texts)), pa.int64())
    batch = pa.RecordBatch.from_arrays([ids, pa.array([False] * len(texts)), pa.array(texts)], ["doc_id", "held", "text"])
    row = next(iter(lm.encode_chunks(path)([batch]))).to_pylist()[0]
    return lm.Chunk.read(row), row


def test_words_see_only_what_precedes_them_in_their_document(path, monkeypatch):
    texts = ["one two three four " * 60, "five six", "", "one two three nine " * 60]
    chunk, row = chunk_of(texts, path)
    rows = [row]
    monkeypatch.setattr(lm, "sums", lambda rows, columns, term: sum(term(r) for r in rows))
    model = lm.train(rows, path)
    p = lm.word_probability(model, chunk)
    assert len(p) == sum(len(tokens(t)) for t in texts) and np.isfinite(p).all()
    alone = lm.word_probability(model, chunk_of(texts[3:], path)[0])
    assert np.allclose(p[-len(alone) :], alone, atol=1e-4)
    cut = lm.word_probability(model, chunk_of(["one two three four " * 20], path)[0])
    assert np.allclose(p[:79], cut[:79], atol=1e-4)


def test_training_covers_every_window_of_every_training_document(path, monkeypatch):
    chunk, row = chunk_of(["one two three four " * 60, "five six", "", "seven eight", "nine ten " * 70], path)
    monkeypatch.setattr(lm, "sums", lambda rows, columns, term: sum(term(r) for r in rows))
    row["held"] = [False, False, False, True, False]
    seen, batches_of = [], lm.batches_of

    def noted(model, chunk, doc, at, *most):
        seen.extend(zip(doc.tolist(), at.tolist(), strict=True))
        return batches_of(model, chunk, doc, at, *most)

    monkeypatch.setattr(lm, "batches_of", noted)
    lm.train([row], path)
    assert sorted(seen) == [(d, at) for d in (0, 1, 2, 4) for at in range(0, chunk.first[d + 1] - chunk.first[d], lm.SPAN)]


def test_gradients_match_differences(path, monkeypatch):
    chunk, row = chunk_of(["a b c d a b c e " * 12, "b c"], path)
    monkeypatch.setattr(lm, "sums", lambda rows, columns, term: sum(term(r) for r in rows))
    monkeypatch.setattr(lm, "ROUNDS", 0)
    model = lm.train([row], path)
    draw = np.random.default_rng(0)
    model.pairs, model.inner = model.pairs.astype(float), model.inner.astype(float)
    model.weights = {k: w.astype(float) + draw.normal(0, 0.1, w.shape) for k, w in model.weights.items()}
    doc, at = lm.windows(np.diff(chunk.first))
    _, x, valid, kind, scored = next(iter(lm.batches_of(model, chunk, doc, at)))

    def loss() -> float:
        h, z = (m.reshape(-1, m.shape[-1]) for m in lm.forward(model, x, valid)[-2:])
        group, slot = np.divmod(kind.ravel(), lm.SLOTS)
        order, y, _ = lm.within_groups(model, h, x[:, lm.CONTEXT :].ravel(), group)
        rows = np.arange(len(h))
        p = z[rows, group] - np.log(np.exp(z).sum(-1))
        p[order] += y[rows, slot[order]] - np.log(np.exp(y).sum(-1))
        return -(p * scored.ravel()).sum() / scored.sum()

    for k, g in lm.gradients(model, x, valid, kind, scored).items():
        place = np.unravel_index(np.abs(g).argmax(), g.shape)
        w = model.weights[k]
        w[place] += 1e-5
        up = loss()
        w[place] -= 2e-5
        down = loss()
        w[place] += 1e-5
        assert math.isclose((up - down) / 2e-5, g[place], rel_tol=1e-2, abs_tol=1e-7), k


def test_chunks_travel_with_small_word_places(path):
    _, row = chunk_of([" ".join(f"word{i}" for i in range(5000))], path)
    common = np.sort(np.array(row["words"])[::2])
    batch = pa.RecordBatch.from_pydict({"chunk": [1], "words": pa.array([row["words"]], pa.list_(pa.int64()))})
    out = next(iter(lm.word_places(common)([batch])))
    places = lm.unpack(out.column("places")[0].as_py())
    assert out.schema.names == ["chunk", "places"] and (np.append(common, 0)[places] == np.where(np.arange(5001) % 2, 0, row["words"])).all()
    assert len(out.column("places")[0].as_py()) < 3 * len(row["words"])
