"""Quality classifier: kernel ridge regression on document statistics, calibrated to probabilities.

Random Fourier features stand for a Gaussian kernel.  Each partition sums its part of the
normal equations, the ridge solution follows from their total, and isotonic regression turns
its raw scores into the share of good documents at that score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tvlforge.llm.labelled import SAMPLE_ROWS, held_out, training_texts
from tvlforge.llm.words import SMALL_SLICE_BYTES, Words, grams, raw, slices
from tvlforge.session import shared_dir

FEATURES = 192
RIDGE = 1e-3
WIDTH = 4.0
STEPS = 2048
FIT_PARTS = 16
KEEP_FROM = 0.7

_BYTE = np.zeros(256, dtype=np.int64)
for _k, _chars in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" ", b"\n\r", b".,;:'\"?-()", b"!*#$%&|@<>{}[]=_~^\\/+"), 1):
    _BYTE[list(_chars)] = _k
_BYTE[128:] = 8
STATISTICS = 22


def statistics(texts: list[bytes]) -> np.ndarray:
    """A row of numbers for each text: sizes, kinds of characters, word lengths and repetition."""
    words = Words(texts)
    h = words.hashes()
    triples = grams(h, 3)
    size = (words.end - words.start).astype(np.float64)
    odd_end = _BYTE[words.data[words.end - 1]] == 7
    same = np.concatenate([[False], h[1:] == h[:-1]])
    out = np.zeros((len(texts), STATISTICS))
    for i, text in enumerate(texts):
        a, b = int(words.first[i]), int(words.first[i + 1])
        if a == b:
            out[i, 0] = 1
            continue
        n, kinds = b - a, np.bincount(_BYTE[np.frombuffer(text, dtype=np.uint8)], minlength=9) / len(text)
        counts = np.unique(h[a:b], return_counts=True)[1]
        runs = triples[a : max(a, b - 2)]
        out[i, 1:12] = [np.log1p(len(text)), np.log(n), *kinds]
        out[i, 12:] = [
            size[a:b].mean() / 10, size[a:b].std() / 10, size[a:b].max() > 40, len(counts) / n, counts.max() / n, (counts == 1).sum() / n,
            len(np.unique(runs)) / max(1, len(runs)), odd_end[a:b].mean(), same[a + 1 : b].mean() if n > 1 else 0, n < 5,
        ]
    return out


@dataclass
class QualityModel:
    """Everything that scoring needs; a few hundred kilobytes."""

    mean: np.ndarray
    scale: np.ndarray
    waves: np.ndarray
    phase: np.ndarray
    weights: np.ndarray
    steps: np.ndarray

    def features(self, x: np.ndarray) -> np.ndarray:
        z = np.cos((x - self.mean) / self.scale @ self.waves + self.phase) * np.sqrt(2 / len(self.phase))
        return np.hstack([z, np.ones((len(x), 1))])

    def raw_score(self, x: np.ndarray) -> np.ndarray:
        return np.clip(self.features(x) @ self.weights, 0, 1)

    def score(self, texts: list[bytes]) -> np.ndarray:
        return self.steps[np.rint(self.raw_score(statistics(texts)) * (len(self.steps) - 1)).astype(int)]


def isotonic(good: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The rising sequence closest to ``good / n``, weighted by n: falling neighbours pool their rows."""
    blocks: list[list[float]] = []
    for g, m in zip(good.tolist(), n.tolist(), strict=True):
        blocks.append([g, m, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            g2, m2, k2 = blocks.pop()
            blocks[-1] = [blocks[-1][0] + g2, blocks[-1][1] + m2, blocks[-1][2] + k2]
    return np.concatenate([np.full(int(k), g / m) for g, m, k in blocks])


def partition_sums(rows: DataFrame, terms: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all rows of ``terms(x, y)``, one array from each of a fixed number of partitions."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for b in batches:
            if b.num_rows:
                x = np.array(b.column("x").to_pylist())
                part = terms(x, b.column("label").to_numpy(zero_copy_only=False).astype(float))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

    return sum(np.frombuffer(r[0]) for r in rows.mapInArrow(run, "total binary").collect())


def fit_quality(docs: DataFrame, labels: DataFrame, folds: int = 4, fold: int = 2, most: int = SAMPLE_ROWS, seed: int = 5) -> QualityModel | None:
    """Fit on at most ``most`` labelled documents outside the held-out fold; None when there are none."""
    shared_dir(docs.sparkSession)

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, limit=SMALL_SLICE_BYTES):
            x = statistics(raw(part.column("text")))
            yield pa.RecordBatch.from_arrays([part.column("label"), pa.array(x.tolist(), pa.list_(pa.float64()))], ["label", "x"])

    rows = training_texts(docs, labels, "quality", folds, fold, most).mapInArrow(measure, "label int, x array<double>")
    rows = rows.repartition(FIT_PARTS).checkpoint()
    sums = partition_sums(rows, lambda x, y: np.concatenate([[len(x)], x.sum(0), (x * x).sum(0)]))
    if not np.ndim(sums):
        return None
    n, mean, square = sums[0], sums[1 : STATISTICS + 1] / sums[0], sums[STATISTICS + 1 :] / sums[0]
    scale = np.sqrt(np.maximum(square - mean**2, 0)) + 0.05
    draw = np.random.default_rng(seed)
    waves, phase = draw.normal(0, 1 / WIDTH, (STATISTICS, FEATURES)), draw.uniform(0, 2 * np.pi, FEATURES)
    model = QualityModel(mean, scale, waves, phase, np.zeros(FEATURES + 1), np.zeros(STEPS))

    def normal(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        z = model.features(x)
        return np.concatenate([(z.T @ z).ravel(), z.T @ y])

    total = partition_sums(rows, normal)
    m = FEATURES + 1
    model.weights = np.linalg.solve(total[: m * m].reshape(m, m) + RIDGE * n * np.eye(m) / m, total[m * m :])

    def at_score(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        k = np.rint(model.raw_score(x) * (STEPS - 1)).astype(int)
        return np.concatenate([np.bincount(k, y, STEPS), np.bincount(k, minlength=STEPS)])

    curve = partition_sums(rows, at_score)
    share = curve[:STEPS].sum() / n
    # A little of the overall share keeps steps without rows defined.
    model.steps = isotonic(curve[:STEPS] + 0.01 * share, curve[STEPS:] + 0.01)
    return model


def score_quality(docs: DataFrame, model: QualityModel | None, name: str = "score") -> DataFrame:
    """``docs`` with a column ``name`` (0 to 1, higher is better), which replaces one of that name.

    Every whole text is scored; a null or empty text gets the score of texts without words.
    Without a model (no labelled rows) every document scores 1.
    """
    if model is None:
        return docs.withColumn(name, F.lit(1.0))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, limit=SMALL_SLICE_BYTES):
            scores = pa.array(model.score(raw(part.column("text"))), pa.float64())
            yield pa.RecordBatch.from_arrays([*part.columns, scores], [*part.schema.names, name])

    rest = docs.drop(name)
    return rest.mapInArrow(run, StructType([*rest.schema.fields, StructField(name, DoubleType())]))


def quality_scores(docs: DataFrame, labels: DataFrame, folds: int = 4, fold: int = 2, keep_from: float = KEEP_FROM) -> DataFrame:
    """One row per document row: ``doc_id, held_out, score, predicted`` (1 from ``keep_from`` on)."""
    scored = score_quality(docs.select("doc_id", "text"), fit_quality(docs, labels, folds, fold))
    return scored.select(
        "doc_id", held_out(F.col("doc_id"), folds, fold).alias("held_out"), "score", (F.col("score") >= keep_from).cast("int").alias("predicted")
    )


def drop_low_quality(docs: DataFrame, labels: DataFrame, keep_from: float = KEEP_FROM) -> DataFrame:
    """The documents, with all their columns, whose score is at least ``keep_from``."""
    name = "score"
    while name in docs.columns:
        name += "_"
    return score_quality(docs, fit_quality(docs, labels), name).where(F.col(name) >= keep_from).drop(name)
