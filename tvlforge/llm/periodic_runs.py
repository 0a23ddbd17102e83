"""Periodic runs: stretches of words that repeat with a fixed period, found with string synchronising sets.

At each dyadic scale, hashes select positions by their surroundings alone, so equal
surroundings are selected alike.  Inside a run whose period is between the scale and twice
the scale, a selected position is followed by another one with equal context exactly one
period later; that pair proposes the period, which is then extended to the whole run.
Regions of much smaller period would select every position, so they are left out of the
selection; their runs are known from the smaller scales, and the smallest periods are found
by direct comparison.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tvlforge.llm.words import Words, mix, raw, slices

#: A run covers its period at least this often, and has at least ``LEAST_WORDS`` words.
LEAST_PERIODS = 4
LEAST_WORDS = 6
#: Shorter periods are found by direct comparison, longer ones at the scales from here on.
FIRST_SCALE = 8

_ODD = np.uint64(0x9E3779B97F4A7C15)
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def window_minima(x: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values: block-wise minima from the left and from the right."""
    n = len(x) - width + 1
    blocks = np.concatenate([x, np.full(-len(x) % width, _NONE)]).reshape(-1, width)
    left = np.minimum.accumulate(blocks, axis=1).ravel()
    right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(right[:n], left[width - 1 : width - 1 + n])


def equal_steps(x: np.ndarray, at: int, period: int, step: int) -> int:
    """How many positions from ``at`` on (or before it, for step -1) equal the one a period later."""
    total, size = 0, 256
    while True:
        a, b = (at + total, min(at + total + size, len(x) - period)) if step > 0 else (max(at - total - size, 0), at - total)
        if a >= b:
            return total
        differ = np.flatnonzero(x[a:b] != x[a + period : b + period])
        if len(differ):
            return total + (int(differ[0]) if step > 0 else b - a - 1 - int(differ[-1]))
        total, size = total + b - a, size * 2


def has_smaller_period(x: np.ndarray, start: int, length: int, period: int) -> bool:
    """Whether a divisor of the period is one too; in a run of two periods or more no other one can be."""
    rest, factor = period, 2
    while rest > 1:
        factor = factor if factor * factor <= rest else rest
        if rest % factor:
            factor += 1
            continue
        p = period // factor
        if np.array_equal(x[start : start + length - p], x[start + p : start + length]):
            return True
        while rest % factor == 0:
            rest //= factor
    return False


def short_period_runs(x: np.ndarray, period: int) -> list[tuple[int, int, int]]:
    """All runs of one small period."""
    same = np.concatenate([[False], x[period:] == x[:-period], [False]]) if len(x) > period else np.zeros(2, dtype=bool)
    edges = np.flatnonzero(same[1:] != same[:-1])
    start, length = edges[0::2], edges[1::2] - edges[0::2] + period
    good = length >= max(LEAST_WORDS, LEAST_PERIODS * period)
    found = zip(start[good].tolist(), length[good].tolist(), strict=True)
    return [(s, n, period) for s, n in found if not has_smaller_period(x, s, n, period)]


def synchronised_pairs(h: np.ndarray, context: np.ndarray, scale: int, runs: list[tuple[int, int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Selected positions and the distances, from one to two scales, to the next one with equal context.

    ``h`` hashes the ``scale`` words from each position on, ``context`` twice as many.  Positions in
    ``runs`` of a period up to a quarter of the scale are not eligible.
    """
    h = h.copy()
    covered = [(s, s + n - scale + 1) for s, n, p in runs if 4 * p <= scale <= n]
    if covered:
        level = np.zeros(len(h) + 1, dtype=np.int32)
        ends = np.array(covered)
        np.add.at(level, ends[:, 0], 1)
        np.add.at(level, ends[:, 1], -1)
        h[np.cumsum(level[:-1]) > 0] = _NONE
    low = window_minima(h, scale + 1)
    at = np.flatnonzero((low != _NONE) & ((h[: len(low)] == low) | (h[scale:] == low)))
    at = at[np.argsort(context[at], kind="stable")]
    apart = np.diff(at)
    pair = np.flatnonzero((context[at[1:]] == context[at[:-1]]) & (apart >= scale) & (apart < 2 * scale))
    return at[pair], apart[pair]


def find_runs(x: np.ndarray, longest: int) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs in a sequence of word hashes, in order of start and period.

    ``longest`` bounds the length of a run.  Hashes stand for words, so two different words count as
    equal only if their hashes collide.
    """
    runs = [r for p in range(1, FIRST_SCALE) for r in short_period_runs(x, p)]
    h, size = mix(x), 1
    while size < FIRST_SCALE and len(h) > size:
        h, size = mix(h[:-size] * _ODD + h[size:]), size * 2
    while LEAST_PERIODS * size <= longest:
        context = mix(h[:-size] * _ODD + h[size:])
        at, period = synchronised_pairs(h, context, size, runs)
        order = np.lexsort((at, period))
        last = (-1, 0)
        for s, p in zip(at[order].tolist(), period[order].tolist(), strict=True):
            if last[0] == p and s < last[1]:
                continue
            start = s - equal_steps(x, s, p, -1)
            length = s + equal_steps(x, s, p, 1) + p - start
            last = (p, start + length - p)
            if length >= LEAST_PERIODS * p and not has_smaller_period(x, start, length, p):
                runs.append((start, length, p))
        h, size = context, size * 2
    return sorted(runs, key=lambda r: (r[0], r[2]))


def collapse(text: bytes, runs: list[tuple[int, int, int]]) -> bytes:
    """The words of a text joined by single spaces, with one period left of each run."""
    words = text.split()
    if runs:
        level = np.zeros(len(words) + 1, dtype=np.int64)
        for start, length, period in runs:
            level[start + period] += 1
            level[start + length] -= 1
        words = [words[i] for i in np.flatnonzero(np.cumsum(level[:-1]) == 0).tolist()]
    return b" ".join(words)


def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task: all runs of each text.  The texts of a slice are searched as one sequence, with a unique mark between them."""
    for part in slices(batches):
        texts = raw(part.column("text"))
        words = Words(texts, lower=False)
        counts = np.diff(words.first)
        marks = words.first[:-1] + np.arange(len(counts))
        x = np.empty(len(words) + len(counts), dtype=np.uint64)
        is_word = np.ones(len(x), dtype=bool)
        is_word[marks] = False
        # Words get odd numbers and marks even ones: a mark that equalled a word would let a run pass into the next text.
        x[is_word], x[marks] = words.hashes() | np.uint64(1), 2 * np.arange(len(counts), dtype=np.uint64)
        found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        for start, length, period in find_runs(x, int(counts.max())):
            doc = int(np.searchsorted(marks, start, side="right")) - 1
            found[doc].append((start - int(marks[doc]) - 1, length, period))
        runs = [[dict(zip(("start", "length", "period"), r, strict=True)) for r in rs] for rs in found]
        collapsed = [collapse(t, rs).decode("utf-8", "replace") for t, rs in zip(texts, found, strict=True)]
        arrays = [part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(runs, pa.list_(RUN)), pa.array(collapsed, pa.string())]
        yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_words", "runs", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """One row per document row: ``doc_id, n_words, runs, collapsed``.

    Words are runs of anything but ASCII white space, numbered from 0.  A run is a stretch of words
    with smallest period p that repeats it at least four times, has at least six words, and can't
    be extended; ``runs`` lists them (``start, length, period``) in order of start and period.
    ``collapsed`` is the text with single spaces and only the first p words of each run.  Null
    and empty texts have no words and collapse to an empty text.  Repeated rows are searched one by
    one, an empty table gives no rows, and other columns are ignored.
    """
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {doc_id}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return docs.select("doc_id", "text").mapInArrow(search, schema)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document row the number of runs, the one repeated most often, and digests that show any change.

    The first run with the greatest length relative to its period gives ``start, length, period`` and
    ``exponent_milli`` (null without runs).  ``runs_sha256`` hashes one line ``start,length,period`` per
    run, and ``collapsed_sha256`` the collapsed text.
    """
    rows = periodic_runs(docs)
    ranked = F.transform("runs", lambda r: F.struct((r["length"] / r["period"]).alias("times"), (-r["start"]).alias("early"), (-r["period"]).alias("short"), r.alias("run")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *(r[k].cast("string") for k in ("start", "length", "period"))), F.lit("\n")))
    rows = rows.select("doc_id", F.size("runs").cast("long").alias("n_runs"), F.array_max(ranked)["run"].alias("top"), lines.alias("lines"), "collapsed")
    return rows.select(
        "doc_id", "n_runs", "top.*", F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join("lines", ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
