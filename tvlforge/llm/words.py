"""Words of whole texts as arrays, found in vectorised passes over their UTF-8 bytes.

A slice of texts is laid end to end, so a task works on a few megabytes at a
time, whatever the size of its partition.  A text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
#: For steps that need many arrays for each byte of text, so that they hold tens of megabytes less.
SMALL_SLICE_BYTES = 1 << 20
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: Every ASCII character but digits and lower-case letters (texts are lower-cased first).
NOT_ALNUM = np.array([b < 128 and not chr(b).isdigit() and not "a" <= chr(b) <= "z" for b in range(256)])

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [(1 << 64) - 1], dtype=np.uint64)


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a slice holds about ``limit`` bytes of text, or one longer text.

    Memory of finished batches goes back to the system, since a worker lives on for the tasks of later steps.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(size, dtype=np.int64) // limit
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            yield batch.slice(a, b - a)
        pa.default_memory_pool().release_unused()


def raw(texts: pa.Array) -> list[bytes]:
    """The texts as UTF-8; null counts as empty."""
    return [t or b"" for t in texts.cast(pa.binary()).to_pylist()]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (a one-to-one map)."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


class Words:
    """The words of a slice of texts, with A-Z in lower case unless ``lower`` is false.

    ``start`` and ``end`` are byte positions in ``data``; the words of text i are
    those from ``first[i]`` to before ``first[i + 1]``.
    """

    def __init__(self, texts: pa.Array | list[bytes], separator: np.ndarray = SPACE, lower: bool = True):
        parts = texts if isinstance(texts, list) else raw(texts)
        joined = b" ".join([b"", *parts, b" " * 8])
        self.bytes = joined.lower() if lower else joined
        self.data = np.frombuffer(self.bytes, dtype=np.uint8)
        self.offset = np.cumsum([1, *(len(p) + 1 for p in parts)])
        inside = ~separator[self.data]
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        self.start, self.end = edges[0::2], edges[1::2]
        self.first = np.searchsorted(self.start, self.offset)

    def __len__(self) -> int:
        return len(self.start)

    def text(self, a: int, b: int) -> bytes:
        """Words a to before b, joined by single spaces."""
        return b" ".join(self.bytes[s:e] for s, e in zip(self.start[a:b].tolist(), self.end[a:b].tolist(), strict=True))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, taken eight bytes at a time."""
        eight = np.ndarray((len(self.data) - 7,), dtype="<u8", buffer=self.bytes, strides=(1,))
        size = self.end - self.start
        out = mix((eight[self.start] & _KEEP[np.minimum(size, 8)]) + size.astype(np.uint64) * _ODD)
        live, done = np.flatnonzero(size > 8), 8
        while len(live):
            block = eight[self.start[live] + done] & _KEEP[np.minimum(size[live] - done, 8)]
            out[live] = mix(out[live] * _ODD + block)
            done += 8
            live = live[size[live] > done]
        return out


def grams(hashes: np.ndarray, k: int) -> np.ndarray:
    """A hash of each run of ``k`` consecutive words, by the position of its first word."""
    n = len(hashes) - k + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    out = hashes[:n].copy()
    for j in range(1, k):
        out = out * _ODD + hashes[j : j + n]
    return mix(out)
