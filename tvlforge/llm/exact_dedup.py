"""Exact duplicates: equal texts meet in one partition and one radix trie.

Each map task first folds its own copies in a trie, so a text shared by a third of
all rows reaches the shuffle once per task.  Tries of the second step are dealt by
length and content hash.  Their terminal nodes carry the owner (smallest or largest
id) and the number of copies.  A trie beyond its memory limit writes the largest subtree
below its first branch to a temporary file and reads it into a trie of its own later.
"""

from __future__ import annotations

import pickle
import tempfile
from collections.abc import Callable, Iterable, Iterator
from typing import IO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRIE_BYTES = 256 << 20
NODE_BYTES = 200
FLUSH_BYTES = 8 << 20


def shared_prefix(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix, by doubling and halving slices."""
    n, step = min(len(a), len(b)), 16
    low = 0
    while low < n and a[low : low + step] == b[low : low + step]:
        low += step
        step *= 2
    if low >= n:
        return n
    high = min(n, low + step)
    while low < high:
        mid = (low + high + 1) // 2
        if a[low:mid] == b[low:mid]:
            low = mid
        else:
            high = mid - 1
    return low


class Node:
    """One edge of the trie: its label, children by first byte, and the group that ends here."""

    __slots__ = ("children", "group", "label")

    def __init__(self, label: bytes, group: tuple[int, int] | None = None):
        self.label, self.group, self.children = label, group, {}


class RadixTrie:
    """Groups of equal byte strings: an owner and a count at each terminal node."""

    def __init__(self, pick: Callable[[int, int], int], limit: int = TRIE_BYTES):
        self.pick, self.limit = pick, limit
        self.root, self.used = Node(b""), 0
        self.spilled: dict[bytes, IO[bytes]] = {}  # by the text's beginning
        self.lengths: list[int] = []  # of those beginnings

    def merge(self, a: tuple | None, b: tuple) -> tuple:
        if a is None:
            return b
        ids = [x for x in (a[0], b[0]) if x is not None]
        return (self.pick(*ids) if len(ids) == 2 else ids[0] if ids else None, a[1] + b[1])

    def add(self, text: bytes, group: tuple) -> None:
        for n in self.lengths:
            if out := self.spilled.get(text[:n]):
                pickle.dump((text[n:], group), out)
                return
        self.insert(text, group)
        # Only now: a subtree that leaves earlier would leave without this text.
        if self.used > self.limit:
            self.spill()

    def insert(self, text: bytes, group: tuple) -> None:
        node, at = self.root, 0
        while at < len(text):
            child = node.children.get(text[at])
            if child is None:
                node.children[text[at]] = Node(text[at:], group)
                self.used += len(text) - at + NODE_BYTES
                return
            label = child.label
            if text.startswith(label, at):
                node, at = child, at + len(label)
                continue
            cut = shared_prefix(label, text[at : at + len(label)])
            middle = Node(label[:cut])
            child.label = label[cut:]
            middle.children[child.label[0]] = child
            node.children[text[at]] = middle
            self.used += NODE_BYTES
            node, at = middle, at + cut
        node.group = self.merge(node.group, group)

    def spill(self) -> None:
        """Move the largest subtree below the first branch to a file; later texts that begin like it follow it."""
        node, prefix = self.root, b""
        while len(node.children) == 1:
            (node,) = node.children.values()
            prefix += node.label
        if not node.children:
            return
        sizes = {k: sum(len(t) + NODE_BYTES for t, _ in walk(n, b"")) for k, n in node.children.items()}
        first = max(sizes, key=sizes.get)
        prefix += bytes([first])
        out = self.spilled[prefix] = tempfile.TemporaryFile()
        self.lengths = sorted({*self.lengths, len(prefix)})
        for text, group in walk(node.children.pop(first), b""):
            pickle.dump((text[1:], group), out)
        self.used -= min(self.used, sizes[first])

    def groups(self) -> Iterator[tuple[bytes, tuple]]:
        """Each distinct text with its group; spilled subtrees follow one at a time."""
        yield from walk(self.root, b"")
        self.root = Node(b"")
        for prefix, out in self.spilled.items():
            out.seek(0)
            inner = RadixTrie(self.pick, self.limit)
            while True:
                try:
                    inner.add(*pickle.load(out))
                except EOFError:
                    break
            out.close()
            for text, group in inner.groups():
                yield prefix + text, group


def walk(node: Node, before: bytes) -> Iterator[tuple[bytes, tuple]]:
    stack = [(node, before)]
    while stack:
        node, before = stack.pop()
        text = before + node.label
        if node.group is not None:
            yield text, node.group
        stack += [(c, text) for c in node.children.values()]


GROUPS = "text binary, owner long, n long"


def fold(keep: str, limit: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task that turns rows of (text, owner, n) into one row for each distinct text it saw."""
    pick = {"min": min, "max": max}[keep]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = RadixTrie(pick, limit)
        for batch in batches:
            for text, owner, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                trie.add(text, (owner, n))
        rows, size = [], 0
        for text, (owner, n) in trie.groups():
            rows.append((text, owner, n))
            size += len(text)
            if size > FLUSH_BYTES or len(rows) >= 10_000:
                yield as_batch(rows)
                rows, size = [], 0
        if rows:
            yield as_batch(rows)

    return run


def as_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.binary(), pa.int64(), pa.int64()), strict=True)], ["text", "owner", "n"]
    )


def exact_duplicates(docs: DataFrame, keep: str = "min", trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """One row per input row: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when their bytes are; a null text counts as empty.  ``keep`` says
    whether the smallest or the largest ``doc_id`` of a group stays.  Null ids lose to
    any other id; a group with only null ids keeps its rows.  Rows that repeat the kept
    id are all marked as kept.  An empty table gives an empty result, and columns other
    than ``doc_id`` and ``text`` are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    parts = docs.select(text.alias("text"), F.col("doc_id").cast("long").alias("owner"), F.lit(1).cast("long").alias("n"))
    local = parts.mapInArrow(fold(keep, trie_bytes), GROUPS)
    dealt = local.repartition(F.length("text"), F.xxhash64("text"))
    found = dealt.mapInArrow(fold(keep, trie_bytes), GROUPS).where("n > 1")
    groups = found.select(F.sha2("text", 256).alias("text_sha256"), F.col("owner"), F.col("n"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.sha2(text, 256).alias("text_sha256"))
    out = rows.join(groups, "text_sha256", "left")
    keep_id = F.when(F.col("n").isNull(), F.col("doc_id")).otherwise(F.col("owner"))
    return out.select(
        "doc_id", keep_id.alias("keep_id"), F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"), "text_sha256",
    )
