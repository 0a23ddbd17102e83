"""Near duplicates by b-bit MinHash, confirmed on full shingle sets.

Every document gets the minima of ``BANDS * ROWS`` hash functions over its shingles.  Bands
of minima make candidate buckets.  The low bits of all minima, packed, estimate similarity by
counting equal ones, and pairs that can reach the threshold are confirmed on whole sets.

Documents with equal sets are one class from the start.  Each bucket first compares its
members with its smallest id, which joins most of a large group of copies in linear work.
What is then still apart within a bucket is compared in blocks, so no link is lost and no
task holds a whole hot bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tvlforge.llm.words import SMALL_SLICE_BYTES, Words, grams, slices
from tvlforge.session import shared_dir

SHINGLE = 5
PERCENT = 80
BANDS, ROWS = 32, 5
LOW_BITS = 4
#: Estimates miss the true similarity by less than this, about six standard deviations.
SLACK = 0.2
#: A block of a hot bucket holds about this many bytes of shingle hashes and signatures, whatever the texts' length.
BLOCK_BYTES = 4 << 20
ROW_BYTES = 2048

_DRAW = np.random.default_rng(2024)
_TIMES = _DRAW.integers(1, 1 << 31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_PLUS = _DRAW.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32)
_BAND = _DRAW.integers(1, 1 << 62, (BANDS, ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, k: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text with fewer than k words is one shingle."""
    words = Words(texts)
    h = words.hashes()
    g = grams(h, k)
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        yield np.unique(g[a : b - k + 1]) if b - a >= k else grams(h[a:b], b - a) if b > a else g[:0]


def minima(shingles: np.ndarray) -> np.ndarray:
    low = np.full(len(_TIMES), 0xFFFFFFFF, dtype=np.uint32)
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(x), 512):
        low = np.minimum(low, (x[at : at + 512, None] * _TIMES + _PLUS).min(axis=0))
    return low


def sketch(k: int) -> Callable:
    """A task that describes each text by its shingle count, a digest of the set, packed low bits and band keys."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, limit=SMALL_SLICE_BYTES):
            sizes, digests, packed, keys = [], [], [], []
            for s in shingle_sets(part.column("text"), k):
                sizes.append(len(s))
                if not len(s):
                    digests.append(None), packed.append(None), keys.append(None)
                    continue
                low = minima(s)
                digests.append(np.array([s.sum(), (s * (s >> np.uint64(7) | np.uint64(1))).sum(), len(s)], dtype=np.uint64).tobytes())
                nibbles = (low & np.uint32(15)).astype(np.uint8)
                packed.append((nibbles[0::2] | nibbles[1::2] << 4).tobytes())
                mixed = (low.reshape(BANDS, ROWS).astype(np.uint64) * _BAND).sum(axis=1)
                keys.append((mixed ^ (mixed >> np.uint64(31))).view(np.int64))
            arrays = [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(packed, pa.binary()), pa.array(keys, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *arrays], ["doc_id", "n_shingles", "digest", "packed", "bands"])

    return run


def similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity from packed low bits, corrected for minima that differ but share their low bits."""
    x = a ^ b
    equal = ((x & 15 == 0).sum(axis=-1) + (x >> 4 == 0).sum(axis=-1)) / (2 * x.shape[-1])
    chance = 2.0**-LOW_BITS
    return (equal - chance) / (1 - chance)


def plausible(percent: int) -> Callable:
    """A task that keeps the pairs whose packed signatures and sizes allow the wanted similarity."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                left, right = (np.frombuffer(b"".join(b.column(c).to_pylist()), np.uint8).reshape(b.num_rows, -1) for c in ("packed_a", "packed_b"))
                n, m = (b.column(c).to_numpy() for c in ("n_a", "n_b"))
                good = (similarity(left, right) >= percent / 100 - SLACK) & (100 * np.minimum(n, m) >= percent * np.maximum(n, m))
                yield b.select(["a", "b"]).filter(pa.array(good))

    return run


def across(percent: int) -> Callable:
    """Links of one bucket's block pair between documents that are still in different components.

    Similar signatures are compared on their full shingle sets.  A link joins two components,
    whose other pairs needn't be compared, so a block gives fewer links than it has documents.
    """

    def run(rows: pa.Table) -> pa.Table:
        ids, comp, n, block = (rows.column(c).to_numpy() for c in ("doc_id", "component_id", "n_shingles", "block"))
        packed = np.frombuffer(b"".join(rows.column("packed").to_pylist()), np.uint8).reshape(len(ids), -1)
        sets = [np.frombuffer(x, np.uint64) for x in rows.column("shingles").to_pylist()]
        one, two = rows.column("one")[0].as_py(), rows.column("two")[0].as_py()
        others, comp, found = np.flatnonzero(block == two), comp.copy(), []
        for i in np.flatnonzero(block == one).tolist():
            js = others[(comp[others] != comp[i]) & (100 * np.minimum(n[others], n[i]) >= percent * np.maximum(n[others], n[i]))]
            js = js[similarity(packed[js], packed[i]) >= percent / 100 - SLACK]
            if not len(js):
                continue
            theirs = np.concatenate([sets[j] for j in js])
            at = np.minimum(np.searchsorted(sets[i], theirs), len(sets[i]) - 1)
            both = np.add.reduceat(sets[i][at] == theirs, np.cumsum(n[js]) - n[js], dtype=np.int64)
            for j in js[100 * both >= percent * (n[i] + n[js] - both)].tolist():
                if comp[j] != comp[i]:
                    found.append(sorted((ids[i], ids[j])))
                    comp[comp == comp[j]] = comp[i]
        pairs = np.array(found, dtype=np.int64).reshape(-1, 2)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return run


def known_sets(docs: DataFrame, ids: DataFrame, k: int) -> DataFrame:
    """``doc_id, shingles`` of the documents in ``ids``: sorted 64-bit hashes."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, limit=SMALL_SLICE_BYTES):
            found = [s.tobytes() for s in shingle_sets(part.column("text"), k)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found, pa.binary())], ["doc_id", "shingles"])

    return docs.join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id"]).mapInArrow(run, "doc_id long, shingles binary")


def confirm(pairs: DataFrame, docs: DataFrame, k: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full shingle sets reach the similarity."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "x", SMALL_SLICE_BYTES):
            good = []
            for x, y in zip(b.column("x").to_pylist(), b.column("y").to_pylist(), strict=True):
                s, t = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                both = len(np.intersect1d(s, t, assume_unique=True))
                good.append(100 * both >= percent * (len(s) + len(t) - both))
            yield b.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    known = known_sets(docs, ids, k).checkpoint()
    left, right = (known.select(F.col("doc_id").alias(i), F.col("shingles").alias(s)) for i, s in (("a", "x"), ("b", "y")))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y").mapInArrow(compare, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """``doc_id, component_id`` (the smallest id reachable) of every id in links ``a, b``.

    Links alternate between pointing each id's larger neighbours and its smaller ones at the
    smallest; groups of any shape shrink to stars in a few steps, and each step is one
    aggregation and one join of links.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint()
    before = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        large = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).where("u <> v").distinct()
        low = large.groupBy("u").agg(F.min("v").alias("low"))
        joined = large.join(low, "u")
        small = joined.where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v")).unionByName(joined.select("u", F.col("low").alias("v")))
        links = small.distinct().checkpoint()
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("u").alias("doc_id"), F.col("v").alias("component_id")).unionByName(links.select(F.col("v").alias("doc_id"), F.col("v").alias("component_id"))).distinct()


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept, class_id``.

    Two documents are linked when their sets of ``shingle``-word runs share at least ``percent``
    percent; ``component_id`` is the smallest id reachable over links and that document is kept.
    ``class_id`` is the smallest id with an equal set.  Words are split at ASCII white space with
    A-Z in lower case.  Null and empty texts have no shingles and link with nothing.  Rows that
    repeat an id and a text count once; rows without an id are left out.  An empty table gives an
    empty result, and other columns are ignored.
    """
    shared_dir(docs.sparkSession)
    own = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    sketched = own.mapInArrow(sketch(shingle), "doc_id long, n_shingles long, digest binary, packed binary, bands array<long>").checkpoint()
    classes = sketched.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("members"))
    firsts = sketched.join(classes.select(F.col("class_id").alias("doc_id"), "digest"), ["doc_id", "digest"], "left_semi").dropDuplicates(["doc_id"])
    firsts = firsts.select("doc_id", "n_shingles", "packed", "bands").checkpoint()

    entries = firsts.select("doc_id", (8 * F.col("n_shingles") + ROW_BYTES).alias("bytes"), F.posexplode("bands").alias("band", "key"))
    shared = entries.groupBy("band", "key").agg(F.min("doc_id").alias("a"), F.count(F.lit(1)).alias("size")).where("size > 1")
    members = entries.join(shared, ["band", "key"]).checkpoint()
    ends = {s: firsts.select(F.col("doc_id").alias(s), F.col("n_shingles").alias(f"n_{s}"), F.col("packed").alias(f"packed_{s}")) for s in "ab"}
    stars = members.where("doc_id <> a").select("a", F.col("doc_id").alias("b")).distinct().join(ends["a"], "a").join(ends["b"], "b")
    candidates = stars.select("a", "b", "packed_a", "packed_b", "n_a", "n_b").mapInArrow(plausible(percent), "a long, b long").checkpoint()
    links = confirm(candidates, own, shingle, percent).checkpoint()
    found = components(links)

    # Members of a bucket that are still apart: every block of them meets every other block.
    placed = members.join(found, "doc_id", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    # Most of a hot bucket is in its first member's component by now; those rows only meet the others.
    apart = placed.groupBy("band", "key").agg(F.min_by("component_id", "doc_id").alias("main"), F.max("size").alias("n"), F.min("component_id").alias("low"), F.max("component_id").alias("high"))
    apart = apart.where("low < high and n > 2").select("band", "key", "main")
    open_rows = placed.join(apart, ["band", "key"]).withColumn("is_main", F.col("component_id") == F.col("main"))
    blocks = lambda mine: F.ceil(F.coalesce(F.sum(F.when(mine, F.col("bytes"))), F.lit(0)) / BLOCK_BYTES).cast("int")
    counts = open_rows.groupBy("band", "key").agg(blocks(~F.col("is_main")).alias("rests"), blocks(F.col("is_main")).alias("mains"))
    open_rows = open_rows.join(counts, ["band", "key"])
    block = F.when(F.col("is_main"), F.col("rests") + F.pmod(F.hash("doc_id"), "mains")).otherwise(F.pmod(F.hash("doc_id"), "rests"))
    others = F.sequence(F.lit(0), F.when(F.col("is_main"), F.col("rests")).otherwise(F.col("rests") + F.col("mains")) - 1)
    meets = F.transform(others, lambda o: F.struct(F.least("block", o).alias("one"), F.greatest("block", o).alias("two")))
    open_rows = open_rows.withColumn("block", block).select("band", "key", "doc_id", "component_id", "block", F.inline(meets))
    open_rows = open_rows.checkpoint()
    sets = known_sets(own, open_rows.select("doc_id").distinct(), shingle)
    open_rows = open_rows.join(firsts.select("doc_id", "n_shingles", "packed").join(sets, "doc_id"), "doc_id")
    rest = open_rows.groupBy("band", "key", "one", "two").applyInArrow(across(percent), "a long, b long").distinct().checkpoint()
    if rest.head(1):
        found = components(links.unionByName(rest))

    groups = classes.join(found.withColumnRenamed("doc_id", "class_id"), "class_id", "left")
    groups = groups.where("members > 1 or component_id is not null").select("digest", "class_id", F.coalesce("component_id", "class_id").alias("component_id"))
    out = sketched.select("doc_id", "n_shingles", "digest").join(groups, "digest", "left")
    component = F.coalesce("component_id", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"), F.coalesce("class_id", "doc_id").alias("class_id"))


def drop_near_duplicates(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """One document of each group, with all its columns; documents without an id stay."""
    gone = near_duplicates(docs, shingle, percent).where("not kept").select(F.col("doc_id").alias("gone_id")).distinct()
    return docs.alias("docs").join(gone.alias("gone"), F.col("docs.doc_id") == F.col("gone.gone_id"), "left_anti")
