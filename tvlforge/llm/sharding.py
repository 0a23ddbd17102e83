"""Shards of bounded size by extendible hashing.

A directory is indexed by the leading bits of each document's hash.  It starts with one
bucket.  Only buckets above the byte limit split, each on its next bit.  Sizes are summed
once in cells some bits finer than needed, so most splits are decided without another
look at the documents.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tvlforge.session import shared_dir

SHARD_BYTES = 16 << 20
SPARE_BITS = 6
ALL_BITS = 128


def bits(*values: Column) -> Column:
    """64 hash bits as text."""
    return F.lpad(F.bin(F.xxhash64(*values)), 64, "0")


def split_cells(rows: DataFrame, limit: int, known: int, depth: int) -> DataFrame:
    """``prefix, shard_bytes, shard_docs, fits`` of the buckets that splitting ends with.

    Splits start below buckets of ``known`` bits and stop at ``depth`` bits; a bucket
    that still doesn't fit there has ``fits`` false.
    """
    cells = rows.groupBy(F.substring("bits", 1, depth).alias("cell")).agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n"))
    level = F.explode(F.sequence(F.lit(known), F.lit(depth)))
    levels = cells.select("*", level.alias("level")).groupBy(F.expr("substring(cell, 1, level)").alias("prefix")).agg(
        F.sum("size").alias("shard_bytes"), F.sum("n").alias("shard_docs")
    )
    fits = (F.col("shard_bytes") <= limit) | (F.col("shard_docs") == 1)
    levels = levels.withColumn("fits", fits)
    above = levels.where("not fits").select(F.col("prefix").alias("parent"))
    parent = F.expr("substring(prefix, 1, length(prefix) - 1)")
    below = levels.where(F.length("prefix") > known).withColumn("parent", parent).join(above, "parent", "left_semi").drop("parent")
    ends = below.unionByName(levels.where(F.length("prefix") == known))
    return ends.where(F.col("fits") | (F.length("prefix") == depth))


def assign_shards(docs: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """One row per input row: ``doc_id, doc_bytes, shard, shard_bits, shard_bytes, shard_docs``.

    ``shard`` is the prefix of hash bits that the shard's documents share.  No shard holds
    more than ``limit`` bytes of text, except one document that is larger by itself, which
    is alone in its shard.  Null and empty texts have 0 bytes.  Rows with equal ids and texts
    split on further bits drawn from their row numbers, so copies can't overfill a shard.
    An empty table gives an empty result.  Other columns are ignored.
    """
    shared_dir(docs.sparkSession)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    rows = docs.select("doc_id", size.alias("size"), F.xxhash64("doc_id", "text").alias("hash"), F.monotonically_increasing_id().alias("row"))
    rows = rows.checkpoint()
    alone = F.col("size") > limit
    rows = rows.select("doc_id", "size", alone.alias("alone"), F.concat(bits(F.col("hash")), bits(F.col("row"))).alias("bits"))
    rest = rows.where("not alone")
    total = rest.agg(F.sum("size")).first()[0] or 0
    known, depth = 0, max(0, math.ceil(math.log2(max(total, 1) / limit))) + SPARE_BITS
    directory = None
    while True:
        ends = split_cells(rest, limit, known, depth).checkpoint()
        done = ends.where("fits") if depth < ALL_BITS else ends
        directory = done if directory is None else directory.unionByName(done)
        if depth >= ALL_BITS or not ends.where("not fits").head(1):
            break
        rest = rest.withColumn("prefix", F.substring("bits", 1, depth)).join(ends.where("not fits").select("prefix"), "prefix", "left_semi").drop("prefix")
        known, depth = depth, min(ALL_BITS, depth + SPARE_BITS)
    own = rows.where("alone").select(F.col("bits").alias("prefix"), F.col("size").alias("shard_bytes"), F.lit(1).cast("long").alias("shard_docs"))
    used = sorted(r[0] for r in directory.select(F.length("prefix")).distinct().collect())
    tried = rows.where("not alone").withColumn("at", F.explode(F.array(*(F.lit(n) for n in used or [0]))))
    tried = tried.withColumn("prefix", F.expr("substring(bits, 1, at)"))
    placed = tried.join(directory.drop("fits"), "prefix").unionByName(
        rows.where("alone").withColumn("prefix", F.col("bits")).join(own, "prefix"), allowMissingColumns=True
    )
    return placed.select(
        "doc_id", F.col("size").alias("doc_bytes"), F.col("prefix").alias("shard"), F.length("prefix").alias("shard_bits"),
        "shard_bytes", "shard_docs",
    )
