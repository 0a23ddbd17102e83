"""Mix sources to target weights by systematic sampling.

Every source gets a target number of words.  A document's expected number of copies
is target / source words.  These add up along the source's documents in order of
size, shifted by one random offset.  A document is emitted once for each whole number
its step crosses.  Walking in order of size makes the words taken miss the target by
no more than a few documents.
"""

from __future__ import annotations

import random
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tvlforge.session import shared_dir

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
ROW_BITS = 33  # monotonically_increasing_id counts the rows of a partition in its low 33 bits


def word_count(text: Column) -> Column:
    """Number of runs of characters that aren't ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def fill(sizes: list[int], weights: list[int], most: int) -> list[Fraction]:
    """Share the sum of ``sizes`` by weight; what exceeds ``most`` times a size is shared again among the others."""
    left, out = Fraction(sum(sizes)), [Fraction(0)] * len(sizes)
    live = list(range(len(sizes)))
    while live:
        total = sum(weights[i] for i in live)
        full = [i for i in live if left * weights[i] > most * sizes[i] * total]
        if not full:
            for i in live:
                out[i] = left * weights[i] / total
            return out
        for i in full:
            out[i] = Fraction(most * sizes[i])
        left -= sum(out[i] for i in full)
        live = [i for i in live if i not in set(full)]
    return out


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """``source, source_size, target, rate`` for each source, in code point order with null last.

    Only one row per source comes to the driver: sources are the entries of a mix, each with a weight.
    """
    rows = sized.groupBy("source").agg(F.sum("size").alias("n")).collect()
    rows.sort(key=lambda r: (r.source is None, r.source or ""))
    sizes = [r.n for r in rows]
    targets = fill(sizes, [weights[i % len(weights)] for i in range(len(rows))], most)
    table = [(r.source, n, float(t), float(t / n) if n else 0.0) for r, n, t in zip(rows, sizes, targets, strict=True)]
    return sized.sparkSession.createDataFrame(table, "source string, source_size long, target double, rate double")


def mix_plan(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS, seed: int = 17) -> DataFrame:
    """One row per input row: ``doc_id, source, text_hash, size, source_size, target, copies, taken``.

    ``size`` is the number of words (0 for a null or empty text); such documents get
    no copies from a source that is empty as a whole.  Null is a source of its own.
    Ties in size are broken by a hash of id and text, so runs agree; rows repeated in
    full count one by one.  An empty table gives an empty result.  Other columns are ignored.
    """
    shared_dir(docs.sparkSession)
    sized = docs.select(
        F.col("doc_id"), F.col("source").cast("string").alias("source"), word_count(F.col("text")).alias("size"),
        F.xxhash64("text").alias("text_hash"),
    )
    order = ["source", "size", "tie"]
    walked = sized.withColumn("tie", F.xxhash64(F.lit(seed), "doc_id", "text_hash")).checkpoint()
    targets = F.broadcast(source_targets(walked, weights, most))
    walked = walked.repartitionByRange(*order).sortWithinPartitions(*order)
    walked = walked.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("row", ROW_BITS)
    runs = walked.groupBy("source", part.alias("part")).agg(F.min("row").alias("from_row"), F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    joined = (
        walked.withColumn("part", part).alias("w")
        .join(runs.alias("r"), F.col("w.source").eqNullSafe(F.col("r.source")) & (F.col("w.part") == F.col("r.part")))
        .join(targets.alias("t"), F.col("w.source").eqNullSafe(F.col("t.source")))
    )
    place, rate = F.col("r.before") + F.col("row") - F.col("from_row"), F.col("rate")
    offset = F.lit(random.Random(seed).random())
    copies = (F.floor(offset + (place + 1) * rate) - F.floor(offset + place * rate)).cast("long")
    copies = F.least(copies, F.lit(most).cast("long"))
    return joined.select(
        "doc_id", "w.source", "text_hash", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken")
    )


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS, seed: int = 17) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, with its own columns.

    Rows that are equal in id, source and text share the copies planned for them evenly.
    """
    plan = mix_plan(docs, weights, most, seed).select(
        F.struct("doc_id", F.col("source"), "text_hash").alias("mix_key"), F.col("copies").alias("mix_copies")
    )
    plan = plan.groupBy("mix_key").agg(F.sum("mix_copies").alias("mix_copies"), F.count(F.lit(1)).alias("mix_rows"))
    key = F.struct(F.col("doc_id"), F.col("source").cast("string").alias("source"), F.xxhash64("text").alias("text_hash"))
    rows = docs.select(F.struct("*").alias("row"), key.alias("mix_key"), F.monotonically_increasing_id().alias("place")).join(plan.where("mix_copies > 0"), "mix_key")
    # Rows repeated in full are alike: each takes the mean, rounded by a hash of its place in the table, which a repeated task finds again.
    chance = F.pmod(F.xxhash64(F.lit(seed), "place"), F.lit(1 << 30)) / (1 << 30)
    share = F.col("mix_copies") / F.col("mix_rows")
    times = F.when(F.col("mix_rows") == 1, F.col("mix_copies")).otherwise(F.floor(share + chance)).cast("int")
    return rows.select("row", F.explode(F.array_repeat(F.lit(1), times))).select("row.*")
