"""Labelled training rows and the folds that keep some documents out of training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most labelled documents that a classifier is fitted on, taken in the order of a hash of their ids.
SAMPLE_ROWS = 20_000


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """True for the documents of one fold: the crc32 of the id's text, modulo ``folds``.  A null id is in no fold."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds)) == fold, F.lit(False))


def training_texts(docs: DataFrame, labels: DataFrame, label: str, folds: int, fold: int, most: int = SAMPLE_ROWS) -> DataFrame:
    """``label, text`` of at most ``most`` labelled documents outside the held-out fold.

    Conflicting repeats of a label drop out, as do null labels.  The ids of the sample are
    few by this bound, so they are sent to every task and the documents aren't shuffled.
    """
    usable = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"), folds, fold))
    one = usable.groupBy("doc_id").agg(F.min(label).alias("label"), F.max(label).alias("other")).where("label = other").drop("other")
    sample = one.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select(F.col("label").cast("int").alias("label"), "text")
