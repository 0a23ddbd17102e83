"""Filtering stages keep a table's own columns, also where their names are ones the stages use."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents
from tvlforge.llm import decontaminate, mixing, near_dedup


@pytest.mark.parametrize("name", ["gone_id", "bad_key", "mix_copies", "mix_times", "mix_key", "row", "text_hash", "component_id", "bytes"])
def test_columns_survive(spark, name):
    docs = documents(spark, ["a b c d e f g", "a b c d e f g", "h i j"]).withColumn(name, F.concat(F.lit("own "), F.col("doc_id")))
    items = spark.createDataFrame([(1, "h i j")], "item_id long, text string")
    stages = [near_dedup.drop_near_duplicates(docs), decontaminate.drop_contaminated(docs, items), mixing.mix_sources(docs)]
    kept = [{(r.doc_id, r[name]) for r in s.collect()} for s in stages]
    assert all(s.columns == docs.columns for s in stages) and kept[0] == {(0, "own 0"), (2, "own 2")} and kept[1] == {(0, "own 0"), (1, "own 1")}
    assert kept[2] and all(v == f"own {i}" for i, v in kept[2])
