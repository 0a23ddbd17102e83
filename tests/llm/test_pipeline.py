from __future__ import annotations

import os

import corpus_pipeline


def test_stages_keep_the_columns_and_end_in_tokens(spark, sf001):
    docs = first = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs.count(), stage(spark, docs, sf001).checkpoint()
        assert docs.columns == first.columns and 0 < docs.count() <= 3 * before
    out = corpus_pipeline.run(spark, sf001)
    assert out.columns == ["doc_id", "start", "n_tokens", "ids_crc32"] and 0 < out.count()
