"""Runnable queries ``(spark, data_dir)`` over the tables ``documents``, ``labels`` and ``benchmark`` of one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tvlforge.llm import collocations, decontaminate, exact_dedup, language_model, mixing, near_dedup, quality, quality_rules, records, secrets, sharding, toxicity


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_tokenizer() -> str:
    """The byte-level vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def text_likelihood(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """How likely every document's text is under a word model and an attention model."""
    return language_model.score_texts(table(spark, data_dir, "documents"), tokenizer or default_tokenizer())


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how much of them."""
    return decontaminate.find_overlaps(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")).drop("text_hash")


def token_records(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token records and describe what the files hold."""
    return records.token_records(table(spark, data_dir, "documents"), tokenizer or default_tokenizer())


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document."""
    return quality.quality_scores(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share most of their four-word shingles."""
    return near_dedup.near_duplicates(table(spark, data_dir, "documents"), shingle=4)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes."""
    return mixing.mix_plan(table(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "copies")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document."""
    return toxicity.toxicity_scores(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal documents, the largest id of each kept."""
    return exact_dedup.exact_duplicates(table(spark, data_dir, "documents"), keep="max")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where documents hold passwords, keys and other secrets."""
    return secrets.find_secrets(table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, each shard within a byte limit."""
    return sharding.assign_shards(table(spark, data_dir, "documents"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents the table of quality rules keeps, with what it measured."""
    judged = quality_rules.judge(table(spark, data_dir, "documents"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, "failed")


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(table(spark, data_dir, "documents"))
