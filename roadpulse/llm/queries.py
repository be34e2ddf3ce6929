"""The corpus operators as jobs over a folder of landed tables.

Each function takes the session and the folder, applies one operator to the
whole table, and returns a digest of its result with the documents' ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from roadpulse.llm import (
    compression, contamination, fertility, html_text, passages, pieces, sharding, similarity, toxicity, warc)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_dir() -> str:
    """The folder of public vocabularies that the environment names."""
    return os.environ["TOKENIZER_DIR"]


def tokenizer_fertility(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents read like ordinary writing to public vocabularies."""
    return fertility.fertility_rules(table(spark, folder, "documents"), tokenizer_dir())


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and of which items."""
    found = contamination.find_passages(table(spark, folder, "documents"),
                                        table(spark, folder, "benchmark"))
    return contamination.contamination_report(found).drop("passages")


def seekable_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC bundles and list the records read back."""
    return warc.archive_in_run_folder(table(spark, folder, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def extendible_sharding(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, each shard within 64 MiB of text."""
    return sharding.assign_shards(table(spark, folder, "documents"))


def piece_sampling(spark: SparkSession, folder: str) -> DataFrame:
    """Sampled SentencePiece segmentations of all documents, checked by decoding."""
    model = os.path.join(tokenizer_dir(), "piece_bpe_32k.model")
    return pieces.encode_documents(table(spark, folder, "documents"), model)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from votes and some labels."""
    return toxicity.score_toxicity(table(spark, folder, "documents"), table(spark, folder, "labels"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_text(table(spark, folder, "pages"))


def ngram_jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents by their five-word shingles."""
    return similarity.similar_documents(table(spark, folder, "documents"))


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words and more that documents repeat from earlier ones."""
    return passages.repeated_passages(table(spark, folder, "documents"))


def partial_matching_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How well a model of the corpus predicts each document."""
    return compression.score_texts(table(spark, folder, "documents"))
