"""Clean a corpus of documents for training a language model, stage by stage.

Each stage takes the session, the documents that the stage before kept, and the
folder of landed tables. Every stage's result is stored before the next one runs,
so a failure repeats one stage at most. The last stage adds the documents' pieces.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm import contamination, passages, pieces, similarity, toxicity
from roadpulse.llm.queries import table, tokenizer_dir
from roadpulse.session import new_run_dir


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose id is not among the rejected ones, which have none twice."""
    rejected = rejected.select(F.col("doc_id").alias("_rejected"))
    return docs.join(rejected, F.col("doc_id") == F.col("_rejected"), "left_anti")


def stored(frame: DataFrame) -> DataFrame:
    """The frame as a table of known size, so that a join can send it if it is small."""
    folder = new_run_dir(frame.sparkSession, "pipeline")
    frame.write.parquet(folder)
    return frame.sparkSession.read.parquet(folder)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents whose toxicity score is below the threshold."""
    scores = toxicity.score_toxicity(docs, table(spark, folder, "labels"))
    return without(docs, stored(scores.where("predicted = 1").select("doc_id").distinct()))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of similar ones."""
    groups = similarity.similar_documents(docs)
    return without(docs, stored(groups.where("doc_id != component_id").select("doc_id").distinct()))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document has; documents that were nothing else go."""
    found = stored(passages.repeated_passages(docs))
    return passages.remove_passages(docs, found).withColumn("n_chars", F.length("text").cast("bigint"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents without passages of the benchmark."""
    found = contamination.find_passages(docs, table(spark, folder, "benchmark"))
    return without(docs, stored(found.where(F.size("passages") > 0).select("doc_id").distinct()))


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document's id with its sampled pieces, checked by decoding."""
    return pieces.encode_documents(docs, os.path.join(tokenizer_dir(), "piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("similar documents", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", drop_contaminated),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table of documents."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
