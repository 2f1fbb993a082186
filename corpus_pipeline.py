"""Prepares a corpus for training: each stage works on all that the one before it kept.

``run(spark, folder)`` reads ``documents`` from the folder and returns the last
stage's result. Between stages the documents are written as Parquet to the
folder that all executors share, so a lost executor costs no earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cabcast.llm.bpe import encode_documents
from cabcast.llm.decontaminate import without_benchmark_copies
from cabcast.llm.near_copies import without_near_copies
from cabcast.llm.personal_data import redacted
from cabcast.llm.quality import good_documents
from cabcast.llm.shared import stored


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves out documents that the quality rules reject."""
    return good_documents(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves one document of each group of near copies."""
    return without_near_copies(docs)


def keep_untested(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves out documents that contain a benchmark's test item."""
    return without_benchmark_copies(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces personal data in the texts by its kind."""
    return redacted(docs)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document: ``doc_id, n_tokens, ids``."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).drop("decoded")


STAGES = [
    ("quality rules", keep_good),
    ("near copies", keep_one_copy),
    ("benchmark copies", keep_untested),
    ("personal data", hide_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
