"""Ready-made runs of the corpus operators over a folder of tables, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcast.llm.bpe import encode_documents
from cabcast.llm.decontaminate import benchmark_copies
from cabcast.llm.near_copies import near_copy_groups
from cabcast.llm.personal_data import KINDS, personal_spans
from cabcast.llm.phrases import collocations
from cabcast.llm.quality import quality_report
from cabcast.llm.repeats import without_repeats
from cabcast.llm.sharding import placed
from cabcast.llm.toxicity import scored, train

SHARDS = [f"shard-{i:03d}" for i in range(256)]


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a test item of the benchmark, exactly or edited."""
    return benchmark_copies(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict for every document."""
    return quality_report(_documents(spark, folder))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document, and digests of the ids and of what they decode to."""
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = encode_documents(_documents(spark, folder), rank_file)
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document."""
    return placed(_documents(spark, folder), SHARDS)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document; counts are those of the fixed patterns."""

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    rows = _documents(spark, folder).select("doc_id", personal_spans(F.col("text")).alias("spans"))
    rows = rows.withColumn("exact", F.filter("spans", lambda s: s.pattern))
    kinds = F.transform("exact", lambda s: s.kind)
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return rows.select("doc_id", *counts, F.sha2(listed(F.col("exact")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is repeated elsewhere in the corpus, and a digest of the rest."""
    return without_repeats(_documents(spark, folder)).select(
        "doc_id",
        "n_bytes",
        F.aggregate(F.zip_with("starts", "ends", lambda a, b: b - a), F.lit(0).cast("long"), lambda a, b: a + b).alias("n_removed"),
        F.size("starts").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    groups = near_copy_groups(_documents(spark, folder))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's phrases whose words most belong together."""
    return collocations(_documents(spark, folder))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that has not seen the labels of every fifth one."""
    docs = _documents(spark, folder)
    held_out = lambda doc_id: F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out(F.col("doc_id")))
    return scored(docs, train(docs, labels)).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))
