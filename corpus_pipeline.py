"""From raw documents to training tokens: five stages, each written as Parquet before the next one reads it.

Documents that the quality classifier or the quality rules reject go, one document of every group of
near copies stays, sources are repeated or thinned out to their weights, and what is left is encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.llm import bpe_codec, jaccard_join, quality_classifier, quality_rules, source_mix
from tessera.llm.jobs import tokenizer_path
from tessera.session import ensure_checkpoint_dir, work_area


def _labels(spark: SparkSession, tables: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return spark.read.parquet(f"{tables}/labels.parquet")


def classify_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the documents that the nearest labelled ones vote good."""
    return quality_classifier.keep_good(docs, _labels(spark, tables))


def apply_rules(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the documents that pass the fixed rules and the cutoffs of their language."""
    return quality_rules.keep_good(docs, _labels(spark, tables))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word sequences."""
    ensure_checkpoint_dir(spark)
    return jaccard_join.keep_one_per_group(docs, jaccard_join.Similarity(words=5, percent=80))


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Repeat or thin out the documents of every source to its target."""
    ensure_checkpoint_dir(spark)
    return source_mix.mix(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Append the token ids."""
    return bpe_codec.with_tokens(docs, tokenizer_path())


STAGES = [
    ("quality classifier", classify_quality),
    ("quality rules", apply_rules),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table; the result is read from the last stage's files."""
    folder = work_area(spark, "corpus")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{k}"
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
