"""The operators over stored tables: every job takes (spark, tables_dir) and returns a DataFrame.

The folder holds documents, labels and pages as Parquet. Jobs that write use a fresh folder under
the session's shared checkpoint folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tessera.llm import (
    bpe_codec,
    html_extract,
    jaccard_join,
    language_id,
    phrase_fingerprint,
    quality_classifier,
    quality_rules,
    signature_join,
    source_mix,
    url_filters,
    warc_archive,
)
from tessera.session import ensure_checkpoint_dir, work_area

TOKENIZER_FILE = "byte_bpe_50k.json"


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return spark.read.parquet(f"{tables}/{name}.parquet")


def tokenizer_path() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def judged_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Text counts and the verdict of the quality rules for every document."""
    judged = quality_rules.judge_documents(_table(spark, tables, "documents"), _table(spark, tables, "labels"))
    return judged.select("doc_id", *quality_rules.COUNTS, "base_failed", "kept")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learnt from the labelled ones."""
    return language_id.identify_languages(_table(spark, tables, "documents"))


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Archive all pages as compressed WARC files and report what the archives hold."""
    return warc_archive.archive_report(_table(spark, tables, "pages"), work_area(spark, "warc"))


def source_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document the mix of sources takes."""
    return source_mix.mixed_sizes(_table(spark, tables, "documents"))


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts and digests of every document's tokens and of their decoded text."""
    return bpe_codec.encode_and_decode(_table(spark, tables, "documents"), tokenizer_path())


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """The quality score of every document, learnt from the labelled ones."""
    return quality_classifier.score_quality(_table(spark, tables, "documents"), _table(spark, tables, "labels"))


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word sequences."""
    rule = jaccard_join.Similarity(words=3, percent=90)
    return jaccard_join.similar_groups(_table(spark, tables, "documents"), rule)


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page."""
    return html_extract.extract_pages(_table(spark, tables, "pages"))


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of all documents and of edited versions, with their likeness."""
    return phrase_fingerprint.fingerprint_documents(_table(spark, tables, "documents"))


def judged_urls(spark: SparkSession, tables: str) -> DataFrame:
    """The verdict on every page's url by rules and host links."""
    return url_filters.judge_urls(_table(spark, tables, "pages"))


def near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share 85 % of their five-word sequences, and the one that stays of each."""
    return signature_join.near_copies(_table(spark, tables, "documents"), jaccard_join.Similarity(words=5, percent=85))
