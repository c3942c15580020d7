"""Named jobs over the corpus tables of one folder, with production parameters.

Each takes ``(spark, source_dir)``, reads whole tables and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar.llm import (
    decontamination,
    filter_audit,
    fingerprints,
    host_trust,
    language_id,
    neighbours,
    packing,
    repeated_passages,
    secrets,
    similar_lines,
    simhash,
    source_divergence,
    warc,
)
from roadstar.llm.storage import shared_folder

URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def word_tokenizer() -> str:
    """The path of the tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)


def archive_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive every page as a WARC record and read the archive back: what each page's record became."""
    path = shared_folder(spark, "archive")
    warc.write_archive(_table(spark, source_dir, "pages"), path)
    return warc.read_archive(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "header")


def judge_urls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block every page by url rules, else by its host's trust in the link graph."""
    return host_trust.judge_urls(_table(spark, source_dir, "pages"), URL_RULES)


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector among all others."""
    vectors = _table(spark, source_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def benchmark_hits(spark: SparkSession, source_dir: str) -> DataFrame:
    """The words of every document that occur in passages of the benchmark."""
    return decontamination.find_contamination(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def simhash_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The SimHash of every document and the group of near-duplicates that it belongs to."""
    return simhash.near_duplicates(_table(spark, source_dir, "documents"))


def without_similar_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the lines that resemble an earlier line of the corpus."""
    return similar_lines.remove_similar_lines(_table(spark, source_dir, "documents").select("doc_id", "text"))


def without_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without passages of 50 words or more that an earlier one has."""
    return repeated_passages.remove_repeats(_table(spark, source_dir, "documents"), digest_only=True)


def predicted_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, predicted from its text by a model that learned from three quarters of them."""
    return language_id.identify(_table(spark, source_dir, "documents")).select("doc_id", "held_out", "lang_pred", "score")


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every document holds passwords, keys and other secrets."""
    return secrets.find_secrets(_table(spark, source_dir, "documents"))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document tokenised and packed into sequences of 4096 tokens."""
    return packing.pack(_table(spark, source_dir, "documents"), word_tokenizer(), END_OF_DOCUMENT)


def filter_interactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """What five text filters remove from each language in each of their 120 orders, and what they lose of good and toxic documents."""
    return filter_audit.audit_filters(_table(spark, source_dir, "documents"), _table(spark, source_dir, "labels"))


def source_divergence_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far the vocabularies of the sources of each language lie apart, and the terms that set each source off."""
    return source_divergence.compare_sources(_table(spark, source_dir, "documents"))


def text_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fingerprint of every document, and how much of it an edited text and the next document share."""
    return fingerprints.compare_with_edits(_table(spark, source_dir, "documents"))
