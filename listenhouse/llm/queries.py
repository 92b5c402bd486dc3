"""Corpus jobs over the tables of a data folder, each as ``f(spark, data_dir)``.

``TOKENIZER_DIR`` names the folder of the tokenizer files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listenhouse.llm import (
    decontamination,
    exact_copies,
    license_scan,
    lm_scoring,
    manifest,
    ngram_join,
    packing,
    quality_model,
    quality_rules,
    sharding,
    token_files,
    url_filter,
    vector_clusters,
)
from listenhouse.workspace import fresh_location


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens: one row per piece."""
    return packing.document_pieces(table(spark, data_dir, "documents"), tokenizer("byte_bpe_50k.json"))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written as token files and read back: where each lies, and a checksum."""
    path = fresh_location(spark, "tokens")
    token_files.write_token_files(table(spark, data_dir, "documents"), path, tokenizer("word_bpe_49k.json"), end_id=1)
    return token_files.token_checksums(token_files.read_token_files(spark, path))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which words of which documents repeat passages of the benchmark items."""
    return decontamination.contamination_report(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, rules and the trusted-text score of every document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return quality_rules.judge(docs, table(spark, data_dir, "labels")).drop("text")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes."""
    return sharding.shard_index(table(spark, data_dir, "documents"), shards=24)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The learned quality score of every document."""
    return quality_model.score_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's URL, judged by ``URL_RULES`` and the model learned from them."""
    return url_filter.judge_urls(table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES).drop("url")


def licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that every document names."""
    return license_scan.license_report(table(spark, data_dir, "documents"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their runs of four words."""
    groups = ngram_join.similar_groups(table(spark, data_dir, "documents"), size=4, percent=85)
    return groups.select("doc_id", "n_shingles", "component_id")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability of every document under models learned from the corpus."""
    return lm_scoring.score_documents(table(spark, data_dir, "documents"), tokenizer("byte_bpe_50k.json"), end_id=50256)


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings in eight clusters, after ten rounds."""
    return vector_clusters.cluster_vectors(table(spark, data_dir, "embeddings"), k=8, rounds=10)


def copied_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with equal texts, and the one to keep of each."""
    return exact_copies.copy_groups(table(spark, data_dir, "documents"))


UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def tampering_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """A hash tree over all documents, and whether it exposes a third of them whose texts were lower-cased."""
    chosen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    present = F.when(chosen, F.translate("text", UPPER, LOWER)).otherwise(F.col("text"))
    return manifest.prove_documents(table(spark, data_dir, "documents"), present)
