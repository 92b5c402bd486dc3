"""From raw documents to packed training sequences, in five stages.

Each stage reads all that the one before has kept and is written as Parquet, so a lost
executor costs at most part of a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listenhouse.llm import decontamination, ngram_join, packing, quality_model, quality_rules
from listenhouse.llm.queries import table, tokenizer
from listenhouse.workspace import fresh_location


def quality_classifier(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the learned quality model accepts."""
    return quality_model.keep_good(docs, table(spark, data_dir, "labels"))


def _own_names(docs: DataFrame) -> dict[str, str]:
    """Names for the documents' other columns that no operator uses for its own."""
    return {c: f"document {c}" for c in docs.columns if c not in ("doc_id", "text")}


def _restored(rows: DataFrame, docs: DataFrame) -> DataFrame:
    names = _own_names(docs)
    return rows.select(*(F.col(f"`{names.get(c, c)}`").alias(c) for c in docs.columns))


def rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the plain rules and read like trusted ones."""
    judged = quality_rules.judge(docs.withColumnsRenamed(_own_names(docs)), table(spark, data_dir, "labels"))
    return _restored(judged.where("kept"), docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares at least 80% of its runs of five words."""
    return ngram_join.drop_near_copies(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of the benchmark items."""
    marked = decontamination.find_passages(docs.withColumnsRenamed(_own_names(docs)), table(spark, data_dir, "benchmark"))
    clean = _restored(decontamination.remove_passages(marked), docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences for training, one row per piece of a document."""
    return packing.pack_documents(docs, tokenizer("byte_bpe_50k.json"), end_id=0, limits=packing.Limits(tokens=1024))


STAGES = [
    ("quality classifier", quality_classifier),
    ("quality rules", rules),
    ("n-gram Jaccard join", near_duplicates),
    ("benchmark decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``data_dir``."""
    docs = table(spark, data_dir, "documents")
    for _, stage in STAGES:
        path = fresh_location(spark, "corpus")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
