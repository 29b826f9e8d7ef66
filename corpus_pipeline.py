"""From raw documents to packed training sequences.

Each stage takes what the one before kept: quality rules, near-duplicates, benchmark
passages, secrets, and packing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabkit.llm import decontaminate, near_duplicates, packing, quality_rules, secrets
from tabkit.llm.sieve import without
from tabkit.llm.tables import written


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules let pass."""
    judged = quality_rules.judge_quality(docs)
    return without(docs, judged.where(quality_rules.base_failed() | ~F.col("passed")).select("doc_id"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates."""
    linked = near_duplicates.link_near_duplicates(docs)
    return without(docs, written(linked.where("doc_id <> component_id").select("doc_id"), "copies"))


def drop_test_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth repeats benchmark items."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = decontaminate.contamination(decontaminate.find_test_passages(docs, items))
    return without(docs, written(found.where("contaminated").select("doc_id"), "contaminated"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with passwords, keys and tokens masked and lengths brought up to
    date."""
    masked = secrets.redact_secrets(docs)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of training sequences, with their token ids."""
    return packing.pack_documents(docs, packing.default_tokenizer(), with_ids=True)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark passages", drop_test_documents),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each written before the next one reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
