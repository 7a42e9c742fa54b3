"""From raw documents to packed training sequences.

Each stage takes what the one before kept, and all but the last return the
columns of the documents table. ``run`` writes each stage's result to the shared
folder and reads it back, so a stage is never computed twice.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm import contamination, neardup, packing, personal, queries, secrets
from cohortkit.llm.storage import store
from cohortkit.sources.tables import read_table


def _whole(docs: DataFrame, **keys: Column) -> DataFrame:
    """Each row of ``docs`` as one column ``row``, so that no name of its columns clashes with those of ``keys``."""
    return docs.select(F.struct(*docs.columns).alias("row"), *(key.alias(name) for name, key in keys.items()))


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules, each row judged by itself, also where doc_ids repeat or are null."""
    rows = _whole(docs, doc_id=F.col("doc_id"), text=F.col("text"), lang=F.col("lang"))
    return queries.judged_quality(rows, read_table(spark, root, "labels"), "row").where("kept").select("row.*")


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One row of each near-duplicate group: that with the smallest doc_id, a null one counting last.

    Rows are told apart by doc_id and text, so a repeated doc_id costs no other
    text its place, and of rows that repeat both one is kept.
    """
    row = {"row_id": F.coalesce("doc_id", F.lit(0)), "row_hash": F.xxhash64("doc_id", "text")}
    found = neardup.near_duplicates(docs.select("doc_id", "text").withColumns(row), shingle=3, radius=3, keep=tuple(row))
    first = found.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), *row)).alias("first")).select("first.row_id", "first.row_hash")
    # Joined and made distinct by the same columns, so the texts are shuffled once at most.
    return _whole(docs, **row).join(first, list(row), "left_semi").dropDuplicates(list(row)).select("row.*")


def benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no passage of the benchmark, each row judged by itself."""
    key = F.xxhash64("doc_id", "text")
    found = contamination.contamination(docs.select(key.alias("doc_id"), "text"), read_table(spark, root, "benchmark"))
    return _whole(docs, key=key).join(found.where("n_hit > 0").select(F.col("doc_id").alias("key")), "key", "left_anti").select("row.*")


def personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with secrets and personal data replaced by their kinds."""
    clean = docs.withColumn("text", personal.redacted(secrets.redacted("text"), personal.train(docs)))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def packing_stage(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of 4096."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark passages", benchmark_passages),
    ("personal data", personal_data),
    ("packing", packing_stage),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table of a data folder."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
