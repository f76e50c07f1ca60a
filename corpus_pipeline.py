"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, sf_dir) and returns what it keeps; run() writes every result to shared
storage and hands it to the next stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimstar.llm.contamination import drop_contaminated
from dimstar.llm.packing import pack_documents
from dimstar.llm.quality import score_quality, train_quality_model
from dimstar.llm.similarity import near_duplicate_groups
from dimstar.llm.storage import numbered, stored
from dimstar.llm.substrings import remove_repeated_passages


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop junk and toxic documents."""
    model = train_quality_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_quality(docs, model).where("keep").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates, that with the smallest id; ids may repeat or be null."""
    rows = numbered(docs)
    groups = near_duplicate_groups(rows.select(F.col("_row").alias("doc_id"), "text"))
    others = groups.where("component_id != doc_id").select(F.col("doc_id").alias("_row"))
    return rows.join(others, "_row", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out passages that stand in an earlier document; documents of which nothing is left go.

    Each row is a document of its own, also where ids repeat or are null.
    """
    cut = remove_repeated_passages(numbered(docs).withColumnsRenamed({"doc_id": "given_id", "_row": "doc_id"}))
    left = cut.where("n_removed = 0 or n_removed < n_words").drop("doc_id").withColumnRenamed("given_id", "doc_id")
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=1)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of all documents that every stage keeps."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
