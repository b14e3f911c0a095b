"""Turn a table of documents into training shards, one stage after another.

Each stage takes ``(spark, docs, base_dir)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``. All but the last
return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paystar.llm import decontamination, mixing, near_duplicates, quality, sharding
from paystar.tables import read_table, shared_work_dir


def quality_rules(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Remove boilerplate lines, and documents that fail the quality rules."""
    return quality.clean_documents(docs)


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Remove documents that contain an item of the benchmark table."""
    return decontamination.drop_leaked_documents(docs, read_table(spark, base_dir, "benchmark"))


def source_mixing(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop and repeat documents until the sources have their target weights."""
    return mixing.mix_documents(docs)


def shard_packing(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Give every document a shard and a slot in it."""
    return sharding.shard_documents(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicate_removal", near_duplicate_removal),
    ("benchmark_decontamination", benchmark_decontamination),
    ("source_mixing", source_mixing),
    ("shard_packing", shard_packing),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each result is kept in the shared work folder."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        path = shared_work_dir(spark, name)
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
