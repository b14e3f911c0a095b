"""Reading the star's tables and locating shared work folders."""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "payments",
    "companies",
    "cardholders",
    "cards",
    "products",
    "card_fixes",
    "payment_voids",
    "feed_lines",
)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table stored as Parquet at ``{base_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Star:
    """The star's tables as lazily read DataFrames."""

    payments: DataFrame
    companies: DataFrame
    cardholders: DataFrame
    cards: DataFrame
    products: DataFrame
    card_fixes: DataFrame
    payment_voids: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, base_dir: str) -> "Star":
        return cls(**{n: read_table(spark, base_dir, n) for n in cls.__dataclass_fields__})


def _checkpoint_base(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``; a new temporary one if it is unset and Spark runs in one process."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base and spark.sparkContext.master.split("[")[0] == "local":
        base = tempfile.mkdtemp(prefix="paystar-")
        spark.conf.set("spark.checkpoint.dir", base)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder shared by the cluster")
    return base


def shared_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the cluster's shared checkpoint folder.

    Jobs that cut lineage or need scratch output write here, because every
    executor can reach it and it survives the loss of any one of them. The
    folder is read from ``spark.checkpoint.dir``; a cluster session without one
    is refused rather than given a machine-local fallback.
    """
    return f"{_checkpoint_base(spark).rstrip('/')}/paystar/{purpose}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``SparkContext.setCheckpointDir`` at ``spark.checkpoint.dir`` if needed."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    spark.sparkContext.setCheckpointDir(_checkpoint_base(spark))
    return spark.sparkContext.getCheckpointDir()
