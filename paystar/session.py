"""Session settings sized for the data a job reads.

Partition counts follow the input size so that each shuffle partition and
each file split fits comfortably in an executor's memory; adaptive query
execution then coalesces small partitions and splits skewed ones.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

MIB = 1 << 20


def scale_settings(
    input_bytes: int, target_partition_bytes: int = 256 * MIB, min_partitions: int = 8
) -> dict[str, str]:
    """Spark settings for a job reading about ``input_bytes``.

    Shuffle partitions are the input size over the target partition size
    (AQE merges the ones that come out small). File splits use the same
    target. Skew handling splits any partition five times the median and
    above twice the target.
    """
    partitions = max(min_partitions, math.ceil(input_bytes / target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(2 * target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * MIB),
    }


def apply_settings(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    """Set runtime SQL settings on an existing session."""
    for key, value in settings.items():
        spark.conf.set(key, value)
    return spark


def table_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under ``path``, from the file system's summary."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(p).getLength())
