"""Session settings for large inputs.

Jobs never change the caller's session on their own; ``scale_settings`` only
suggests values, and ``apply_settings`` sets those that Spark lets a running
session change.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

TARGET_PARTITION_BYTES = 256 << 20


def scale_settings(input_bytes: int, target_partition_bytes: int = TARGET_PARTITION_BYTES) -> dict[str, str]:
    """Adaptive execution with skew handling, and shuffle / scan sizes for ``input_bytes`` of input.

    The initial shuffle partition count is set so that an unreduced shuffle of
    the whole input still gives partitions of about ``target_partition_bytes``;
    adaptive execution then coalesces the small ones and splits skewed join
    partitions (a key holding a third of the rows is split, not sent to one task).
    """
    partitions = max(200, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes // 2),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes // 2),
        "spark.sql.session.timeZone": "UTC",
    }


def apply_settings(spark: SparkSession, settings: dict[str, str]) -> None:
    """Set each setting on the running session (only runtime-changeable SQL settings)."""
    for k, v in settings.items():
        spark.conf.set(k, v)
