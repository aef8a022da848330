"""Size limits at which a job switches to a more distributed plan. They change the plan, never the result."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

TASK_ROWS_SETTING = "spark.holdfast.maxRowsPerTask"
BROADCAST_ROWS_SETTING = "spark.holdfast.maxBroadcastRows"
PARTITION_ROWS_SETTING = "spark.holdfast.rowsPerPartition"

_ROWS_PER_HEAVY_TASK = 2_000_000
_MIN_ROWS_PER_TASK = 20_000


def max_rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows in a group that a single task may sort."""
    return int(spark.conf.get(TASK_ROWS_SETTING, "250000"))


def max_broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum row count for broadcasting a narrow lookup table."""
    return int(spark.conf.get(BROADCAST_ROWS_SETTING, "200000"))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def task_count(spark: SparkSession, row_count: int, target_rows_per_task: int) -> int:
    """Return the task count for compute-heavy work: up to one per core, or more if tasks would be too large."""
    parallelism = min(
        spark.sparkContext.defaultParallelism,
        math.ceil(row_count / target_rows_per_task),
    )
    return max(1, parallelism, math.ceil(row_count / _ROWS_PER_HEAVY_TASK))


def partition_count(spark: SparkSession, row_count: int) -> int:
    """Return a row-based partition count for in-memory steps, since compressed size predicts memory use poorly."""
    max_partition_rows = int(spark.conf.get(PARTITION_ROWS_SETTING, "500000"))
    parallelism = min(
        spark.sparkContext.defaultParallelism, row_count // _MIN_ROWS_PER_TASK + 1
    )
    return parallelism * max(1, math.ceil(row_count / max_partition_rows / parallelism))


def broadcast_if_small(df: DataFrame, row_count_bound: int) -> DataFrame:
    """Add a broadcast hint if the upper bound on the row count is within the limit; otherwise return ``df`` as is."""
    return (
        broadcast(df) if row_count_bound <= max_broadcast_rows(df.sparkSession) else df
    )
