"""Shuffle sizing that scales the partition count with the input to bound per-task memory.

Spark sizes tasks by their compressed input bytes. It does not account for tasks that make their
rows many times wider and buffer them in several sorts at once.
"""

import math

from pyspark.sql import DataFrame

# A bar takes about 12 bytes in storage and about 500 bytes during feature computation.
BAR_BYTES_PER_TASK = 2 << 20
FEATURE_BYTES_PER_TASK = 16 << 20


def estimate_task_count(df: DataFrame, bytes_per_task: int) -> int:
    """Estimate the task count from the size of the source tables, ignoring any of unknown size."""
    default_size = (
        df.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        leaf_nodes.apply(i).stats().sizeInBytes() for i in range(leaf_nodes.size())
    )
    return math.ceil(
        sum(size for size in sizes if size < default_size) / bytes_per_task
    )


def estimate_bar_task_count(
    df: DataFrame, bytes_per_task: int | None = None
) -> int | None:
    """Estimate the task count for bars or wider rows; return None if Spark's default is enough."""
    spark = df.sparkSession
    num_tasks = estimate_task_count(df, bytes_per_task or BAR_BYTES_PER_TASK)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        num_tasks
        if num_tasks > min(shuffle_partitions, spark.sparkContext.defaultParallelism)
        else None
    )


def repartition_by_symbol(
    df: DataFrame, bytes_per_task: int | None = None
) -> DataFrame:
    """Repartition bars or wider rows by symbol for downstream per-symbol windows and aggregations.

    The input is returned unchanged if Spark's default partitioning is fine-grained enough.
    """
    num_tasks = estimate_bar_task_count(df, bytes_per_task)
    return df.repartition(num_tasks, "symbol") if num_tasks else df
