"""Distributed ranks and prefix sums that avoid processing a whole table or group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from wickmill.sources.scratch import materialize


def with_rank(
    df: DataFrame,
    order_by: Sequence[Column | str],
    rank_col: str = "rank",
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``rank_col``, a 1-based row number by ``order_by`` within groups with non-null keys.

    Rows are range-partitioned evenly and materialized, which keeps each row's position in its
    partition stable even if an executor is lost. The rank is that position plus the group's row
    count in earlier partitions, so only one count per group and partition goes through a window.
    """
    # The source partition id is a tiebreaker that lets identical rows span range partitions.
    sort_keys = [*within, *order_by, "_origin"]
    sorted_df = materialize(
        df.withColumn("_origin", spark_partition_id())
        .orderBy(*sort_keys)
        .withColumns(
            {"_range": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
        .drop("_origin")
    )
    preceding_count = _prefix_sum(col("size"), within, "_range")
    partition_offsets = (
        sorted_df.groupBy(*within, "_range")
        .agg(count("*").alias("size"), F.min("_place").alias("first_place"))
        .select(
            *within,
            "_range",
            (preceding_count + 1 - col("first_place")).alias("_shift")
        )
    )
    rank = col("_place") + col("_shift")
    return sorted_df.join(partition_offsets, [*within, "_range"]).select(
        *df.columns, rank.alias(rank_col)
    )


def with_prefix_sums(
    df: DataFrame,
    within: Sequence[str],
    index_col: str,
    sum_exprs: Mapping[str, Column],
    block_size: int = 65536,
) -> DataFrame:
    """Add an exclusive prefix sum per group, ordered by ``index_col``, for each of ``sum_exprs``.

    ``index_col`` must be an integer that is unique within its group. Sums are computed within
    blocks of indices and then across block totals, so neither window holds all of a large group.
    """
    block_key = [*within, "_block"]
    blocked_df = df.withColumn("_block", floor(col(index_col) / block_size))
    block_offsets = (
        blocked_df.groupBy(*block_key)
        .agg(*(F.sum(expr).alias(name) for name, expr in sum_exprs.items()))
        .withColumns(
            {name: _prefix_sum(col(name), within, "_block") for name in sum_exprs}
        )
    )
    prefix_sums = {
        name: col(name) + _prefix_sum(expr, block_key, index_col)
        for name, expr in sum_exprs.items()
    }
    return (
        blocked_df.join(block_offsets, block_key)
        .withColumns(prefix_sums)
        .drop("_block")
    )


def _prefix_sum(expr: Column, partition_by: Sequence[str], order_by: str) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(expr).over(window), lit(0))
