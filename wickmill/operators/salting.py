"""Salted joins for data with skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    create_map,
    explode,
    lit,
    pmod,
    sequence,
    try_element_at,
    xxhash64,
)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a lookup with few rows per key, salting hot keys by a hash of ``salt_by``.

    A key's lookup rows are replicated once per shuffle partition that its rows in ``df`` would
    fill. This adds fewer than two copies per partition regardless of the number of keys, so Spark's
    size estimate for the lookup, which ignores the copies, remains usable for broadcast decisions.
    """
    key_hash = xxhash64(
        *(col(name).try_cast(df.schema[name].dataType) for name in join_keys)
    )
    num_salts = _salt_count(df, key_hash)
    salted_df = df.withColumn("_salt", pmod(xxhash64(salt_by), num_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")


def _salt_count(df: DataFrame, key_hash: Column) -> Column:
    """Return the number of salts per key: the number of shuffle partitions its rows would fill.

    The collect is bounded, because there are always fewer hot keys than partitions.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_counts = df.groupBy(key_hash.alias("key")).count()
    partitions_needed = ceil(
        col("count") * num_partitions / key_counts.agg(F.sum("count")).scalar()
    )
    hot_keys = (
        key_counts.select("key", partitions_needed.alias("salts"))
        .where("salts > 1")
        .collect()
    )
    salts_by_key = create_map(*(lit(value) for row in hot_keys for value in row)).cast(
        "map<bigint, bigint>"
    )
    return coalesce(try_element_at(salts_by_key, key_hash), lit(1))
