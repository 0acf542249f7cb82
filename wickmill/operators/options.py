"""Aggregations over option-chain snapshots.

A snapshot is the set of rows sharing ``underlying_symbol`` and ``snapshot_ts``. One underlying can
dominate the table, so contract rows are only shuffled on keys that depend on ``id`` to avoid skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    first,
    isnull,
    lag,
    lit,
    max_by,
    struct,
    when,
)

from wickmill.functions.numeric import nan_to_null
from wickmill.sources.scratch import materialize

SNAPSHOT_KEY = ["underlying_symbol", "snapshot_ts"]
QUOTE_FIELDS = ("status", "tradable", "open_interest", "close_price")
CURRENT_FIELDS = (
    "symbol",
    "underlying_symbol",
    "expiration_date",
    "type",
    "strike_price",
    "tradable",
    "open_interest",
    "close_price",
)


def count_contracts(contracts: DataFrame) -> DataFrame:
    """Count rows, distinct contracts, and those missing open interest or close price per snapshot."""
    return (
        contracts.groupBy(*SNAPSHOT_KEY, "id")
        .agg(
            count("*").alias("copies"),
            bool_or(isnull("open_interest")).alias("no_interest"),
            bool_or(nan_to_null(col("close_price")).isNull()).alias("no_close"),
        )
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("contracts"),
            count_if("no_interest").alias("without_open_interest"),
            count_if("no_close").alias("without_close_price"),
        )
    )


def link_previous_snapshots(contracts: DataFrame) -> DataFrame:
    """Return each snapshot with ``previous_ts``, the time of its underlying's previous snapshot.

    The lag is computed within each day and then separately across days, so that a frequently
    fetched underlying is not sorted by a single task.
    """
    day_key = ["underlying_symbol", "day"]
    snapshots = contracts.select(*SNAPSHOT_KEY).distinct()
    snapshots = snapshots.withColumn("day", col("snapshot_ts").cast("date"))
    daily_window = Window.partitionBy("underlying_symbol").orderBy("day")
    prior_day_snapshots = (
        snapshots.groupBy(*day_key)
        .agg(F.max("snapshot_ts").alias("last_ts"))
        .select(*day_key, lag("last_ts").over(daily_window).alias("before_day"))
    )
    same_day_previous_ts = lag("snapshot_ts").over(
        Window.partitionBy(*day_key).orderBy("snapshot_ts")
    )
    previous_ts = coalesce(same_day_previous_ts, "before_day").alias("previous_ts")
    return snapshots.join(prior_day_snapshots, day_key).select(
        *SNAPSHOT_KEY, previous_ts
    )


def count_snapshot_changes(contracts: DataFrame) -> DataFrame:
    """Count the contracts added, removed, changed and unchanged since each previous snapshot.

    ``contracts`` is scanned once. Each contract is compared with its previous observation, and
    only counts by snapshot and previous observation time are passed downstream.
    """
    contract_window = Window.partitionBy("underlying_symbol", "id").orderBy(
        "snapshot_ts"
    )
    quote = col("quote")
    counts = materialize(
        contracts.groupBy(*SNAPSHOT_KEY, "id")
        .agg(first(struct(*QUOTE_FIELDS)).alias("quote"))
        .withColumn("seen_ts", lag("snapshot_ts").over(contract_window))
        .withColumn("same", lag(quote).over(contract_window) == quote)
        .groupBy(*SNAPSHOT_KEY, "seen_ts")
        .agg(count("*").alias("contracts"), count_if("same").alias("same"))
    )

    def sum_retained(count_col: str) -> Column:
        return F.sum(
            when(col("seen_ts") == col("previous_ts"), col(count_col)).otherwise(0)
        )

    previous_sizes = counts.groupBy(
        "underlying_symbol", col("snapshot_ts").alias("previous_ts")
    )
    previous_sizes = previous_sizes.agg(F.sum("contracts").alias("previous_size"))
    return (
        link_previous_snapshots(counts)
        .join(previous_sizes, ["underlying_symbol", "previous_ts"], "left")
        .fillna({"previous_size": 0})
        .join(counts, SNAPSHOT_KEY)
        .groupBy(*SNAPSHOT_KEY, "previous_ts")
        .agg(
            (F.sum("contracts") - sum_retained("contracts")).alias("added"),
            (first("previous_size") - sum_retained("contracts")).alias("removed"),
            (sum_retained("contracts") - sum_retained("same")).alias("changed"),
            sum_retained("same").alias("unchanged"),
        )
    )


def to_observations(contracts: DataFrame) -> DataFrame:
    """Convert snapshot rows to contract observations with ``first_seen`` and ``last_seen``."""
    snapshot_ts = col("snapshot_ts")
    interval_cols = snapshot_ts.alias("first_seen"), snapshot_ts.alias("last_seen")
    return contracts.select("id", *CURRENT_FIELDS, *interval_cols)


def merge_observations(observations: DataFrame) -> DataFrame:
    """Merge to one observation per contract, keeping its latest values. The merge is associative."""
    latest = max_by(struct(*CURRENT_FIELDS), "last_seen").alias("latest")
    return (
        observations.groupBy("id")
        .agg(
            latest,
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .select("id", "latest.*", "first_seen", "last_seen")
    )


def newest_snapshots(contracts: DataFrame) -> DataFrame:
    """Return the timestamp of each underlying's latest snapshot."""
    return contracts.groupBy("underlying_symbol").agg(
        F.max("snapshot_ts").alias("snapshot_ts")
    )


def summarize_chains(contracts: DataFrame) -> DataFrame:
    """Count distinct contracts and sum their open interest per snapshot, expiration and type."""
    group_key = ["underlying_symbol", "expiration_date", "type", "snapshot_ts"]
    return (
        contracts.select(*group_key, "id", "open_interest")
        .distinct()
        .groupBy(*group_key)
        .agg(
            count("*").alias("contracts"),
            coalesce(F.sum("open_interest"), lit(0)).alias("open_interest"),
        )
    )
