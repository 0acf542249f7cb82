"""Jobs that incrementally maintain the log and broker record tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from wickmill.operators.options import (
    CURRENT_FIELDS,
    merge_observations,
    newest_snapshots,
    to_observations,
)
from wickmill.operators.salting import salted_join
from wickmill.operators.trades import get_latest_order_states
from wickmill.schemas import OPTION_FIELDS
from wickmill.session import run_concurrently
from wickmill.sources.logs import prediction_log, trade_log
from wickmill.sources.scratch import materialized
from wickmill.sources.stores import AppendLog, KeyedTable

_ORDER_STATES_SCHEMA = (
    "order_id string, update_id bigint, updated_at timestamp, status string, "
    "filled_avg_price double"
)
_CURRENT_CONTRACTS_SCHEMA = ", ".join(
    [
        *(f"{name} {OPTION_FIELDS[name]}" for name in ("id", *CURRENT_FIELDS)),
        "first_seen timestamp_ntz, last_seen timestamp_ntz",
    ]
)


def summarize_logs(spark: SparkSession, output: str) -> DataFrame:
    """Return daily row counts, symbol counts and time ranges for the prediction and trade logs."""

    def read_entries(name: str, log: AppendLog) -> DataFrame:
        return log.read().select(lit(name).alias("log_name"), "symbol", "ts")

    return (
        read_entries("predictions", prediction_log(spark, output))
        .union(read_entries("trades", trade_log(spark, output)))
        .groupBy("log_name", col("ts").cast("date").alias("day"))
        .agg(
            count("*").alias("row_count"),
            count_distinct("symbol").alias("symbols"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def order_states(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table holding the current state of each order."""
    return KeyedTable(
        spark, f"{output}/order_states", _ORDER_STATES_SCHEMA, ["order_id"]
    )


def apply_order_updates(updates: DataFrame, output: str) -> None:
    """Upsert a batch of broker updates into ``order_states``, ignoring stale and duplicate ones."""
    spark = updates.sparkSession
    table = order_states(spark, output)
    with materialized(get_latest_order_states(updates), spark) as incoming:
        table.upsert(table.newer_than_stored(incoming, "update_id"))


def apply_option_snapshots(contracts: DataFrame, output: str) -> None:
    """Merge a batch of snapshots into ``current_contracts`` and ``newest_snapshots``.

    Batches may arrive out of order or be replayed.
    """
    spark = contracts.sparkSession
    contracts_table, snapshots_table = _get_option_tables(spark, output)

    def update_contracts() -> None:
        with materialized(
            merge_observations(to_observations(contracts)), spark
        ) as observations:
            contracts_table.upsert(
                merge_observations(
                    observations.unionByName(contracts_table.lookup(observations))
                )
            )

    def update_underlyings() -> None:
        snapshots_table.upsert(
            snapshots_table.newer_than_stored(
                newest_snapshots(contracts), "snapshot_ts"
            )
        )

    run_concurrently(spark, update_contracts, update_underlyings)


def current_contracts(spark: SparkSession, output: str) -> DataFrame:
    """Return every contract seen; ``listed`` flags those in their underlying's latest snapshot."""
    contracts_table, snapshots_table = _get_option_tables(spark, output)
    contracts = contracts_table.read()
    is_listed = (col("last_seen") == col("snapshot_ts")).alias("listed")
    joined = salted_join(
        contracts, snapshots_table.read(), ["underlying_symbol"], "id", "left"
    )
    return joined.select(*contracts.columns, is_listed)


def _get_option_tables(
    spark: SparkSession, output: str
) -> tuple[KeyedTable, KeyedTable]:
    snapshots_schema = "underlying_symbol string, snapshot_ts timestamp_ntz"
    contracts_path = f"{output}/current_contracts"
    return (
        KeyedTable(
            spark, contracts_path, _CURRENT_CONTRACTS_SCHEMA, ["id"], many_keys=True
        ),
        KeyedTable(
            spark, f"{output}/newest_snapshots", snapshots_schema, ["underlying_symbol"]
        ),
    )
