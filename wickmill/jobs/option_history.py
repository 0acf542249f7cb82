"""Jobs that archive option snapshots and run point-in-time queries against them."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wickmill.functions.market_time import to_timestamp_ntz_literal
from wickmill.operators.chains import find_nearest_contracts, with_as_of_snapshot
from wickmill.operators.options import SNAPSHOT_KEY, newest_snapshots
from wickmill.schemas import OPTION_CONTRACTS_SCHEMA
from wickmill.sources.archive import PartitionedArchive, by_day
from wickmill.sources.scratch import materialize


def get_snapshot_archive(spark: SparkSession, output: str) -> PartitionedArchive:
    """Return the archive of each snapshot's distinct contract records, partitioned by day."""
    path = f"{output}/option_history"
    return PartitionedArchive(
        spark,
        path,
        OPTION_CONTRACTS_SCHEMA,
        SNAPSHOT_KEY,
        by_day("snapshot_ts"),
        ["id"],
    )


def archive_snapshots(contracts: DataFrame, output: str) -> None:
    """Archive a batch of whole snapshots. Batches may arrive out of order or be replayed."""
    get_snapshot_archive(contracts.sparkSession, output).add(contracts.distinct())


def get_chain_as_of(
    spark: SparkSession, output: str, underlying: str, as_of: datetime
) -> DataFrame:
    """Return the contracts in an underlying's latest snapshot at or before ``as_of``.

    The result is empty if there is no such snapshot.
    """
    archive = get_snapshot_archive(spark, output)
    underlying_snapshots = archive.manifest().where(
        col("underlying_symbol") == underlying
    )
    latest_snapshot = newest_snapshots(
        underlying_snapshots.where(
            col("snapshot_ts") <= to_timestamp_ntz_literal(as_of)
        )
    )
    return archive.lookup(materialize(latest_snapshot))


def get_chains_as_of_orders(trade_log: DataFrame, output: str) -> DataFrame:
    """Return each logged order with its as-of snapshot, contract count, and nearest call and put.

    The as-of join uses only the manifest, so only the matched snapshots are read.
    """
    archive = get_snapshot_archive(trade_log.sparkSession, output)
    contract_counts = (
        archive.manifest()
        .groupBy(SNAPSHOT_KEY)
        .agg(F.sum("row_count").alias("contracts"))
    )
    orders = trade_log.select("order_id", "ts", "symbol", "entry_price")
    orders = materialize(with_as_of_snapshot(orders, contract_counts))
    chains = archive.lookup(
        materialize(orders.select(SNAPSHOT_KEY).dropna().distinct())
    )
    order_snapshots = orders.select(
        "order_id", "ts", "symbol", "snapshot_ts", "contracts"
    )
    return order_snapshots.join(
        find_nearest_contracts(orders, chains), "order_id", "left"
    )
