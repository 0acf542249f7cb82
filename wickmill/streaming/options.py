"""Archive streaming option snapshots and summarize the latest chain for each underlying."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wickmill.operators.options import SNAPSHOT_KEY, summarize_chains, newest_snapshots
from wickmill.operators.salting import salted_join
from wickmill.schemas import OPTION_CONTRACTS_SCHEMA
from wickmill.session import run_concurrently
from wickmill.sources.scratch import materialized
from wickmill.sources.stores import AppendLog, KeyedTable
from wickmill.streaming.sinks import start_foreach_batch, with_materialized_batch

_CHAIN_SCHEMA = "underlying_symbol string, expiration_date date, type string, snapshot_ts timestamp_ntz"
_CHAIN_SUMMARY_SCHEMA = f"{_CHAIN_SCHEMA}, contracts bigint, open_interest bigint"
_CHAIN_CONTRACTS_SCHEMA = f"{_CHAIN_SCHEMA}, id string, open_interest bigint"


def option_snapshots_log(spark: SparkSession, output: str) -> AppendLog:
    """Return the append-only log of raw option snapshot rows."""
    return AppendLog(spark, f"{output}/option_chains/archive", OPTION_CONTRACTS_SCHEMA)


def latest_chains_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the summary table for each underlying's latest snapshot.

    It holds the contract count and open interest per expiration date and option type.
    """
    path = f"{output}/option_chains/newest"
    return KeyedTable(
        spark, path, _CHAIN_SUMMARY_SCHEMA, ["underlying_symbol"], many_keys=True
    )


def follow_option_chains(
    contracts: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains :func:`option_snapshots_log` and :func:`latest_chains_table`.

    Rows may arrive in any order. A snapshot may span batches and contain duplicates, so the
    distinct contracts of each underlying's latest snapshot are kept as state. The query never
    reads the snapshot log.

    Broadcast joins are avoided: even a small table takes a full memory page of up to 64 MB on the
    driver, and pages from successive batches would accumulate until they are cleaned up.
    """
    spark = contracts.sparkSession
    folder = f"{output}/option_chains"
    snapshots_log = option_snapshots_log(spark, output)
    summary_table = latest_chains_table(spark, output)
    contracts_table = KeyedTable(
        spark,
        f"{folder}/members",
        _CHAIN_CONTRACTS_SCHEMA,
        summary_table.keys,
        bucketed=True,
        many_keys=True,
    )

    def update_summary(batch_df: DataFrame, batch_id: int) -> None:
        incoming_keys = newest_snapshots(batch_df)
        stored_keys = summary_table.lookup(incoming_keys, batch_id - 1).select(
            *SNAPSHOT_KEY
        )
        latest_keys = newest_snapshots(incoming_keys.union(stored_keys))
        affected_keys = latest_keys.join(
            incoming_keys.hint("merge"), SNAPSHOT_KEY, "left_semi"
        )
        with materialized(affected_keys, spark) as keys_to_update:
            stored_contracts = contracts_table.near(keys_to_update, batch_id - 1)
            combined_contracts = stored_contracts.unionByName(
                batch_df.select(*stored_contracts.columns)
            )
            latest_contracts = salted_join(
                combined_contracts, keys_to_update.hint("merge"), SNAPSHOT_KEY, "id"
            )
            contracts_table.upsert(latest_contracts.distinct(), batch_id)
        summary_table.upsert(
            summarize_chains(contracts_table.written_after(batch_id - 1)), batch_id
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            spark,
            lambda: snapshots_log.append(batch_df, batch_id),
            lambda: update_summary(batch_df, batch_id),
        )

    return start_foreach_batch(
        contracts, folder, with_materialized_batch(spark, process_batch), every
    )
