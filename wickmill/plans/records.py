"""Query plans that batch-load or summarise logs, order states and option contracts."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, unix_seconds

from wickmill.jobs import log_export, option_history, records
from wickmill.operators import options
from wickmill.operators.sketches import approximate_distinct
from wickmill.session import run_concurrently
from wickmill.sources import logs
from wickmill.sources.replay import day_number, split_into_batches
from wickmill.sources.scratch import create_scratch_dir
from wickmill.sources.stores import AppendLog
from wickmill.sources.tables import read_table


def log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the prediction and trade logs in batches of whole days and return a daily summary.

    The last batch is redelivered to simulate a writer that stopped before acknowledgement.
    """
    output_dir = create_scratch_dir(spark)

    def append_batches(table_name: str, log: AppendLog) -> None:
        for batch_id, batch_df in _build_batches_with_redelivery(
            read_table(spark, data_dir, table_name)
        ):
            log.append(batch_df, batch_id)

    run_concurrently(
        spark,
        partial(
            append_batches, "prediction_log", logs.prediction_log(spark, output_dir)
        ),
        partial(append_batches, "trade_log", logs.trade_log(spark, output_dir)),
    )
    return records.summarize_logs(spark, output_dir)


def log_files_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export both logs to CSV incrementally and read them back. The last batch is redelivered."""
    output_dir = create_scratch_dir(spark)

    def export_batches(
        table_name: str, export_fn: Callable[[DataFrame, str, int], None]
    ) -> None:
        for batch_id, batch_df in _build_batches_with_redelivery(
            read_table(spark, data_dir, table_name)
        ):
            export_fn(batch_df, output_dir, batch_id)

    run_concurrently(
        spark,
        partial(export_batches, "prediction_log", log_export.export_predictions),
        partial(export_batches, "trade_log", log_export.export_trades),
    )
    return log_export.read_exported_lines(spark, output_dir)


def order_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert broker updates in batches and return the stored state of each order."""
    output_dir = create_scratch_dir(spark)
    updates_df = read_table(spark, data_dir, "broker_orders")
    for batch_df in split_into_batches(updates_df, unix_seconds("updated_at")):
        records.apply_order_updates(batch_df, output_dir)
    return records.order_states(spark, output_dir).read()


def option_contracts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert option snapshots in batches and return the stored row for each contract."""
    output_dir = create_scratch_dir(spark)
    for batch_df in split_into_batches(
        _read_option_contracts(spark, data_dir), day_number("snapshot_ts")
    ):
        records.apply_option_snapshots(batch_df, output_dir)
    return records.current_contracts(spark, output_dir)


def option_archive_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each logged order to its archived option chain, with the nearest call and put."""
    output_dir = create_scratch_dir(spark)
    for batch_df in split_into_batches(
        _read_option_contracts(spark, data_dir), day_number("snapshot_ts")
    ):
        option_history.archive_snapshots(batch_df, output_dir)
    return option_history.get_chains_as_of_orders(
        read_table(spark, data_dir, "trade_log"), output_dir
    )


def option_contract_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the contracts in each option snapshot and how many are missing quotes."""
    return options.count_contracts(_read_option_contracts(spark, data_dir))


def option_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff option snapshots to detect listings, expiries and redundant or truncated fetches."""
    return options.count_snapshot_changes(_read_option_contracts(spark, data_dir))


def distinct_contracts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct contracts per underlying across all snapshots."""
    by_underlying = _read_option_contracts(spark, data_dir).groupBy("underlying_symbol")
    return by_underlying.agg(
        count("*").alias("row_count"), approximate_distinct("id").alias("contracts")
    )


def _build_batches_with_redelivery(log: DataFrame) -> list[tuple[int, DataFrame]]:
    batches = list(enumerate(split_into_batches(log, day_number("ts"))))
    return [*batches, batches[-1]]


def _read_option_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "option_contracts")
