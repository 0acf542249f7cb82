"""Backfills of the streaming jobs.

Each backfill replays a table in a few batches, resumes the job from its checkpoint after each
batch to simulate scheduled runs, and returns the job's output table.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, isnull, max_by, unix_seconds, when
from pyspark.sql.streaming import StreamingQuery

from wickmill.session import run_concurrently
from wickmill.sources.landing import restore_files
from wickmill.sources.replay import DEFAULT_BATCH_COUNT, TableReplay, day_number
from wickmill.sources.scratch import materialize, create_scratch_dir
from wickmill.sources.tables import read_table
from wickmill.streaming import (
    growing_logs,
    indicators,
    intake,
    options,
    order_book,
    reordering,
    trades,
)


def stream_bar_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, late and invalid vendor rows for each symbol."""
    vendor_replay = TableReplay(
        read_table(spark, data_dir, "vendor_history"), col("row_id")
    )
    return intake.intake_progress_table(
        spark, _backfill(vendor_replay, intake.take_in_bars)
    ).read()


def stream_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 28 serving features incrementally as bars arrive."""
    output_dir = _backfill(
        _build_bars_replay(spark, data_dir), indicators.extend_features
    )
    return indicators.feature_feed(spark, output_dir).read()


def stream_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model score and bracket prices for each incoming bar."""
    job = partial(
        indicators.raise_model_signals, models=read_table(spark, data_dir, "models")
    )
    output_dir = _backfill(_build_bars_replay(spark, data_dir), job)
    return indicators.model_signals(spark, output_dir).read().drop("close")


def stream_late_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor row's status and signal, if any, with 14 days of allowed lateness."""
    models_df = read_table(spark, data_dir, "models")
    vendor_replay = TableReplay(
        read_table(spark, data_dir, "vendor_history"), col("row_id")
    )
    output_dir = _backfill(
        vendor_replay, partial(reordering.follow_unordered_feed, models=models_df)
    )
    signals_df = reordering.ordered_signals_log(spark, output_dir).read()
    signals_df = signals_df.union(
        reordering.compute_pending_signals(models_df, output_dir)
    )
    valid_date = when(isnull("reason"), col("bar_date")).alias("date")
    arrivals_df = reordering.arrivals_log(spark, output_dir).read()
    return arrivals_df.select("row_id", "requested_symbol", "status", valid_date).join(
        signals_df.select("row_id", "ema20", "macd", "obv", "prob_up", "action"),
        "row_id",
        "left",
    )


def stream_rsi_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buy and sell signals for incoming bars with an oversold or overbought RSI."""
    job = partial(
        indicators.raise_rsi_signals, positions=read_table(spark, data_dir, "positions")
    )
    return indicators.rsi_signals(
        spark, _backfill(_build_bars_replay(spark, data_dir), job)
    ).read()


def stream_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile trades incrementally as logged orders and broker updates arrive."""
    output_dir = _backfill_orders(spark, data_dir, trades.follow_orders)
    return trades.live_results(spark, output_dir).read()


def stream_open_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that are still working or unmatched between the trade log and the broker."""
    output_dir = _backfill_orders(spark, data_dir, order_book.follow_open_orders)
    return order_book.open_book(spark, output_dir).read().drop("filled_avg_price")


def stream_dormant_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open orders with no activity for more than 30 days, for manual follow-up."""
    output_dir = _backfill_orders(
        spark, data_dir, partial(order_book.follow_open_orders, idle_days=30)
    )
    return order_book.dormant_orders(spark, output_dir).read().drop("filled_avg_price")


def stream_daily_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily P&L per symbol, updated as the broker fills, corrects and cancels orders."""
    job = partial(trades.follow_daily_pnl, read_table(spark, data_dir, "trade_log"))
    return trades.daily_pnl(
        spark, _backfill(_build_order_updates_replay(spark, data_dir), job)
    ).read()


def stream_daily_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running totals of incoming fills by trading day, symbol and side."""
    fills_replay = TableReplay(read_table(spark, data_dir, "fills"), unix_seconds("ts"))
    output_dir = _backfill(
        fills_replay, trades.archive_fills, trades.follow_fill_totals
    )
    return trades.fill_totals(spark, output_dir).read()


def stream_option_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a summary of each underlying's latest option chain, replaced as snapshots arrive."""
    contracts_replay = TableReplay(
        read_table(spark, data_dir, "option_contracts"), day_number("snapshot_ts")
    )
    return options.latest_chains_table(
        spark, _backfill(contracts_replay, options.follow_option_chains)
    ).read()


def stream_growing_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load each complete line of the accounts' order and prediction logs once."""
    versions_replay = TableReplay(
        read_table(spark, data_dir, "file_versions"), col("version_id")
    )
    output_dir = _backfill(versions_replay, growing_logs.follow_log_versions)
    lines_df = growing_logs.read_loaded_lines(
        spark, output_dir, *growing_logs.LOG_SOURCE_SPECS
    )
    return lines_df.withColumn("line_no", col("line_no").cast("int"))


def tailed_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tail the log files after each third of the version ID range and return the loaded lines."""
    landing_dir = create_scratch_dir(spark)
    output_dir = create_scratch_dir(spark)
    versions_df = read_table(spark, data_dir, "file_versions")
    version_id = col("version_id")
    min_id, max_id = (
        bound or 0
        for bound in versions_df.agg(F.min(version_id), F.max(version_id)).first()
    )
    poll_index_col = floor(
        (version_id - min_id) * DEFAULT_BATCH_COUNT / (max_id - min_id + 1)
    ).alias("visit")
    latest_content = max_by("content", version_id).alias("content")
    snapshots_df = materialize(
        versions_df.groupBy(poll_index_col, "path").agg(latest_content)
    )
    for poll_index in range(DEFAULT_BATCH_COUNT):
        for source_spec in growing_logs.LOG_SOURCE_SPECS:
            restore_files(
                snapshots_df.where(col("visit") == poll_index),
                landing_dir,
                source_spec.folder,
            )
        growing_logs.tail_log_folder(spark, landing_dir, output_dir)
    return growing_logs.read_loaded_lines(
        spark, output_dir, *growing_logs.LOG_SOURCE_SPECS
    ).drop("version_id")


def _build_bars_replay(spark: SparkSession, data_dir: str) -> TableReplay:
    return TableReplay(read_table(spark, data_dir, "bars"), day_number("date"))


def _build_order_updates_replay(spark: SparkSession, data_dir: str) -> TableReplay:
    return TableReplay(
        read_table(spark, data_dir, "broker_orders"), unix_seconds("updated_at")
    )


def _backfill_orders(
    spark: SparkSession, data_dir: str, job: Callable[..., StreamingQuery]
) -> str:
    """Like :func:`_backfill`, but for a job that consumes both the trade log and broker updates."""
    output_dir = create_scratch_dir(spark)
    trade_log_replay = TableReplay(
        read_table(spark, data_dir, "trade_log"), day_number("ts")
    )
    updates_replay = _build_order_updates_replay(spark, data_dir)
    for _ in zip(
        trade_log_replay.deliveries(), updates_replay.deliveries(), strict=True
    ):
        job(
            trade_log_replay.stream, updates_replay.stream, output_dir
        ).awaitTermination()
    return output_dir


def _backfill(replay: TableReplay, *jobs: Callable[..., StreamingQuery]) -> str:
    """Run the jobs after each replayed batch and return their output directory."""
    spark = replay.stream.sparkSession
    output_dir = create_scratch_dir(spark)

    def run_job(job: Callable[..., StreamingQuery]) -> None:
        job(replay.stream, output=output_dir).awaitTermination()

    for _ in replay.deliveries():
        run_concurrently(spark, *(partial(run_job, job) for job in jobs))
    return output_dir
