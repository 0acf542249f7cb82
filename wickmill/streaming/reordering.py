"""Compute features and signals from an out-of-order price feed.

Running features require bars in date order, so each symbol's bars are buffered until no earlier bar
can be accepted (see :mod:`wickmill.operators.arrivals`). Spark's built-in watermark is global and
advances only between micro-batches. This module tracks a per-symbol watermark that advances row by
row, so results do not depend on other symbols' backfills or on batch boundaries.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wickmill.learning import scoring
from wickmill.operators.arrivals import (
    WatermarkPolicy,
    with_arrival_status,
    with_release_status,
)
from wickmill.operators.bars import BAR_KEY
from wickmill.operators.features import FULL28, FULL28_SCHEMA, is_complete
from wickmill.operators.signals import (
    BUFFERED,
    ORDER_PRICES,
    OrderRules,
    with_bracket_prices,
)
from wickmill.operators.vendor import check_rows
from wickmill.schemas import OHLCV_COLUMNS, OHLCV_FIELDS, VENDOR_HISTORY_SCHEMA
from wickmill.session import run_concurrently
from wickmill.sources.scratch import materialize, materialized
from wickmill.sources.stores import AppendLog, KeyedTable, SnapshotTable
from wickmill.streaming.indicators import (
    SERVING_FEATURES,
    extend_series,
    series_state_table,
)
from wickmill.streaming.sinks import start_foreach_batch, with_materialized_batch

_BAR_COLUMNS = ["row_id", *BAR_KEY, *OHLCV_COLUMNS]
_SIGNALS_SCHEMA = (
    f"row_id bigint, {FULL28_SCHEMA}, prob_up double, action string, entry_price double, "
    "take_profit double, stop_loss double"
)


def ordered_signals_log(spark: SparkSession, output: str) -> AppendLog:
    """Return the log of features and signals for released bars that have all 28 features.

    Signal columns are populated only for symbols that have a model.
    """
    return AppendLog(spark, f"{output}/reordered/signals", _SIGNALS_SCHEMA)


def arrivals_log(spark: SparkSession, output: str) -> AppendLog:
    """Return the log of all vendor rows, partitioned by ``status``. Invalid rows have a ``reason``."""
    schema = f"{VENDOR_HISTORY_SCHEMA}, bar_date date, reason string, status string"
    return AppendLog(spark, f"{output}/reordered/arrivals", schema, ["status"])


def arrival_counts_log(spark: SparkSession, output: str) -> AppendLog:
    """Return the log of per-batch row counts by requested symbol and status."""
    schema = "requested_symbol string, status string, rows bigint"
    return AppendLog(spark, f"{output}/reordered/counts", schema)


def reorder_buffer_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the buffer of accepted bars at or after each symbol's watermark.

    Bars that are not ``released`` are still pending.
    """
    schema = (
        f"row_id bigint, symbol string, date date, {OHLCV_FIELDS}, released boolean"
    )
    return KeyedTable(
        spark, f"{output}/reordered/buffer", schema, ["symbol"], compact_after=4
    )


def follow_unordered_feed(
    vendor: DataFrame,
    models: DataFrame,
    output: str,
    patience: WatermarkPolicy = WatermarkPolicy(),
    rules: OrderRules = BUFFERED,
    every: str | None = None,
) -> StreamingQuery:
    """Populate :func:`ordered_signals_log` from a stream of vendor rows in ``row_id`` order.

    Each output row is appended as soon as it is final and is never updated. Also maintains
    :func:`arrivals_log` and :func:`arrival_counts_log`, and writes invalid models to
    ``rejected_models``.
    """
    spark = vendor.sparkSession
    folder = f"{output}/reordered"
    SnapshotTable(spark, f"{output}/rejected_models").replace(
        scoring.rejected_models(models)
    )
    status_log = arrivals_log(spark, output)
    counts_log = arrival_counts_log(spark, output)
    buffer_table = reorder_buffer_table(spark, output)
    state_table = series_state_table(spark, folder, SERVING_FEATURES)

    def process_released_bars(released_bars: DataFrame, batch_id: int) -> None:
        with materialized(
            _extend_feature_series(state_table, released_bars, batch_id - 1), spark
        ) as series:
            run_concurrently(
                spark,
                lambda: ordered_signals_log(spark, output).append(
                    _compute_signals(series, models, rules), batch_id
                ),
                lambda: state_table.upsert(series.where("is_kept"), batch_id),
            )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Read the state as of the previous batch so that replays are idempotent.
        buffered_bars = buffer_table.read(batch_id - 1)
        if patience.idle_days is None:
            buffered_bars = buffered_bars.join(
                batch_df.select("symbol").distinct(), "symbol", "left_semi"
            )
        status_log.append(
            with_arrival_status(batch_df, buffered_bars, patience), batch_id
        )
        classified_df = status_log.read(batch_id)
        accepted_df = classified_df.where("status = 'accepted'").withColumn(
            "date", col("bar_date")
        )
        bars = buffered_bars.unionByName(
            accepted_df.select(*_BAR_COLUMNS, lit(False).alias("released"))
        )
        status_counts = classified_df.groupBy("requested_symbol", "status").agg(
            count("*").alias("rows")
        )
        with materialized(with_release_status(bars, patience), spark) as updated_buffer:
            run_concurrently(
                spark,
                lambda: process_released_bars(updated_buffer.where("is_due"), batch_id),
                lambda: buffer_table.upsert(updated_buffer.where("stays"), batch_id),
                lambda: counts_log.append(status_counts, batch_id),
            )

    return start_foreach_batch(
        check_rows(vendor), folder, with_materialized_batch(spark, process_batch), every
    )


def compute_pending_signals(
    models: DataFrame, output: str, rules: OrderRules = BUFFERED
) -> DataFrame:
    """Return the rows that pending bars would add to :func:`ordered_signals_log` if the feed ended.

    This does not modify state. The rows are provisional while the feed is active; once it ends,
    they complete the result.
    """
    spark = models.sparkSession
    buffer_table = reorder_buffer_table(spark, output)
    state_table = series_state_table(spark, f"{output}/reordered", SERVING_FEATURES)
    version = min(buffer_table.version(), state_table.version())
    pending_bars = buffer_table.read(version).where("NOT released")
    return _compute_signals(
        materialize(_extend_feature_series(state_table, pending_bars, version)),
        models,
        rules,
    )


def _extend_feature_series(
    state_table: KeyedTable, bars: DataFrame, version: int
) -> DataFrame:
    state_df = state_table.lookup(bars.select("symbol").distinct(), version)
    return extend_series(
        state_df, bars.select(_BAR_COLUMNS), SERVING_FEATURES, "row_id"
    )


def _compute_signals(
    series: DataFrame, models: DataFrame, rules: OrderRules
) -> DataFrame:
    features = series.where(col("is_new") & is_complete(FULL28))
    required_models = scoring.filter_valid_models(models, scoring.DIRECTION_7).join(
        features, "symbol", "left_semi"
    )
    margins = scoring.with_margins(
        features, required_models, FULL28, ["row_id", "close"]
    )
    scores = margins.withColumn("prob_up", scoring.margin_to_probability(col("margin")))
    signals = with_bracket_prices(scores, rules).select(
        "row_id", "prob_up", "action", *ORDER_PRICES
    )
    return features.join(signals, "row_id", "left").select(
        StructType.fromDDL(_SIGNALS_SCHEMA).names
    )
