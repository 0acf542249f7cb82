"""Compute indicators, scores and signals incrementally, without rereading history.

Bars must arrive in date order across micro-batches; use :mod:`.reordering` for out-of-order
feeds. A symbol's state is its last few bars plus the running values at the earliest of them.
State is stored in a table and prepended to the new bars, so the batch formulas run unchanged in
the JVM and duplicates are collapsed before any shuffle.
State never expires: running totals depend on the full history, however long a symbol is inactive.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, struct, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wickmill.learning import scoring
from wickmill.operators import signals
from wickmill.operators.bars import BAR_KEY, deduplicate_bars, has_usable_values
from wickmill.operators.features import (
    FEATURE_STATE_SCHEMA,
    FULL28,
    FULL28_SCHEMA,
    LOOKBACK_BARS,
    SERVING_FORMULAS,
    is_complete,
    with_features,
)
from wickmill.operators.series import (
    CARRIED_STATE_COLUMN,
    with_sequence_columns,
    full_history_window,
)
from wickmill.operators.signals import BUFFERED, OrderRules
from wickmill.operators.sizing import repartition_by_symbol
from wickmill.operators.smoothing import WILDER_STATE_SCHEMA, with_wilder_rsi
from wickmill.schemas import OHLCV_COLUMNS, OHLCV_FIELDS
from wickmill.session import run_concurrently
from wickmill.sources.logs import order_intents, prediction_log
from wickmill.sources.scratch import materialized
from wickmill.sources.stores import AppendLog, KeyedTable, SnapshotTable
from wickmill.streaming.sinks import start_foreach_batch, with_materialized_batch

_MODEL_SIGNALS_SCHEMA = (
    "symbol string, date date, close double, prob_up double, action string, entry_price double, "
    "take_profit double, stop_loss double"
)
_RSI_SIGNALS_SCHEMA = (
    "symbol string, date date, close double, rsi double, action string"
)


@dataclass(frozen=True)
class IncrementalComputation:
    """A transformation of valid bars, with its output columns, lookback length and state schema."""

    compute: Callable[[DataFrame], DataFrame]
    results: Sequence[str]
    kept_bars: int
    state: str


SERVING_FEATURES = IncrementalComputation(
    lambda bars: with_features(bars, SERVING_FORMULAS),
    FULL28,
    LOOKBACK_BARS,
    FEATURE_STATE_SCHEMA,
)
_WILDER_RSI_JOB = IncrementalComputation(
    lambda bars: with_wilder_rsi(with_sequence_columns(bars)),
    ["rsi"],
    1,
    WILDER_STATE_SCHEMA,
)


def feature_feed(spark: SparkSession, output: str) -> AppendLog:
    """Return the log of features written by :func:`extend_features`."""
    return AppendLog(spark, f"{output}/feature_feed/rows", FULL28_SCHEMA)


def model_signals(spark: SparkSession, output: str) -> AppendLog:
    """Return the log of scores and order prices written by :func:`raise_model_signals`."""
    return AppendLog(spark, f"{output}/model_signals/rows", _MODEL_SIGNALS_SCHEMA)


def rsi_signals(spark: SparkSession, output: str) -> AppendLog:
    """Return the log of signals written by :func:`raise_rsi_signals`."""
    return AppendLog(spark, f"{output}/rsi_signals/rows", _RSI_SIGNALS_SCHEMA)


def late_bars(spark: SparkSession, folder: str) -> AppendLog:
    """Return the log that counts dropped late bars per batch and symbol.

    A bar is late if it is dated on or before its symbol's last processed bar.
    """
    return AppendLog(spark, f"{folder}/late_bars", "symbol string, bars bigint")


def extend_features(
    bars: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Append the 28 serving features of each incoming bar to :func:`feature_feed`."""
    feed = feature_feed(bars.sparkSession, output)

    def write_features(batch_df: DataFrame, batch_id: int) -> None:
        feed.append(batch_df.where(is_complete(FULL28)), batch_id)

    return _start_indicator_stream(
        bars, f"{output}/feature_feed", SERVING_FEATURES, write_features, every
    )


def raise_model_signals(
    bars: DataFrame,
    models: DataFrame,
    output: str,
    rules: OrderRules = BUFFERED,
    every: str | None = None,
) -> StreamingQuery:
    """Score each incoming bar with its symbol's seven-bar model and compute order prices.

    Appends to :func:`model_signals`, ``prediction_log`` and ``order_intents``, using the bar's
    date as the timestamp. Invalid models are written to ``rejected_models``.
    """
    spark = bars.sparkSession
    SnapshotTable(spark, f"{output}/rejected_models").replace(
        scoring.rejected_models(models)
    )
    valid_models = scoring.filter_valid_models(models, scoring.DIRECTION_7)
    signal_log = model_signals(spark, output)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        margins = scoring.with_margins(
            batch_df, valid_models, FULL28, ["date", "close"]
        )
        scores = margins.withColumn(
            "prob_up", scoring.margin_to_probability(col("margin"))
        )
        signal_log.append(signals.with_bracket_prices(scores, rules), batch_id)
        bar_date = col("date")
        signals_df = signal_log.read(batch_id).withColumns(
            {
                "ts": bar_date.cast("timestamp_ntz"),
                "order_id": signals.order_id(bar_date.cast("string")),
            }
        )
        intents = signals.bracket_intents(signals_df, rules.quantity, "order_id", "ts")
        predictions = signals.logged_scores(signals_df, rules)
        run_concurrently(
            spark,
            lambda: prediction_log(spark, output).append(
                predictions, f"stream_{batch_id}"
            ),
            lambda: order_intents(spark, output).append(intents, f"stream_{batch_id}"),
        )

    return _start_indicator_stream(
        bars, f"{output}/model_signals", SERVING_FEATURES, score_batch, every
    )


def raise_rsi_signals(
    bars: DataFrame, positions: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Append a buy or sell signal to :func:`rsi_signals` for each bar that triggers one."""
    signal_log = rsi_signals(bars.sparkSession, output)

    def write_signals(batch_df: DataFrame, batch_id: int) -> None:
        signal_log.append(
            signals.with_rsi_action(batch_df, positions).where(col("action") != "hold"),
            batch_id,
        )

    return _start_indicator_stream(
        bars, f"{output}/rsi_signals", _WILDER_RSI_JOB, write_signals, every
    )


def series_state_table(
    spark: SparkSession, folder: str, job: IncrementalComputation
) -> KeyedTable:
    """Return the table of each symbol's latest bars, from which :func:`extend_series` resumes."""
    schema = f"symbol string, date date, {OHLCV_FIELDS}, {CARRIED_STATE_COLUMN} struct<{job.state}>"
    # Compact often: a daily batch replaces nearly every symbol's state, leaving old versions stale.
    return KeyedTable(spark, f"{folder}/state", schema, ["symbol"], compact_after=4)


def extend_series(
    state_df: DataFrame,
    incoming_df: DataFrame,
    job: IncrementalComputation,
    *extra_cols: str,
) -> DataFrame:
    """Compute results over stored and incoming bars, dropping late arrivals.

    ``is_new`` flags incoming bars, and ``is_kept`` flags the bars to store as the next state.
    """
    is_new = col("is_new")
    row_number = col("frame_row")
    last_stored_date = F.max(when(~is_new, col("date"))).over(full_history_window())
    stored_bars = state_df.withColumn("is_new", lit(False))
    new_bars = incoming_df.withColumn("is_new", lit(True))
    series = (
        repartition_by_symbol(
            stored_bars.unionByName(new_bars, allowMissingColumns=True)
        )
        .withColumn("is_late", is_new & (col("date") <= last_stored_date))
        .where(~col("is_late").eqNullSafe(True))
        .withColumn("bar_count", count("*").over(full_history_window()))
    )
    first_state_row = greatest(col("bar_count") - job.kept_bars + 1, lit(1))
    running_values = struct(*StructType.fromDDL(job.state).names)
    return job.compute(series).select(
        *BAR_KEY,
        *OHLCV_COLUMNS,
        *extra_cols,
        *job.results,
        "is_new",
        (row_number >= first_state_row).alias("is_kept"),
        when(row_number == first_state_row, running_values).alias(CARRIED_STATE_COLUMN),
    )


def _start_indicator_stream(
    bars: DataFrame,
    folder: str,
    job: IncrementalComputation,
    write_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    spark = bars.sparkSession
    state_table = series_state_table(spark, folder, job)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Read state as of the previous batch so that a replay produces the same results.
        state_df = state_table.lookup(
            batch_df.select("symbol").distinct(), batch_id - 1
        )
        # Results are much larger than the bars, so write them without materializing them first.
        # The state update needs only the running values, so Spark prunes the other result columns.
        with materialized(deduplicate_bars(batch_df), spark) as deduplicated_df:
            results = extend_series(state_df, deduplicated_df, job)
            run_concurrently(
                spark,
                lambda: write_batch(results.where("is_new"), batch_id),
                lambda: state_table.upsert(results.where("is_kept"), batch_id),
                lambda: late_bars(spark, folder).append(
                    _count_late_bars(state_df, batch_df), batch_id
                ),
            )

    valid_bars = bars.where(has_usable_values()).select(*BAR_KEY, *OHLCV_COLUMNS)
    return start_foreach_batch(
        valid_bars, folder, with_materialized_batch(spark, process_batch), every
    )


def _count_late_bars(state_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    last_dates = state_df.groupBy("symbol").agg(F.max("date").alias("last_date"))
    return (
        incoming_df.where(col("date") <= state_df.agg(F.max("date")).scalar())
        .groupBy(*BAR_KEY)
        .count()
        .join(last_dates, "symbol")
        .where(col("date") <= col("last_date"))
        .groupBy("symbol")
        .agg(F.sum("count").alias("bars"))
    )
