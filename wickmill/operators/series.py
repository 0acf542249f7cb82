"""Per-symbol window functions that all indicators are built on.

Input has one row per symbol and date (see ``bars.get_usable_bars``), so window size is bounded by
the date range. Periods count rows, not days. All windows here share a single shuffle by symbol.

Cumulative values can resume from saved state. If the DataFrame has a ``carried`` struct, set only
on a symbol's first row, its fields are used as that row's cumulative values.
"""

import math
import sys
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    floor,
    lag,
    lead,
    lit,
    row_number,
    try_sum,
    when,
)

CARRIED_STATE_COLUMN = "carried"

# Within a block, terms are scaled up by at most e^500, which leaves room for values up to 1e90.
_LOG_MAX_GROWTH = 500
_LOG_MIN_WEIGHT = math.log(sys.float_info.min)


def history() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by date."""
    return Window.partitionBy("symbol").orderBy("date")


def full_history_window() -> WindowSpec:
    """Return a date-ordered window whose frame covers all of a symbol's rows."""
    return history().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def lag_bars(column: Column | str, offset: int = 1) -> Column:
    """Return the value ``offset`` bars before the current row."""
    return lag(column, offset).over(history())


def lead_bars(column: Column | str, offset: int = 1) -> Column:
    """Return the value ``offset`` bars after the current row."""
    return lead(column, offset).over(history())


def rolling(
    agg_func: Callable[..., Column], column: Column | str, period: int
) -> Column:
    """Aggregate the last ``period`` values, including the current row.

    Requires :func:`with_sequence_columns`. The result is null until ``period`` bars are available.
    Null values are skipped; see :func:`all_non_null`.
    """
    return when(
        col("frame_row") >= period, agg_func(column).over(_trailing_window(period))
    )


def all_non_null(column: Column | str, period: int) -> Column:
    """Return true where the last ``period`` values are all non-null."""
    return count(column).over(_trailing_window(period)) == period


def get_latest_bars(bars: DataFrame, num_bars: int) -> DataFrame:
    """Return each symbol's latest ``num_bars`` bars, enough to evaluate one window of that length.

    Spark drops most of the older bars before the shuffle.
    """
    recency_rank = row_number().over(Window.partitionBy("symbol").orderBy(desc("date")))
    return (
        bars.withColumn("age", recency_rank).where(col("age") <= num_bars).drop("age")
    )


def with_sequence_columns(bars: DataFrame) -> DataFrame:
    """Add the ``frame_row``, ``position`` (1-based) and ``previous_close`` columns for indicators.

    ``frame_row`` is the per-symbol row number within this DataFrame. It differs from ``position``
    only when resuming from saved state.
    """
    return bars.withColumns(
        {
            "frame_row": row_number().over(history()),
            "position": running_total(bars, "position", lit(1)),
            "previous_close": lag_bars("close"),
        }
    )


def running_total(df: DataFrame, state_field: str, term: Column) -> Column:
    """Return the cumulative sum of ``term``, resuming from ``state_field`` of any carried state.

    Overflow yields null, so an extreme value affects only its own symbol and does not fail the job.
    """
    cumulative_window = history().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return try_sum(_resume_from_state(df, state_field, term)).over(cumulative_window)


def with_decayed_sums(
    df: DataFrame, sum_specs: Mapping[str, tuple[Column, float]]
) -> DataFrame:
    """Add a column ``y[t] = decay * y[t-1] + term[t]`` for each ``name: (term, decay)``.

    A window function cannot reference its own output, but ``y[t] * decay^-t`` is a plain cumulative
    sum. That scale factor would overflow on a long history, so it is reset in fixed-size blocks.
    Each block adds the final values of earlier blocks until their weight underflows a double.
    """
    if not all(0 < decay < 1 for _, decay in sum_specs.values()):
        raise ValueError("a decay must lie strictly between 0 and 1")
    block_size = max(
        1,
        int(_LOG_MAX_GROWTH / -math.log(min(decay for _, decay in sum_specs.values()))),
    )
    row_index = col("frame_row") - 1
    block_col = f"block_of_{block_size}"
    if block_col not in df.columns:
        df = df.withColumn(block_col, floor(row_index / block_size))

    # Both windows need the same sort order, so they share one sort, which later calls also reuse.
    block_window = Window.partitionBy("symbol", block_col).orderBy("date")
    symbol_window = Window.partitionBy("symbol").orderBy(block_col, "date")
    cumulative_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_block_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    scale_factors = {}
    partial_sums = {}
    decayed_sums = {}
    for name, (term, decay) in sum_specs.items():
        scale_col = f"{name}_growth"
        block_sum_col = f"{name}_own"
        carry_col = f"{name}_closing"
        scale_factors[scale_col] = F.pow(decay, -(row_index % block_size))
        scaled_term = _resume_from_state(df, name, term) * col(scale_col)
        partial_sums[block_sum_col] = F.sum(scaled_term).over(cumulative_window)
        partial_sums[carry_col] = (
            F.sum(scaled_term).over(full_block_window) * decay**block_size
        )
        total = col(block_sum_col)
        for block_gap in range(
            math.ceil(_LOG_MIN_WEIGHT / (block_size * math.log(decay)))
        ):
            carry = lag(carry_col, (block_gap + 1) * block_size, 0.0).over(
                symbol_window
            )
            total += carry * decay ** (block_gap * block_size)
        decayed_sums[name] = total / col(scale_col)
    summed_df = (
        df.withColumns(scale_factors)
        .withColumns(partial_sums)
        .withColumns(decayed_sums)
    )
    return summed_df.drop(*scale_factors, *partial_sums)


def _trailing_window(period: int) -> WindowSpec:
    return history().rowsBetween(1 - period, Window.currentRow)


def _resume_from_state(df: DataFrame, state_field: str, term: Column) -> Column:
    return (
        coalesce(col(CARRIED_STATE_COLUMN)[state_field], term)
        if CARRIED_STATE_COLUMN in df.columns
        else term
    )
