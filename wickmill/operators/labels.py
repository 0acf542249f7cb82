"""Forward-looking labels and targets, as columns over valid bars.

Where future bars are not yet available, targets are null and labels are ``unknown`` (default 0).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    last,
    lit,
    row_number,
    try_divide,
    when,
)

from wickmill.functions.numeric import relative_change
from wickmill.operators.series import history, lead_bars, full_history_window

# Label name -> (horizon in bars, return threshold to exceed).
GAIN_LABELS = {"gain_3": (3, 0.01), "gain_7": (7, 0.001)}


def forward_return(horizon: int) -> Column:
    """Compute the return from the current close to the close ``horizon`` bars later."""
    return relative_change(lead_bars("close", horizon), "close")


def padded_forward_return(horizon: int) -> Column:
    """Compute the forward return, filling missing future closes with the symbol's final close.

    The result is null for a symbol's first ``horizon`` bars.
    """
    future_close = coalesce(
        lead_bars("close", horizon), last("close").over(full_history_window())
    )
    return when(
        row_number().over(history()) > horizon, relative_change(future_close, "close")
    )


def rise_label(horizon: int, unknown: int | None = 0) -> Column:
    """Return 1 if the close is higher ``horizon`` bars later, else 0."""
    return _to_int_label(lead_bars("close", horizon) > col("close"), unknown)


def threshold_label(horizon: int, threshold: float, unknown: int | None = 0) -> Column:
    """Return 1 if the forward return exceeds ``threshold``, else 0."""
    return _to_int_label(forward_return(horizon) > threshold, unknown)


def gain_label(name: str, unknown: int | None = 0) -> Column:
    """Return the :func:`threshold_label` for the named entry in ``GAIN_LABELS``."""
    return threshold_label(*GAIN_LABELS[name], unknown)


def class_balance(labelled_df: DataFrame, *keys: str) -> DataFrame:
    """Count positive (``ups``) and negative (``downs``) labels per key and derive ``pos_weight``."""
    label = col("label")
    return (
        labelled_df.groupBy(*keys)
        .agg(count_if(label == 1).alias("ups"), count_if(label == 0).alias("downs"))
        .withColumn("pos_weight", try_divide("downs", "ups"))
    )


def _to_int_label(condition: Column, unknown: int | None) -> Column:
    return coalesce(condition.cast("int"), lit(unknown))
