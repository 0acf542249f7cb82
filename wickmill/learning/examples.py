"""Training examples for each model: features, a label or target, and a time-based ``split``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from wickmill.operators.features import (
    BASE13,
    CORE19,
    FULL28,
    feature_rows,
    linear_feature_rows,
)
from wickmill.operators.labels import (
    GAIN_LABELS,
    forward_return,
    gain_label,
    rise_label,
)
from wickmill.operators.series import lead_bars, full_history_window
from wickmill.operators.splits import is_train, time_split

TRAIN_FRACTION = 0.8
LINEAR_TRAIN_FRACTION = 0.75


def build_linear_examples(usable_bars: DataFrame) -> DataFrame:
    """Build ``LINEAR4`` examples with the three-bar forward return as the target."""
    return linear_feature_rows(usable_bars).withColumn(
        "split", time_split(LINEAR_TRAIN_FRACTION)
    )


def build_forest_examples(usable_bars: DataFrame) -> DataFrame:
    """Build ``BASE13`` examples labeled by whether the three-bar forward return is positive."""
    rows = feature_rows(
        usable_bars.withColumn("label", rise_label(3)), BASE13, keep=["label"]
    )
    return rows.withColumn("split", time_split(TRAIN_FRACTION))


def build_three_bar_examples(usable_bars: DataFrame) -> DataFrame:
    """Build ``CORE19`` examples labeled by a three-bar gain above 1%, with no holdout set."""
    rows = feature_rows(
        usable_bars.withColumn("label", gain_label("gain_3")), CORE19, keep=["label"]
    )
    return rows.withColumn("split", lit("train"))


def build_seven_bar_examples(usable_bars: DataFrame) -> DataFrame:
    """Build ``FULL28`` examples labeled by a seven-bar gain above 0.1%."""
    rows = feature_rows(
        usable_bars.withColumn("label", gain_label("gain_7")), FULL28, keep=["label"]
    )
    return rows.withColumn("split", time_split(TRAIN_FRACTION))


def build_examples_with_label_windows(usable_bars: DataFrame) -> DataFrame:
    """Build ``FULL28`` examples with the seven-bar gain label and the window of bars it depends on.

    The window spans ``position`` through ``last_position``, and ``known_on`` is the date of its
    last bar. The label is null if that bar is missing. ``target`` is the forward return from which
    the label is derived.
    """
    horizon, _ = GAIN_LABELS["gain_7"]
    known_on = lead_bars("date", horizon)
    label_columns = {
        "known_on": known_on,
        "label": when(known_on.isNotNull(), gain_label("gain_7")),
        "target": forward_return(horizon),
    }
    rows = feature_rows(
        usable_bars.withColumns(label_columns),
        FULL28,
        keep=["position", *label_columns],
    )
    return rows.withColumn("last_position", col("position") + horizon)


def build_return_examples(usable_bars: DataFrame) -> DataFrame:
    """Build ``CORE19`` examples targeting the seven-bar forward return, dropping null targets."""
    rows = feature_rows(
        usable_bars.withColumn("target", forward_return(7)), CORE19, keep=["target"]
    )
    return rows.dropna(subset=["target"]).withColumn(
        "split", time_split(TRAIN_FRACTION)
    )


def filter_trainable_symbols(examples: DataFrame, least: int) -> DataFrame:
    """Keep symbols with ``least`` or more training rows, per class if the examples are labeled."""

    def count_training_rows(condition: Column) -> Column:
        return count(when(is_train() & condition, 1)).over(full_history_window())

    if "label" in examples.columns:
        min_count = F.least(
            count_training_rows(col("label") == 0),
            count_training_rows(col("label") == 1),
        )
    else:
        min_count = count_training_rows(lit(True))
    return (
        examples.withColumn("fewest", min_count)
        .where(col("fewest") >= least)
        .drop("fewest")
    )
