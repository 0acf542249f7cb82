"""Per-symbol train/test splits and cross-validation folds."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    explode,
    floor,
    lit,
    posexplode,
    row_number,
    struct,
    trunc,
    try_divide,
    when,
    xxhash64,
)

from wickmill.operators.series import history, full_history_window

SEED = 42
FOLDS = 5


def time_split(train_fraction: float) -> Column:
    """Mark the first ``floor(train_fraction * n)`` of a symbol's n rows 'train', the rest 'test'."""
    train_size = floor(count("*").over(full_history_window()) * train_fraction)
    return when(row_number().over(history()) <= train_size, "train").otherwise("test")


def is_train() -> Column:
    """Return true for rows whose ``split`` is 'train'."""
    return col("split") == "train"


def assign_stratified_fold(num_folds: int = FOLDS, seed: int = SEED) -> Column:
    """Assign 0-based folds round-robin within each symbol, stratified by ``label``.

    Rows are ordered pseudo-randomly by a hash of their key, so the assignment does not depend on
    input order or on other symbols.
    """
    row_hash = xxhash64(lit(seed), "symbol", "date")
    stratified_window = Window.partitionBy("symbol").orderBy("label", row_hash, "date")
    return (row_number().over(stratified_window) - 1) % num_folds


def assign_purged_folds(df: DataFrame, num_folds: int, embargo_bars: int) -> DataFrame:
    """Return each row once per ``fold`` with its purged k-fold ``role`` (Lopez de Prado, 2018).

    A label spans the bars from its row's ``position`` through its ``last_position``. Each symbol's
    history is split into equal blocks, and each fold uses one block as 'test'. Rows whose labels
    overlap the test labels are 'purged', rows in the next ``embargo_bars`` bars are 'embargo', and
    the rest are 'train'.
    """
    label_start = col("position")
    label_end = col("last_position")
    test_span = col("span")
    row_index = row_number().over(history()) - 1
    row_count = count("*").over(full_history_window())

    def get_test_span(fold: int) -> Column:
        start = F.min(when(col("block") == fold, label_start)).over(
            full_history_window()
        )
        end = F.max(when(col("block") == fold, label_end)).over(full_history_window())
        return struct(start.alias("start"), end.alias("end"))

    role = (
        when(col("block") == col("fold"), "test")
        .when(
            (label_end >= test_span["start"]) & (label_start <= test_span["end"]),
            "purged",
        )
        .when((label_start - test_span["end"]).between(1, embargo_bars), "embargo")
        .otherwise("train")
    )
    return (
        df.withColumn("block", floor(num_folds * row_index / row_count))
        .withColumn("spans", array(*map(get_test_span, range(num_folds))))
        .select("*", posexplode("spans").alias("fold", "span"))
        .select(*df.columns, "fold", role.alias("role"))
    )


def split_walk_forward_by_year(df: DataFrame) -> DataFrame:
    """Expand rows into yearly walk-forward splits, identified by the year start ``valid_from``.

    Each row has ``split`` 'test' for its own year. It is repeated as 'train' for every year in its
    symbol's history that starts after the label's ``known_on`` date.
    """
    row_year = trunc("date", "year")
    split_years = F.filter(
        "years", lambda start: (start == row_year) | (start > col("known_on"))
    )
    return (
        df.withColumn("years", collect_set(row_year).over(full_history_window()))
        .select(*df.columns, explode(split_years).alias("valid_from"))
        .withColumn(
            "split", when(col("valid_from") == row_year, "test").otherwise("train")
        )
    )


def class_weight(*group_cols: str) -> Column:
    """Return a class weight: 1 for ``label`` 0, and the negative-to-positive ratio for ``label`` 1.

    The ratio is computed per ``group_cols``, or per symbol if none are given.
    """
    window = Window.partitionBy(*group_cols) if group_cols else full_history_window()
    positives = F.sum("label").over(window)
    negatives = F.sum(1 - col("label")).over(window)
    return when(col("label") == 1, try_divide(negatives, positives)).otherwise(1.0)
