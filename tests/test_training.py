from dataclasses import replace
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from tests.builders import (
    NAN,
    make_bars,
    day,
    create_df,
    make_random_walk_bars,
    write_parquet_table,
)
from wickmill.operators.features import LINEAR4
from wickmill.operators.splits import assign_stratified_fold
from wickmill.plans import models
from wickmill.sources.stores import SnapshotTable

RUN_TIME = datetime(2025, 7, 1)


def make_market_bars() -> list[dict]:
    """Build bars for two symbols with a learnable cycle and two without (SHORT and FLAT).

    Symbol A has one NaN close, and every bar of symbol B is duplicated.
    """
    bars_a = make_random_walk_bars("A", 400, seed=1, swing=0.2)
    bars_a[100]["close"] = NAN
    bars_b = make_random_walk_bars("B", 300, seed=2, swing=0.2)
    return (
        bars_a
        + bars_b * 2
        + make_random_walk_bars("SHORT", 18)
        + make_bars("FLAT", [3.0] * 60)
    )


@pytest.fixture
def bars(spark):
    return create_df(spark, "bars", make_market_bars())


def stored(spark, output, table_name):
    return SnapshotTable(spark, f"{output}/{table_name}").read()


def accuracy(scored_df, split):
    is_correct = (col("label") == col("prediction")).cast("int")
    return scored_df.where(col("split") == split).agg(avg(is_correct)).first()[0]


def fit_reference_least_squares(pdf):
    """Fit OLS with NumPy; return [split sizes, coefficients, test MSE, R2] and test predictions."""
    design = np.column_stack([np.ones(len(pdf)), pdf[list(LINEAR4)]])
    is_train = (pdf["split"] == "train").to_numpy()
    target = pdf["target"].to_numpy()
    coefs = np.linalg.lstsq(design[is_train], target[is_train])[0]
    predictions = design[~is_train] @ coefs
    mse = np.mean((predictions - target[~is_train]) ** 2)
    return [
        is_train.sum(),
        (~is_train).sum(),
        *coefs,
        mse,
        1 - mse / target[~is_train].var(),
    ], predictions


def make_imbalanced_examples(spark):
    """Build examples with imbalanced labels.

    Negative to positive counts: A has 15:5 in training and 24:6 overall; B has 5:10 and 5:20.
    """
    counts = {
        "A": {"train": (15, 5), "test": (9, 1)},
        "B": {"train": (5, 10), "test": (0, 10)},
    }
    rows = [
        (symbol, split, label)
        for symbol, splits in counts.items()
        for split, class_counts in splits.items()
        for label, count in enumerate(class_counts)
        for _ in range(count)
    ]
    dated_rows = [(day(i), *row) for i, row in enumerate(rows)]
    return create_df(
        spark, "date date, symbol string, split string, label int", dated_rows
    )


def compute_training_log_loss(scored_pdf, positive_rate):
    weight = np.where(scored_pdf["label"], (1 - positive_rate) / positive_rate, 1)
    loss = -np.log(
        np.where(scored_pdf["label"], scored_pdf["prob_up"], 1 - scored_pdf["prob_up"])
    )
    return np.average(loss, weights=weight * (scored_pdf["split"] == "train"))


def test_pooled_classifier_beats_chance_on_train_loss_and_test_auc(spark, data_root):
    scored_pdf = models.pooled_direction_training(
        spark, f"{data_root}/sf0.01"
    ).toPandas()
    train, test = (
        scored_pdf[scored_pdf["split"] == split] for split in ("train", "test")
    )
    assert compute_training_log_loss(scored_pdf, train["label"].mean()) < np.log(2)
    pos_probs, neg_probs = (
        test["prob_up"][test["label"] == label].to_numpy() for label in (1, 0)
    )
    assert len(test) >= 2000 and (pos_probs[:, None] > neg_probs).mean() > 0.53
