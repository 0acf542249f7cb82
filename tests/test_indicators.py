import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tests.builders import (
    INF,
    NAN,
    make_bars,
    collect_sorted_by_date,
    day,
    create_df,
    records,
    make_random_walk_bars,
)
from tests.compare import assert_same_rows
from wickmill.operators import indicators, labels, splits
from wickmill.operators.bars import get_usable_bars
from wickmill.operators.features import (
    FULL28,
    SERVING_FORMULAS,
    feature_rows,
    latest_feature_rows,
)
from wickmill.operators.series import running_total, with_sequence_columns
from wickmill.operators.smoothing import EwmWeighting, with_ewm_stats, with_wilder_rsi


def make_usable_bars(spark, bars):
    return get_usable_bars(create_df(spark, "bars", bars))


def make_sequenced_bars(spark, closes, volumes=()):
    return with_sequence_columns(
        make_usable_bars(spark, make_bars("A", closes, volumes))
    )


def values(df, column):
    return collect_sorted_by_date(df.withColumn("value", column), "value")


def test_on_balance_volume_matches_known_values(spark):
    bars_df = make_sequenced_bars(spark, [10, 11, 11, 9], [100, 200, 300, 400])
    obv_ties_ignored = running_total(bars_df, "obv", indicators.signed_volume())
    obv_ties_subtracted = running_total(
        bars_df, "obv", indicators.signed_volume(ties_subtract=True)
    )
    assert values(bars_df, obv_ties_ignored) == [0, 200, 200, -200]
    assert values(bars_df, obv_ties_subtracted) == [-100, 100, -200, -600]


def test_ewm_means_match_known_values(spark):
    weightings = {
        "recursive": EwmWeighting(3),
        "adjusted": EwmWeighting(3, adjusted=True),
    }
    ewm_df = with_ewm_stats(make_sequenced_bars(spark, [10, 11, 11, 9]), weightings)
    assert collect_sorted_by_date(ewm_df, "recursive") == [10, 10.5, 10.75, 9.875]
    assert collect_sorted_by_date(ewm_df, "adjusted") == pytest.approx(
        [10, 32 / 3, 76 / 7, 148 / 15]
    )


@pytest.mark.parametrize("adjusted", [False, True])
def test_ewm_stats_match_pandas_on_long_series_with_drift_and_flat_period(
    spark, adjusted
):
    log_returns = np.random.default_rng(1).normal(0.001, 0.02, 9000)
    log_returns[2400:3000] = 0
    closes = pd.Series(np.exp(np.cumsum(log_returns)))
    spans = (2, 10, 26)
    actual = with_ewm_stats(
        make_sequenced_bars(spark, closes.tolist()),
        {f"mean_{span}": EwmWeighting(span, adjusted) for span in spans},
        {f"std_{span}": EwmWeighting(span, adjusted) for span in spans},
    )
    actual = actual.toArrow().sort_by("date").to_pandas()
    for span in spans:
        expected = closes.ewm(span=span, adjust=adjusted)
        assert_allclose(actual[f"mean_{span}"], expected.mean(), rtol=1e-12)
        assert_allclose(actual[f"std_{span}"], expected.std(), rtol=1e-9, atol=1e-12)


def test_wilder_averages_retain_loss_from_thousands_of_bars_earlier(spark):
    closes = pd.Series([10.0, 12.0, 9.0] + [9.0] * 8000)
    rsi_pdf = (
        with_wilder_rsi(make_sequenced_bars(spark, closes.tolist()))
        .toArrow()
        .sort_by("date")
        .to_pandas()
    )
    losses = (-closes.diff()).clip(lower=0).fillna(0)
    assert_allclose(
        rsi_pdf["avg_loss"], losses.ewm(alpha=1 / 14, adjust=False).mean(), rtol=1e-9
    )
    assert rsi_pdf["rsi"][:13].isna().all()
    assert_allclose(rsi_pdf["rsi"][13:], 100 * 26 / (26 + 42))


def test_ewm_rejects_span_of_one(spark):
    with pytest.raises(ValueError, match="decay"):
        with_ewm_stats(make_sequenced_bars(spark, [1]), {"mean": EwmWeighting(1)})


def test_rsi_is_100_for_rising_closes_once_window_is_full(spark):
    bars_df = make_sequenced_bars(spark, range(1, 31))
    rsi_from_changes = indicators.relative_strength(indicators.price_change())
    rsi_from_returns = indicators.relative_strength(
        indicators.daily_return(), when_flat=0.0
    )
    assert values(bars_df, rsi_from_changes) == [None] * 13 + [100] * 17
    assert values(bars_df, rsi_from_returns) == [None] * 14 + [100] * 16
    assert values(bars_df, labels.rise_label(3)) == [1] * 27 + [0] * 3


def test_indicators_are_exact_for_constant_series(spark):
    bars_df = make_sequenced_bars(spark, [8.64] * 30).withColumns(
        indicators.price_extremes()
    )
    smoothed_df = with_ewm_stats(
        bars_df, {"ema": EwmWeighting(20, True)}, {"std": EwmWeighting(10)}
    )
    indicators_df = with_wilder_rsi(smoothed_df).select(
        "date",
        "ema",
        "std",
        "rsi",
        indicators.moving_stddev(5),
        indicators.relative_strength(indicators.price_change()),
        indicators.relative_strength(indicators.daily_return(), when_flat=0.0),
        indicators.stochastic_lines()["stoch_k"],
    )
    assert max(indicators_df.collect())[1:] == (8.64, 0, 100, 0, None, 0, None)


def test_division_by_zero_returns_null(spark):
    bars_df = make_sequenced_bars(spark, [2, 0, 4, 6], [5, 0, 7, -1])
    assert values(bars_df, indicators.daily_return()) == [None, -1, None, 0.5]
    assert values(bars_df, indicators.volume_change())[:3] == [None, -1, None]
    assert values(bars_df, indicators.log_volume())[1::2] == [0, None]
    assert values(bars_df, labels.forward_return(1)) == [-1, None, 0.5, None]


def test_padded_forward_return_falls_back_to_final_close(spark):
    padded_returns = values(
        make_sequenced_bars(spark, [1, 1, 1, 2, 4, 8]), labels.padded_forward_return(3)
    )
    assert padded_returns == [None, None, None, 3, 1, 0]


def test_latest_features_require_twenty_bars_and_report_staleness(spark):
    stale_bars = make_random_walk_bars("STALE", 25)
    stale_bars[22]["volume"] = stale_bars[23]["volume"] = 0
    bars = (
        make_random_walk_bars("SHORT", 19)
        + make_random_walk_bars("ENOUGH", 20)
        + stale_bars
    )
    latest_df = latest_feature_rows(make_usable_bars(spark, bars), FULL28)
    expected = [("ENOUGH", day(19), 0), ("STALE", day(22), 2)]
    assert records(latest_df, "symbol", "date", "bars_behind") == expected


def test_features_ignore_duplicates_invalid_bars_future_bars_and_other_symbols(spark):
    history = make_random_walk_bars("A", 80)
    invalid_bars = [
        {**history[30], "close": NAN},
        {**history[31], "high": INF},
        {**history[32], "volume": None},
    ]
    clean_bars = history[:30] + history[33:60]
    noisy_bars = (
        history[60:]
        + clean_bars * 3
        + invalid_bars
        + make_random_walk_bars("a", 70, seed=1)
    )[::-1]
    actual_df = feature_rows(
        make_usable_bars(spark, noisy_bars), FULL28, SERVING_FORMULAS
    )
    actual_df = actual_df.where((col("symbol") == "A") & (col("date") < day(60)))
    assert_same_rows(
        actual_df,
        feature_rows(make_usable_bars(spark, clean_bars), FULL28, SERVING_FORMULAS),
    )


def test_time_split_rounds_training_size_down(spark):
    bars_df = make_usable_bars(
        spark, make_bars("LONG", [1] * 1058) + make_bars("LONE", [1])
    )
    grouped = bars_df.withColumn("split", splits.time_split(0.8)).groupBy(
        "symbol", "split"
    )
    split_sizes_df = grouped.agg(count("*").alias("n"), F.min("date").alias("first"))
    assert records(split_sizes_df, "symbol", "split", "n", "first") == [
        ("LONE", "test", 1, day(0)),
        ("LONG", "test", 212, day(846)),
        ("LONG", "train", 846, day(0)),
    ]


def test_stratified_folds_are_balanced_shuffled_and_deterministic(spark):
    def assign_folds(bars):
        labelled_df = make_usable_bars(spark, bars).withColumn(
            "label", labels.gain_label("gain_7")
        )
        folds_df = labelled_df.withColumn(
            "fold", splits.assign_stratified_fold()
        ).where("symbol = 'A'")
        return folds_df.toArrow().sort_by("date").to_pandas()

    bars = make_random_walk_bars("A", 203)
    folds_pdf = assign_folds(bars)
    for _, label_folds in folds_pdf.groupby("label")["fold"]:
        assert np.ptp(np.bincount(label_folds, minlength=5)) <= 1
        assert np.bincount(np.diff(label_folds) % 5).max() < len(label_folds) / 2
    assert folds_pdf.equals(assign_folds(make_random_walk_bars("B", 50) + bars[::-1]))
