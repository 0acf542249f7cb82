"""Model feature sets, computed from valid bars with a single shuffle by symbol."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    col,
    count,
    inline,
    isnull,
    least,
    lit,
    max_by,
    struct,
    when,
)

from wickmill.operators import indicators
from wickmill.operators.bars import BAR_KEY
from wickmill.operators.labels import padded_forward_return
from wickmill.operators.series import (
    history,
    running_total,
    with_sequence_columns,
    full_history_window,
)
from wickmill.operators.smoothing import (
    EwmWeighting,
    macd_ewm_weightings,
    macd_line,
    with_ewm_stats,
)

# Feature sets, in model input order.
_BASIC_FEATURES = (
    "sma20",
    "ema20",
    "rsi",
    "macd",
    "atr",
    "obv",
    "rolling_std",
    "rolling_mean",
)
_MOVEMENT_FEATURES = (
    "close_open",
    "high_low",
    "momentum",
    "volatility",
    "volume_change",
    "bb_width",
)
_OSCILLATOR_FEATURES = ("exp_volatility", "roc", "stoch_k", "stoch_d")
_CANDLE_FEATURES = ("body", "upper_wick", "lower_wick", "rvol", "trend")
_LAG_FEATURES = (
    "return_lag_1",
    "return_lag_2",
    "return_lag_3",
    "return_lag_4",
    "return_lag_5",
)
LINEAR4 = ("daily_return", "volatility", "momentum", "log_volume")
BASE13 = _BASIC_FEATURES + _LAG_FEATURES
CORE19 = _BASIC_FEATURES + _MOVEMENT_FEATURES + _LAG_FEATURES
FULL28 = (
    _BASIC_FEATURES
    + _MOVEMENT_FEATURES
    + _OSCILLATOR_FEATURES
    + _CANDLE_FEATURES
    + _LAG_FEATURES
)
FULL28_SCHEMA = "symbol string, date date, close double, " + ", ".join(
    f"{f} double" for f in FULL28
)

# Features whose formulas differ between training and serving.
SKEWED_FEATURES = ("rsi", "macd", "atr", "obv", "exp_volatility")

# State for incremental updates: a symbol's trailing bars and the running values at the first one.
LOOKBACK_BARS = 19
FEATURE_STATE_SCHEMA = (
    "position bigint, volume_balance bigint, ema20_lead double, macd_fast_lead double, "
    "macd_slow_lead double, exp_volatility_lead double, exp_volatility_squares double"
)


@dataclass(frozen=True)
class FeatureFormulas:
    """Formula options for each feature in ``SKEWED_FEATURES``."""

    rsi_from_returns: bool
    rsi_when_flat: float | None
    macd_adjusted: bool
    atr_with_gaps: bool
    obv_ties_subtract: bool
    volatility_adjusted: bool


TRAINING_FORMULAS = FeatureFormulas(
    rsi_from_returns=False,
    rsi_when_flat=None,
    macd_adjusted=False,
    atr_with_gaps=True,
    obv_ties_subtract=False,
    volatility_adjusted=True,
)
SERVING_FORMULAS = FeatureFormulas(
    rsi_from_returns=True,
    rsi_when_flat=0.0,
    macd_adjusted=True,
    atr_with_gaps=False,
    obv_ties_subtract=True,
    volatility_adjusted=False,
)


def with_features(
    valid_bars: DataFrame, formulas: FeatureFormulas = TRAINING_FORMULAS
) -> DataFrame:
    """Add all ``FULL28`` features to every bar, null where undefined. Spark prunes unused ones."""
    return _with_feature_variants(valid_bars, {"": formulas})


def is_complete(features: Sequence[str]) -> Column:
    """Return true where none of the features is null."""
    return ~array_contains(array(*map(isnull, features)), True)


def feature_rows(
    valid_bars: DataFrame,
    features: Sequence[str],
    formulas: FeatureFormulas = TRAINING_FORMULAS,
    keep: Sequence[str] = ("close",),
) -> DataFrame:
    """Return symbol, date, the ``keep`` columns and the features for bars with no null features."""
    feature_df = with_features(valid_bars, formulas).select(*BAR_KEY, *keep, *features)
    return feature_df.where(is_complete(features))


def latest_feature_rows(
    valid_bars: DataFrame,
    features: Sequence[str],
    formulas: FeatureFormulas = SERVING_FORMULAS,
) -> DataFrame:
    """Return each symbol's latest complete feature row; ``bars_behind`` counts the later bars."""
    complete_position = when(is_complete(features), col("position"))
    return (
        _with_feature_variants(valid_bars, {"": formulas}, latest_only=True)
        .groupBy("symbol")
        .agg(
            max_by(struct("date", "close", *features), complete_position).alias(
                "latest"
            ),
            (F.max("position") - F.max(complete_position))
            .cast("int")
            .alias("bars_behind"),
        )
        .where(col("bars_behind").isNotNull())
        .select("symbol", "latest.*", "bars_behind")
    )


def linear_feature_rows(valid_bars: DataFrame) -> DataFrame:
    """Return ``LINEAR4`` and the three-bar forward return as ``target``, dropping rows with nulls."""
    return (
        with_sequence_columns(valid_bars)
        .select(
            *BAR_KEY,
            indicators.daily_return().alias("daily_return"),
            indicators.return_volatility().alias("volatility"),
            indicators.momentum(10).alias("momentum"),
            indicators.log_volume().alias("log_volume"),
            padded_forward_return(3).alias("target"),
        )
        .dropna()
    )


def measure_training_serving_skew(valid_bars: DataFrame) -> DataFrame:
    """Summarize serving-minus-training differences per symbol for each of ``SKEWED_FEATURES``.

    Only bars with a complete feature row under both sets of formulas are included.
    """

    def build_skew_stats(feature: str) -> Column:
        diff = col(f"served_{feature}") - col(feature)
        return struct(
            lit(feature).alias("feature"),
            count("*").alias("pairs"),
            avg(diff).alias("mean_gap"),
            avg(F.abs(diff)).alias("mean_abs_gap"),
            F.max(F.abs(diff)).alias("max_abs_gap"),
        )

    return (
        _with_feature_variants(
            valid_bars, {"": TRAINING_FORMULAS, "served_": SERVING_FORMULAS}
        )
        .where(is_complete([*FULL28, *(f"served_{name}" for name in SKEWED_FEATURES)]))
        .groupBy("symbol")
        .agg(array(*map(build_skew_stats, SKEWED_FEATURES)).alias("summaries"))
        .select("symbol", inline("summaries"))
    )


def with_training_and_serving_features(valid_bars: DataFrame) -> DataFrame:
    """Compute a training row and a serving row per bar in one pass, flagged by ``served``."""

    def build_variant(prefix: str) -> Column:
        skewed_cols = (col(f"{prefix}{name}").alias(name) for name in SKEWED_FEATURES)
        return struct(lit(bool(prefix)).alias("served"), *skewed_cols)

    shared_features = [name for name in FULL28 if name not in SKEWED_FEATURES]
    feature_df = _with_feature_variants(
        valid_bars, {"": TRAINING_FORMULAS, "served_": SERVING_FORMULAS}
    )
    return feature_df.select(
        *BAR_KEY,
        *shared_features,
        inline(array(build_variant(""), build_variant("served_"))),
    )


def _with_feature_variants(
    valid_bars: DataFrame,
    variants: Mapping[str, FeatureFormulas],
    latest_only: bool = False,
) -> DataFrame:
    """Add the shared features, plus ``SKEWED_FEATURES`` under each variant's column prefix.

    Running features need several passes, so they are computed first, while rows are still narrow.
    """
    series = _with_running_features(with_sequence_columns(valid_bars), variants)
    return _with_windowed_features(
        _trim_to_latest_lookback(series) if latest_only else series, variants
    )


def _with_running_features(
    series: DataFrame, variants: Mapping[str, FeatureFormulas]
) -> DataFrame:
    """Add the features that depend on all earlier bars."""
    ewm_means = {"ema20": EwmWeighting(20)}
    ewm_stddevs = {}
    balance_cols = {}
    derived_cols = {}
    for prefix, formulas in variants.items():
        macd_name = f"{prefix}macd"
        balance_name = f"{prefix}volume_balance"
        ewm_means |= macd_ewm_weightings(macd_name, formulas.macd_adjusted)
        ewm_stddevs[f"{prefix}exp_volatility"] = EwmWeighting(
            10, formulas.volatility_adjusted
        )
        signed_volume = indicators.signed_volume(formulas.obv_ties_subtract)
        balance_cols[balance_name] = running_total(series, balance_name, signed_volume)
        derived_cols |= {
            macd_name: macd_line(macd_name),
            f"{prefix}obv": col(balance_name).cast("double"),
        }
    return with_ewm_stats(
        series.withColumns(balance_cols), ewm_means, ewm_stddevs
    ).withColumns(derived_cols)


def _with_windowed_features(
    series: DataFrame, variants: Mapping[str, FeatureFormulas]
) -> DataFrame:
    """Add the features that look back no more than ``LOOKBACK_BARS``."""
    feature_cols = {
        "sma20": indicators.moving_average(20),
        "rolling_mean": indicators.moving_average(5),
        "rolling_std": indicators.moving_stddev(5),
        "bb_width": indicators.bollinger_width(),
        "momentum": indicators.momentum(3),
        "trend": indicators.momentum(5),
        "roc": indicators.rate_of_change(),
        "volume_change": indicators.volume_change(),
        "rvol": indicators.relative_volume(),
        **indicators.stochastic_lines(),
        **indicators.lagged_returns(),
    }
    for prefix, formulas in variants.items():
        change = (
            indicators.daily_return()
            if formulas.rsi_from_returns
            else indicators.price_change()
        )
        rsi = indicators.relative_strength(change, when_flat=formulas.rsi_when_flat)
        atr = indicators.average_range(with_gaps=formulas.atr_with_gaps)
        feature_cols |= {f"{prefix}rsi": rsi, f"{prefix}atr": atr}
    return (
        series.withColumns(indicators.price_extremes())
        .withColumns(feature_cols)
        .withColumns({"volatility": col("rolling_std"), **indicators.candle_shape()})
    )


def _trim_to_latest_lookback(series: DataFrame) -> DataFrame:
    """Drop bars that are too old to affect the windows of each symbol's latest complete row.

    A bar is guaranteed to have complete features if its close changed and no bar in its lookback
    could cause a division by zero. The latest complete row is the last such bar or a later one.
    A symbol with no such bar keeps its full history.
    """
    position = col("position")
    may_divide_by_zero = (
        least("open", "low", "close", "volume", indicators.bar_range()) <= 0
    )
    last_unsafe_position = F.max(when(may_divide_by_zero, position).otherwise(0)).over(
        history()
    )
    is_known_complete = (position - col("last_doubt") > LOOKBACK_BARS) & (
        indicators.price_change() != 0
    )
    last_complete_position = F.max(when(is_known_complete, position).otherwise(0)).over(
        full_history_window()
    )
    annotated_bars = series.withColumn("last_doubt", last_unsafe_position).withColumn(
        "last_certain", last_complete_position
    )
    return annotated_bars.where(position >= col("last_certain") - LOOKBACK_BARS)
