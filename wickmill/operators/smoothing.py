"""Exponentially weighted indicators, which depend on a symbol's full history."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, sqrt, try_divide, when

from wickmill.functions.numeric import ratio_or_zero
from wickmill.operators.indicators import price_change
from wickmill.operators.series import with_decayed_sums

# State needed to resume Wilder's relative strength index (RSI) incrementally.
WILDER_STATE_SCHEMA = "position bigint, avg_gain double, avg_loss double"


@dataclass(frozen=True)
class EwmWeighting:
    """Exponential weights on past closes, with smoothing factor ``2 / (span + 1)``.

    If ``adjusted``, every close starts with weight 1 and the weights are normalised by their sum.
    Otherwise the first close seeds the average, which gives the standard recursive EMA.
    """

    span: float
    adjusted: bool = False

    @property
    def decay(self) -> float:
        """The factor by which a close's weight is multiplied on each bar."""
        return 1 - 2 / (self.span + 1)

    @property
    def newest(self) -> float:
        """The weight of the current close, from the second bar on."""
        return 1.0 if self.adjusted else 1 - self.decay

    def total(self) -> Column:
        """Return the sum of the weights up to the current bar."""
        return (
            _geometric_sum(self.decay, col("position")) if self.adjusted else lit(1.0)
        )

    def total_of_squares(self) -> Column:
        """Return the sum of the squared weights up to the current bar."""
        squared_decay = self.decay**2
        num_bars = col("position")
        if self.adjusted:
            return _geometric_sum(squared_decay, num_bars)
        return self.newest**2 * _geometric_sum(squared_decay, num_bars - 1) + F.pow(
            squared_decay, num_bars - 1
        )


def with_ewm_stats(
    df: DataFrame,
    means: Mapping[str, EwmWeighting] | None = None,
    deviations: Mapping[str, EwmWeighting] | None = None,
) -> DataFrame:
    """Add exponentially weighted means and bias-corrected standard deviations of the close.

    ``means`` and ``deviations`` map output column names to weightings. The running sums
    (``<name>_lead``, ``<name>_squares``) hold deviations from the mean rather than price levels.
    This avoids catastrophic cancellation, and a constant series yields exactly its price and 0.
    """
    means, deviations = means or {}, deviations or {}
    change = price_change()
    offset_specs = {
        f"{name}_lead": ((weights.total() - weights.newest) * change, weights.decay)
        for name, weights in {**means, **deviations}.items()
    }
    df = with_decayed_sums(df, offset_specs)
    stat_columns = {
        name: col("close") - col(f"{name}_lead") / weights.total()
        for name, weights in means.items()
    }
    squared_deviation_specs = {}
    for name, weights in deviations.items():
        offset = col(f"{name}_lead")
        total_weight = weights.total()
        # West's (1979) update of a weighted sum of squared deviations.
        term = ratio_or_zero(
            weights.newest * offset * offset,
            total_weight * (total_weight - weights.newest),
        )
        squared_deviation_specs[f"{name}_squares"] = (term, weights.decay)
        bias_correction = try_divide(
            total_weight, total_weight * total_weight - weights.total_of_squares()
        )
        stat_columns[name] = when(
            col("position") > 1, sqrt(col(f"{name}_squares") * bias_correction)
        )
    if squared_deviation_specs:
        df = with_decayed_sums(df, squared_deviation_specs)
    return df.withColumns(stat_columns)


def macd_ewm_weightings(
    name: str, adjusted: bool, fast_span: int = 12, slow_span: int = 26
) -> dict[str, EwmWeighting]:
    """Return the fast and slow weightings that :func:`with_ewm_stats` needs for :func:`macd_line`."""
    return {
        f"{name}_fast": EwmWeighting(fast_span, adjusted),
        f"{name}_slow": EwmWeighting(slow_span, adjusted),
    }


def macd_line(name: str) -> Column:
    """Return the MACD line: the fast EMA minus the slow EMA."""
    return col(f"{name}_fast") - col(f"{name}_slow")


def with_wilder_rsi(df: DataFrame, period: int = 14) -> DataFrame:
    """Add ``avg_gain`` and ``avg_loss``, seeded at 0, and ``rsi``, null before bar ``period``."""
    change = price_change()
    zero = lit(0.0)
    decay = 1 - 1 / period
    average_specs = {
        "avg_gain": (greatest(change, zero) / period, decay),
        "avg_loss": (greatest(-change, zero) / period, decay),
    }
    avg_gain = col("avg_gain")
    avg_loss = col("avg_loss")
    rsi = when(avg_loss == 0, 100.0).otherwise(
        100 * try_divide(avg_gain, avg_gain + avg_loss)
    )
    smoothed_df = with_decayed_sums(df, average_specs)
    return smoothed_df.withColumn("rsi", when(col("position") >= period, rsi))


def _geometric_sum(ratio: float, num_terms: Column) -> Column:
    return (1 - F.pow(ratio, num_terms)) / (1 - ratio)
