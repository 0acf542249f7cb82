"""Technical indicator queries over each symbol's usable bars."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from wickmill.operators import indicators, smoothing
from wickmill.operators.bars import BAR_KEY, get_usable_bars
from wickmill.operators.series import running_total, with_sequence_columns
from wickmill.operators.signals import market_screen
from wickmill.operators.smoothing import EwmWeighting
from wickmill.sources.tables import read_table


def latest_market_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag symbols that are oversold or overbought on their latest bar."""
    return market_screen(get_usable_bars(read_table(spark, data_dir, "bars")))


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute closing price changes over 1, 3, 5 and 10 bars."""
    return _select_indicators(
        _read_bar_series(spark, data_dir),
        change=col("close") - col("previous_close"),
        daily_return=indicators.daily_return(),
        roc=indicators.rate_of_change(),
        momentum_3=indicators.momentum(3),
        momentum_10=indicators.momentum(10),
        trend=indicators.momentum(5),
    )


def lagged_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 1- to 5-bar returns, lagged to use only data available before each bar opens."""
    return _select_indicators(
        _read_bar_series(spark, data_dir), **indicators.lagged_returns()
    )


def rolling_price_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the close's 5-bar mean and standard deviation, 20-bar SMA and Bollinger width."""
    return _select_indicators(
        _read_bar_series(spark, data_dir),
        sma20=indicators.moving_average(20),
        rolling_mean=indicators.moving_average(5),
        rolling_std=indicators.moving_stddev(5),
        bb_width=indicators.bollinger_width(),
    )


def return_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar rolling standard deviation of daily returns."""
    return _select_indicators(
        _read_bar_series(spark, data_dir), volatility=indicators.return_volatility()
    )


def exponential_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the recursive and adjusted span-20 exponential moving averages of the close."""
    weightings = {
        "ema": EwmWeighting(20),
        "ema_adjusted": EwmWeighting(20, adjusted=True),
    }
    return smoothing.with_ewm_stats(
        _read_bar_series(spark, data_dir), weightings
    ).select(*BAR_KEY, *weightings)


def macd_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MACD line from recursive EMAs (training) and adjusted EMAs (serving)."""
    weightings = smoothing.macd_ewm_weightings(
        "recursive", False
    ) | smoothing.macd_ewm_weightings("adjusted", True)
    return _select_indicators(
        smoothing.with_ewm_stats(_read_bar_series(spark, data_dir), weightings),
        macd=smoothing.macd_line("recursive"),
        macd_adjusted=smoothing.macd_line("adjusted"),
    )


def exponential_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the span-10 exponentially weighted standard deviation of the close.

    Training uses the adjusted variant and serving uses the recursive variant.
    """
    weightings = {
        "volatility_adjusted": EwmWeighting(10, adjusted=True),
        "volatility_recursive": EwmWeighting(10),
    }
    smoothed = smoothing.with_ewm_stats(
        _read_bar_series(spark, data_dir), deviations=weightings
    )
    return smoothed.select(*BAR_KEY, *weightings)


def rsi_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar rolling RSI from price changes (training) and returns (serving)."""
    return _select_indicators(
        _read_bar_series(spark, data_dir),
        rsi=indicators.relative_strength(indicators.price_change()),
        rsi_returns=indicators.relative_strength(
            indicators.daily_return(), when_flat=0.0
        ),
    )


def rsi_wilder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Wilder's RSI from gains and losses smoothed over the full history."""
    smoothed = smoothing.with_wilder_rsi(_read_bar_series(spark, data_dir))
    return smoothed.select(*BAR_KEY, "avg_gain", "avg_loss", "rsi")


def average_true_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the true range and the 14-bar average range with and without overnight gaps."""
    return _select_indicators(
        _read_bar_series(spark, data_dir),
        true_range=indicators.true_range(),
        atr=indicators.average_range(),
        atr_range=indicators.average_range(with_gaps=False),
    )


def stochastic_oscillator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar lowest low and highest high, and the stochastic %K and %D lines."""
    extreme_cols = indicators.price_extremes()
    stochastic_cols = indicators.stochastic_lines()
    series = (
        _read_bar_series(spark, data_dir)
        .withColumns(extreme_cols)
        .withColumns(stochastic_cols)
    )
    return series.select(*BAR_KEY, *extreme_cols, *stochastic_cols)


def on_balance_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute on-balance volume (OBV), the running total of signed volume.

    When the close is unchanged, the bar's volume is ignored (training) or subtracted (serving).
    """
    series = _read_bar_series(spark, data_dir)
    return _select_indicators(
        series,
        obv=running_total(series, "obv", indicators.signed_volume()),
        obv_signed=running_total(
            series, "obv", indicators.signed_volume(ties_subtract=True)
        ),
    )


def volume_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bar-over-bar volume change, volume relative to its 20-bar mean, and log volume."""
    return _select_indicators(
        _read_bar_series(spark, data_dir),
        volume_change=indicators.volume_change(),
        rvol=indicators.relative_volume(),
        log_volume=indicators.log_volume(),
    )


def candle_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's price ratios and candlestick body and wick sizes."""
    return _select_indicators(
        get_usable_bars(read_table(spark, data_dir, "bars")),
        **indicators.candle_shape()
    )


def _read_bar_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_sequence_columns(get_usable_bars(read_table(spark, data_dir, "bars")))


def _select_indicators(series: DataFrame, **columns: Column) -> DataFrame:
    return series.select(
        *BAR_KEY, *(column.alias(name) for name, column in columns.items())
    )
