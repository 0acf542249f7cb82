"""Fixed-lookback technical indicators, as columns over ``series.with_sequence_columns`` output.

Each indicator is null until its window is full and wherever it would divide by zero.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    log,
    stddev_samp,
    try_divide,
    when,
)

from wickmill.functions.numeric import relative_change
from wickmill.operators.series import all_non_null, lag_bars, rolling


def price_change() -> Column:
    """Return the close minus the previous close, or 0 on the first bar."""
    return coalesce(col("close") - col("previous_close"), lit(0.0))


def daily_return() -> Column:
    """Compute the one-bar return, as a fraction."""
    return relative_change("close", "previous_close")


def rate_of_change(period: int = 5) -> Column:
    """Compute the return over the last ``period`` bars, as a fraction."""
    return relative_change("close", lag_bars("close", period))


def momentum(period: int) -> Column:
    """Return the close minus the close ``period`` bars earlier (the sum of that many changes)."""
    return col("close") - lag_bars("close", period)


def lagged_returns(max_lag: int = 5) -> dict[str, Column]:
    """Build the ``return_lag_i`` columns: the ``i``-bar return ending on the previous bar."""
    return {
        f"return_lag_{lag}": relative_change(
            "previous_close", lag_bars("close", lag + 1)
        )
        for lag in range(1, max_lag + 1)
    }


def moving_average(period: int) -> Column:
    """Return the simple moving average of the last ``period`` closes."""
    return rolling(F.sum, "close", period) / period


def moving_stddev(period: int) -> Column:
    """Return the sample standard deviation of the last ``period`` closes."""
    return rolling(stddev_samp, "close", period)


def bollinger_width(period: int = 20, num_stddevs: float = 2) -> Column:
    """Return the distance between the upper and lower Bollinger bands, in price units."""
    return 2 * num_stddevs * moving_stddev(period)


def return_volatility(period: int = 14) -> Column:
    """Return the rolling sample standard deviation of daily returns, not annualised."""
    returns = daily_return()
    return when(all_non_null(returns, period), rolling(stddev_samp, returns, period))


def relative_strength(
    change: Column, period: int = 14, when_flat: float | None = None
) -> Column:
    """Return the RSI (0 to 100): gains as a share of total absolute price changes or returns."""
    abs_change = F.abs(change)
    gains = rolling(F.sum, greatest(change, lit(0.0)), period)
    rsi = 100 * try_divide(gains, rolling(F.sum, abs_change, period))
    return when(all_non_null(abs_change, period), coalesce(rsi, lit(when_flat)))


def bar_range() -> Column:
    """Return the high minus the low."""
    return col("high") - col("low")


def true_range() -> Column:
    """Return the bar's range, extended to include any gap from the previous close."""
    previous_close = col("previous_close")
    return greatest(
        bar_range(),
        F.abs(col("high") - previous_close),
        F.abs(col("low") - previous_close),
    )


def average_range(period: int = 14, with_gaps: bool = True) -> Column:
    """Return the simple moving average of true range, or of bar range if ``with_gaps`` is false."""
    return rolling(F.sum, true_range() if with_gaps else bar_range(), period) / period


def price_extremes(period: int = 14) -> dict[str, Column]:
    """Build the ``lowest_low`` and ``highest_high`` columns over the last ``period`` bars."""
    return {
        "lowest_low": rolling(F.min, "low", period),
        "highest_high": rolling(F.max, "high", period),
    }


def stochastic_lines(smoothing: int = 3) -> dict[str, Column]:
    """Build stochastic %K (``stoch_k``) from :func:`price_extremes`, and its SMA ``stoch_d``."""
    lowest = col("lowest_low")
    highest = col("highest_high")
    stoch_k = 100 * try_divide(col("close") - lowest, highest - lowest)
    stoch_d = when(
        all_non_null(stoch_k, smoothing), rolling(F.sum, stoch_k, smoothing) / smoothing
    )
    return {"stoch_k": stoch_k, "stoch_d": stoch_d}


def signed_volume(ties_subtract: bool = False) -> Column:
    """Return a bar's on-balance volume term: +volume if the close rose, -volume if it fell."""
    change, volume = price_change(), col("volume")
    tie_value = -volume if ties_subtract else lit(0)
    return when(change > 0, volume).when(change < 0, -volume).otherwise(tie_value)


def volume_change() -> Column:
    """Return the relative change in volume since the previous bar."""
    return relative_change("volume", lag_bars("volume"))


def relative_volume(period: int = 20) -> Column:
    """Return volume divided by its moving average, which includes the current bar."""
    return try_divide(
        "volume", rolling(F.sum, col("volume").cast("double"), period) / period
    )


def log_volume() -> Column:
    """Return the natural logarithm of volume: 0 for zero volume and null for negative volume."""
    return when(col("volume") == 0, 0.0).otherwise(log("volume"))


def candle_shape() -> dict[str, Column]:
    """Build the candlestick price ratios, body and wicks. These depend only on the current bar."""
    return {
        "close_open": try_divide("close", "open"),
        "high_low": try_divide("high", "low"),
        "body": F.abs(col("close") - col("open")),
        "upper_wick": col("high") - greatest("close", "open"),
        "lower_wick": least("close", "open") - col("low"),
    }
