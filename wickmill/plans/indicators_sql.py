"""DuckDB SQL versions of the technical indicator queries.

Exponentially weighted statistics are computed by brute force over an expanding window of each
symbol's closing prices.
"""

from wickmill.plans.shared_sql import USABLE_BAR_PREDICATE


def _build_ewm_weights_sql(span: int, adjusted: bool) -> str:
    decay = f"({span - 1}e0 / {span + 1})"
    coefficient = "1" if adjusted else f"CASE WHEN i = 1 THEN 1 ELSE 1 - {decay} END"
    return f"list_transform(closes, lambda x, i: {coefficient} * pow({decay}, n - i))"


def _build_ewm_mean_sql(span: int, adjusted: bool) -> str:
    weights = _build_ewm_weights_sql(span, adjusted)
    return f"(list_dot_product(closes, {weights}) / list_sum({weights}))"


def _build_ewm_std_sql(weights: str, mean: str) -> str:
    sum_of_squares = f"list_dot_product({weights}, list_transform(closes, lambda x: pow(x - {mean}, 2)))"
    weight_sum = f"list_sum({weights})"
    denominator = f"(pow({weight_sum}, 2) - list_dot_product({weights}, {weights}))"
    return f"CASE WHEN n > 1 THEN sqrt({sum_of_squares} * {weight_sum} / {denominator}) END"


def _build_rolling_agg_sql(window_size: int, agg_func: str, expr: str) -> str:
    frame = f"(w ROWS {window_size - 1} PRECEDING)"
    is_full_window = f"count({expr}) OVER {frame} = {window_size}"
    return f"CASE WHEN {is_full_window} THEN {agg_func}({expr}) OVER {frame} END"


def _build_wilder_average_sql(change_expr: str) -> str:
    return f"list_reduce(list(greatest({change_expr}, 0)) OVER w, lambda a, x: a * 13 / 14 + x / 14)"


def build_indicators_sql(bars: str = "bars") -> str:
    """Build SQL that computes all indicators for each usable bar in a table or subquery.

    Column ``n`` is the bar's row number within its symbol, ordered by date.
    """
    lagged_return_cols = ", ".join(
        f"previous / nullif(lag(close, {i + 1}) OVER w, 0) - 1 AS return_lag_{i}"
        for i in range(1, 6)
    )
    return f"""
WITH usable AS (
  SELECT DISTINCT symbol, date, open, high, low, close, volume FROM {bars} WHERE {USABLE_BAR_PREDICATE}),
steps AS (
  SELECT *, row_number() OVER w AS n, lag(close) OVER w AS previous, list(close) OVER w AS closes,
         {_build_rolling_agg_sql(14, "min", "low")} AS lowest_low, {_build_rolling_agg_sql(14, "max", "high")} AS highest_high
  FROM usable WINDOW w AS (PARTITION BY symbol ORDER BY date)),
moves AS (
  SELECT *, close - previous AS change, coalesce(close - previous, 0) AS move,
         close / nullif(previous, 0) - 1 AS daily_return,
         greatest(high - low, abs(high - previous), abs(low - previous)) AS true_range,
         100 * (close - lowest_low) / nullif(highest_high - lowest_low, 0) AS stoch_k,
         {_build_ewm_weights_sql(10, True)} AS adjusted_weights, {_build_ewm_mean_sql(10, True)} AS adjusted_mean,
         {_build_ewm_weights_sql(10, False)} AS recursive_weights, {_build_ewm_mean_sql(10, False)} AS recursive_mean
  FROM steps)
SELECT * EXCLUDE (closes, adjusted_weights, recursive_weights), {lagged_return_cols},
       close / nullif(lag(close, 5) OVER w, 0) - 1 AS roc,
       close - lag(close, 3) OVER w AS momentum_3,
       close - lag(close, 10) OVER w AS momentum_10,
       {_build_rolling_agg_sql(5, "sum", "change")} AS trend,
       {_build_rolling_agg_sql(20, "avg", "close")} AS sma20,
       {_build_rolling_agg_sql(5, "avg", "close")} AS rolling_mean,
       {_build_rolling_agg_sql(5, "stddev_samp", "close")} AS rolling_std,
       4 * {_build_rolling_agg_sql(20, "stddev_samp", "close")} AS bb_width,
       {_build_rolling_agg_sql(14, "stddev_samp", "daily_return")} AS return_volatility,
       {_build_ewm_mean_sql(20, False)} AS ema,
       {_build_ewm_mean_sql(20, True)} AS ema_adjusted,
       {_build_ewm_mean_sql(12, False)} - {_build_ewm_mean_sql(26, False)} AS macd,
       {_build_ewm_mean_sql(12, True)} - {_build_ewm_mean_sql(26, True)} AS macd_adjusted,
       {_build_ewm_std_sql("adjusted_weights", "adjusted_mean")} AS volatility_adjusted,
       {_build_ewm_std_sql("recursive_weights", "recursive_mean")} AS volatility_recursive,
       100 * {_build_rolling_agg_sql(14, "sum", "greatest(move, 0)")}
           / nullif({_build_rolling_agg_sql(14, "sum", "abs(move)")}, 0) AS rsi,
       {_build_rolling_agg_sql(14, "sum", "abs(daily_return)")} AS travel,
       CASE WHEN travel = 0 THEN 0
            ELSE 100 * {_build_rolling_agg_sql(14, "sum", "greatest(daily_return, 0)")} / travel END AS rsi_returns,
       {_build_wilder_average_sql("move")} AS avg_gain,
       {_build_wilder_average_sql("-move")} AS avg_loss,
       {_build_rolling_agg_sql(3, "avg", "stoch_k")} AS stoch_d,
       {_build_rolling_agg_sql(14, "avg", "true_range")} AS atr,
       {_build_rolling_agg_sql(14, "avg", "high - low")} AS atr_range,
       (sum(sign(move)::BIGINT * volume) OVER w)::BIGINT AS obv,
       (sum(CASE WHEN move > 0 THEN volume ELSE -volume END) OVER w)::BIGINT AS obv_signed,
       volume / nullif(lag(volume) OVER w, 0) - 1 AS volume_change,
       volume / nullif({_build_rolling_agg_sql(20, "avg", "volume")}, 0) AS rvol,
       CASE WHEN volume >= 0 THEN ln(greatest(volume, 1)) END AS log_volume,
       close / nullif(open, 0) AS close_open,
       high / nullif(low, 0) AS high_low,
       abs(close - open) AS body,
       high - greatest(close, open) AS upper_wick,
       least(close, open) - low AS lower_wick
FROM moves WINDOW w AS (PARTITION BY symbol ORDER BY date)
"""


def _select_indicators_sql(columns: str) -> str:
    return f"SELECT symbol, date, {columns} FROM ({build_indicators_sql()})"


SMOOTHED_RSI = """
CASE WHEN n < 14 THEN NULL WHEN avg_loss = 0 THEN 100
     ELSE 100 * avg_gain / (avg_gain + avg_loss) END
"""

PRICE_CHANGES = _select_indicators_sql(
    "change, daily_return, roc, momentum_3, momentum_10, trend"
)
LAGGED_RETURNS = _select_indicators_sql(
    "return_lag_1, return_lag_2, return_lag_3, return_lag_4, return_lag_5"
)
ROLLING_PRICE_STATISTICS = _select_indicators_sql(
    "sma20, rolling_mean, rolling_std, bb_width"
)
RETURN_VOLATILITY = _select_indicators_sql("return_volatility AS volatility")
EXPONENTIAL_AVERAGES = _select_indicators_sql("ema, ema_adjusted")
MACD_LINES = _select_indicators_sql("macd, macd_adjusted")
EXPONENTIAL_VOLATILITY = _select_indicators_sql(
    "volatility_adjusted, volatility_recursive"
)
RSI_ROLLING = _select_indicators_sql("rsi, rsi_returns")
RSI_WILDER = _select_indicators_sql(f"avg_gain, avg_loss, {SMOOTHED_RSI} AS rsi")
AVERAGE_TRUE_RANGE = _select_indicators_sql("true_range, atr, atr_range")
STOCHASTIC_OSCILLATOR = _select_indicators_sql(
    "lowest_low, highest_high, stoch_k, stoch_d"
)
ON_BALANCE_VOLUME = _select_indicators_sql("obv, obv_signed")
VOLUME_INDICATORS = _select_indicators_sql("volume_change, rvol, log_volume")
CANDLE_SHAPES = _select_indicators_sql(
    "close_open, high_low, body, upper_wick, lower_wick"
)

LATEST_MARKET_SCREEN = f"""
SELECT symbol, date, close, sma20, rsi,
       CASE WHEN rsi < 30 THEN 'oversold' WHEN rsi > 70 THEN 'overbought'
            WHEN rsi IS NOT NULL THEN 'neutral' END AS zone
FROM ({build_indicators_sql()})
QUALIFY date = max(date) OVER (PARTITION BY symbol)
"""
