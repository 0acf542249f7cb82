"""DuckDB SQL for the signal, forecast and order queries."""

from collections.abc import Callable, Sequence

from wickmill.operators.features import CORE19, FULL28
from wickmill.plans.features_sql import FEATURES_CORE19, FEATURES_FULL28
from wickmill.plans.indicators_sql import SMOOTHED_RSI, build_indicators_sql
from wickmill.plans.models_sql import HISTORY_SCORING, build_model_scores_sql
from wickmill.plans.prices_sql import WATCHLIST_SYMBOLS
from wickmill.plans.shared_sql import (
    USABLE_BAR_PREDICATE,
    cents,
    finite_or_null,
    scaled_cents,
)

_PRICE_BUFFER = (
    "CASE WHEN close < 5 THEN 0.005e0 WHEN close < 20 THEN 0.0025e0 ELSE 0.001e0 END"
)
_INCLUSIVE_SIGNAL = "CASE WHEN prob_up >= 0.55e0 THEN 'buy' WHEN prob_up <= 0.45e0 THEN 'short' ELSE 'hold' END"
_STRICT_SIGNAL = "CASE WHEN prob_up > 0.55e0 THEN 'buy' WHEN prob_up < 0.45e0 THEN 'short' ELSE 'hold' END"
_LOGGED_PREDICTIONS = (
    f"SELECT * REPLACE ({finite_or_null('prob_up')} AS prob_up) FROM prediction_log"
)
_DECISION_COLUMNS = "date, prob_up, action, entry_price, take_profit, stop_loss"


def build_bracket_prices_sql(
    scores_sql: str,
    action_expr: str = _INCLUSIVE_SIGNAL,
    buffer: str = _PRICE_BUFFER,
    round_fn: Callable = cents,
) -> str:
    """Build SQL that adds an action and bracket prices to rows with ``prob_up`` and ``close``."""
    return f"""
SELECT *,
       CASE action WHEN 'buy' THEN {round_fn("entry_price * 1.04e0")}
                   WHEN 'short' THEN {round_fn("entry_price * 0.96e0")} END AS take_profit,
       CASE action WHEN 'buy' THEN {round_fn("entry_price * 0.98e0")}
                   WHEN 'short'
                   THEN {round_fn("greatest(entry_price * 1.02e0, entry_price + 0.01e0)")}
       END AS stop_loss
FROM (SELECT *, {action_expr} AS action,
             CASE action WHEN 'buy' THEN {round_fn(f"close * (1 + {buffer})")}
                         WHEN 'short' THEN {round_fn(f"close * (1 - {buffer})")} END AS entry_price
      FROM ({scores_sql}))
"""


def scored_bars(model_name: str) -> str:
    """Build SQL joining a model type's scores to each bar's close and 14-bar sum of price moves."""
    return f"""
SELECT symbol, date, close, travel, score, score AS prob_up
FROM ({HISTORY_SCORING}) JOIN ({build_indicators_sql()}) USING (symbol, date)
WHERE model_name = '{model_name}'
"""


def build_rsi_actions_sql(bars_sql: str) -> str:
    """Build SQL that computes the RSI action for each usable bar in a table or subquery."""
    return f"""
SELECT *, CASE WHEN rsi < 30 AND NOT has_position THEN 'buy'
               WHEN rsi > 70 AND has_position THEN 'sell' ELSE 'hold' END AS action
FROM (SELECT symbol, date, close, {SMOOTHED_RSI} AS rsi,
             symbol IN (SELECT symbol FROM positions) AS has_position
      FROM ({build_indicators_sql(bars_sql)}))
"""


def _build_latest_per_symbol_sql(source_sql: str) -> str:
    return f"SELECT * FROM ({source_sql}) QUALIFY date = max(date) OVER (PARTITION BY symbol)"


def _build_watchlist_run_sql(
    model_name: str, feature_names: Sequence[str], scores_sql: str, select_list: str
) -> str:
    return f"""
SELECT symbol,
       CASE WHEN symbol NOT IN (SELECT symbol FROM bars) THEN 'no_bars'
            WHEN features IS NULL THEN 'no_model' WHEN features <> {list(feature_names)} THEN 'bad_model'
            WHEN date IS NULL THEN 'no_features' ELSE 'scored' END AS status,
       {select_list}
FROM ({WATCHLIST_SYMBOLS})
LEFT JOIN (SELECT symbol, features FROM models WHERE model_name = '{model_name}') USING (symbol)
LEFT JOIN ({_build_latest_per_symbol_sql(scores_sql)}) USING (symbol)
"""


_LAST_30_DAYS = f"""
(SELECT * FROM bars WHERE date >= (SELECT max(date) FROM bars WHERE {USABLE_BAR_PREDICATE}) - 30)
"""
RSI_ORDER_RUN = _build_latest_per_symbol_sql(build_rsi_actions_sql(_LAST_30_DAYS))

BUFFERED_ORDER_RUN = _build_watchlist_run_sql(
    "direction_7",
    FULL28,
    build_bracket_prices_sql(scored_bars("direction_7")),
    _DECISION_COLUMNS,
)

STRICT_ORDER_RUN = _build_watchlist_run_sql(
    "direction_3",
    CORE19,
    build_bracket_prices_sql(
        scored_bars("direction_3"), _STRICT_SIGNAL, "0", scaled_cents
    ),
    _DECISION_COLUMNS,
)

RETURN_FORECAST_RUN = _build_watchlist_run_sql(
    "return_7",
    CORE19,
    f"SELECT * FROM ({scored_bars('return_7')}) WHERE travel > 0",
    f"date, score AS predicted_return, {scaled_cents('score * 100')} AS predicted_pct",
)

PROBABILITY_SIGNALS = f"""
SELECT ts, symbol, prob_up, {_INCLUSIVE_SIGNAL} AS signal_inclusive, {_STRICT_SIGNAL} AS signal_strict
FROM ({_LOGGED_PREDICTIONS})
"""

SIGNAL_SKEW = f"""
WITH scores AS (
  SELECT * FROM ({HISTORY_SCORING})
  UNION ALL SELECT * FROM ({build_model_scores_sql(FEATURES_FULL28, FEATURES_CORE19)})),
pairs AS (
  SELECT symbol, model_name, list_sort(list({_INCLUSIVE_SIGNAL})) AS signals
  FROM (SELECT *, score AS prob_up FROM scores WHERE model_name <> 'return_7')
  GROUP BY symbol, model_name, date HAVING count(*) = 2)
SELECT symbol, model_name, count(*) AS scored_bars,
       count(*) FILTER (signals[1] <> signals[2]) AS changed,
       count(*) FILTER (signals = ['buy', 'short']) AS reversed
FROM pairs GROUP BY symbol, model_name
"""

_LOGGED_PRICE_BUFFER = (
    f"CASE WHEN mode = 'limit_buffer' THEN {_PRICE_BUFFER} ELSE 0 END"
)
BRACKET_ORDER_PRICING = f"""
SELECT ts, symbol, 3 AS qty, CASE action WHEN 'buy' THEN 'buy' ELSE 'sell' END AS side,
       'limit' AS order_type, 'gtc' AS time_in_force, 'bracket' AS order_class,
       entry_price AS limit_price, struct_pack(limit_price := take_profit) AS take_profit,
       struct_pack(stop_price := stop_loss) AS stop_loss
FROM ({build_bracket_prices_sql(_LOGGED_PREDICTIONS, buffer=_LOGGED_PRICE_BUFFER)})
WHERE action <> 'hold' AND isfinite(close) AND close > 0
"""

STRATEGY_BACKTEST = f"""
WITH RECURSIVE readings AS MATERIALIZED (
  SELECT symbol, date, high, low, close, {SMOOTHED_RSI} AS rsi FROM ({build_indicators_sql()})),
entries AS MATERIALIZED (
  SELECT 'bracket' AS strategy, symbol, date AS entry_date, action AS side, 3 AS qty, entry_price,
         take_profit, stop_loss
  FROM ({build_bracket_prices_sql(scored_bars("direction_7"))}) WHERE action <> 'hold'
  UNION ALL SELECT 'rsi', symbol, date, 'buy', 1, close, NULL, NULL FROM readings WHERE rsi < 30),
exits AS (
  SELECT strategy, symbol, entry_date,
         CASE WHEN strategy = 'rsi' AND rsi > 70 THEN 'signal'
              WHEN if(side = 'buy', low <= stop_loss, high >= stop_loss) THEN 'stop_loss'
              WHEN if(side = 'buy', high >= take_profit, low <= take_profit) THEN 'take_profit'
         END AS outcome,
         date AS exit_date,
         CASE outcome WHEN 'signal' THEN close WHEN 'stop_loss' THEN stop_loss
                      ELSE take_profit END AS exit_price
  FROM entries JOIN readings USING (symbol) WHERE date > entry_date AND outcome IS NOT NULL
  QUALIFY date = min(date) OVER (PARTITION BY strategy, symbol, entry_date)),
possible AS MATERIALIZED (FROM entries LEFT JOIN exits USING (strategy, symbol, entry_date)),
taken AS (
  SELECT strategy, symbol, min(entry_date) AS entry_date FROM possible GROUP BY ALL
  UNION ALL
  SELECT strategy, symbol, min(next.entry_date)
  FROM taken JOIN possible AS held USING (strategy, symbol, entry_date)
  JOIN possible AS next USING (strategy, symbol)
  WHERE next.entry_date >= held.exit_date GROUP BY ALL)
SELECT strategy, symbol, entry_date, side, qty, entry_price, coalesce(outcome, 'open') AS outcome,
       exit_date, exit_price, (exit_price - entry_price) * if(side = 'buy', qty, -qty) AS pnl
FROM taken JOIN possible USING (strategy, symbol, entry_date)
"""
