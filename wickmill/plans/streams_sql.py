"""DuckDB SQL for the final results of the streaming jobs."""

from wickmill.operators.features import CORE19, FULL28
from wickmill.plans.features_sql import (
    FEATURES_FULL28_SERVING,
    build_serving_features_sql,
)
from wickmill.plans.imports_sql import (
    build_prediction_rows_sql,
    build_trade_log_rows_sql,
)
from wickmill.plans.models_sql import build_model_scores_sql
from wickmill.plans.performance_sql import EXACT_PNL, TRADE_RECONCILIATION
from wickmill.plans.shared_sql import VENDOR_ROWS, new_york_date
from wickmill.plans.trading_sql import (
    build_bracket_prices_sql,
    build_rsi_actions_sql,
    scored_bars,
)

STREAM_FEATURES = FEATURES_FULL28_SERVING
STREAM_RECONCILIATION = TRADE_RECONCILIATION

STREAM_BAR_INTAKE = f"""
WITH checked AS (
  SELECT *, valid AND coalesce(day > max(day) FILTER (valid) OVER earlier, true) AS is_new
  FROM ({VENDOR_ROWS})
  WINDOW earlier AS (PARTITION BY requested_symbol ORDER BY row_id
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT requested_symbol, count(*) FILTER (is_new) AS accepted,
       count(*) FILTER (valid AND NOT is_new) AS late, count(*) FILTER (NOT valid) AS invalid,
       arg_max(day, row_id) FILTER (is_new) AS last_date,
       arg_max(close, row_id) FILTER (is_new) AS last_close
FROM checked GROUP BY requested_symbol
"""

STREAM_SIGNALS = f"""
SELECT symbol, date, prob_up, action, entry_price, take_profit, stop_loss
FROM ({build_bracket_prices_sql(scored_bars("direction_7"))})
"""

_ACCEPTED_BAR_SCORES = f"""
SELECT *, score AS prob_up
FROM ({build_model_scores_sql("FROM served", build_serving_features_sql(CORE19, "accepted"))})
JOIN served USING (symbol, date) WHERE model_name = 'direction_7'
"""
STREAM_LATE_BARS = f"""
WITH judged AS MATERIALIZED (
  SELECT * REPLACE (CASE WHEN valid THEN day END AS date),
         CASE WHEN NOT valid THEN 'invalid'
              WHEN day < max(day) FILTER (valid) OVER so_far - 14 THEN 'late'
              WHEN row_id > min(row_id) OVER (PARTITION BY valid, symbol, day) THEN 'repeat'
              ELSE 'accepted' END AS status
  FROM ({VENDOR_ROWS}) WINDOW so_far AS (PARTITION BY requested_symbol ORDER BY row_id)),
accepted AS (SELECT * FROM judged WHERE status = 'accepted'),
served AS MATERIALIZED ({build_serving_features_sql(FULL28, "accepted")}),
signals AS (
  SELECT row_id, served.ema20, served.macd, served.obv, prob_up, action
  FROM accepted JOIN served USING (symbol, date)
  LEFT JOIN ({build_bracket_prices_sql(_ACCEPTED_BAR_SCORES)}) USING (symbol, date))
SELECT row_id, requested_symbol, status, date, ema20, macd, obv, prob_up, action
FROM judged LEFT JOIN signals USING (row_id)
"""

STREAM_OPEN_ORDERS = """
SELECT order_id,
       CASE WHEN ts IS NULL THEN 'unlogged' WHEN status IS NULL THEN 'unconfirmed'
            ELSE 'working' END AS reason,
       ts, symbol, qty, entry_price, update_id, updated_at, status
FROM trade_log FULL JOIN (
  SELECT * FROM broker_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY update_id DESC) = 1) USING (order_id)
WHERE reason <> 'working' OR status NOT IN ('filled', 'canceled', 'expired', 'rejected')
"""

STREAM_DORMANT_ORDERS = f"""
SELECT *, greatest(ts::DATE, {new_york_date("updated_at")}) AS last_heard
FROM ({STREAM_OPEN_ORDERS})
WHERE last_heard + 30 < greatest((SELECT max(ts)::DATE FROM trade_log),
                                 (SELECT {new_york_date("max(updated_at)")} FROM broker_orders))
"""

STREAM_RSI_SIGNALS = f"""
SELECT symbol, date, close, rsi, action FROM ({build_rsi_actions_sql("bars")}) WHERE action <> 'hold'
"""

STREAM_DAILY_PNL = f"""
SELECT symbol, ts::DATE AS day, count(*) AS trades, count(*) FILTER (pnl > 0) AS wins,
       sum({EXACT_PNL})::DOUBLE AS daily_pnl
FROM ({TRADE_RECONCILIATION}) GROUP BY symbol, day
"""

STREAM_DAILY_FILLS = f"""
SELECT {new_york_date("ts")} AS day, symbol, side, count(*) AS fill_count,
       coalesce(sum(qty) FILTER (isfinite(qty)), 0) AS total_qty,
       coalesce(sum(qty * price) FILTER (isfinite(qty) AND isfinite(price)), 0) AS notional,
       max(ts) AS last_ts
FROM fills GROUP BY day, symbol, side
"""

STREAM_OPTION_SNAPSHOTS = """
SELECT underlying_symbol, expiration_date, type, snapshot_ts, count(*) AS contracts,
       coalesce(sum(open_interest), 0)::BIGINT AS open_interest
FROM (SELECT DISTINCT * FROM option_contracts
      QUALIFY snapshot_ts = max(snapshot_ts) OVER (PARTITION BY underlying_symbol))
GROUP BY underlying_symbol, expiration_date, type, snapshot_ts
"""


def _build_tailed_lines_sql(versions_sql: str) -> str:
    return rf"""
WITH texts AS (
  SELECT path, version_id, regexp_extract(content, '(?s)^.*\n') AS content FROM {versions_sql}),
restarts AS (
  SELECT *, NOT coalesce(starts_with(content, lag(content) OVER in_turn), false) AS begins
  FROM texts WINDOW in_turn AS (PARTITION BY path ORDER BY version_id)),
generations AS MATERIALIZED (
  SELECT *, (sum(begins::INT) OVER (PARTITION BY path ORDER BY version_id))::INT AS generation
  FROM restarts),
loaded AS (
  SELECT * FROM ({build_prediction_rows_sql("generation, version_id,", "generations")})
  UNION ALL BY NAME
  SELECT * FROM ({build_trade_log_rows_sql("generation, version_id,", "generations")}))
SELECT path, generation, * EXCLUDE (path, generation) FROM loaded
QUALIFY row_number() OVER (PARTITION BY path, generation, line_no ORDER BY version_id) = 1
"""


STREAM_GROWING_LOGS = _build_tailed_lines_sql("file_versions")

_POLLED_FILE_VERSIONS = """
(SELECT path, visit AS version_id, arg_max(content, version_id) AS content
 FROM (SELECT *, (version_id - min(version_id) OVER ()) * 3
                 // (max(version_id) OVER () - min(version_id) OVER () + 1) AS visit
       FROM file_versions)
 GROUP BY path, visit)
"""
TAILED_LOG_FILES = f"""
SELECT * EXCLUDE (version_id) REPLACE (line_no::BIGINT AS line_no)
FROM ({_build_tailed_lines_sql(_POLLED_FILE_VERSIONS)})
"""
