"""DuckDB SQL for the log, order-state and option queries."""

from wickmill.plans.shared_sql import finite_or_null

LOG_APPEND = """
SELECT log_name, ts::DATE AS day, count(*) AS row_count, count(DISTINCT symbol) AS symbols,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT 'predictions' AS log_name, ts, symbol FROM prediction_log
      UNION ALL SELECT 'trades', ts, symbol FROM trade_log)
GROUP BY log_name, day
"""

ORDER_STATE_UPSERT = """
SELECT order_id, update_id, updated_at, status, filled_avg_price FROM broker_orders
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY update_id DESC) = 1
"""

OPTION_CONTRACTS_UPSERT = """
SELECT id, symbol, underlying_symbol, expiration_date, type, strike_price, tradable, open_interest,
       close_price, min(snapshot_ts) OVER (PARTITION BY id) AS first_seen, snapshot_ts AS last_seen,
       snapshot_ts = max(snapshot_ts) OVER (PARTITION BY underlying_symbol) AS listed
FROM option_contracts
QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot_ts DESC) = 1
"""

OPTION_CONTRACT_COUNTS = """
SELECT underlying_symbol, snapshot_ts, count(*) AS row_count, count(DISTINCT id) AS contracts,
       count(DISTINCT id) FILTER (open_interest IS NULL) AS without_open_interest,
       count(DISTINCT id) FILTER (close_price IS NULL OR isnan(close_price)) AS without_close_price
FROM option_contracts GROUP BY underlying_symbol, snapshot_ts
"""

OPTION_SNAPSHOT_CHANGES = """
WITH snapshots AS (
  SELECT underlying_symbol, snapshot_ts, list(DISTINCT id) AS ids,
         list(DISTINCT (id, status, tradable, open_interest, close_price)::VARCHAR) AS quotes
  FROM option_contracts GROUP BY underlying_symbol, snapshot_ts),
compared AS (
  SELECT *, lag(snapshot_ts) OVER w AS previous_ts, lag(len(ids), 1, 0) OVER w AS previous_size,
         len(list_intersect(ids, lag(ids, 1, []) OVER w)) AS in_both,
         len(list_intersect(quotes, lag(quotes, 1, []) OVER w)) AS unchanged
  FROM snapshots WINDOW w AS (PARTITION BY underlying_symbol ORDER BY snapshot_ts))
SELECT underlying_symbol, snapshot_ts, previous_ts, len(ids) - in_both AS added,
       previous_size - in_both AS removed, in_both - unchanged AS changed, unchanged
FROM compared
"""

LOG_FILES_EXPORT = f"""
SELECT 'predictions' AS log_name, strftime(ts, '%Y-%m-%d %H:%M:%S') AS date_time,
       nullif(symbol, '') AS symbol, printf('%.6f', {finite_or_null("prob_up")}) AS prob_up,
       {finite_or_null("close")} AS close, nullif(mode, '') AS mode
FROM prediction_log
UNION ALL BY NAME
SELECT 'trades' AS log_name, strftime(ts, '%Y-%m-%d %H:%M:%S') AS date_time,
       nullif(symbol, '') AS symbol, {finite_or_null("prob_up")} AS prediction, qty,
       {finite_or_null("entry_price")} AS price, {finite_or_null("stop_loss")} AS stop_loss,
       {finite_or_null("take_profit")} AS take_profit, nullif(order_id, '') AS order_id
FROM trade_log
"""


def _build_nearest_contract_sql(option_type: str) -> str:
    return f"""
SELECT order_id, id AS {option_type}_id, {finite_or_null("close_price")} AS {option_type}_price
FROM known JOIN option_contracts USING (underlying_symbol, snapshot_ts)
WHERE type = '{option_type}' AND tradable AND expiration_date > ts::DATE
  AND isfinite(strike_price) AND isfinite(entry_price)
QUALIFY row_number() OVER (
  PARTITION BY order_id
  ORDER BY expiration_date, abs(strike_price - entry_price), strike_price, id) = 1
"""


OPTION_ARCHIVE_LOOKUP = f"""
WITH snapshots AS (
  SELECT underlying_symbol, snapshot_ts, count(DISTINCT id) AS contracts
  FROM option_contracts GROUP BY ALL),
known AS (
  SELECT * FROM trade_log
  ASOF LEFT JOIN snapshots ON symbol = underlying_symbol AND ts >= snapshot_ts)
SELECT order_id, ts, symbol, snapshot_ts, contracts, call_id, call_price, put_id, put_price
FROM known LEFT JOIN ({_build_nearest_contract_sql("call")}) USING (order_id)
LEFT JOIN ({_build_nearest_contract_sql("put")}) USING (order_id)
"""
