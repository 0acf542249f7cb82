"""DuckDB SQL for the reconciliation and dashboard queries."""

from wickmill.plans.shared_sql import (
    USABLE_BAR_PREDICATE,
    cents,
    finite_or_null,
    new_york_date,
)

_TIER_QUANTITY = (
    "CASE WHEN entry_price <= 5 THEN 5 WHEN entry_price <= 15 THEN 3 ELSE 2 END"
)
EXACT_PNL = "coalesce(pnl::DECIMAL(18, 2), 0)"

PNL = f"""
CASE WHEN status = 'filled' AND filled_price <> 0
     THEN {cents(finite_or_null("(filled_price - entry_price) * qty"))} END
"""

HEADLINE_FIGURES = f"""
count(*) AS trade_count, count(*) FILTER (pnl > 0) AS wins,
round_even(wins * 10000 / nullif(trade_count, 0), 0) / 100 AS win_rate,
coalesce(sum({EXACT_PNL}), 0)::DOUBLE AS total_profit,
coalesce(sum({EXACT_PNL} * {_TIER_QUANTITY}), 0)::DOUBLE AS scaled_total
"""

TRADE_RECONCILIATION = f"""
SELECT order_id, ts, symbol, qty::DOUBLE AS qty, entry_price,
       {finite_or_null("filled_avg_price")} AS filled_price,
       coalesce(status, 'Error: order not found') AS status, {PNL} AS pnl
FROM trade_log LEFT JOIN (
  SELECT * FROM broker_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY update_id DESC) = 1) USING (order_id)
"""

PERFORMANCE_DASHBOARD = f"""
WITH days AS (SELECT {new_york_date("ts")} AS day FROM fills)
SELECT {HEADLINE_FIGURES},
       (SELECT max(day) FROM days) AS fill_day,
       (SELECT count(*) FROM days WHERE day = (SELECT max(day) FROM days)) AS fill_count
FROM ({TRADE_RECONCILIATION})
"""

EQUITY_CURVE = f"""
SELECT day, trades, total::DOUBLE AS daily_pnl, (sum(total) OVER (ORDER BY day))::DOUBLE AS equity
FROM (SELECT ts::DATE AS day, count(*) AS trades, sum({EXACT_PNL}) AS total
      FROM ({TRADE_RECONCILIATION}) GROUP BY day)
"""

SYMBOL_PNL_RANKING = f"""
SELECT symbol, trades, total_pnl, row_number() OVER (ORDER BY total_pnl DESC, symbol) AS rank,
       scaled_pnl, row_number() OVER (ORDER BY scaled_pnl DESC, symbol) AS scaled_rank
FROM (SELECT symbol, count(*) AS trades, sum({EXACT_PNL})::DOUBLE AS total_pnl,
             sum({EXACT_PNL} * {_TIER_QUANTITY})::DOUBLE AS scaled_pnl
      FROM ({TRADE_RECONCILIATION}) GROUP BY symbol)
"""

WEEKDAY_PNL = f"""
SELECT weekday_no, weekday, count(pnl) AS priced_trades, avg(pnl) AS avg_pnl
FROM (VALUES (1, 'Monday'), (2, 'Tuesday'), (3, 'Wednesday'), (4, 'Thursday'), (5, 'Friday'))
     AS days(weekday_no, weekday)
LEFT JOIN ({TRADE_RECONCILIATION}) ON isodow(ts) = weekday_no
GROUP BY weekday_no, weekday
"""

PNL_HISTOGRAM = f"""
SELECT floor(amount - lowest)::BIGINT AS bin, (lowest + bin)::DOUBLE AS bin_start,
       count(*) AS trades, count(*) / any_value(n) AS density
FROM (SELECT {EXACT_PNL} AS amount, min(amount) OVER () AS lowest, count(*) OVER () AS n
      FROM ({TRADE_RECONCILIATION}) WHERE pnl IS NOT NULL)
GROUP BY bin, lowest
"""

PNL_DENSITY = f"""
WITH amounts AS (
  SELECT list(pnl) AS amounts, min(pnl) AS lowest, max(pnl) AS highest,
         stddev_samp(pnl) * pow(count(*), -0.2e0) AS h
  FROM ({TRADE_RECONCILIATION}) WHERE pnl IS NOT NULL),
grid AS (
  SELECT *, lowest + point * (highest - lowest) / 500 AS x
  FROM (SELECT *, unnest(range(500))::INT AS point FROM amounts WHERE lowest < highest))
SELECT point, x, list_avg(list_transform(amounts, lambda v: exp(-pow((x - v) / h, 2) / 2)))
                 / (h * sqrt(2 * pi())) AS density
FROM grid
"""

SCALED_TRADES = f"""
SELECT order_id, ts, symbol, entry_price, filled_price, qty, {_TIER_QUANTITY} AS tier_qty, pnl,
       pnl * tier_qty AS scaled_pnl
FROM ({TRADE_RECONCILIATION})
"""

RECENT_TRADES = f"""
SELECT row_number() OVER (ORDER BY ts DESC, symbol, order_id) AS rank,
       order_id, ts, symbol, status, pnl
FROM ({TRADE_RECONCILIATION})
"""

RECENT_FILLS = f"""
SELECT {new_york_date("ts")} AS day,
       row_number() OVER (PARTITION BY day ORDER BY ts DESC, symbol, side, qty, price) AS rank,
       symbol, qty, side, price, ts
FROM fills
"""

LATEST_DAY_FILLS = f"SELECT * FROM ({RECENT_FILLS}) QUALIFY day = max(day) OVER ()"

DAILY_ACTIVITY = f"""
WITH scored AS (
  SELECT symbol, ts::DATE AS day, count(*) AS scores,
         count(*) FILTER (isfinite(prob_up) AND (prob_up >= 0.55e0 OR prob_up <= 0.45e0)) AS signals
  FROM prediction_log GROUP BY ALL),
ordered AS (
  SELECT symbol, ts::DATE AS day, count(*) AS order_count,
         count(*) FILTER (status = 'filled') AS filled_orders
  FROM ({TRADE_RECONCILIATION}) GROUP BY ALL),
filled AS (
  SELECT symbol, {new_york_date("ts")} AS day, count(*) AS fill_count FROM fills GROUP BY ALL)
SELECT symbol, day, coalesce(scores, 0) AS scores, coalesce(signals, 0) AS signals,
       coalesce(order_count, 0) AS order_count, coalesce(filled_orders, 0) AS filled_orders,
       coalesce(fill_count, 0) AS fill_count
FROM scored FULL JOIN ordered USING (symbol, day) FULL JOIN filled USING (symbol, day)
"""

BRACKET_OUTCOMES = f"""
WITH filled AS (
  SELECT order_id, symbol, filled_price, pnl, qty, take_profit, stop_loss, day,
         greatest(take_profit, stop_loss) AS top, least(take_profit, stop_loss) AS bottom,
         CASE WHEN isfinite(take_profit) AND isfinite(stop_loss) AND take_profit <> stop_loss
              THEN if(take_profit > stop_loss, 'buy', 'short') END AS side
  FROM ({TRADE_RECONCILIATION})
  JOIN (SELECT order_id, take_profit, stop_loss FROM trade_log) USING (order_id)
  JOIN (SELECT order_id, {new_york_date("arg_max(updated_at, update_id)")} AS day
        FROM broker_orders GROUP BY order_id) USING (order_id)
  WHERE pnl IS NOT NULL),
exits AS (
  SELECT order_id, min(date) AS exit_date, arg_min(high >= top, date) AS up,
         arg_min(low <= bottom, date) AS down
  FROM filled JOIN bars USING (symbol)
  WHERE side IS NOT NULL AND {USABLE_BAR_PREDICATE} AND date > day AND (high >= top OR low <= bottom)
  GROUP BY order_id)
SELECT order_id, symbol, filled_price, pnl AS slippage, side,
       CASE WHEN side IS NULL THEN 'no_legs' WHEN exit_date IS NULL THEN 'open'
            WHEN up AND down THEN 'both'
            WHEN if(up, top, bottom) = take_profit THEN 'take_profit'
            ELSE 'stop_loss' END AS outcome,
       exit_date,
       CASE WHEN up <> down
            THEN (if(up, top, bottom) - filled_price) * qty * if(side = 'buy', 1, -1)
            END AS exit_pnl
FROM filled LEFT JOIN exits USING (order_id)
"""

REALISED_PROFIT = f"""
WITH lots AS MATERIALIZED (
  SELECT symbol, side = 'buy' AS bought, qty, price, {new_york_date("ts")} AS day,
         sum(qty) OVER (PARTITION BY symbol, side = 'buy' ORDER BY ts, price
                        ROWS UNBOUNDED PRECEDING) AS through
  FROM fills
  WHERE side IN ('buy', 'sell', 'sell_short')
    AND isfinite(qty) AND qty > 0 AND isfinite(price) AND price > 0),
pairs AS (
  SELECT b.symbol, greatest(b.day, s.day) AS day, s.price - b.price AS gain,
         least(b.through, s.through) - greatest(b.through - b.qty, s.through - s.qty) AS shares
  FROM lots b JOIN lots s USING (symbol) WHERE b.bought AND NOT s.bought AND shares > 0),
closed AS (
  SELECT symbol, day, sum(shares) AS shares, sum(shares * gain) AS profit FROM pairs GROUP BY ALL),
days AS (SELECT symbol, day, sum(if(bought, qty, -qty)) AS net FROM lots GROUP BY ALL)
SELECT symbol, day, coalesce(shares, 0) AS closed_qty, coalesce(profit, 0) AS realised_pnl,
       sum(coalesce(profit, 0)) OVER so_far AS cumulative_pnl, sum(net) OVER so_far AS position
FROM days LEFT JOIN closed USING (symbol, day)
WINDOW so_far AS (PARTITION BY symbol ORDER BY day)
"""

_CLOSES = f"SELECT DISTINCT symbol, date, close FROM bars WHERE {USABLE_BAR_PREDICATE}"

PREDICTION_CALIBRATION = f"""
WITH logged AS (
  SELECT DISTINCT symbol, ts, ts::DATE AS day, prob_up FROM prediction_log
  WHERE prob_up BETWEEN 0 AND 1),
ahead AS (
  SELECT symbol, date,
         lead(close, 7) OVER (PARTITION BY symbol ORDER BY date) / nullif(close, 0) - 1 AS change
  FROM ({_CLOSES})),
paired AS (
  SELECT prob_up, CASE WHEN day - date <= 5 THEN change END AS gain, (gain > 0.001e0)::INT AS up
  FROM logged ASOF LEFT JOIN ahead ON logged.symbol = ahead.symbol AND day > date)
SELECT least(floor(prob_up * 10), 9)::BIGINT AS band, count(*) AS scores, count(up) AS judged,
       avg(prob_up) FILTER (up IS NOT NULL) AS mean_prob_up, avg(up) AS gain_rate,
       avg(gain) AS mean_return, avg((prob_up - up) ** 2) AS brier
FROM paired GROUP BY band
"""

PRICE_DRAWDOWNS = f"""
WITH falls AS (
  SELECT *, max(close) OVER (PARTITION BY symbol ORDER BY date) AS peak
  FROM ({_CLOSES}) WHERE close > 0),
worst AS (
  SELECT symbol, peak AS top, 1 - close / peak AS drawdown,
         CASE WHEN close < peak THEN date END AS trough_date
  FROM falls QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY close / peak, date) = 1)
SELECT symbol, drawdown, max(date) FILTER (date < trough_date AND close = top) AS peak_date,
       trough_date, min(date) FILTER (date > trough_date AND close >= top) AS recovery_date
FROM worst JOIN falls USING (symbol) GROUP BY symbol, drawdown, trough_date
"""
