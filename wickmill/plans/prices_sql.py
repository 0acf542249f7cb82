"""DuckDB SQL for the price and watchlist queries."""

from wickmill.plans.shared_sql import VENDOR_ROWS, finite_or_null

WATCHLIST_SYMBOLS = "SELECT DISTINCT symbol FROM watchlist WHERE symbol IS NOT NULL"

_DOUBLE_COLUMNS = "COLUMNS('^(open|high|low|close|dividends|splits)$')"

HISTORY_REFRESH = f"""
WITH kept AS (
  SELECT row_id, symbol, fetched_at, day, volume,
         CASE WHEN NOT isnan({_DOUBLE_COLUMNS}) THEN {_DOUBLE_COLUMNS} END
  FROM ({VENDOR_ROWS}) WHERE lookback_days = 5479 AND symbol = requested_symbol),
good AS (
  SELECT * REPLACE (CASE WHEN count(dividends) OVER d = 0 THEN 0 ELSE dividends END AS dividends,
                    CASE WHEN count(splits) OVER d = 0 THEN 0 ELSE splits END AS splits)
  FROM kept WINDOW d AS (PARTITION BY symbol, fetched_at)
  QUALIFY count(day) OVER d = count(*) OVER d),
latest AS (SELECT * FROM good QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY symbol))
SELECT symbol, day AS date, timezone('America/New_York', day::TIMESTAMP) AS starts_at,
       open, high, low, close, volume, dividends, splits
FROM latest WHERE day BETWEEN fetched_at::DATE - 5479 AND fetched_at::DATE
QUALIFY row_id = max(row_id) OVER (PARTITION BY symbol, day)
"""

DOWNLOAD_REPORT = f"""
SELECT requested_symbol AS symbol, fetched_at, count(*) FILTER (own) AS row_count,
       count(*) FILTER (own AND day IS NULL) AS bad_dates,
       CASE WHEN row_count = 0 THEN 'empty' WHEN bad_dates > 0 THEN 'failed'
            ELSE 'good' END AS outcome
FROM (SELECT *, symbol = requested_symbol AS own FROM ({VENDOR_ROWS}))
GROUP BY requested_symbol, fetched_at
"""

BAR_VALIDATION = """
WITH counted AS (
  SELECT *, [open, high, low, close] AS prices, count(*) AS copies FROM bars GROUP BY ALL),
flagged AS (
  SELECT symbol, date, copies,
         len(list_filter(prices, lambda p: p IS NULL OR isnan(p))) > 0
             OR volume IS NULL AS missing_value,
         len(list_filter(prices, lambda p: isinf(p))) > 0 AS infinite_value,
         len(list_filter(prices, lambda p: isfinite(p) AND p <= 0)) > 0 AS nonpositive_price,
         coalesce(isfinite(high) AND isfinite(low) AND high < low, false) AS inverted_range,
         coalesce(volume <= 0, false) AS no_volume
  FROM counted)
SELECT *, missing_value OR infinite_value AS quarantined FROM flagged
WHERE copies > 1 OR quarantined OR nonpositive_price OR inverted_range OR no_volume
"""

BARS_UPSERT = f"""
WITH offered AS (
  SELECT symbol, day AS date, struct_pack(open, high, low, close, volume) AS bar
  FROM ({VENDOR_ROWS}) WHERE valid
  QUALIFY row_number() OVER (PARTITION BY symbol, day ORDER BY fetched_at DESC, row_id DESC) = 1),
kept AS (SELECT DISTINCT symbol, date, struct_pack(open, high, low, close, volume) AS bar FROM bars)
SELECT symbol, date, unnest(coalesce(offered.bar, kept.bar)),
       CASE WHEN kept.bar IS NULL THEN 'inserted'
            WHEN offered.bar IS NOT NULL AND offered.bar IS DISTINCT FROM kept.bar THEN 'updated'
            ELSE 'kept' END AS change
FROM offered FULL JOIN kept USING (symbol, date)
"""

ASSET_STATUS_CHECK = f"""
SELECT symbol, asset_id IS NOT NULL AS found, tradable, status, asset_class
FROM ({WATCHLIST_SYMBOLS}) LEFT JOIN assets USING (symbol)
"""

SYMBOL_COVERAGE = f"""
SELECT symbol, model_name, count(DISTINCT date) AS bar_days, max(date) AS last_date, trained_at,
       CASE WHEN bar_days = 0 THEN 'no_bars' WHEN trained_at IS NULL THEN 'no_model'
            ELSE 'covered' END AS status
FROM (SELECT symbol, unnest(['direction_7', 'direction_3', 'return_7']) AS model_name
      FROM ({WATCHLIST_SYMBOLS}))
LEFT JOIN models USING (symbol, model_name) LEFT JOIN bars USING (symbol)
GROUP BY symbol, model_name, trained_at
"""

WATCHLIST_LOOKBACK = f"""
SELECT DISTINCT symbol, date, {finite_or_null("open")} AS open, {finite_or_null("high")} AS high,
       {finite_or_null("low")} AS low, {finite_or_null("close")} AS close, volume,
       (SELECT max(date) FROM bars) - date <= 30 AS recent
FROM bars WHERE symbol IN ({WATCHLIST_SYMBOLS}) AND (SELECT max(date) FROM bars) - date <= 5479
"""
