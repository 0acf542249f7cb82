"""DuckDB SQL reference implementations of the feature, label and split queries."""

from collections.abc import Mapping, Sequence

from wickmill.operators.features import BASE13, CORE19, FULL28, SKEWED_FEATURES
from wickmill.plans.indicators_sql import build_indicators_sql
from wickmill.plans.prices_sql import BARS_UPSERT
from wickmill.plans.shared_sql import USABLE_BAR_PREDICATE

# Maps each feature to its source indicator column where the two names differ.
_COMMON_FEATURE_SOURCES = {
    "ema20": "ema",
    "momentum": "momentum_3",
    "volatility": "rolling_std",
}
_TRAINING_FEATURE_SOURCES = {
    **_COMMON_FEATURE_SOURCES,
    "exp_volatility": "volatility_adjusted",
}
_SERVING_FEATURE_SOURCES = {
    **_COMMON_FEATURE_SOURCES,
    "rsi": "rsi_returns",
    "macd": "macd_adjusted",
    "atr": "atr_range",
    "obv": "obv_signed",
    "exp_volatility": "volatility_recursive",
}

_CLOSES = f"SELECT DISTINCT symbol, date, close FROM bars WHERE {USABLE_BAR_PREDICATE}"


def _build_features_sql(
    feature_names: Sequence[str],
    source_cols: Mapping[str, str],
    bars_table: str = "bars",
) -> str:
    select_list = ", ".join(
        f"{source_cols.get(name, name)}::DOUBLE AS {name}" for name in feature_names
    )
    subquery = f"SELECT symbol, date, close, {select_list} FROM ({build_indicators_sql(bars_table)})"
    return f"SELECT * FROM ({subquery}) WHERE COLUMNS(*) IS NOT NULL"


def build_serving_features_sql(feature_names: Sequence[str], bars_table: str) -> str:
    """Build SQL that computes serving features from a table or subquery, dropping rows with nulls."""
    return _build_features_sql(feature_names, _SERVING_FEATURE_SOURCES, bars_table)


FEATURES_BASE13 = _build_features_sql(BASE13, _TRAINING_FEATURE_SOURCES)
FEATURES_CORE19 = _build_features_sql(CORE19, _TRAINING_FEATURE_SOURCES)
FEATURES_FULL28 = _build_features_sql(FULL28, _TRAINING_FEATURE_SOURCES)
FEATURES_CORE19_SERVING = _build_features_sql(CORE19, _SERVING_FEATURE_SOURCES)
FEATURES_FULL28_SERVING = _build_features_sql(FULL28, _SERVING_FEATURE_SOURCES)
FEATURE_BACKFILL = _build_features_sql(
    FULL28, _TRAINING_FEATURE_SOURCES, f"({BARS_UPSERT})"
)

LATEST_FEATURES = f"""
WITH latest AS (
  SELECT * FROM ({FEATURES_FULL28_SERVING}) QUALIFY date = max(date) OVER (PARTITION BY symbol))
SELECT *, (SELECT count(*) FROM ({_CLOSES}) AS bar
           WHERE bar.symbol = latest.symbol AND bar.date > latest.date)::INT AS bars_behind
FROM latest
"""

TRAIN_SERVE_SKEW = f"""
WITH gaps AS (
  SELECT symbol, unnest({list(SKEWED_FEATURES)}) AS feature,
         unnest([{", ".join(f"served.{name} - trained.{name}" for name in SKEWED_FEATURES)}]) AS gap
  FROM ({FEATURES_FULL28}) AS trained
  JOIN ({FEATURES_FULL28_SERVING}) AS served USING (symbol, date))
SELECT symbol, feature, count(*) AS pairs, avg(gap) AS mean_gap, avg(abs(gap)) AS mean_abs_gap,
       max(abs(gap)) AS max_abs_gap
FROM gaps GROUP BY symbol, feature
"""

FORWARD_LABELS = f"""
WITH ahead AS (
  SELECT *, row_number() OVER w AS n, nullif(close, 0) AS base, lead(close, 3) OVER w AS in_3,
         lead(close, 7) OVER w AS in_7, arg_max(close, date) OVER (PARTITION BY symbol) AS final
  FROM ({_CLOSES}) WINDOW w AS (PARTITION BY symbol ORDER BY date))
SELECT symbol, date, coalesce(in_3 > close, false)::INT AS up_3,
       coalesce(in_3 / base - 1 > 0.01e0, false)::INT AS gain_3,
       coalesce(in_7 / base - 1 > 0.001e0, false)::INT AS gain_7,
       in_7 / base - 1 AS return_7,
       CASE WHEN n > 3 THEN coalesce(in_3, final) / base - 1 END AS return_3_padded
FROM ahead
"""

FEATURES_LINEAR4 = f"""
SELECT * FROM (
  SELECT symbol, date, daily_return, return_volatility AS volatility, momentum_10 AS momentum,
         log_volume, return_3_padded AS target
  FROM ({build_indicators_sql()}) JOIN ({FORWARD_LABELS}) USING (symbol, date))
WHERE COLUMNS(*) IS NOT NULL
"""

TIME_SPLIT = f"""
SELECT symbol, date, place::INT AS position,
       CASE WHEN place * 5 <= n * 4 THEN 'train' ELSE 'test' END AS split_80,
       CASE WHEN place * 4 <= n * 3 THEN 'train' ELSE 'test' END AS split_75
FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date) AS place,
             count(*) OVER (PARTITION BY symbol) AS n
      FROM ({_CLOSES}))
"""

CLASS_BALANCE = f"""
SELECT symbol, label_name, count(*) FILTER (up = 1) AS ups, count(*) FILTER (up = 0) AS downs,
       downs / nullif(ups, 0) AS pos_weight
FROM (SELECT symbol, unnest(['gain_3', 'gain_7']) AS label_name, unnest([gain_3, gain_7]) AS up
      FROM ({FORWARD_LABELS}))
GROUP BY symbol, label_name
"""
