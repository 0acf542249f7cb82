"""DuckDB SQL versions of the queries that evaluate saved models and logged predictions."""

from wickmill.operators.features import CORE19, FULL28
from wickmill.plans.features_sql import (
    FEATURES_CORE19_SERVING,
    FEATURES_FULL28_SERVING,
    FORWARD_LABELS,
)


def build_model_scores_sql(full28_sql: str, core19_sql: str) -> str:
    """Build SQL that scores feature rows with each valid model using recursive tree traversal."""
    return f"""
WITH RECURSIVE inputs AS MATERIALIZED (
  SELECT symbol, date, 'direction_7' AS model_name, {list(FULL28)} AS features,
         [{", ".join(FULL28)}] AS inputs
  FROM ({full28_sql})
  UNION ALL
  SELECT symbol, date, unnest(['direction_3', 'return_7']), {list(CORE19)}, [{", ".join(CORE19)}]
  FROM ({core19_sql})),
tree_nodes AS MATERIALIZED (
  SELECT symbol, model_name, features, base_score, unnest(nodes, recursive := true) FROM models),
visits AS (
  SELECT symbol, model_name, date, tree, node
  FROM inputs JOIN tree_nodes USING (symbol, model_name, features) WHERE node = 0
  UNION ALL
  SELECT symbol, model_name, date, tree,
         CASE WHEN inputs[list_position(features, feature)]::FLOAT::DOUBLE < threshold
              THEN left_node ELSE right_node END
  FROM visits JOIN tree_nodes USING (symbol, model_name, tree, node)
  JOIN inputs USING (symbol, model_name, date, features) WHERE leaf IS NULL),
margins AS (
  SELECT symbol, model_name, date, any_value(base_score) + sum(leaf) AS margin
  FROM visits JOIN tree_nodes USING (symbol, model_name, tree, node) GROUP BY ALL)
SELECT symbol, model_name, date,
       CASE WHEN model_name = 'return_7' THEN margin ELSE 1 / (1 + exp(-margin)) END AS score,
       CASE WHEN model_name <> 'return_7' THEN (score > 0.5)::INT END AS prediction
FROM margins
"""


HISTORY_SCORING = build_model_scores_sql(
    FEATURES_FULL28_SERVING, FEATURES_CORE19_SERVING
)

TOP_FEATURES = """
SELECT symbol, model_name,
       (row_number() OVER (PARTITION BY symbol, model_name ORDER BY split_count DESC, feature))::INT
           AS rank,
       feature, split_count
FROM (SELECT *, count(*) AS split_count
      FROM (SELECT symbol, model_name, unnest(nodes).feature AS feature FROM models)
      WHERE feature IS NOT NULL GROUP BY ALL)
QUALIFY rank <= 15
"""

CLASSIFICATION_REPORT = f"""
WITH pairs AS (
  SELECT logged.symbol, gain_7 AS actual, (prob_up > 0.5)::INT AS predicted
  FROM prediction_log AS logged ASOF JOIN ({FORWARD_LABELS}) AS bar
    ON logged.symbol = bar.symbol AND logged.ts::DATE >= bar.date
  WHERE isfinite(prob_up) AND return_7 IS NOT NULL),
classes AS (
  SELECT symbol, class::VARCHAR AS entry, count(*) FILTER (actual = predicted) AS hits,
         count(*) FILTER (actual = class) AS support,
         coalesce(hits / nullif(count(*) FILTER (predicted = class), 0), 0) AS p,
         coalesce(hits / nullif(support, 0), 0) AS r, coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
  FROM (SELECT *, unnest(list_distinct([actual, predicted])) AS class FROM pairs)
  GROUP BY symbol, class),
entries AS (
  SELECT symbol, entry, p, r, f, support FROM classes
  UNION ALL
  SELECT symbol, 'macro avg', avg(p), avg(r), avg(f), sum(support) FROM classes GROUP BY symbol
  UNION ALL
  SELECT symbol, 'weighted avg', weighted_avg(p, support), weighted_avg(r, support),
         weighted_avg(f, support), sum(support)
  FROM classes GROUP BY symbol)
SELECT symbol, entry, p AS "precision", r AS recall, f AS f1, support::BIGINT AS support, accuracy
FROM entries
JOIN (SELECT symbol, avg((actual = predicted)::INT) AS accuracy FROM pairs GROUP BY symbol)
USING (symbol)
"""

REGRESSION_REPORT = f"""
WITH tested AS (
  SELECT symbol, score - return_7 AS miss, return_7
  FROM ({HISTORY_SCORING}) JOIN ({FORWARD_LABELS}) USING (symbol, date)
  WHERE model_name = 'return_7' AND return_7 IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY date) * 5
          > count(*) OVER (PARTITION BY symbol) * 4)
SELECT symbol, count(*) AS test_rows, avg(abs(miss)) AS mae, avg(miss * miss) AS mse,
       CASE WHEN count(DISTINCT return_7) > 1 THEN 1 - mse / var_pop(return_7) END AS r2
FROM tested GROUP BY symbol
"""
