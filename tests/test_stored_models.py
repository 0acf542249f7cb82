"""Test that saving and scoring models avoids redundant work. All models and rows are synthetic."""

import math

import numpy as np
from pyspark.sql.functions import array, lit, struct
from pyspark.sql.types import StructType

from tests.builders import day, create_df, records
from wickmill.functions.shapes import conform_to_schema
from wickmill.learning.scoring import with_margins
from wickmill.schemas import TREE_NODES_TYPE
from wickmill.sources.scratch import materialize

EDGE_VALUES = [-math.inf, -3e38, -0.1, -0.0, 0.0, 1e-60, 0.1, 3e38, math.inf, math.nan]


def score_edge_values(spark):
    """Score each edge value with one decision stump per edge threshold (left leaf 0, right leaf 1)."""
    leaves = [(0, 1, None, None, None, None, 0.0), (0, 2, None, None, None, None, 1.0)]
    stumps = [
        ("A", str(n), ["x"], 0.0, [(0, 0, "x", threshold, 1, 2, None), *leaves])
        for n, threshold in enumerate(EDGE_VALUES)
    ]
    fields = (
        "symbol string, model_name string, features array<string>, base_score double"
    )
    models_df = materialize(
        spark.createDataFrame(stumps, f"{fields}, nodes {TREE_NODES_TYPE}")
    )
    inputs = [("A", day(n), value) for n, value in enumerate(EDGE_VALUES)]
    inputs = create_df(spark, "symbol string, date date, x double", inputs)
    return with_margins(inputs, models_df, ["x"], ["date"])


def test_stored_nodes_are_not_rebuilt_for_scoring(spark, capsys):
    score_edge_values(spark).explain()
    assert "transform(nodes" not in capsys.readouterr().out


def test_only_inputs_below_threshold_take_left_branch(spark):
    assert records(score_edge_values(spark), "model_name", "date", "margin") == [
        (str(model_index), day(n), 0.0 if float(np.float32(value)) < threshold else 1.0)
        for model_index, threshold in enumerate(EDGE_VALUES)
        for n, value in enumerate(EDGE_VALUES)
        if not math.isnan(value)
    ]


def test_conform_to_schema_matches_dataframe_to(spark):
    items = array(struct(lit(1).alias("a"), lit(2).alias("b")))
    df = spark.range(2).select(items.alias("items"), "id", lit(0).alias("spare"))
    for fields in ("a int, b int", "b int, a int", "a bigint"):
        schema = f"id bigint, items array<struct<{fields}>>"
        actual_df = conform_to_schema(df, schema)
        expected_df = df.to(StructType.fromDDL(schema))
        assert (actual_df.dtypes, actual_df.collect()) == (
            expected_df.dtypes,
            expected_df.collect(),
        )
