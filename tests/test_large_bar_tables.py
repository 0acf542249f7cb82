"""Tests for bar tables that need more tasks than there are cores. All prices are synthetic."""

import pytest

from tests.builders import (
    records,
    make_stump_model,
    make_random_walk_bars,
    write_parquet_table,
)
from tests.test_scaling import plan
from wickmill.learning.scoring import MODEL_FEATURES
from wickmill.operators.bars import get_usable_bars
from wickmill.plans.catalog import get_all_queries
from wickmill.sources.tables import read_table

TASK_SIZE_PATCH_TARGET = "wickmill.operators.sizing.BAR_BYTES_PER_TASK"


@pytest.fixture
def market(tmp_path) -> str:
    """Write a two-symbol dataset with duplicate bars within and across files and return its path."""
    bars = make_random_walk_bars("A", 60, swing=0.2) + make_random_walk_bars(
        "B", 50, seed=1, swing=0.2
    )
    (tmp_path / "bars.parquet").mkdir()
    for file_idx, rows in enumerate([bars + bars[30:31] * 500, bars[::2], bars[::-3]]):
        write_parquet_table(tmp_path / f"bars.parquet/{file_idx}.parquet", "bars", rows)
    models = [make_stump_model("A", name, 49.0, 0.0, 1.0) for name in MODEL_FEATURES]
    write_parquet_table(tmp_path / "models.parquet", "models", models)
    write_parquet_table(tmp_path / "watchlist.parquet", "watchlist", [("A", "trading")])
    return str(tmp_path)


def test_large_bar_tables_are_deduplicated_only_after_explicit_repartition(
    spark, market, monkeypatch
):
    monkeypatch.setattr(TASK_SIZE_PATCH_TARGET, 1000)
    usable_df = get_usable_bars(read_table(spark, market, "bars"))
    scan_stage_plan = plan(usable_df).rpartition("Exchange")[2]
    assert "Aggregate" not in scan_stage_plan and "ENSURE_REQUIREMENTS" not in plan(
        usable_df
    )
    keys = records(usable_df, "symbol", "date")
    assert len(keys) == len(set(keys)) == 110


@pytest.mark.parametrize(
    "query",
    [
        "latest_features",
        "train_serve_skew",
        "features_core19",
        "features_core19_serving",
        "features_full28",
        "features_full28_serving",
        "regression_report",
    ],
)
def test_results_are_independent_of_partition_count(spark, market, monkeypatch, query):
    expected = sorted(get_all_queries()[query](spark, market).collect())
    monkeypatch.setattr(TASK_SIZE_PATCH_TARGET, 1000)
    assert (
        expected
        and sorted(get_all_queries()[query](spark, market).collect()) == expected
    )
