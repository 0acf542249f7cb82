"""Tests for the physical plan properties that scalability depends on."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from wickmill.plans.catalog import get_all_queries


@pytest.fixture
def plan_of(spark, configure, data_root, capsys):
    configure({"spark.sql.maxMetadataStringLength": "2000"})

    def explain(name: str) -> str:
        get_all_queries()[name](spark, f"{data_root}/sf0.001").explain()
        return re.sub(r"#\d+L?", "", capsys.readouterr().out)

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "features_full28_serving",
        "latest_features",
        "train_serve_skew",
        "latest_market_screen",
    ],
)
def test_features_avoid_python_udfs_and_shuffle_once_after_deduplication(plan_of, name):
    plan = plan_of(name)
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)
    assert shuffle_keys == ["symbol", "symbol, date"]
    assert plan.count("FileScan") == 1 and plan.count("Exchange") == 2
    assert "partial_first" in plan and "GreaterThan(close,-Infinity)" in plan
    assert not re.search("Python|Arrow|Pandas|Join", plan)


def test_unused_features_and_columns_are_pruned(plan_of):
    plan = plan_of("features_base13")
    assert (
        "exp_volatility" not in plan
        and "lowest_low" not in plan
        and "dividends" not in plan
    )


@pytest.mark.parametrize(
    "name",
    [
        "symbol_coverage",
        "watchlist_lookback",
        "pnl_density",
        "recent_fills",
        "history_scoring",
    ],
)
def test_no_broadcast_or_cartesian_join_when_auto_broadcast_is_disabled(
    plan_of, configure, name
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert not re.search("Broadcast|Cartesian", plan_of(name))


@pytest.mark.parametrize(
    "name, table, scans",
    [
        ("option_snapshot_changes", "option_contracts", 1),
        ("option_fetch_report", "landed_files", 1),
        ("bracket_outcomes", "bars", 1),
        ("realised_profit", "fills", 1),
    ],
)
def test_queries_avoid_redundant_table_scans(plan_of, monkeypatch, name, table, scans):
    def explain_and_init(writer, df):
        df.explain()
        original_init(writer, df)

    original_init = DataFrameWriter.__init__
    monkeypatch.setattr(DataFrameWriter, "__init__", explain_and_init)
    assert plan_of(name).count(f"/{table}.parquet") == scans
