"""Scalability tests for broadcasts, shuffles, partition and file counts, and JVM model execution.

All prices and files are synthetic.
"""

import re
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, least, lit

from tests.builders import (
    day,
    create_df,
    records,
    make_stump_model,
    make_random_walk_bars,
    write_parquet_table,
)
from tests.test_changing_files import make_price_csv
from tests.test_retention import count_files
from wickmill.jobs import file_history
from wickmill.jobs.records import apply_option_snapshots, current_contracts
from wickmill.learning.scoring import MODEL_FEATURES
from wickmill.operators.salting import salted_join
from wickmill.plans.catalog import get_all_queries
from wickmill.sources.retention import RETENTION_SETTING
from wickmill.sources.stores import KeyedTable

NAMES = list("abcde")


@pytest.fixture
def written(monkeypatch):
    """Capture the DataFrames written during the test."""
    written_dfs = []
    original_init = DataFrameWriter.__init__

    def spy_init(writer, rows):
        written_dfs.append(rows)
        original_init(writer, rows)

    monkeypatch.setattr(DataFrameWriter, "__init__", spy_init)
    return written_dfs


@pytest.fixture
def plans_of(spark, tmp_path, written):
    """Return a function that runs a query on a small dataset and returns all its physical plans."""
    bars = make_random_walk_bars("A", 90, swing=0.2) + make_random_walk_bars(
        "B", 70, seed=1, swing=0.2
    )
    models = [make_stump_model("A", name, 49.0, 0.0, 1.0) for name in MODEL_FEATURES]
    for table, rows in {
        "bars": bars,
        "models": models,
        "watchlist": [("A", "trading")],
    }.items():
        write_parquet_table(tmp_path / f"{table}.parquet", table, rows)

    def get_plans(query_name: str) -> str:
        result_df = get_all_queries()[query_name](spark, str(tmp_path))
        return "".join(map(plan, [*written, result_df]))

    return get_plans


def plan(rows) -> str:
    return re.sub(r"#\d+L?", "", rows._jdf.queryExecution().executedPlan().toString())


def history(spark, num_rows: int):
    """Return features, noisy labels and a single-symbol DataFrame containing both.

    One feature has tied values and another is constant.
    """
    rng = np.random.default_rng(num_rows)
    features = rng.normal(size=(num_rows, 5)).astype(np.float32)
    features[:, 3], features[:, 4] = features[:, 3].round(), 1
    labels = (features[:, 0] + rng.normal(size=num_rows) > 0).astype(int)
    rows = [
        ("A", day(n), int(labels[n]), features[n].tolist())
        for n in reversed(range(num_rows))
    ]
    schema = "symbol string, date date, label int, inputs array<float>"
    return features, labels, create_df(spark, schema, rows)


def test_contract_ids_are_never_broadcast(spark, output, written):
    for hour in (9, 10):
        row = {
            "id": "c",
            "underlying_symbol": "A",
            "snapshot_ts": datetime(2025, 4, 1, hour),
        }
        apply_option_snapshots(create_df(spark, "option_contracts", [row]), output)
    contracts_df = current_contracts(spark, output)
    assert "BroadcastHashJoin [id]" not in "".join(map(plan, [*written, contracts_df]))
    assert records(contracts_df, "id", "listed") == [("c", True)]


def test_salted_join_replicates_only_hot_keys(spark, monkeypatch):
    def spy_join(left, right, *args):
        join_inputs.extend([left, right])
        return original_join(left, right, *args)

    skewed_df = spark.range(2000).select("id", least("id", lit(1000)).alias("key"))
    lookup_df = spark.range(1001).select(col("id").cast("int").alias("key"))
    join_inputs = []
    original_join = type(skewed_df).join
    monkeypatch.setattr(type(skewed_df), "join", spy_join)
    assert records(salted_join(skewed_df, lookup_df, ["key"], "id"), "id") == records(
        skewed_df, "id"
    )
    salted_df, replicated_df = join_inputs
    assert salted_df.where("key = 1000").select("_salt").distinct().count() == 4
    assert replicated_df.count() == 1004


def test_purged_cross_validation_avoids_per_fold_shuffle_and_arrow_udfs(plans_of):
    plans = plans_of("purged_cross_validation")
    assert not re.search(
        r"hashpartitioning\(symbol, fold, \d+\), REPARTITION|InArrow", plans
    )


def test_walk_forward_scoring_avoids_per_model_shuffle_and_arrow_udfs(plans_of):
    plans = plans_of("walk_forward_scoring")
    assert not re.search(
        r"hashpartitioning\(symbol, valid_from, \d+\), REPARTITION|InArrow", plans
    )


def test_boosted_three_bar_training_runs_in_jvm(plans_of):
    assert "InArrow" not in plans_of("boosted_three_bar_training")


def test_grid_search_scores_runs_in_jvm(plans_of):
    assert "InArrow" not in plans_of("grid_search_scores")


def test_versions_share_data_files_that_are_deleted_after_retention(spark, output):
    def store_batch(version_ids, hour):
        timestamp = datetime(2025, 3, 5) + timedelta(hours=hour)
        rows = [
            (n, f"bars/S{n % 100}_yearly.csv", timestamp, make_price_csv((0, 1)))
            for n in version_ids
        ]
        file_history.store_versions(create_df(spark, "file_versions", rows), output)

    def read_version_ids_on_disk():
        files = map(str, Path(output, "file_history/rows/writes").rglob("part-*"))
        return records(spark.read.parquet(*files), "version_id")

    store_batch(range(60), 0)
    assert count_files(output, "file_history/rows/writes") <= 8
    all_ids_df = spark.range(300).toDF("version_id")
    pre_expiry_df = file_history.read_version_rows(
        all_ids_df.where("version_id >= 40"), output
    )
    store_batch(range(100, 140), 1)
    store_batch([299], 200)
    retained_ids = [(n,) for n in (*range(40, 60), *range(100, 140), 299)]
    assert (
        records(file_history.read_version_rows(all_ids_df, output), "version_id")
        == retained_ids
    )
    assert pre_expiry_df.count() == 20
    spark.conf.set(RETENTION_SETTING, "0")
    try:
        store_batch([299], 200)
    finally:
        spark.conf.unset(RETENTION_SETTING)
    assert read_version_ids_on_disk() == retained_ids


def test_onward_upserts_overwrite_from_first_date_and_reads_use_broadcast_join(
    spark, output
):
    schema = "symbol string, date date, value int"
    key_columns = ["symbol", "date"]
    table = KeyedTable(spark, output, schema, key_columns, bulky=True, onward=True)
    table.upsert(
        create_df(spark, schema, [(s, day(n), 0) for s in "AB" for n in range(4)])
    )
    table.upsert(create_df(spark, schema, [("A", day(n), 1) for n in (1, 2, 3)]))
    table.upsert(create_df(spark, schema, [("A", day(2), 2)]))
    assert [row[2] for row in records(table.read(), *key_columns, "value")] == [
        0,
        1,
        2,
        0,
        0,
        0,
        0,
    ]
    assert "BroadcastHashJoin [symbol]," in plan(table.read())


@pytest.fixture
def symbol_tasks(plans_of, monkeypatch):
    """Return a function that lists the partition counts of a query's shuffles by symbol.

    The target bytes per task is lowered so that the small dataset needs many partitions.
    """
    monkeypatch.setattr("wickmill.operators.sizing.BAR_BYTES_PER_TASK", 500)
    pattern = r"hashpartitioning\(symbol, (\d+)\), REPARTITION_BY_NUM"
    return lambda query_name: [
        int(count) for count in re.findall(pattern, plans_of(query_name))
    ]


def test_latest_features_partitions_scale_with_input_size(symbol_tasks):
    assert min(symbol_tasks("latest_features")) > 8


def test_train_serve_skew_partitions_scale_with_input_size(symbol_tasks):
    assert min(symbol_tasks("train_serve_skew")) > 8


def test_features_core19_partitions_scale_with_input_size(symbol_tasks):
    assert min(symbol_tasks("features_core19")) > 8


def test_features_core19_serving_partitions_scale_with_input_size(symbol_tasks):
    assert min(symbol_tasks("features_core19_serving")) > 8


def test_features_full28_partitions_scale_with_input_size(symbol_tasks):
    assert min(symbol_tasks("features_full28")) > 8


def test_features_full28_serving_partitions_scale_with_input_size(symbol_tasks):
    assert min(symbol_tasks("features_full28_serving")) > 8


def test_streamed_features_are_written_once_per_batch(plans_of, written):
    plans_of("stream_features")
    assert sum("sma20" in df.columns for df in written) == 3


def test_regression_report_partitions_scale_with_input_size(symbol_tasks):
    assert min(symbol_tasks("regression_report")) > 8


def test_streamed_signals_are_scored_in_jvm_without_writing_features(plans_of, written):
    assert "InArrow" not in plans_of("stream_signals")
    assert not any("sma20" in df.columns for df in written)
