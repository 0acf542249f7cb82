"""Compare queries with their reference SQL, where available, on sample tables with edge cases."""

import importlib
from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.builders import INF, NAN
from tests.compare import assert_same_rows, run_duckdb_sql
from wickmill.plans.catalog import get_all_queries
from wickmill.plans.features_sql import FORWARD_LABELS
from wickmill.plans.performance_sql import TRADE_RECONCILIATION
from wickmill.schemas import TABLE_SCHEMAS

QUERIES = get_all_queries()

# Table name -> (columns that get null, non-finite and zero values, whether duplicates are allowed).
EDGE_CASE_SPECS = {
    "bars": (["close", "high"], True),
    "vendor_history": (["open"], False),
    "option_contracts": (["close_price"], True),
    "prediction_log": (["prob_up", "close"], True),
    "trade_log": (["entry_price"], False),
    "broker_orders": (["filled_avg_price"], True),
    "fills": (["price"], True),
    "positions": ([], True),
    "watchlist": ([], True),
}
QUANTILE_INPUTS = {
    "pnl_quantiles_approx": f"SELECT symbol, pnl FROM ({TRADE_RECONCILIATION})",
    "return_quantiles_approx": f"SELECT year(date), return_7 FROM ({FORWARD_LABELS})",
}


def get_reference_sql(query_name: str) -> str | None:
    return getattr(
        importlib.import_module(f"{QUERIES[query_name].__module__}_sql"),
        query_name.upper(),
        None,
    )


def inject_edge_cases(
    table: pa.Table, columns: list[str], allow_duplicates: bool
) -> pa.Table:
    """Inject edge-case values and, if allowed, duplicate one row to fill a third of the table."""
    rng = np.random.default_rng(0)
    table = table.group_by(table.column_names, use_threads=False).aggregate([])
    for column in columns:
        values = table[column]
        for edge_value in (None, NAN, INF, -INF, 0.0):
            values = pc.if_else(
                rng.random(len(table)) < 0.002, pa.scalar(edge_value, "double"), values
            )
        table = table.set_column(table.column_names.index(column), column, values)
    duplicate_indices = (
        [len(table) // 2] * (len(table) // 2) if allow_duplicates else []
    )
    return table.take(rng.permutation([*range(len(table)), *duplicate_indices]))


@pytest.fixture(scope="module")
def data_dir(data_root, tmp_path_factory) -> str:
    tables_dir = tmp_path_factory.mktemp("tables")
    for name in TABLE_SCHEMAS:
        # The reference SQL reweights all earlier closes for each bar, which is slow on long histories.
        date_filter = pc.field("date") >= date(2023, 6, 1) if name == "bars" else None
        table = pq.read_table(f"{data_root}/sf0.01/{name}.parquet", filters=date_filter)
        table = (
            inject_edge_cases(table, *EDGE_CASE_SPECS[name])
            if name in EDGE_CASE_SPECS
            else table
        )
        pq.write_table(table, tables_dir / f"{name}.parquet", write_statistics=False)
    return str(tables_dir)


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(spark, configure, data_dir, name):
    configure({"spark.sql.session.timeZone": "Pacific/Auckland"})
    assert_same_rows(
        QUERIES[name](spark, data_dir),
        run_duckdb_sql(data_dir, get_reference_sql(name)),
    )


@pytest.mark.parametrize("name", QUANTILE_INPUTS)
def test_approx_quantile_rank_error_is_within_one_percent(spark, data_dir, name):
    input_table = (
        run_duckdb_sql(data_dir, QUANTILE_INPUTS[name])
        .rename_columns(["key", "value"])
        .drop_null()
    )
    groups = {
        key: group.to_numpy()
        for key, group in input_table.to_pandas().groupby("key")["value"]
    }
    estimates = QUERIES[name](spark, data_dir).collect()
    assert len(estimates) == 5 * len(groups)
    for key, percentile, count, value in estimates:
        group = groups[key]
        assert count == len(group) and value in group
        assert (group < value).sum() <= (percentile + 1) / 100 * count + 1
        assert (group <= value).sum() >= (percentile - 1) / 100 * count - 1


def test_approx_distinct_contract_count_is_within_five_percent(spark, data_dir):
    sql = "SELECT underlying_symbol, count(*), count(DISTINCT id) FROM option_contracts GROUP BY 1"
    exact = sorted(zip(*run_duckdb_sql(data_dir, sql).to_pydict().values()))
    estimates = sorted(QUERIES["distinct_contracts_approx"](spark, data_dir).collect())
    assert [row[:2] for row in estimates] == [row[:2] for row in exact]
    assert [row[2] for row in estimates] == pytest.approx(
        [row[2] for row in exact], rel=0.05
    )
