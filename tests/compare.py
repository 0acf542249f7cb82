"""Helpers for comparing results regardless of row order."""

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from wickmill.schemas import TABLE_SCHEMAS


def run_duckdb_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the standard tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that column names, types and rows match, comparing doubles within a tolerance."""
    actual, expected = (
        (data if isinstance(data, pa.Table) else data.toArrow()).flatten()
        for data in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    assert len(actual) == len(expected)
    assert [c.null_count for c in actual.columns] == [
        c.null_count for c in expected.columns
    ]
    pd.testing.assert_frame_equal(
        _to_sorted_pandas(actual),
        _to_sorted_pandas(expected),
        rtol=1e-11,
        atol=tolerance,
    )


def _get_column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, _normalize_type(field.type)) for field in table.schema]


def _normalize_type(data_type: pa.DataType) -> pa.DataType:
    return pa.timestamp("us", "UTC") if getattr(data_type, "tz", None) else data_type


def _to_sorted_pandas(table: pa.Table) -> pd.DataFrame:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [
        (f.name, "ascending")
        for f in fields_floats_last
        if not pa.types.is_nested(f.type)
    ]
    return (
        table.cast(pa.schema(_get_column_types(table))).sort_by(sort_keys).to_pandas()
    )
