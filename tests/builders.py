"""Test data builders. All symbols, prices, accounts and order ids are synthetic."""

import os
from collections.abc import Iterable, Sequence
from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wickmill.learning.scoring import MODEL_FEATURES
from wickmill.schemas import TABLE_SCHEMAS

NAN, INF = float("nan"), float("inf")


def day(index: int) -> date:
    """Return the date of the bar at the given index."""
    return date(2020, 1, 1) + timedelta(int(index))


def arrow(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table from dicts or tuples of leading column values.

    ``schema`` is a DDL string or the name of a standard table.
    """
    struct = StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(struct))


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple] = ()
) -> DataFrame:
    """Create a DataFrame from a schema and rows as accepted by :func:`arrow`."""
    return spark.createDataFrame(arrow(schema, rows), TABLE_SCHEMAS.get(schema, schema))


def write_parquet_table(path: Path, schema: str, rows: Iterable[dict | tuple]) -> None:
    """Write a Parquet file from a schema and rows as accepted by :func:`arrow`."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow(schema, rows), path)


def records(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted by those columns."""
    table = rows.select(*columns).toArrow()
    sorted_table = table.sort_by([(name, "ascending") for name in table.column_names])
    return list(zip(*sorted_table.to_pydict().values()))


def collect_sorted_by_date(rows: DataFrame, column: str) -> list:
    """Collect the values of a column in date order."""
    return [value for _, value in records(rows, "date", column)]


def read_part_files(folder: str | Path) -> str:
    """Return the concatenated text of all part files under a directory."""
    return "".join(part.read_text() for part in sorted(Path(folder).rglob("part-*")))


def write_landing_files(landing_dir: str, files: dict[str, str]) -> None:
    """Create or overwrite files under a landing directory."""
    for name, content in files.items():
        path = Path(landing_dir, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode())


def corrupt_files_keeping_metadata(files: Iterable[Path]) -> None:
    """Corrupt files while preserving their size and timestamps, so tests can detect re-reads."""
    files = list(files)
    assert files
    for path in files:
        original_stat = path.stat()
        path.write_bytes(b"?" * original_stat.st_size)
        os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def make_bars(
    symbol: str, closes: Sequence[float], volumes: Sequence[int] = ()
) -> list[dict]:
    """Build consecutive daily bars whose OHLC prices all equal the close."""
    return [
        {
            "symbol": symbol,
            "date": day(index),
            **dict.fromkeys(("open", "high", "low", "close"), close),
            "volume": volumes[index] if volumes else 100,
        }
        for index, close in enumerate(closes)
    ]


def make_random_walk_bars(
    symbol: str, count: int, seed: int = 0, swing: float = 0.0
) -> list[dict]:
    """Build random-walk bars. ``swing`` is the amplitude of a 24-bar cycle a model can learn."""
    rng = np.random.default_rng(seed)
    cycle = swing * np.sin(np.arange(count) * 2 * np.pi / 24)
    closes = 50 * np.exp(np.cumsum(rng.normal(0, 0.01, count)) + cycle)
    bars = make_bars(symbol, closes.tolist(), rng.integers(100, 10_000, count).tolist())
    for bar in bars:
        bar["open"] *= 1 + rng.normal(0, 0.004)
        bar["high"] = max(bar["open"], bar["close"]) * (1 + rng.uniform(0, 0.01))
        bar["low"] = min(bar["open"], bar["close"]) * (1 - rng.uniform(0, 0.01))
    return bars


def make_stump_model(
    symbol: str, model_name: str, threshold: float, below: float, above: float
) -> dict:
    """Build a saved-model record for a decision stump on ``sma20``, with nodes out of order."""
    root = {"feature": "sma20", "threshold": threshold, "left_node": 7, "right_node": 3}
    return {
        "symbol": symbol,
        "model_name": model_name,
        "features": list(MODEL_FEATURES[model_name]),
        "base_score": 0.0,
        "nodes": [
            {"tree": 0, "node": 3, "leaf": above},
            {"tree": 0, "node": 0, **root},
            {"tree": 0, "node": 7, "leaf": below},
        ],
    }


def make_constant_model(symbol: str, model_name: str, margin: float) -> dict:
    """Build a saved-model record that always predicts the given margin."""
    return make_stump_model(symbol, model_name, 0.0, margin, margin)
