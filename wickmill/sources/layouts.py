"""CSV source specifications: filename patterns, header layouts and column types."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, lower, substr, substring, when

from wickmill.functions.market_time import trading_day
from wickmill.functions.parsing import FILE_TIMESTAMP_PATTERN, parse_stamp
from wickmill.schemas import OHLCV_COLUMNS, OPTION_FIELDS, PRICE_COLUMNS
from wickmill.sources.archive import by_day, by_year

# Header lines, exactly as the upstream producers write them.
BAR_HEADER = "Date,Open,High,Low,Close,Volume,Dividends,Stock Splits"
OLD_BAR_HEADER = "Date,Open,High,Low,Close,Adj Close,Volume"
TRADE_LOG_HEADER = "DateTime,Symbol,Prediction,Qty,Price,StopLoss,TakeProfit,OrderID"
PREDICTION_HEADER = "DateTime,Symbol,ProbUp,Close,Mode"
RUN_PREDICTION_HEADER = "datetime,ticker,prob_up,close"
RESULT_HEADER = "Date,Symbol,Qty,Entry Price,Filled Price,Status,Profit/Loss"
OLD_RESULT_HEADER = (
    "Date,Symbol,Qty,Entry Price,Filled Price,Status,Profit/Loss ($),Return (%)"
)
FILL_HEADER = "symbol,qty,side,price,Date"
OLD_FILL_HEADER = "symbol,qty,side,price,transaction_time"
OPTION_HEADER = ",".join(OPTION_FIELDS)


@dataclass(frozen=True)
class DerivedColumn:
    """A column of the given SQL type that is computed from another value."""

    data_type: str = "string"
    compute: Callable[[Column], Column] = lambda value: value


@dataclass(frozen=True)
class CsvSourceSpec:
    """Specification for parsing the CSV files of one subfolder into a typed table.

    Attributes:
        folder: The subfolder of the landing folder.
        file_name: Filename regex; files that do not match are ignored.
        types: The columns parsed from CSV fields, with their SQL types.
        layouts: For each known header, the target column of each field.
        from_name: Columns derived from the first capture group of ``file_name``.
        absent: Default text for fields missing from a layout; empty if not specified.
        tidy: Cleanup functions applied to a field's text before type conversion.
        partitions: Columns derived from ``ts``.
        period: The time period by which the table is partitioned.
    """

    folder: str
    file_name: str
    types: Mapping[str, str]
    layouts: Mapping[str, tuple[str, ...]]
    from_name: Mapping[str, DerivedColumn] = field(default_factory=dict)
    absent: Mapping[str, str] = field(default_factory=dict)
    tidy: Mapping[str, Callable[[Column], Column]] = field(default_factory=dict)
    partitions: Mapping[str, DerivedColumn] = field(default_factory=dict)
    period: Callable[[], Column] = partial(by_year, "ts")

    def path_pattern(self) -> str:
        """Return the regex that a file's path, relative to the landing folder, must fully match."""
        return rf"\A{self.folder}/{self.file_name}\z"

    def schema(self) -> str:
        """Return the table's DDL schema: source path and line number, then the data columns."""
        types = {
            "path": "string",
            "line_no": "int",
            **{name: rule.data_type for name, rule in self.from_name.items()},
            **self.types,
            **{name: rule.data_type for name, rule in self.partitions.items()},
        }
        return ", ".join(f"{name} {data_type}" for name, data_type in types.items())

    def export_columns(self, header: str) -> list[Column]:
        """Return the table's columns, aliased and ordered to match ``header``."""
        aliases = header.split(",")
        return [
            col(name).alias(alias) for name, alias in zip(self.layouts[header], aliases)
        ]


def _normalize_status(status: Column) -> Column:
    """Normalize values like ``OrderStatus.FILLED`` to ``filled``, leaving others unchanged."""
    prefix = "OrderStatus."
    normalized = lower(substr(status, lit(len(prefix) + 1)))
    return when(status.startswith(prefix), normalized).otherwise(status)


BAR_FILES = CsvSourceSpec(
    folder="bars",
    file_name=r"([^/]+)_yearly\.csv",
    types={
        "date": "date",
        **dict.fromkeys(PRICE_COLUMNS, "double"),
        "volume": "bigint",
        **dict.fromkeys(("dividends", "splits", "adj_close"), "double"),
    },
    layouts={
        BAR_HEADER: ("date", *OHLCV_COLUMNS, "dividends", "splits"),
        OLD_BAR_HEADER: ("date", *PRICE_COLUMNS, "adj_close", "volume"),
    },
    from_name={"symbol": DerivedColumn()},
    absent={"dividends": "0", "splits": "0"},
    tidy={"date": lambda text: substring(text, 1, 10)},
    period=partial(by_year, "date"),
)

_TRADE_TYPES = {
    "ts": "timestamp_ntz",
    "symbol": "string",
    "prob_up": "double",
    "qty": "int",
    "entry_price": "double",
    "stop_loss": "double",
    "take_profit": "double",
    "order_id": "string",
}
TRADE_LOG_FILES = CsvSourceSpec(
    folder="trade_logs",
    file_name=r"([^/]+)\.csv",
    types=_TRADE_TYPES,
    layouts={TRADE_LOG_HEADER: tuple(_TRADE_TYPES)},
    from_name={"account": DerivedColumn()},
)

_PREDICTION_TYPES = {
    "ts": "timestamp_ntz",
    "symbol": "string",
    "prob_up": "double",
    "close": "double",
}
PREDICTION_FILES = CsvSourceSpec(
    folder="predictions",
    file_name=r"([^/]+)\.csv",
    types={**_PREDICTION_TYPES, "mode": "string"},
    layouts={
        PREDICTION_HEADER: (*_PREDICTION_TYPES, "mode"),
        RUN_PREDICTION_HEADER: tuple(_PREDICTION_TYPES),
    },
    from_name={"account": DerivedColumn()},
)

_RESULT_TYPES = {
    "ts": "timestamp_ntz",
    "symbol": "string",
    "qty": "double",
    "entry_price": "double",
    "filled_price": "double",
    "status": "string",
    "pnl": "double",
}
RESULT_FILES = CsvSourceSpec(
    folder="results",
    file_name=r"([^/]+)\.csv",
    types=_RESULT_TYPES,
    layouts=dict.fromkeys((RESULT_HEADER, OLD_RESULT_HEADER), tuple(_RESULT_TYPES)),
    from_name={"account": DerivedColumn()},
    tidy={"status": _normalize_status},
)

FILL_TYPES = {
    "symbol": "string",
    "qty": "double",
    "side": "string",
    "price": "double",
    "ts": "timestamp",
}
FILL_FILES = CsvSourceSpec(
    folder="fill_exports",
    file_name=r"([^/]*)\.csv",
    types=FILL_TYPES,
    layouts=dict.fromkeys((FILL_HEADER, OLD_FILL_HEADER), tuple(FILL_TYPES)),
    partitions={"day": DerivedColumn("date", trading_day)},
    period=partial(by_day, "day"),
)

OPTION_FILES = CsvSourceSpec(
    folder="option_files",
    file_name=rf"[^/]+_options_({FILE_TIMESTAMP_PATTERN})\.csv",
    types=OPTION_FIELDS,
    layouts={OPTION_HEADER: tuple(OPTION_FIELDS)},
    from_name={"snapshot_ts": DerivedColumn("timestamp_ntz", parse_stamp)},
    period=partial(by_day, "snapshot_ts"),
)

CSV_SOURCE_SPECS = {
    spec.folder: spec
    for spec in (
        BAR_FILES,
        TRADE_LOG_FILES,
        PREDICTION_FILES,
        RESULT_FILES,
        FILL_FILES,
        OPTION_FILES,
    )
}
