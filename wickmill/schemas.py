"""Schema definitions for the standard tables.

``timestamp`` is an absolute point in time; ``timestamp_ntz`` is the local wall-clock time of the
machine that wrote the row.
"""

PRICE_COLUMNS = ("open", "high", "low", "close")
OHLCV_COLUMNS = (*PRICE_COLUMNS, "volume")
OHLCV_FIELDS = "open double, high double, low double, close double, volume bigint"

BARS = f"symbol string, date date, {OHLCV_FIELDS}, dividends double, splits double, adj_close double"

VENDOR_HISTORY_SCHEMA = (
    "row_id bigint, requested_symbol string, fetched_at timestamp_ntz, lookback_days int, "
    f"symbol string, date string, {OHLCV_FIELDS}, dividends double, splits double"
)

# Option contract fields, in the order the broker sends them.
OPTION_FIELDS = {
    "id": "string",
    "symbol": "string",
    "name": "string",
    "status": "string",
    "tradable": "boolean",
    "expiration_date": "date",
    "root_symbol": "string",
    "underlying_symbol": "string",
    "underlying_asset_id": "string",
    "type": "string",
    "style": "string",
    "strike_price": "double",
    "multiplier": "int",
    "size": "int",
    "open_interest": "bigint",
    "open_interest_date": "date",
    "close_price": "double",
    "close_price_date": "date",
    "ppind": "boolean",
}

OPTION_CONTRACTS_SCHEMA = (
    ", ".join(f"{name} {data_type}" for name, data_type in OPTION_FIELDS.items())
    + ", snapshot_ts timestamp_ntz"
)

PREDICTION_LOG_SCHEMA = (
    "ts timestamp_ntz, symbol string, prob_up double, close double, mode string"
)

TRADE_LOG_SCHEMA = (
    "order_id string, ts timestamp_ntz, symbol string, prob_up double, qty int, "
    "entry_price double, stop_loss double, take_profit double"
)

ORDER_INTENTS_SCHEMA = (
    "order_id string, ts timestamp_ntz, symbol string, qty int, side string, order_type string, "
    "time_in_force string, order_class string, limit_price double, "
    "take_profit struct<limit_price: double>, stop_loss struct<stop_price: double>"
)

BROKER_ORDERS_SCHEMA = (
    "update_id bigint, order_id string, updated_at timestamp, status string, "
    "filled_avg_price double"
)

TRADE_RESULTS_SCHEMA = (
    "order_id string, ts timestamp_ntz, symbol string, qty double, entry_price double, "
    "filled_price double, status string, pnl double"
)

FILLS_SCHEMA = "symbol string, qty double, side string, price double, ts timestamp"

ASSETS_SCHEMA = (
    "symbol string, asset_id string, name string, tradable boolean, status string, "
    "asset_class string"
)

POSITIONS_SCHEMA = "symbol string, qty double"

WATCHLIST_SCHEMA = "symbol string, list_name string"

TREE_NODES_TYPE = (
    "array<struct<tree: int, node: int, feature: string, threshold: double, "
    "left_node: int, right_node: int, leaf: double>>"
)

MODELS_SCHEMA = (
    "symbol string, model_name string, trained_at timestamp_ntz, features array<string>, "
    f"base_score double, nodes {TREE_NODES_TYPE}"
)

LANDED_FILES_SCHEMA = "path string, modified_at timestamp_ntz, content string"

FILE_VERSIONS_SCHEMA = f"version_id bigint, {LANDED_FILES_SCHEMA}"

TABLE_SCHEMAS = {
    "assets": ASSETS_SCHEMA,
    "bars": BARS,
    "broker_orders": BROKER_ORDERS_SCHEMA,
    "file_versions": FILE_VERSIONS_SCHEMA,
    "fills": FILLS_SCHEMA,
    "landed_files": LANDED_FILES_SCHEMA,
    "models": MODELS_SCHEMA,
    "option_contracts": OPTION_CONTRACTS_SCHEMA,
    "positions": POSITIONS_SCHEMA,
    "prediction_log": PREDICTION_LOG_SCHEMA,
    "trade_log": TRADE_LOG_SCHEMA,
    "vendor_history": VENDOR_HISTORY_SCHEMA,
    "watchlist": WATCHLIST_SCHEMA,
}
