from datetime import date, datetime, timezone

import numpy as np
import pytest

from tests.builders import NAN, create_df, records, read_part_files
from wickmill.jobs import reporting
from wickmill.operators.trades import reconcile
from wickmill.sources.layouts import RESULT_HEADER
from wickmill.sources.stores import SnapshotTable

MONDAY = datetime(2025, 8, 4, 10)
SATURDAY = datetime(2025, 8, 9, 10)

# (order ID, timestamp, symbol, entry price, broker status, fill price)
ORDERS = [
    ("won", MONDAY, "A", 10.5, "filled", 11.75),
    ("lost", MONDAY, "B", 3.15, "filled", 2.17),
    ("weekend", SATURDAY, "B", 20.0, "filled", 20.02),
    ("open", MONDAY, "C", 5.0, "new", None),
    ("zero", MONDAY, "C", 5.0, "filled", 0.0),
    ("nan", MONDAY, "C", 5.0, "filled", NAN),
    ("unknown", MONDAY, "C", None, None, None),
]


@pytest.fixture
def ledger(spark):
    trade_rows = [
        (order_id, ts, symbol, 0.9, 1, price)
        for order_id, ts, symbol, price, _, _ in ORDERS
    ]
    updates = [(i, row[0], None, *row[4:]) for i, row in enumerate(ORDERS) if row[4]]
    return create_df(spark, "trade_log", trade_rows), create_df(
        spark, "broker_orders", updates * 2
    )


def test_pnl_is_computed_only_for_fills_with_valid_price(spark, ledger, output):
    results_df = reporting.reconcile_trades(*ledger, output)
    pnl_by_order = {
        order_id: pnl
        for order_id, pnl in records(results_df, "order_id", "pnl")
        if pnl is not None
    }
    assert pnl_by_order == {"won": 1.25, "lost": -0.98, "weekend": 0.02}
    lines = read_part_files(
        SnapshotTable(spark, f"{output}/trade_results_csv").current()
    ).splitlines()
    assert lines[0] == RESULT_HEADER
    assert "2025-08-04 10:00:00,A,1.0,10.5,11.75,filled,1.25" in lines
    assert "2025-08-04 10:00:00,C,1.0,,,Error: order not found," in lines


def test_dashboard_rebuild_replaces_all_panels(spark, ledger, output):
    def read_panel(name, *columns):
        snapshot_dir = SnapshotTable(spark, f"{output}/dashboard").current()
        return records(spark.read.parquet(f"{snapshot_dir}/{name}"), *columns)

    fill_times = [
        datetime(2025, 8, d, h, tzinfo=timezone.utc)
        for d, h in ((4, 1), (4, 14), (5, 1))
    ]
    fills_df = create_df(
        spark, "fills", [("A", 1.0, "buy", 2.0, ts) for ts in fill_times]
    )
    results_df = reconcile(*ledger)
    summary_df = reporting.build_dashboard(results_df, fills_df, output)
    assert summary_df.collect() == [(7, 2, 28.57, 0.29, -1.11, date(2025, 8, 4), 2)]
    assert read_panel("equity_curve", "daily_pnl", "equity") == [
        (0.02, 0.29),
        (0.27, 0.27),
    ]
    assert read_panel("symbol_pnl_ranking", "rank", "symbol") == [
        (1, "A"),
        (2, "C"),
        (3, "B"),
    ]
    assert read_panel("weekday_pnl", "weekday_no", "avg_pnl")[:2] == [
        (1, 0.135),
        (2, None),
    ]
    assert read_panel("pnl_histogram", "bin_start", "trades") == [
        (-0.98, 1),
        (0.02, 1),
        (1.02, 1),
    ]
    assert read_panel("latest_fills", "rank", "ts") == [
        (1, fill_times[2]),
        (2, fill_times[1]),
    ]
    assert read_panel("recent_trades", "rank", "order_id")[0] == (1, "weekend")

    summary_df = reporting.build_dashboard(
        results_df.limit(0), fills_df.limit(0), output
    )
    assert summary_df.collect() == [(0, 0, None, 0, 0, None, 0)]
    assert (
        read_panel("pnl_density", "point") == read_panel("scaled_trades", "pnl") == []
    )
    assert read_panel("weekday_pnl", "priced_trades") == [(0,)] * 5
