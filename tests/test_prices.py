from datetime import date, datetime
from pathlib import Path

from tests.builders import (
    make_bars,
    day,
    create_df,
    make_random_walk_bars,
)
from wickmill.jobs import feature_store
from wickmill.operators.features import BASE13, feature_rows
from wickmill.sources.layouts import BAR_HEADER
from wickmill.sources.stores import SnapshotTable


def make_vendor_row(ticker, fetch_day, bar_date, price=1.0, **overrides):
    """Build a vendor history row fetched in June 2025 with a fifteen-year lookback."""
    return {
        **make_bars(ticker, [price])[0],
        "requested_symbol": ticker,
        "fetched_at": datetime(2025, 6, fetch_day),
        "lookback_days": 5479,
        "date": bar_date and str(bar_date),
        **overrides,
    }


def make_vendor_df(spark, *rows):
    return create_df(
        spark, "vendor_history", [{"row_id": n, **row} for n, row in enumerate(rows)]
    )


def test_store_features_persists_ordered_feature_list(spark, output):
    bars_df = create_df(spark, "bars", make_random_walk_bars("A", 21))
    assert feature_store.store_features(bars_df, output, BASE13).count() == 2
    snapshot_dir = SnapshotTable(spark, f"{output}/feature_set").current()
    assert spark.read.json(f"{snapshot_dir}/feature_list").first().features == list(
        BASE13
    )
