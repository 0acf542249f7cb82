from datetime import datetime

from pyspark.sql.functions import spark_partition_id

from tests.builders import NAN, create_df, records
from wickmill.jobs import records as stored
from wickmill.operators.options import count_snapshot_changes

MORNING = datetime(2025, 5, 1, 9)
NOON = datetime(2025, 5, 1, 12)
NEXT_WEEK = datetime(2025, 5, 8)


def make_snapshot(moment, **close_prices):
    return [
        {
            "id": contract_id,
            "underlying_symbol": "U",
            "snapshot_ts": moment,
            "close_price": price,
        }
        for contract_id, price in close_prices.items()
    ]


def test_late_and_duplicate_order_updates_are_ignored(spark, output):
    newer_df = create_df(spark, "broker_orders", [(5, "a", None, "canceled", None)] * 2)
    older_df = create_df(
        spark, "broker_orders", [(4, "a", None, "filled", 9.0), (1, "A", None, "new")]
    )
    for batch_df in (newer_df, older_df, older_df):
        stored.apply_order_updates(batch_df, output)
    states_df = stored.order_states(spark, output).read()
    expected = [("A", "new", None), ("a", "canceled", None)]
    assert records(states_df, "order_id", "status", "filled_avg_price") == expected


def test_contracts_keep_latest_values_regardless_of_batch_order(spark, output):
    older = make_snapshot(MORNING, kept=1.0, expired=2.0)
    newer = make_snapshot(NOON, kept=None)
    for batch in (newer, older, older):
        stored.apply_option_snapshots(
            create_df(spark, "option_contracts", batch), output
        )
    contracts_df = stored.current_contracts(spark, output)
    assert records(
        contracts_df, "id", "close_price", "first_seen", "last_seen", "listed"
    ) == [
        ("expired", 2.0, MORNING, MORNING, False),
        ("kept", None, MORNING, NOON, True),
    ]


def test_contract_join_spreads_single_underlying_across_partitions(
    spark, configure, output
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    chain = make_snapshot(NOON, **{f"c{i}": 1.0 for i in range(800)})
    stored.apply_option_snapshots(create_df(spark, "option_contracts", chain), output)
    by_partition = (
        stored.current_contracts(spark, output)
        .where("listed")
        .groupBy(spark_partition_id())
    )
    partition_sizes = [row["count"] for row in by_partition.count().collect()]
    assert sum(partition_sizes) == 800 and max(partition_sizes) < 400


def test_changes_are_counted_against_previous_snapshot(spark):
    rows = (
        make_snapshot(MORNING, a=NAN, b=None, c=1.0, d=1.0) * 2
        + make_snapshot(NOON, a=NAN, b=None, c=None, e=1.0)
        + make_snapshot(NEXT_WEEK, d=1.0)
    )
    changes_df = count_snapshot_changes(create_df(spark, "option_contracts", rows))
    columns = ("snapshot_ts", "previous_ts", "added", "removed", "changed", "unchanged")
    assert records(changes_df, *columns) == [
        (MORNING, None, 4, 0, 0, 0),
        (NOON, MORNING, 1, 1, 1, 2),
        (NEXT_WEEK, NOON, 1, 4, 0, 0),
    ]
