"""Test streaming jobs with out-of-order input, replaying batches to simulate a crash before commit."""

from datetime import date, datetime, timedelta, timezone
from functools import partial
from pathlib import Path

import pytest

from tests.builders import (
    NAN,
    make_bars,
    day,
    create_df,
    records,
    corrupt_files_keeping_metadata,
    make_stump_model,
    make_random_walk_bars,
    write_parquet_table,
)
from tests.compare import assert_same_rows
from wickmill.learning.scoring import score_history
from wickmill.operators.arrivals import WatermarkPolicy
from wickmill.operators.bars import get_usable_bars
from wickmill.operators.features import FULL28, SERVING_FORMULAS, feature_rows
from wickmill.operators.smoothing import with_wilder_rsi
from wickmill.operators.trades import reconcile
from wickmill.schemas import TABLE_SCHEMAS
from wickmill.sources.replay import read_parquet_stream
from wickmill.streaming import (
    indicators,
    intake,
    options,
    order_book,
    reordering,
    trades,
)

MONDAY = datetime(2025, 8, 4, 10)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends rows to a standard table's source directory and streams it."""

    def append_rows(table_name: str, rows):
        source_dir = tmp_path / "inbox" / table_name
        write_parquet_table(
            source_dir / f"{len(list(source_dir.glob('*')))}.parquet", table_name, rows
        )
        return read_parquet_stream(spark, str(source_dir), TABLE_SCHEMAS[table_name])

    return append_rows


def run_and_replay_last_batch(job, *inputs, output: str) -> None:
    """Run a job, delete its latest checkpoint commit, and restart it to replay that batch."""
    job(*inputs, output).awaitTermination()
    commits = [path for path in Path(output).rglob("commits/*") if path.name.isdigit()]
    last_commit = max(commits, key=lambda path: path.stat().st_mtime_ns)
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
    job(*inputs, output).awaitTermination()


def test_streamed_features_match_batch_with_gaps_and_late_bars(spark, deliver, output):
    busy_bars = make_random_walk_bars("BUSY", 70)
    quiet_bars = make_random_walk_bars("QUIET", 70, seed=1)
    batches = [
        busy_bars[:7] + quiet_bars[:25],
        busy_bars[7:45][::-1] * 2,
        [busy_bars[45], busy_bars[3], busy_bars[44], busy_bars[44]],
        busy_bars[46:] + quiet_bars[60:],
    ]
    for batch in batches:
        run_and_replay_last_batch(
            indicators.extend_features, deliver("bars", batch), output=output
        )
    all_bars_df = get_usable_bars(
        create_df(spark, "bars", busy_bars + quiet_bars[:25] + quiet_bars[60:])
    )
    streamed_df = indicators.feature_feed(spark, output).read()
    assert_same_rows(streamed_df, feature_rows(all_bars_df, FULL28, SERVING_FORMULAS))
    late_counts_df = indicators.late_bars(spark, f"{output}/feature_feed").read()
    assert records(late_counts_df, "symbol", "bars") == [("BUSY", 3)]


def test_intake_accepts_only_strictly_increasing_dates(spark, deliver, output):
    arrivals = [(5, 1.0), (9, NAN), (5, 2.0), (7, 3.0), (6, 4.0), (7, 5.0), (8, 6.0)]
    rows = [
        {
            **make_bars("A", [close])[0],
            "row_id": n,
            "requested_symbol": "A",
            "date": str(day(day_offset)),
        }
        for n, (day_offset, close) in enumerate(arrivals)
    ]
    for batch in (rows[:4][::-1], rows[4:]):
        run_and_replay_last_batch(
            intake.take_in_bars, deliver("vendor_history", batch), output=output
        )
    assert intake.intake_progress_table(spark, output).read().collect() == [
        ("A", 3, 3, 1, day(8), 6.0)
    ]
    assert records(intake.accepted_bars_log(spark, output).read(), "close") == [
        (1,),
        (3,),
        (6,),
    ]
    reject_reasons = dict(
        records(intake.set_aside(spark, output).read(), "row_id", "reason")
    )
    assert reject_reasons == {1: "bad_value", 2: "late", 4: "late", 5: "late"}


def test_out_of_order_bars_within_watermark_match_batch_result(spark, deliver, output):
    bars = make_random_walk_bars("A", 100, swing=0.2)[::2]
    arrival_order = [n ^ 3 for n in range(48)] + [49, 48]
    rejected_bars = [
        {**bars[n], "close": close} for n, close in ((3, 1.0), (47, 1.0), (48, NAN))
    ]
    rows = [
        {**bar, "row_id": n, "requested_symbol": "A", "date": str(bar["date"])}
        for n, bar in enumerate([bars[n] for n in arrival_order] + rejected_bars)
    ]
    models_df = create_df(
        spark,
        "models",
        [make_stump_model("A", "direction_7", 52.0, below=0.0, above=1.0)],
    )

    def start_query(vendor_stream, output):
        return reordering.follow_unordered_feed(
            vendor_stream, models_df, output, WatermarkPolicy(delay_days=6)
        )

    signals_log = reordering.ordered_signals_log(spark, output)
    for batch, last_emitted_day in ((rows[:29], 54), (rows[29:], 92)):
        run_and_replay_last_batch(
            start_query, deliver("vendor_history", batch), output=output
        )
        assert records(signals_log.read(), "date")[-1] == (day(last_emitted_day),)
    streamed_df = signals_log.read().union(
        reordering.compute_pending_signals(models_df, output)
    )
    usable_df = get_usable_bars(create_df(spark, "bars", bars))
    expected_df = feature_rows(usable_df, FULL28, SERVING_FORMULAS)
    assert_same_rows(streamed_df.select(expected_df.columns), expected_df)
    scores = records(score_history(usable_df, models_df), "date", "score")
    assert records(streamed_df, "date", "prob_up") == scores
    counts = (
        reordering.arrival_counts_log(spark, output)
        .read()
        .groupBy("status")
        .sum("rows")
        .collect()
    )
    assert dict(counts) == {"accepted": 50, "late": 1, "repeat": 1, "invalid": 1}


def trade(order_id):
    return (order_id, MONDAY, "A", 0.9, 2, 10.0)


def test_early_and_late_order_updates_are_matched_to_trades(spark, deliver, output):
    batches = [
        ([trade("first"), trade("lost")], [(5, "second", None, "filled", 11.0)]),
        (
            [trade("second")],
            [(4, "second", None, "new"), (1, "first", None, "filled", 9.5)],
        ),
    ]
    for trade_rows, updates in batches:
        streams = deliver("trade_log", trade_rows), deliver("broker_orders", updates)
        run_and_replay_last_batch(trades.follow_orders, *streams, output=output)
    assert records(
        trades.live_results(spark, output).read(), "order_id", "status", "pnl"
    ) == [
        ("first", "filled", -1.0),
        ("lost", "Error: order not found", None),
        ("second", "filled", 2.0),
    ]


def test_settled_orders_are_evicted_from_open_book_and_accept_corrections(
    spark, deliver, output
):
    settled_ids = [f"done{n}" for n in range(50)]
    fill_updates = [
        (10 + n, order_id, None, "filled", 11.0)
        for n, order_id in enumerate([*settled_ids, "early"])
    ]
    batches = [
        ([*map(trade, settled_ids), trade("silent")], fill_updates),
        (
            [trade("early")],
            [(1, "done0", None, "new"), (70, "stranger", None, "filled", 1.0)],
        ),
        ([], [(71, "done1", None, "filled", 12.0), (72, "done2", None, "accepted")]),
        ([trade("done3")], [fill_updates[2]]),
    ]
    for trade_rows, updates in batches:
        streams = deliver("trade_log", trade_rows), deliver("broker_orders", updates)
        run_and_replay_last_batch(
            order_book.follow_open_orders, *streams, output=output
        )
    book = order_book.open_book(spark, output)
    expected_reasons = {
        "done2": "working",
        "silent": "unconfirmed",
        "stranger": "unlogged",
    }
    assert dict(records(book.read(), "order_id", "reason")) == expected_reasons
    assert spark.read.parquet(*book.read().inputFiles()).count() == 3
    trade_rows, updates = (sum(source_batches, []) for source_batches in zip(*batches))
    input_dfs = create_df(spark, "trade_log", set(trade_rows)), create_df(
        spark, "broker_orders", updates
    )
    assert_same_rows(order_book.read_all_results(spark, output), reconcile(*input_dfs))


def test_idle_orders_time_out_of_open_book_and_reactivate_on_update(
    spark, deliver, output
):
    def make_update(sequence_number, order_id, days, status, price=None):
        timestamp = MONDAY.replace(tzinfo=timezone.utc) + timedelta(days)
        return sequence_number, order_id, timestamp, status, price

    batches = [
        (
            [*map(trade, ("lost", "slow", "stuck"))],
            [make_update(1, "stranger", 0, "filled", 1.0)],
        ),
        (
            [],
            [
                make_update(2, "fresh", 11, "new"),
                make_update(3, "on_the_limit", 1, "new"),
            ],
        ),
        (
            [],
            [
                make_update(4, "slow", 0, "filled", 12.0),
                make_update(5, "stuck", 5, "accepted"),
            ],
        ),
    ]
    for trade_rows, updates in batches:
        streams = deliver("trade_log", trade_rows), deliver("broker_orders", updates)
        run_and_replay_last_batch(
            partial(order_book.follow_open_orders, idle_days=10),
            *streams,
            output=output,
        )

    def read_order_ids(get_table, batch_id):
        return [
            order_id
            for (order_id,) in records(
                get_table(spark, output).read(batch_id), "order_id"
            )
        ]

    assert read_order_ids(order_book.dormant_orders, 1) == [
        "lost",
        "slow",
        "stranger",
        "stuck",
    ]
    assert read_order_ids(order_book.dormant_orders, 2) == ["lost", "stranger"]
    assert read_order_ids(order_book.open_book, 2) == ["fresh", "on_the_limit", "stuck"]
    trade_rows, updates = (sum(source_batches, []) for source_batches in zip(*batches))
    input_dfs = create_df(spark, "trade_log", trade_rows), create_df(
        spark, "broker_orders", updates
    )
    assert_same_rows(order_book.read_all_results(spark, output), reconcile(*input_dfs))


def test_order_correction_retracts_previous_pnl(spark, deliver, output, tmp_path):
    write_parquet_table(
        tmp_path / "log.parquet", "trade_log", [trade("a"), trade("b"), trade("silent")]
    )
    trades_df = spark.read.parquet(str(tmp_path / "log.parquet"))
    batches = [
        ([(2, "a", None, "filled", 10.1), (3, "b", None, "filled", 10.2)], (3, 2, 0.6)),
        (
            [(1, "a", None, "new"), (4, "b", None, "canceled"), (9, "x", None, "new")],
            (3, 1, 0.2),
        ),
    ]
    for updates, expected in batches:
        run_and_replay_last_batch(
            trades.follow_daily_pnl,
            trades_df,
            deliver("broker_orders", updates),
            output=output,
        )
        totals_df = trades.daily_pnl(spark, output).read()
        assert records(totals_df, "trades", "wins", "daily_pnl") == [expected]
        corrupt_files_keeping_metadata(
            [
                tmp_path / "log.parquet",
                *Path(output, "daily_pnl/trades").rglob("part-*"),
            ]
        )


def test_duplicate_and_late_fills_are_counted(spark, deliver, output):
    evening_fill = ("A", 2.0, "buy", 1.5, datetime(2025, 8, 5, 1, tzinfo=timezone.utc))
    next_year_fill = (
        "A",
        1.0,
        "buy",
        NAN,
        datetime(2026, 8, 5, 14, tzinfo=timezone.utc),
    )
    for batch in ([evening_fill, next_year_fill], [evening_fill]):
        stream = deliver("fills", batch)
        run_and_replay_last_batch(trades.archive_fills, stream, output=output)
        run_and_replay_last_batch(trades.follow_fill_totals, stream, output=output)
    totals = records(
        trades.fill_totals(spark, output).read(), "day", "fill_count", "notional"
    )
    assert totals == [(date(2025, 8, 4), 2, 6.0), (date(2026, 8, 5), 1, 0.0)]
    assert (
        trades.fill_archive(spark, output).read().where("day = '2025-08-04'").count()
        == 2
    )


def test_latest_chains_merge_snapshots_across_batches_and_ignore_stale_ones(
    spark, deliver, output
):
    def make_contract(underlying, hour, contract_id, option_type="call"):
        snapshot = {
            "underlying_symbol": underlying,
            "snapshot_ts": datetime(2025, 5, 1, hour),
        }
        return {
            **snapshot,
            "id": contract_id,
            "type": option_type,
            "expiration_date": day(0),
            "open_interest": 5,
        }

    batches = [
        [
            make_contract("SPAN", 9, "a"),
            make_contract("NEWER", 9, "b", "put"),
            make_contract("OLDER", 9, "c"),
        ],
        [make_contract("SPAN", 9, "a"), make_contract("SPAN", 9, "d")]
        + [make_contract("NEWER", 10, "e"), make_contract("OLDER", 8, "f", "put")],
    ]
    archive = options.option_snapshots_log(spark, output)
    for batch_id, batch in enumerate(batches):
        run_and_replay_last_batch(
            options.follow_option_chains,
            deliver("option_contracts", batch),
            output=output,
        )
        assert archive.read(batch_id).count() == len(batch) and not archive.has(
            batch_id + 1
        )
        corrupt_files_keeping_metadata(Path(archive.path).rglob("part-*"))
    chains_df = options.latest_chains_table(spark, output).read()
    assert records(
        chains_df, "underlying_symbol", "type", "contracts", "open_interest"
    ) == [
        ("NEWER", "call", 1, 5),
        ("OLDER", "call", 1, 5),
        ("SPAN", "call", 2, 10),
    ]
