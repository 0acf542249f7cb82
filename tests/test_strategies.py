from tests.builders import day, create_df, records
from wickmill.operators import strategies


def test_brackets_process_exits_before_entries_and_prioritize_stop_loss(spark):
    price_ranges = [
        (99, 1),
        (10.3, 9.9),
        (11, 10),
        (13, 7),
        (10, 10),
        (10.5, 8),
        (99, 1),
    ]
    bars = [("A", day(n), high, low) for n, (high, low) in enumerate(price_ranges)]
    buy = ("buy", 10, 11, 9)
    short = ("short", 10, 8, 12)
    hold = ("hold",)
    signals = [buy, short, short, hold, short, hold, buy]
    signal_rows = [("A", day(n), *signal) for n, signal in enumerate(signals)]
    price_fields = "entry_price double, take_profit double, stop_loss double"
    positions_df = strategies.simulate_bracket_positions(
        create_df(
            spark, "symbol string, date date, high double, low double", bars[::-1]
        ),
        create_df(
            spark,
            f"symbol string, date date, action string, {price_fields}",
            signal_rows,
        ),
        quantity=3,
    )
    assert records(
        positions_df, "entry_date", "side", "outcome", "exit_date", "pnl"
    ) == [
        (day(0), "buy", "take_profit", day(2), 3),
        (day(2), "short", "stop_loss", day(3), -6),
        (day(4), "short", "take_profit", day(5), 6),
        (day(6), "buy", "open", None, None),
    ]
    assert strategies.summarize_strategies(positions_df).collect() == [
        ("bracket", 3, 200 / 3, 3, 1)
    ]
    equity = records(
        strategies.compute_strategy_equity(positions_df), "exit_date", "equity"
    )
    assert equity == [(day(2), 3), (day(3), -3), (day(5), 3)]
