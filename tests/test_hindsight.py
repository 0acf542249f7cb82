from datetime import datetime, time

import pytest

from tests.builders import NAN, make_bars, day, create_df, records
from wickmill.operators.hindsight import compute_calibration, compute_max_drawdowns


def test_calibration_uses_last_bar_before_prediction_date(spark):
    def make_prediction(day_index, prob_up, symbol="A"):
        return {
            "ts": datetime.combine(day(day_index), time(9)),
            "symbol": symbol,
            "prob_up": prob_up,
        }

    bars_df = create_df(spark, "bars", make_bars("A", [10.0] * 7 + [12.0, 9.0]))
    predictions = [
        make_prediction(1, 0.9),
        make_prediction(1, 0.9),
        make_prediction(2, 1.0),
        make_prediction(3, 0.95),
        make_prediction(0, 0.2),
    ]
    predictions += [
        make_prediction(1, 0.25, "B"),
        make_prediction(1, NAN),
        make_prediction(1, None),
        make_prediction(1, 1.5),
    ]
    calibration_df = compute_calibration(
        create_df(spark, "prediction_log", predictions), bars_df
    )
    unevaluated_bin, evaluated_bin = records(calibration_df, *calibration_df.columns)
    assert unevaluated_bin == (2, 2, 0, None, None, None, None)
    assert evaluated_bin == pytest.approx((9, 3, 2, 0.95, 0.5, 0.05, (0.1**2 + 1) / 2))


def test_returns_earliest_max_drawdown_with_recovery_date(spark):
    closes_by_symbol = {
        "A": [8.0, 6.0, 10.0, 10.0, 5.0, 9.0, 10.0, 5.0],
        "B": [4.0, 0.0, 3.0],
        "C": [1.0, 1.0, 2.0],
    }
    rows = [
        bar
        for symbol, closes in closes_by_symbol.items()
        for bar in make_bars(symbol, closes)
    ]
    drawdowns_df = compute_max_drawdowns(create_df(spark, "bars", rows))
    assert records(drawdowns_df, *drawdowns_df.columns) == [
        ("A", 0.5, day(3), day(4), day(6)),
        ("B", 0.25, day(0), day(2), None),
        ("C", 0.0, None, None, None),
    ]
