"""Tests against hand-computed results and a pandas reference implementation of the features."""

from datetime import datetime, time, timezone

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from tests.builders import (
    NAN,
    make_bars,
    day,
    create_df,
    records,
    make_stump_model,
    make_random_walk_bars,
    write_parquet_table,
)
from wickmill.operators import exits
from wickmill.operators.bars import get_usable_bars
from wickmill.operators.features import FULL28, SKEWED_FEATURES
from wickmill.plans.catalog import get_all_queries
from wickmill.schemas import OHLCV_COLUMNS
from wickmill.sources.layouts import RESULT_HEADER

LONG_HISTORY = make_random_walk_bars("LONG", 2600, seed=5)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that writes input tables to Parquet and runs a catalog query on them."""

    def run_query(name: str, **tables):
        for table, rows in tables.items():
            write_parquet_table(tmp_path / name / f"{table}.parquet", table, rows)
        return get_all_queries()[name](spark, str(tmp_path / name))

    return run_query


def at(day_offset: int, hour: int = 15, tz: timezone | None = None) -> datetime:
    return datetime.combine(day(day_offset), time(hour), tz)


def compute_pandas_features(serving: bool) -> pd.DataFrame:
    bars = pd.DataFrame(LONG_HISTORY)
    open_, high, low, close, volume = (bars[name] for name in OHLCV_COLUMNS)
    change = close.pct_change() if serving else close.diff()
    gaps = ((price - close.shift()).abs() for price in (high, low))
    ranges = pd.concat([high - low, *gaps], axis=1)
    direction = np.where(change > 0, 1, -1) if serving else np.sign(change).fillna(0)
    fast_ema, slow_ema = (
        close.ewm(span=span, adjust=serving).mean() for span in (12, 26)
    )
    lowest_low = low.rolling(14).min()
    stoch_k = 100 * (close - lowest_low) / (high.rolling(14).max() - lowest_low)
    columns = {
        "sma20": close.rolling(20).mean(),
        "ema20": close.ewm(span=20, adjust=False).mean(),
        "rsi": 100
        * change.clip(lower=0).rolling(14).sum()
        / change.abs().rolling(14).sum(),
        "macd": fast_ema - slow_ema,
        "atr": (high - low if serving else ranges.max(axis=1)).rolling(14).mean(),
        "obv": (direction * volume).cumsum(),
        "rolling_mean": close.rolling(5).mean(),
        **dict.fromkeys(("rolling_std", "volatility"), close.rolling(5).std()),
        "close_open": close / open_,
        "high_low": high / low,
        "momentum": close.diff(3),
        "volume_change": volume.pct_change(),
        "bb_width": 4 * close.rolling(20).std(),
        "exp_volatility": close.ewm(span=10, adjust=not serving).std(),
        "roc": close.pct_change(5),
        "stoch_k": stoch_k,
        "stoch_d": stoch_k.rolling(3).mean(),
        "body": (close - open_).abs(),
        "upper_wick": high - np.maximum(close, open_),
        "lower_wick": np.minimum(close, open_) - low,
        "rvol": volume / volume.rolling(20).mean(),
        "trend": close.diff(5),
        **{
            f"return_lag_{n}": close.shift() / close.shift(n + 1) - 1
            for n in range(1, 6)
        },
    }
    return pd.DataFrame(columns)[list(FULL28)][19:]


@pytest.mark.parametrize(
    "name", ["features_full28", "features_full28_serving", "stream_features"]
)
def test_features_match_pandas_on_long_history(run, name):
    actual = run(name, bars=LONG_HISTORY).toPandas().sort_values("date")[list(FULL28)]
    assert_allclose(
        actual, compute_pandas_features(name != "features_full28"), rtol=0, atol=1e-7
    )


def test_train_serve_skew_matches_pandas(run):
    skew = compute_pandas_features(serving=True) - compute_pandas_features(
        serving=False
    )
    actual = {
        row.feature: row[2:]
        for row in run("train_serve_skew", bars=LONG_HISTORY).collect()
    }
    for name in SKEWED_FEATURES:
        expected = (
            len(skew),
            skew[name].mean(),
            skew[name].abs().mean(),
            skew[name].abs().max(),
        )
        assert actual[name] == pytest.approx(expected, abs=1e-7)


def test_return_volatility_matches_pandas(run):
    expected = (
        pd.DataFrame(LONG_HISTORY)["close"].pct_change().rolling(14).std().dropna()
    )
    actual = run("return_volatility", bars=LONG_HISTORY).toPandas().sort_values("date")
    assert_allclose(actual["volatility"].dropna(), expected, atol=1e-12)


def test_positive_label_requires_gain_above_threshold(run):
    # Three-bar forward returns: +0.9%, +2%, -10%, then all negative. Seven-bar: one of +0.2%.
    bars = make_bars("A", [100.0, 100.0, 100.0, 100.9, 102.0, 90.0, 80.0, 100.2])
    balance = records(
        run("class_balance", bars=bars), "label_name", "ups", "downs", "pos_weight"
    )
    assert balance == [("gain_3", 1, 7, 7.0), ("gain_7", 1, 7, 7.0)]


def test_watchlist_asset_status_and_symbol_coverage(run):
    watchlist = [(symbol, "trading") for symbol in ("A", "A", "a", None)]
    assets = [("A", "id", None, False, "inactive", "crypto")]
    status_df = run("asset_status_check", watchlist=watchlist, assets=assets)
    expected = [("A", True, False), ("a", False, None)]
    assert records(status_df, "symbol", "found", "tradable") == expected

    models = [
        {**make_stump_model(symbol, "return_7", 0, 0, 0), "trained_at": at(0)}
        for symbol in "Aa"
    ]
    bars = make_bars("A", [1.0, NAN]) * 2
    coverage_df = run("symbol_coverage", watchlist=watchlist, bars=bars, models=models)
    assert records(coverage_df, "symbol", "status", "bar_days", "last_date") == [
        ("A", "covered", 2, day(1)),
        *[("A", "no_model", 2, day(1))] * 2,
        *[("a", "no_bars", 0, None)] * 3,
    ]


def test_contracts_are_counted_once_per_snapshot(run):
    quotes = [("a", None, NAN), ("a", None, NAN), ("b", 0, None), ("c", 3, 1.0)]
    fields = ("id", "open_interest", "close_price")
    rows = [
        dict(zip(fields, q), underlying_symbol="U", snapshot_ts=at(0)) for q in quotes
    ]
    assert run("option_contract_counts", option_contracts=rows).first()[2:] == (
        4,
        3,
        1,
        2,
    )


def test_features_are_ranked_by_split_count_then_name(run):
    model = make_stump_model("A", "return_7", 0, 0, 0)
    model["nodes"] += [{"feature": name} for name in ("rsi", "rsi", "atr")]
    ranking = records(
        run("top_features", models=[model]), "rank", "feature", "split_count"
    )
    assert ranking == [(1, "rsi", 2), (2, "atr", 1), (3, "sma20", 1)]


def test_predictions_are_evaluated_against_latest_bar_as_of_their_date(run):
    # Day 1 has no usable bar. Only days 0 and 2 have a seven-bar forward return: up, then down.
    bars = make_bars("A", [10.0, NAN, *[10.0] * 6, 11.0, 9.0])
    predictions = [
        (-1, 0.9),
        (0, 0.9),
        (1, 0.9),
        (1, 0.5),
        (2, 0.7),
        (2, NAN),
        (3, 0.9),
    ]
    log_rows = [(at(day_offset), "A", prob_up) for day_offset, prob_up in predictions]
    report_df = run("classification_report", prediction_log=log_rows, bars=bars).where(
        "length(entry) = 1"
    )
    expected = [("0", 0, 0, 1, 0.5), ("1", 2 / 3, 2 / 3, 3, 0.5)]
    assert (
        records(report_df, "entry", "precision", "recall", "support", "accuracy")
        == expected
    )


def test_daily_activity_combines_counts_per_symbol_and_day(run):
    activity_df = run(
        "daily_activity",
        prediction_log=[
            (at(0), "A", prob_up) for prob_up in (0.55, 0.5, NAN, 0.45, 0.9)
        ],
        trade_log=[(order_id, at(0), "A", 0.9, 1, 5.0) for order_id in "wxyz"],
        broker_orders=[
            (1, "x", None, "filled"),
            (2, "y", None, "filled"),
            (3, "y", None, "new"),
        ],
        fills=[("A", 1.0, "buy", 5.0, at(1, 2, timezone.utc))] * 2,
    )
    assert activity_df.collect() == [("A", day(0), 5, 3, 4, 1, 2)]


def test_scaling_by_price_tier_can_reverse_the_ranking(run):
    trades = [
        ("CHEAP", 5.0, 6.0),
        ("CHEAP", 15.0, 15.5),
        ("DEAR", 15.5, 17.5),
        ("IDLE", 1.0, None),
    ]
    ranking_df = run(
        "symbol_pnl_ranking",
        trade_log=[
            (str(n), at(0), row[0], 0.9, 1, row[1]) for n, row in enumerate(trades)
        ],
        broker_orders=[
            (n, str(n), None, "filled", row[2]) for n, row in enumerate(trades)
        ],
    )
    assert records(
        ranking_df, "symbol", "total_pnl", "rank", "scaled_pnl", "scaled_rank"
    ) == [
        ("CHEAP", 1.5, 2, 1 * 5 + 0.5 * 3, 1),
        ("DEAR", 2, 1, 2 * 2, 2),
        ("IDLE", 0, 3, 0, 3),
    ]


def test_account_performance_is_computed_from_result_csv_prices(run):
    trades = ["3,4.0,4.5,filled,", "2,20.0,19.75,OrderStatus.FILLED,", "1,8.0,,new,"]
    csv_text = "\n".join(
        [RESULT_HEADER, *(f"2025-05-01 10:00:00,A,{trade}" for trade in trades)]
    )
    metrics_df = run(
        "account_performance", landed_files=[("results/one.csv", at(0), csv_text)]
    )
    assert metrics_df.collect() == [("one", 3, 1, 33.33, 1.0, 1.5 * 5 - 0.5 * 2)]


def test_bracket_exits_on_first_leg_hit_after_fill_date(spark):
    bars = make_bars("A", [99.0, *[10.0] * 70, 12.0, 7.0])
    bars[1] |= {"high": 10.5, "low": 9.5}
    legs = {
        "win": (8, 12),
        "loss": (7, 13),
        "short": (12, 5),
        "both": (9.5, 10.5),
        "open": (1, 50),
    }
    legs |= {"level": (9, 9), "missing": (NAN, 12)}
    orders = [
        (order_id, at(0), "A", 0.9, 2, 9.0, *prices)
        for order_id, prices in legs.items()
    ]
    trade_log_df = create_df(spark, "trade_log", orders)
    # 02:00 UTC on day 1 is still day 0, the date of the first bar, in New York.
    updates = [
        (n, order_id, at(1, 2, timezone.utc), "filled", 10.0)
        for n, order_id in enumerate(legs)
    ]
    exits_df = exits.find_bracket_exits(
        trade_log_df,
        create_df(spark, "broker_orders", updates),
        get_usable_bars(create_df(spark, "bars", bars * 2)),
    )
    assert records(
        exits_df, "order_id", "side", "outcome", "exit_date", "exit_pnl"
    ) == [
        ("both", "buy", "both", day(1), None),
        ("level", None, "no_legs", None, None),
        ("loss", "buy", "stop_loss", day(72), -6),
        ("missing", None, "no_legs", None, None),
        ("open", "buy", "open", None, None),
        ("short", "short", "stop_loss", day(71), -4),
        ("win", "buy", "take_profit", day(71), 4),
    ]


def test_realized_pnl_uses_fifo_matching_across_long_and_short_positions(spark):
    trades = [
        (0, 2, "buy", 12),
        (0, 2, "buy", 10),
        (1, 1.5, "sell", 11),
        (1, 1.5, "sell", 11),
    ]
    trades += [
        (2, 3, "sell_short", 20),
        (3, 9, "buy", NAN),
        (3, 9, "BUY", 1),
        (4, 5, "buy", 15),
    ]
    fills = [
        ("A", qty, side, price, at(n, 15, timezone.utc))
        for n, qty, side, price in trades
    ]
    pnl_df = exits.daily_realized_pnl(create_df(spark, "fills", fills))
    assert records(
        pnl_df, "day", "closed_qty", "realised_pnl", "cumulative_pnl", "position"
    ) == [
        (day(0), 0, 0, 0, 4),
        (day(1), 3, 2 * 1 - 1, 1, 1),
        (day(2), 1, 8, 9, -2),
        (day(4), 2, 2 * 5, 19, 3),
    ]
