"""Backtests of the trading strategies, with at most one open position per symbol."""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    try_divide,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wickmill.operators.bars import BAR_KEY
from wickmill.operators.series import lag_bars, lead_bars, with_sequence_columns
from wickmill.operators.signals import ORDER_PRICES, OVERBOUGHT, OVERSOLD
from wickmill.operators.smoothing import with_wilder_rsi

_POSITIONS_SCHEMA = (
    "symbol string, entry_date date, side string, entry_price double, outcome string, "
    "exit_date date, exit_price double"
)


def simulate_bracket_positions(
    usable_bars: DataFrame, priced_signals: DataFrame, quantity: int
) -> DataFrame:
    """Simulate bracket orders: enter on a signal when flat, exit when a later bar triggers a leg.

    The stop loss takes precedence if a bar triggers both legs, and a bar that closes a position may
    open the next. Entries depend on all earlier exits, so each symbol is processed sequentially in
    a single task.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(_POSITIONS_SCHEMA))

    def simulate_symbol(symbol_bars: pa.Table) -> pa.Table:
        positions, open_position = [], None
        for bar in symbol_bars.sort_by("date").to_pylist():
            if open_position and (leg := _get_triggered_leg(open_position, bar)):
                open_position.update(
                    outcome=leg, exit_date=bar["date"], exit_price=open_position[leg]
                )
                open_position = None
            if bar["side"] and not open_position:
                positions.append(
                    open_position := {
                        **bar,
                        "entry_date": bar["date"],
                        "outcome": "open",
                    }
                )
        return pa.Table.from_pylist(positions, arrow_schema)

    entries = priced_signals.where(col("action") != "hold")
    entries = entries.select(*BAR_KEY, col("action").alias("side"), *ORDER_PRICES)
    bars = usable_bars.select(*BAR_KEY, "high", "low").join(entries, BAR_KEY, "left")
    return _with_profit(
        bars.groupBy("symbol").applyInArrow(simulate_symbol, _POSITIONS_SCHEMA),
        "bracket",
        quantity,
    )


def simulate_rsi_positions(usable_bars: DataFrame, quantity: int = 1) -> DataFrame:
    """Simulate the RSI strategy: buy at an oversold close when flat, sell at the next overbought one."""
    rsi, signal = col("rsi"), col("signal")
    rsi_df = with_wilder_rsi(with_sequence_columns(usable_bars))
    signals_df = rsi_df.withColumn(
        "signal", when(rsi < OVERSOLD, 1).when(rsi > OVERBOUGHT, 0)
    )
    positions = (
        signals_df.where(signal.isNotNull())
        .withColumn("held", coalesce(lag_bars(signal), lit(0)))
        .where(signal != col("held"))
        .withColumns({"exit_date": lead_bars("date"), "exit_price": lead_bars("close")})
        .where(signal == 1)
        .withColumnsRenamed({"date": "entry_date", "close": "entry_price"})
        .withColumn("side", lit("buy"))
        .withColumn("outcome", when(isnull("exit_date"), "open").otherwise("signal"))
    )
    return _with_profit(positions, "rsi", quantity)


def summarize_strategies(positions: DataFrame) -> DataFrame:
    """Return each strategy's closed trade count, win rate (%), total profit and open position count."""
    trade_count = count("pnl")
    win_count = count_if(col("pnl") > 0)
    return positions.groupBy("strategy").agg(
        trade_count.alias("trade_count"),
        try_divide(100 * win_count, trade_count).alias("win_rate"),
        coalesce(F.sum("pnl"), lit(0.0)).alias("total_profit"),
        count_if(col("outcome") == "open").alias("open_positions"),
    )


def compute_strategy_equity(positions: DataFrame) -> DataFrame:
    """Return daily and cumulative PnL, with one row per strategy and exit date."""
    closed_positions = positions.where(isnotnull("exit_date"))
    daily_pnl_df = closed_positions.groupBy("strategy", "exit_date").agg(
        F.sum("pnl").alias("daily_pnl")
    )
    cumulative_window = Window.partitionBy("strategy").orderBy("exit_date")
    return daily_pnl_df.withColumn("equity", F.sum("daily_pnl").over(cumulative_window))


def _get_triggered_leg(position: dict, bar: dict) -> str | None:
    sign, favourable_col, adverse_col = (
        (1, "high", "low") if position["side"] == "buy" else (-1, "low", "high")
    )
    if sign * bar[adverse_col] <= sign * position["stop_loss"]:
        return "stop_loss"
    return (
        "take_profit"
        if sign * bar[favourable_col] >= sign * position["take_profit"]
        else None
    )


def _with_profit(positions: DataFrame, strategy: str, quantity: int) -> DataFrame:
    long_pnl = (col("exit_price") - col("entry_price")) * quantity
    return positions.select(
        lit(strategy).alias("strategy"),
        *("symbol", "entry_date", "side"),
        lit(quantity).alias("qty"),
        *("entry_price", "outcome", "exit_date", "exit_price"),
        when(col("side") == "buy", long_pnl).otherwise(0 - long_pnl).alias("pnl"),
    )
