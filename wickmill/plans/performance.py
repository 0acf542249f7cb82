"""Queries for trade reconciliation and trading dashboard metrics."""

from pyspark.sql import DataFrame, SparkSession

from wickmill.jobs import reporting
from wickmill.operators import exits, hindsight, performance
from wickmill.operators.bars import get_usable_bars
from wickmill.operators.sketches import approximate_quantiles
from wickmill.operators.trades import aggregate_daily_activity, reconcile
from wickmill.sources.scratch import create_scratch_dir
from wickmill.sources.tables import read_table, read_tables


def trade_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged order with its latest broker status and P&L."""
    trade_log, order_updates = read_tables(
        spark, data_dir, "trade_log", "broker_orders"
    )
    return reporting.reconcile_trades(
        trade_log, order_updates, create_scratch_dir(spark)
    )


def performance_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all dashboard tables and return the summary metrics."""
    fills = read_table(spark, data_dir, "fills")
    return reporting.build_dashboard(
        _load_trade_results(spark, data_dir), fills, create_scratch_dir(spark)
    )


def equity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and cumulative P&L."""
    return performance.equity_curve(_load_trade_results(spark, data_dir))


def symbol_pnl_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all traded symbols by P&L, both unscaled and scaled by price tier."""
    return performance.symbol_ranking(_load_trade_results(spark, data_dir))


def weekday_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average per-trade P&L by weekday."""
    return performance.weekday_averages(_load_trade_results(spark, data_dir))


def pnl_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of per-trade P&L with one-dollar bins."""
    return performance.pnl_histogram(_load_trade_results(spark, data_dir))


def pnl_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability density of per-trade P&L at 500 points."""
    return performance.pnl_density(_load_trade_results(spark, data_dir))


def pnl_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the median, quartiles and tail quantiles of per-trade P&L for each symbol."""
    return approximate_quantiles(_load_trade_results(spark, data_dir), "symbol", "pnl")


def scaled_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trade's hypothetical P&L with positions sized by price tier."""
    return performance.scaled_trades(_load_trade_results(spark, data_dir))


def recent_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all reconciled trades, most recent first."""
    return performance.recent_trades(_load_trade_results(spark, data_dir))


def recent_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank fills within each trading day, most recent first."""
    return performance.recent_fills(read_table(spark, data_dir, "fills"))


def latest_day_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the latest trading day's fills, most recent first."""
    return performance.recent_fills(
        performance.fills_on(read_table(spark, data_dir, "fills"))
    )


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate predictions, signals, orders and fills by day to expose discrepancies."""
    predictions, fills = read_tables(spark, data_dir, "prediction_log", "fills")
    return aggregate_daily_activity(
        predictions, _load_trade_results(spark, data_dir), fills
    )


def bracket_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first exit hit (stop-loss or take-profit) and its P&L for each filled order."""
    trade_log, order_updates, bars = read_tables(
        spark, data_dir, "trade_log", "broker_orders", "bars"
    )
    return exits.find_bracket_exits(trade_log, order_updates, get_usable_bars(bars))


def realised_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily realized P&L and remaining position using FIFO fill matching."""
    return exits.daily_realized_pnl(read_table(spark, data_dir, "fills"))


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare logged probabilities with observed outcome rates in bins of width 0.1."""
    predictions, bars = read_tables(spark, data_dir, "prediction_log", "bars")
    return hindsight.compute_calibration(predictions, get_usable_bars(bars))


def price_drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum drawdown and recovery date."""
    return hindsight.compute_max_drawdowns(
        get_usable_bars(read_table(spark, data_dir, "bars"))
    )


def _load_trade_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile(*read_tables(spark, data_dir, "trade_log", "broker_orders"))
