"""Reconciliation of logged orders against the broker's records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, max_by, when

from wickmill.functions.market_time import trading_day
from wickmill.functions.money import round_exact
from wickmill.functions.numeric import finite_or_null
from wickmill.operators.signals import BUFFERED, probability_signal

ORDER_NOT_FOUND = "Error: order not found"


def get_latest_order_states(order_updates: DataFrame) -> DataFrame:
    """Return the update with the highest ``update_id`` for each order."""
    value_cols = [
        name for name in order_updates.columns if name not in ("order_id", "update_id")
    ]
    return order_updates.groupBy("order_id").agg(
        F.max("update_id").alias("update_id"),
        *(max_by(name, "update_id").alias(name) for name in value_cols),
    )


def reconcile(trade_log: DataFrame, order_updates: DataFrame) -> DataFrame:
    """Join each logged order to its latest broker state and return the trade results."""
    return trade_results(
        trade_log.join(get_latest_order_states(order_updates), "order_id", "left")
    )


def trade_results(orders: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Build trade results from logged orders with the broker's ``status`` and ``filled_avg_price``."""
    results_df = orders.select(
        "order_id",
        "ts",
        "symbol",
        col("qty").cast("double").alias("qty"),
        "entry_price",
        finite_or_null(col("filled_avg_price")).alias("filled_price"),
        coalesce("status", lit(ORDER_NOT_FOUND)).alias("status"),
        *extra_cols,
    )
    return with_pnl(results_df)


def with_pnl(trades: DataFrame) -> DataFrame:
    """Set ``pnl`` for filled orders to the fill price minus the limit price, times the quantity.

    This ignores the side and the exit, so it measures entry slippage rather than realised profit.
    """
    filled_price = col("filled_price")
    slippage = finite_or_null((filled_price - col("entry_price")) * col("qty"))
    is_filled = (col("status") == "filled") & (filled_price != 0)
    pnl_df = trades.withColumn("pnl", when(is_filled, slippage))
    # A tiny loss rounds to -0.0; adding zero normalises it to 0.0.
    return pnl_df.withColumn("pnl", round_exact(col("pnl")) + 0.0)


def tier_quantity() -> Column:
    """Return the lot multiplier for a trade's price tier; lower entry prices get more lots."""
    price = col("entry_price")
    return when(price <= 5, 5).when(price <= 15, 3).otherwise(2)


def scaled_pnl() -> Column:
    """Multiply ``pnl``, which already includes the order quantity, by the price tier's quantity."""
    return col("pnl") * tier_quantity()


def aggregate_daily_activity(
    predictions: DataFrame, results: DataFrame, fills: DataFrame
) -> DataFrame:
    """Count scores, signals, orders, filled orders and fills per symbol and day."""
    log_date = col("ts").cast("date")

    def to_events(
        df: DataFrame, event_type: str, day: Column, is_actioned: Column
    ) -> DataFrame:
        return df.select(
            "symbol",
            day.alias("day"),
            lit(event_type).alias("kind"),
            is_actioned.alias("went_ahead"),
        )

    event_type = col("kind")
    is_actioned = col("went_ahead")
    return (
        to_events(
            predictions, "score", log_date, probability_signal(BUFFERED) != "hold"
        )
        .union(to_events(results, "order", log_date, col("status") == "filled"))
        .union(to_events(fills, "fill", trading_day("ts"), lit(True)))
        .groupBy("symbol", "day")
        .agg(
            count_if(event_type == "score").alias("scores"),
            count_if((event_type == "score") & is_actioned).alias("signals"),
            count_if(event_type == "order").alias("order_count"),
            count_if((event_type == "order") & is_actioned).alias("filled_orders"),
            count_if(event_type == "fill").alias("fill_count"),
        )
    )


def aggregate_daily_fills(fills: DataFrame) -> DataFrame:
    """Return fill count, quantity, notional and last timestamp per trading day, symbol and side."""
    qty = finite_or_null(col("qty"))
    price = finite_or_null(col("price"))
    return fills.groupBy(trading_day("ts").alias("day"), "symbol", "side").agg(
        count("*").alias("fill_count"),
        coalesce(F.sum(qty), lit(0.0)).alias("total_qty"),
        coalesce(F.sum(qty * price), lit(0.0)).alias("notional"),
        F.max("ts").alias("last_ts"),
    )
