"""Compute realised P&L from bracket order exits and from FIFO-matched fills."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_list,
    create_map,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    struct,
    trunc,
    when,
)

from wickmill.functions.market_time import trading_day
from wickmill.functions.numeric import all_of, is_true, is_finite
from wickmill.operators.ranking import with_rank, with_prefix_sums
from wickmill.operators.trades import get_latest_order_states, trade_results
from wickmill.sources.scratch import materialize

PURCHASE, SALE = -1, 1
# Cash flow sign for each fill side.
CASH_SIGNS = {"buy": PURCHASE, "sell": SALE, "sell_short": SALE}


def find_bracket_exits(
    trade_log: DataFrame, updates: DataFrame, valid_bars: DataFrame
) -> DataFrame:
    """For each filled order, find the first bracket leg hit by a bar after the fill date.

    ``outcome`` is 'take_profit' or 'stop_loss', 'both' if one bar hit both legs, 'open' if neither
    was hit, and 'no_legs' unless the legs are finite and differ. ``exit_pnl`` assumes an exit at
    the leg's price; ``slippage`` measures the fill's deviation from the limit price.
    """
    take_profit = col("take_profit")
    stop_loss = col("stop_loss")
    has_legs = is_true(
        is_finite(take_profit) & is_finite(stop_loss) & (take_profit != stop_loss)
    )
    orders = trade_log.join(get_latest_order_states(updates), "order_id")
    filled_orders = materialize(
        trade_results(
            orders, "take_profit", "stop_loss", trading_day("updated_at").alias("day")
        )
        .where(isnotnull("pnl"))
        .withColumn(
            "side",
            when(has_legs, when(take_profit > stop_loss, "buy").otherwise("short")),
        )
    )
    brackets = filled_orders.where(has_legs).select(
        "order_id",
        "symbol",
        "day",
        least(take_profit, stop_loss).alias("lower"),
        greatest(take_profit, stop_loss).alias("upper"),
    )

    is_buy = col("side") == "buy"
    hit_upper = col("above")
    hit_lower = col("below")
    outcome = (
        when(~has_legs, "no_legs")
        .when(isnull("exit_date"), "open")
        .when(hit_upper & hit_lower, "both")
        .when(hit_upper == is_buy, "take_profit")
        .otherwise("stop_loss")
    )
    exit_price = when(outcome == "take_profit", take_profit).when(
        outcome == "stop_loss", stop_loss
    )
    long_pnl = (exit_price - col("filled_price")) * col("qty")
    return filled_orders.join(
        find_first_breaches(brackets, valid_bars), "order_id", "left"
    ).select(
        "order_id",
        "symbol",
        "filled_price",
        col("pnl").alias("slippage"),
        "side",
        outcome.alias("outcome"),
        "exit_date",
        when(is_buy, long_pnl).otherwise(-long_pnl).alias("exit_pnl"),
    )


def find_first_breaches(brackets: DataFrame, valid_bars: DataFrame) -> DataFrame:
    """Find the first bar after each order's ``day`` that hits its ``upper`` or ``lower`` price.

    Monthly highs and lows prune the join, so each order is joined to at most two months of bars:
    its own month and the first later month with a breach.
    """

    def is_breached(high: Column, low: Column) -> Column:
        return (high >= col("upper")) | (low <= col("lower"))

    bars = materialize(valid_bars.select("symbol", "date", "high", "low"))
    bars = bars.withColumn("month", trunc("date", "month"))
    monthly_ranges = materialize(
        bars.groupBy("symbol", "month")
        .agg(F.max("high").alias("high"), F.min("low").alias("low"))
        .groupBy("symbol")
        .agg(collect_list(struct("month", "high", "low")).alias("months"))
    )
    breach_months = F.filter(
        "months", lambda month: is_breached(month["high"], month["low"])
    )
    later_breach_months = F.filter(
        breach_months["month"], lambda month: month > col("day")
    )
    candidate_months = array(trunc("day", "month"), array_min(later_breach_months))
    high, low = col("high"), col("low")
    breach = struct(
        col("date").alias("exit_date"),
        (high >= col("upper")).alias("above"),
        (low <= col("lower")).alias("below"),
    )
    return (
        brackets.join(monthly_ranges, "symbol")
        .select(*brackets.columns, explode(candidate_months).alias("month"))
        .join(bars, ["symbol", "month"])
        .where((col("date") > col("day")) & is_breached(high, low))
        .groupBy("order_id")
        .agg(F.min(breach).alias("first"))
        .select("order_id", "first.*")
    )


def daily_realized_pnl(fills: DataFrame) -> DataFrame:
    """Compute closed quantity, realised and cumulative P&L, and position per symbol and trading day.

    Matching is FIFO: the n-th share bought is matched to the n-th share sold, on the day of the
    later fill. Each fill covers an interval of cumulative quantity and each day closes one, so P&L
    is the sum of their overlaps times the signed fill prices. Windows that span a symbol's history
    run on daily aggregates rather than on individual fills.
    """
    sign = create_map(*(lit(x) for pair in CASH_SIGNS.items() for x in pair))[
        col("side")
    ]
    is_valid = all_of(is_finite(name) & (col(name) > 0) for name in ("qty", "price"))
    day_key = ["symbol", "sign", "day"]
    merged_fills = (
        fills.where(is_valid & col("side").isin(*CASH_SIGNS))
        .groupBy(
            "symbol", sign.alias("sign"), trading_day("ts").alias("day"), "ts", "price"
        )
        .agg(F.sum("qty").alias("qty"))
    )
    lots = materialize(with_rank(merged_fills, ["ts", "price"], "turn", day_key))
    daily_totals = materialize(_cumulative_share_counts(lots))

    lot_start = col("day_start") + col("before")
    matched_qty = least(lot_start + col("qty"), "closed") - greatest(
        lot_start, "closed_before"
    )
    daily_pnl = (
        with_prefix_sums(lots, day_key, "turn", {"before": col("qty")})
        .join(_match_closing_days(daily_totals), day_key)
        .where(matched_qty > 0)
        .groupBy("symbol", col("closed_on").alias("day"))
        .agg(F.sum(col("sign") * matched_qty * col("price")).alias("realised_pnl"))
    )
    return (
        daily_totals.join(daily_pnl, ["symbol", "day"], "left")
        .fillna({"realised_pnl": 0.0})
        .select(
            "symbol",
            "day",
            (col("closed") - col("closed_before")).alias("closed_qty"),
            "realised_pnl",
            F.sum("realised_pnl").over(_daily_window()).alias("cumulative_pnl"),
            (col("bought") - col("sold")).alias("position"),
        )
    )


def _daily_window() -> WindowSpec:
    return Window.partitionBy("symbol").orderBy("day")


def _cumulative_share_counts(lots: DataFrame) -> DataFrame:
    """Compute cumulative shares ``bought``, ``sold`` and ``closed`` through and before each day."""
    side_signs = {"bought": PURCHASE, "sold": SALE}
    daily_quantities = lots.groupBy("symbol", "day").agg(
        *(
            F.sum(when(col("sign") == sign, col("qty")).otherwise(0)).alias(name)
            for name, sign in side_signs.items()
        )
    )
    return (
        daily_quantities.withColumns(
            {name: F.sum(name).over(_daily_window()) for name in side_signs}
        )
        .withColumn("closed", least(*side_signs))
        .withColumns(
            {
                f"{n}_before": lag(n, 1, 0.0).over(_daily_window())
                for n in (*side_signs, "closed")
            }
        )
    )


def _match_closing_days(daily_totals: DataFrame) -> DataFrame:
    """Match each day's purchases and sales to the candidate days on which they close.

    Trade days and closing days both split cumulative quantity into intervals. At each interval
    start, the latest interval of each kind is forward-filled.
    """

    def build_interval(sign: int, total_col: str, is_closing: bool) -> Column:
        interval = struct(
            "day",
            col(f"{total_col}_before").alias("start"),
            col(total_col).alias("end"),
        )
        tag_cols = lit(sign).alias("sign"), lit(is_closing).alias("closes")
        return struct(*tag_cols, interval.alias("own"))

    intervals = array(
        build_interval(PURCHASE, "bought", False),
        build_interval(SALE, "sold", False),
        *(build_interval(sign, "closed", True) for sign in (PURCHASE, SALE)),
    )
    running_window = Window.partitionBy("symbol", "sign").orderBy("own.start")
    trade_interval, closing_interval = (
        F.max(when(col("closes") == is_closing, col("own"))).over(running_window)
        for is_closing in (False, True)
    )
    return (
        daily_totals.select("symbol", inline(intervals))
        .where("own.end > own.start")
        .select(
            "symbol",
            "sign",
            trade_interval["day"].alias("day"),
            trade_interval["start"].alias("day_start"),
            closing_interval["day"].alias("closed_on"),
            closing_interval["start"].alias("closed_before"),
            closing_interval["end"].alias("closed"),
        )
        .dropna()
        .distinct()
    )
