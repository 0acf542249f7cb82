"""Incrementally maintain trade results, daily P&L and fill totals.

The broker may correct an order at any time, so there is no watermark and late rows are never
dropped. Spark's state store holds one small row per key, and each micro-batch writes only the keys
that it updated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, struct
from pyspark.sql.streaming import StreamingQuery

from wickmill.functions.market_time import trading_day
from wickmill.functions.money import sum_money
from wickmill.operators.performance import daily_symbol_pnl
from wickmill.operators.trades import aggregate_daily_fills, trade_results
from wickmill.schemas import FILLS_SCHEMA, TRADE_LOG_SCHEMA, TRADE_RESULTS_SCHEMA
from wickmill.session import run_concurrently
from wickmill.sources.replay import read_parquet_stream
from wickmill.sources.stores import AppendLog, KeyedTable
from wickmill.streaming.sinks import start_foreach_batch, with_materialized_batch

_DAILY_PNL_SCHEMA = (
    "symbol string, day date, trades bigint, wins bigint, daily_pnl double"
)
_FILL_TOTALS_SCHEMA = (
    "day date, symbol string, side string, fill_count bigint, total_qty double, notional double, "
    "last_ts timestamp"
)


def live_results(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of current results per logged order, maintained by :func:`follow_orders`."""
    return KeyedTable(
        spark, f"{output}/live_results", TRADE_RESULTS_SCHEMA, ["order_id"]
    )


def daily_pnl(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of trades, wins and P&L per symbol and day.

    Maintained by :func:`follow_daily_pnl`.
    """
    path = f"{output}/daily_pnl/totals"
    return KeyedTable(spark, path, _DAILY_PNL_SCHEMA, ["day", "symbol"], bucketed=True)


def fill_archive(spark: SparkSession, output: str) -> AppendLog:
    """Return the log of all fills, partitioned by trading day and written by :func:`archive_fills`."""
    return AppendLog(
        spark, f"{output}/fill_archive", f"{FILLS_SCHEMA}, day date", ["day"]
    )


def fill_totals(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of running fill totals per trading day, symbol and side.

    Maintained by :func:`follow_fill_totals`.
    """
    return KeyedTable(
        spark, f"{output}/fill_totals", _FILL_TOTALS_SCHEMA, ["day", "symbol", "side"]
    )


def follow_orders(
    trade_log: DataFrame, updates: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Reconcile streams of logged orders and broker updates, regardless of arrival order.

    The streams are unioned and aggregated by order id. Unlike a stream-stream join, this keeps only
    the latest update per order and can revise an earlier result.
    """
    table = live_results(trade_log.sparkSession, output)
    return _start_upsert_stream(
        _aggregate_order_results(trade_log, updates), table, every
    )


def follow_daily_pnl(
    trade_log: DataFrame, updates: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain :func:`daily_pnl` from a static trade log and a stream of broker updates.

    The trade log is loaded into the per-order state once. Each batch then retracts its orders'
    previous contributions and adds their new ones, reading only the buckets for the affected days.
    """
    spark = trade_log.sparkSession
    folder = f"{output}/daily_pnl"
    totals_table = daily_pnl(spark, output)
    schema = "day date, order_id string, ts timestamp_ntz, symbol string, pnl double"
    order_pnl_table = KeyedTable(
        spark, f"{folder}/orders", schema, ["day", "order_id"], bucketed=True
    )
    staging_log = AppendLog(spark, f"{folder}/trades", TRADE_LOG_SCHEMA)
    staging_log.append(trade_log, 0)

    def process_batch(results: DataFrame, batch_id: int) -> None:
        results = results.withColumn("day", col("ts").cast("date"))
        previous_pnl = daily_symbol_pnl(order_pnl_table.lookup(results, batch_id - 1))
        updated_totals = (
            previous_pnl.withColumns(
                {name: -col(name) for name in ("trades", "wins", "daily_pnl")}
            )
            .unionByName(daily_symbol_pnl(results))
            .unionByName(totals_table.lookup(results, batch_id - 1))
            .groupBy(*totals_table.keys)
            .agg(
                F.sum("trades").alias("trades"),
                F.sum("wins").alias("wins"),
                sum_money(col("daily_pnl")).alias("daily_pnl"),
            )
        )
        run_concurrently(
            spark,
            lambda: totals_table.upsert(updated_totals, batch_id),
            lambda: order_pnl_table.upsert(results, batch_id),
        )

    results = _aggregate_order_results(
        read_parquet_stream(spark, staging_log.path, TRADE_LOG_SCHEMA), updates
    )
    return start_foreach_batch(
        results, folder, with_materialized_batch(spark, process_batch), every, "update"
    )


def archive_fills(
    fills: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Append a stream of fills to :func:`fill_archive`."""
    archive = fill_archive(fills.sparkSession, output)
    fills_with_day = fills.withColumn("day", trading_day("ts"))
    return start_foreach_batch(fills_with_day, archive.path, archive.append, every)


def follow_fill_totals(
    fills: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain :func:`fill_totals`. Fills have no id, so identical rows are not deduplicated."""
    table = fill_totals(fills.sparkSession, output)
    return _start_upsert_stream(aggregate_daily_fills(fills), table, every)


def _start_upsert_stream(
    aggregated_df: DataFrame, table: KeyedTable, every: str | None
) -> StreamingQuery:
    upsert_batch = with_materialized_batch(table.spark, table.upsert)
    return start_foreach_batch(aggregated_df, table.path, upsert_batch, every, "update")


def _aggregate_order_results(trade_log: DataFrame, updates: DataFrame) -> DataFrame:
    """Aggregate both streams by order id and return the result for each logged order."""
    trade = struct("ts", "symbol", "qty", "entry_price").alias("trade")
    update = struct("update_id", "status", "filled_avg_price").alias("update")
    return trade_results(
        trade_log.select("order_id", trade)
        .unionByName(updates.select("order_id", update), allowMissingColumns=True)
        .groupBy("order_id")
        .agg(F.max("trade").alias("trade"), F.max("update").alias("update"))
        .where(isnotnull("trade"))
        .select("order_id", "trade.*", "update.*")
    )
