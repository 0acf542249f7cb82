"""Maintain a live book of working or unmatched orders.

The book is the stream's only state. Once an order is logged and has a final broker status, it moves
to the settled results table. If another broker update arrives, the order is looked up there and
corrected or reopened, so late updates are never dropped.

Some orders never settle because they are unknown to the broker or were never logged. An idle
timeout moves them to the dormant orders table, where they are looked up in the same way.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from wickmill.functions.market_time import trading_day
from wickmill.operators.trades import trade_results
from wickmill.schemas import TRADE_RESULTS_SCHEMA
from wickmill.session import run_concurrently
from wickmill.sources.scratch import materialized
from wickmill.sources.stores import KeyedTable
from wickmill.streaming.sinks import start_foreach_batch, with_materialized_batch

FINAL_STATUSES = ("filled", "canceled", "expired", "rejected")

_TRADE_COLUMNS = ("ts", "symbol", "qty", "entry_price")
_UPDATE_COLUMNS = ("update_id", "updated_at", "status", "filled_avg_price")
_OPEN_ORDERS_SCHEMA = (
    "order_id string, reason string, ts timestamp_ntz, symbol string, qty int, entry_price double, "
    "update_id bigint, updated_at timestamp, status string, filled_avg_price double"
)


def open_book(spark: SparkSession, output: str) -> KeyedTable:
    """Return the open orders table, where ``reason`` is 'unlogged', 'unconfirmed' or 'working'."""
    path = f"{output}/order_book/open"
    return KeyedTable(spark, path, _OPEN_ORDERS_SCHEMA, ["order_id"], compact_after=4)


def settled_results_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of settled order results, each with the broker update it is based on."""
    schema = f"{TRADE_RESULTS_SCHEMA}, update_id bigint, updated_at timestamp"
    return KeyedTable(
        spark, f"{output}/order_book/settled", schema, ["order_id"], bucketed=True
    )


def dormant_orders(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of timed-out unsettled orders; ``last_heard`` is the last activity date."""
    schema = f"{_OPEN_ORDERS_SCHEMA}, last_heard date"
    return KeyedTable(
        spark, f"{output}/order_book/dormant", schema, ["order_id"], bucketed=True
    )


def read_all_results(spark: SparkSession, output: str) -> DataFrame:
    """Return results for all logged orders, settled or not, matching a batch reconciliation."""
    tables = _order_tables(spark, output)
    version = min(table.version() for table in tables.values())
    open_df, dormant_df, settled_df = (table.read(version) for table in tables.values())
    unsettled_df = open_df.union(dormant_df.select(open_df.columns))
    unsettled_df = trade_results(unsettled_df.where("reason <> 'unlogged'"))
    return unsettled_df.union(settled_df.select(unsettled_df.columns))


def follow_open_orders(
    trade_log: DataFrame,
    updates: DataFrame,
    output: str,
    every: str | None = None,
    idle_days: int | None = None,
) -> StreamingQuery:
    """Maintain :func:`open_book` and :func:`settled_results_table` from two unordered streams.

    If ``idle_days`` is set, an open order moves to :func:`dormant_orders` when both its log entry
    and its current update are more than that many days older than the latest row of either stream.
    The timeout uses event time, so batch boundaries and ordering do not affect which table an
    order ends up in.
    """
    if idle_days is not None and idle_days < 0:
        raise ValueError("an order cannot be idle for a negative number of days")
    spark = trade_log.sparkSession
    folder = f"{output}/order_book"
    tables = _order_tables(spark, output)
    open_table, dormant_table, settled_table = tables.values()

    def process_batch(events: DataFrame, batch: int) -> None:
        # Read the tables as of the previous batch so that replays are idempotent.
        order_ids = events.select("order_id").distinct()
        is_idle = lit(False)
        if idle_days is not None:
            is_idle = (
                datediff(
                    _advance_max_event_date(events, folder, batch),
                    _last_activity_date(),
                )
                > idle_days
            )
            order_ids = order_ids.union(
                open_table.read(batch - 1).where(is_idle).select("order_id")
            )
        open_df = open_table.lookup(order_ids, batch - 1).withColumn(
            "came_from", lit("book")
        )
        unmatched_ids = order_ids.join(open_df, "order_id", "left_anti")
        dormant_df = dormant_table.lookup(unmatched_ids, batch - 1).withColumn(
            "came_from", lit("dormant")
        )
        unsettled_df = open_df.union(dormant_df.select(open_df.columns))
        target_table_name = (
            when(isnull("reason"), "settled").when(is_idle, "dormant").otherwise("book")
        )
        merged_df = _merged(
            events, unsettled_df, settled_table.lookup(unmatched_ids, batch - 1)
        )
        routed_df = merged_df.withColumns(
            {"home": target_table_name, "last_heard": _last_activity_date()}
        )
        with materialized(routed_df, spark) as orders:
            run_concurrently(
                spark,
                *(partial(_move, orders, batch, *entry) for entry in tables.items()),
            )

    trade_events = trade_log.select("order_id", *_TRADE_COLUMNS)
    update_events = updates.select("order_id", *_UPDATE_COLUMNS)
    events = trade_events.unionByName(update_events, allowMissingColumns=True)
    return start_foreach_batch(
        events, folder, with_materialized_batch(spark, process_batch), every
    )


def _order_tables(spark: SparkSession, output: str) -> dict[str, KeyedTable]:
    """Return the order tables by name. Every order is in exactly one of them."""
    return {
        "book": open_book(spark, output),
        "dormant": dormant_orders(spark, output),
        "settled": settled_results_table(spark, output),
    }


def _move(orders: DataFrame, batch: int, home: str, table: KeyedTable) -> None:
    """Upsert the orders routed to this table and delete those that moved to another."""
    is_target = col("home") == home
    upsert_df = orders.where(is_target)
    if home == "settled":
        upsert_df = trade_results(upsert_df, "update_id", "updated_at")
    table.upsert(
        upsert_df, batch, orders.where(~is_target & (col("came_from") == home))
    )


def _last_activity_date() -> Column:
    return greatest(col("ts").cast("date"), trading_day("updated_at"))


def _advance_max_event_date(events: DataFrame, folder: str, batch: int) -> Column:
    """Update the stored maximum event date with this batch and return it as a literal column."""
    max_date_table = KeyedTable(
        events.sparkSession, f"{folder}/clock", "clock int, day date", ["clock"]
    )
    event_dates = (
        max_date_table.read(batch - 1)
        .select("day")
        .union(events.select(_last_activity_date()))
    )
    max_date_table.upsert(
        event_dates.agg(lit(0).alias("clock"), F.max("day").alias("day")), batch
    )
    return lit(max_date_table.read(batch).first().day).cast("date")


def _merged(
    events: DataFrame, unsettled_df: DataFrame, settled_df: DataFrame
) -> DataFrame:
    """Merge incoming events with stored orders into one row per order.

    Each row has the trade log fields, the latest broker update, the source table (``came_from``)
    and the ``reason`` the order is still open, which is null for settled orders.
    """

    def latest_struct(columns: tuple[str, ...]) -> Column:
        return F.max(when(isnotnull(columns[0]), struct(*columns)))

    settled_to_order_columns = {
        "qty": col("qty").cast("int"),
        "filled_avg_price": col("filled_price"),
        "came_from": lit("settled"),
    }
    reason = (
        when(isnull("ts"), "unlogged")
        .when(isnull("update_id"), "unconfirmed")
        .when(col("status").isin(*FINAL_STATUSES), None)
        .otherwise("working")
    )
    return (
        events.unionByName(unsettled_df, allowMissingColumns=True)
        .unionByName(
            settled_df.withColumns(settled_to_order_columns), allowMissingColumns=True
        )
        .groupBy("order_id")
        .agg(
            latest_struct(_TRADE_COLUMNS).alias("trade"),
            latest_struct(_UPDATE_COLUMNS).alias("update"),
            F.max("came_from").alias("came_from"),
        )
        .select("order_id", "trade.*", "update.*", "came_from")
        .withColumn("reason", reason)
    )
