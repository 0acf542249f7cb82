"""Reorder out-of-order bars using a per-symbol watermark.

A symbol's watermark trails its latest bar by the allowed delay. Its *buffer* holds the accepted
bars at or after the watermark, at most one per day, each marked ``released`` once it is emitted.
Rows are reduced to one per symbol and date before any window function, even for skewed symbols.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    datediff,
    desc,
    isnotnull,
    isnull,
    lit,
    unix_date,
    when,
)

from wickmill.functions.numeric import is_true
from wickmill.operators.series import history, full_history_window


@dataclass(frozen=True)
class WatermarkPolicy:
    """How long a bar is buffered while waiting for earlier ones, in days of event time.

    If ``idle_days`` is set, a symbol times out when its latest bar trails the feed's latest bar by
    more than that: all its buffered bars are released, and earlier bars are late from then on.
    Otherwise an idle symbol waits indefinitely, and symbols are independent of each other.
    """

    delay_days: int = 14
    idle_days: int | None = None

    def __post_init__(self) -> None:
        if min(self.delay_days, self.idle_days or 0) < 0:
            raise ValueError("a bar cannot wait for a negative number of days")


def with_arrival_status(
    checked_rows: DataFrame, buffer: DataFrame, policy: WatermarkPolicy
) -> DataFrame:
    """Add a ``status`` to checked vendor rows, which arrive after the buffer in ``row_id`` order.

    The status is the first match of 'invalid', 'late' (behind the watermark on arrival), 'repeat'
    (a duplicate of an accepted date) and 'accepted'.
    """
    key_columns = ["symbol", "bar_date"]
    is_buffered = isnotnull("released")
    first_row = col("first_row")

    def build_lookahead_window(gap_days: int) -> WindowSpec:
        latest_first = Window.partitionBy("symbol").orderBy(desc("day_number"))
        return latest_first.rangeBetween(Window.unboundedPreceding, -gap_days - 1)

    beyond_delay_window = build_lookahead_window(policy.delay_days)
    precedes_released_bar = ~is_buffered & bool_or("released").over(
        build_lookahead_window(0)
    )
    buffered_bars = buffer.select("symbol", col("date").alias("bar_date"), "released")
    date_states = (
        checked_rows.where(isnull("reason"))
        .unionByName(buffered_bars, allowMissingColumns=True)
        .groupBy(key_columns)
        .agg(F.min("row_id").alias("first_row"), F.max("released").alias("released"))
        .withColumn("day_number", unix_date("bar_date"))
        .select(
            *key_columns,
            (
                bool_or(is_buffered).over(beyond_delay_window) | precedes_released_bar
            ).alias("is_closed"),
            F.min(first_row).over(beyond_delay_window).alias("closing_row"),
            when(~is_buffered, first_row).alias("winning_row"),
        )
    )
    status = (
        when(col("is_closed") | (col("row_id") > col("closing_row")), "late")
        .when(col("row_id") == col("winning_row"), "accepted")
        .otherwise("repeat")
    )
    valid_rows = checked_rows.where(isnull("reason")).join(date_states, key_columns)
    invalid_rows = checked_rows.where(isnotnull("reason")).withColumn(
        "status", lit("invalid")
    )
    return invalid_rows.union(valid_rows.select(*checked_rows.columns, status))


def with_release_status(bars: DataFrame, policy: WatermarkPolicy) -> DataFrame:
    """Update a buffer's release flags after accepted bars are added with ``released`` set to false.

    ``is_due`` marks bars to release now because no earlier bar can still be accepted: every earlier
    day is behind the watermark or already has a bar. ``stays`` marks bars to retain in the buffer
    because a duplicate would not yet be late.
    """
    bar_date = col("date")
    latest_date = col("newest")
    days_from_watermark = datediff(bar_date, latest_date) + policy.delay_days + 1
    is_ready = count_if("stays").over(history()) >= days_from_watermark
    if policy.idle_days is not None:
        is_ready |= is_true(
            datediff(bars.agg(F.max(bar_date)).scalar(), latest_date) > policy.idle_days
        )
    return (
        bars.withColumn("newest", F.max(bar_date).over(full_history_window()))
        .withColumn("stays", days_from_watermark > 0)
        .withColumn("is_due", is_ready & ~col("released"))
        .withColumn("released", col("released") | col("is_due"))
        .drop("newest")
    )
