"""Ingest a stream of overlapping vendor downloads into an append-only feed of new bars."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, max_by, when
from pyspark.sql.streaming import StreamingQuery

from wickmill.functions.numeric import to_indicator
from wickmill.operators.vendor import check_rows, mark_late_rows
from wickmill.schemas import BARS, VENDOR_HISTORY_SCHEMA
from wickmill.session import run_concurrently
from wickmill.sources.scratch import materialized
from wickmill.sources.stores import AppendLog, KeyedTable
from wickmill.streaming.sinks import start_foreach_batch, with_materialized_batch

_PROGRESS_SCHEMA = (
    "requested_symbol string, accepted bigint, late bigint, invalid bigint, last_date date, "
    "last_close double"
)


def accepted_bars_log(spark: SparkSession, output: str) -> AppendLog:
    """Return the log of accepted bars, whose dates are strictly increasing per symbol."""
    return AppendLog(spark, f"{output}/bar_intake/bars", BARS)


def set_aside(spark: SparkSession, output: str) -> AppendLog:
    """Return the quarantine log of late and invalid vendor rows, each with a ``reason``."""
    return AppendLog(
        spark,
        f"{output}/bar_intake/set_aside",
        f"{VENDOR_HISTORY_SCHEMA}, reason string",
    )


def intake_progress_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of ingestion progress per requested symbol.

    It holds the accepted, late and invalid row counts, and the last accepted date and close.
    """
    return KeyedTable(
        spark, f"{output}/bar_intake/progress", _PROGRESS_SCHEMA, ["requested_symbol"]
    )


def take_in_bars(
    vendor: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Ingest vendor rows arriving in ``row_id`` order, quarantining late and invalid rows."""
    spark = vendor.sparkSession
    progress_table = intake_progress_table(spark, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_progress = progress_table.lookup(
            batch_df.select("requested_symbol").distinct(), batch_id - 1
        )
        last_dates = previous_progress.select(
            col("requested_symbol").alias("symbol"), "last_date"
        )
        with materialized(mark_late_rows(batch_df, last_dates), spark) as classified_df:
            accepted_df = classified_df.where(isnull("reason")).withColumn(
                "date", col("bar_date")
            )
            run_concurrently(
                spark,
                lambda: accepted_bars_log(spark, output).append(accepted_df, batch_id),
                lambda: set_aside(spark, output).append(
                    classified_df.where(isnotnull("reason")), batch_id
                ),
                lambda: progress_table.upsert(
                    _update_progress(previous_progress, classified_df), batch_id
                ),
            )

    batch_handler = with_materialized_batch(spark, process_batch)
    return start_foreach_batch(
        check_rows(vendor), f"{output}/bar_intake", batch_handler, every
    )


def _update_progress(
    previous_progress: DataFrame, classified_df: DataFrame
) -> DataFrame:
    reason = col("reason")
    increments = classified_df.select(
        "requested_symbol",
        to_indicator(reason.isNull()).alias("accepted"),
        to_indicator(reason == "late").alias("late"),
        to_indicator(reason != "late").alias("invalid"),
        when(reason.isNull(), col("bar_date")).alias("last_date"),
        col("close").alias("last_close"),
    )
    return (
        previous_progress.unionByName(increments)
        .groupBy("requested_symbol")
        .agg(
            *(F.sum(name).alias(name) for name in ("accepted", "late", "invalid")),
            F.max("last_date").alias("last_date"),
            max_by("last_close", "last_date").alias("last_close"),
        )
    )
