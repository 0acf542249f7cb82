"""Helpers for starting streaming queries that write micro-batches to tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wickmill.sources.scratch import materialized

BatchHandler = Callable[[DataFrame, int], object]


def start_foreach_batch(
    stream: DataFrame,
    folder: str,
    handler: BatchHandler,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``handler(batch_df, batch_id)``, checkpointing under ``folder``.

    By default the query processes all available data and stops. If ``every`` is set, it keeps
    running with that trigger interval. The last batch may be replayed after a restart, so
    ``handler`` must use the batch id to make its writes idempotent.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(handler)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{folder}/_checkpoint")
        .trigger(**trigger)
        .start()
    )


def with_materialized_batch(spark: SparkSession, handler: BatchHandler) -> BatchHandler:
    """Wrap a handler so that each batch is first materialized to a scratch table.

    The stream's source and state are then evaluated exactly once, whether the handler reads the
    batch repeatedly or not at all. The handler's joins also use adaptive query execution and the
    batch's actual size.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with materialized(batch_df, spark) as materialized_df:
            handler(materialized_df, batch_id)

    return process_batch
