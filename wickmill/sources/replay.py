"""Replay a stored table as a series of batches to backfill an incremental job."""

from collections.abc import Iterator
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_date

from wickmill.functions.numeric import to_indicator
from wickmill.session import run_concurrently
from wickmill.sources.folders import HadoopPath
from wickmill.sources.scratch import create_scratch_dir

DEFAULT_BATCH_COUNT = 3


def day_number(time_col: str) -> Column:
    """Convert a date or timestamp column to days since the epoch, for batching by whole days."""
    return unix_date(col(time_col).cast("date"))


def split_into_batches(
    rows: DataFrame, sort_key: Column, num_batches: int = DEFAULT_BATCH_COUNT
) -> list[DataFrame]:
    """Split rows into similarly sized ranges of a numeric ``sort_key``. Ties share a batch."""
    batch_number = _assign_batch_number(rows, sort_key, num_batches)
    return [rows.where(batch_number == batch_id) for batch_id in range(num_batches)]


class TableReplay:
    """Replays a table as a file stream, one :func:`split_into_batches` batch at a time."""

    def __init__(
        self, rows: DataFrame, sort_key: Column, num_batches: int = DEFAULT_BATCH_COUNT
    ):
        self._spark = rows.sparkSession
        scratch_dir = create_scratch_dir(self._spark)
        self._waiting = f"{scratch_dir}/waiting"
        self._inbox = f"{scratch_dir}/inbox"
        # One scan per batch is cheaper than a partitioned write, which sorts every task's rows.
        batches = enumerate(split_into_batches(rows, sort_key, num_batches))
        run_concurrently(
            self._spark, *(partial(self._put_aside, *batch) for batch in batches)
        )
        HadoopPath(self._spark, self._inbox).create()
        self._count = num_batches
        self.stream = read_parquet_stream(self._spark, self._inbox, rows.schema.toDDL())

    def deliveries(self) -> Iterator[int]:
        """Make the next batch visible to ``stream`` on each iteration, and yield its ID."""
        for batch_id in range(self._count):
            batch_dir = HadoopPath(self._spark, f"{self._waiting}/delivery={batch_id}")
            if batch_dir.exists():
                batch_dir.move_to(f"{self._inbox}/{batch_id}")
            yield batch_id

    def _put_aside(self, batch_id: int, batch_df: DataFrame) -> None:
        if not batch_df.isEmpty():
            batch_df.write.parquet(f"{self._waiting}/delivery={batch_id}")


def read_parquet_stream(spark: SparkSession, input_dir: str, schema: str) -> DataFrame:
    """Stream the Parquet files that arrive in ``input_dir`` or any of its subfolders."""
    return spark.readStream.schema(schema).parquet(input_dir, recursiveFileLookup=True)


def _assign_batch_number(rows: DataFrame, sort_key: Column, num_batches: int) -> Column:
    probabilities = [batch_id / num_batches for batch_id in range(1, num_batches)]
    boundaries = rows.select(sort_key.alias("order")).approxQuantile(
        "order", probabilities, 0.01
    )
    return sum((to_indicator(sort_key > boundary) for boundary in boundaries), lit(0))
