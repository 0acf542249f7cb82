"""DataFrame utilities shared by the text operators."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    concat_ws,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wickmill.llm.blocks import BLOCK_BYTES, iter_block_slices
from wickmill.sources.scratch import materialize

Columns = Mapping[str, Any]

MAX_BROADCAST_IDS = 1_000_000
_UNKNOWN_SIZE = (1 << 63) - 1
_ROW_GROUP_BYTES = 128 << 20
_MIN_TASK_BYTES = 256 << 10
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitize_text(name: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with replacement characters."""
    return coalesce(make_valid_utf8(col(name).cast("string")), lit(""))


def with_computed_columns(
    df: DataFrame,
    input_cols: list[Column],
    schema: str,
    compute: Callable[..., Columns],
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` using an Arrow UDF, without a shuffle.

    ``compute`` receives a list of values per input column and returns one value per row for each
    output column. The first input column must be non-null string or binary; its size in bytes
    determines how many rows are passed per call.
    """
    _limit_arrow_batch_size(df.sparkSession)
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch.flatten()
            for block_slice in iter_block_slices(arrays[0], block_bytes):
                columns = compute(*(array[block_slice].to_pylist() for array in arrays))
                yield pa.RecordBatch.from_pydict(
                    columns, arrow_schema
                ).to_struct_array()
        pa.default_memory_pool().release_unused()

    # The optimizer would re-evaluate a deterministic UDF in every filter on its result.
    compute_udf = arrow_udf(process_batches, return_type).asNondeterministic()
    inputs = F.struct(
        *(source.alias(f"source{n}") for n, source in enumerate(input_cols))
    )
    return with_struct_fields(df, compute_udf(inputs))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate a struct once per row and add its fields as columns."""
    temp_col = make_temp_column_name()
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def map_batches(
    df: DataFrame,
    schema: str,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
) -> DataFrame:
    """Apply ``compute`` to each partition's Arrow batches and return the columns it yields."""
    _limit_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in compute(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_batches, schema)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless it is already configured.

    Executors hold several off-heap copies of each batch, and text columns make batches large.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Split batches with a ``text`` column into small blocks, yielding their rows and texts."""
    for batch in batches:
        for block_slice in iter_block_slices(batch["text"]):
            yield batch[block_slice], batch["text"][block_slice].to_pylist()


def row_key() -> Column:
    """Build a join key that distinguishes documents even when ids are null or duplicated.

    Rows with the same id and text share a key.
    """
    return concat_ws(":", col("doc_id").cast("string"), xxhash64(sanitize_text()))


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select the ``row_key`` and sanitized ``text`` of every document."""
    return documents.select(row_key().alias("row_key"), sanitize_text().alias("text"))


def join_on_row_key(documents: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``results``, which must have at most one row per ``row_key``, to the documents."""
    join_key = make_temp_column_name()
    result_cols = [name for name in results.columns if name != "row_key"]
    keyed = documents.withColumn(join_key, row_key()).drop(*result_cols)
    return keyed.join(
        results.withColumnRenamed("row_key", join_key), join_key, "left"
    ).drop(join_key)


def make_temp_column_name() -> str:
    """Generate a temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make each action within this context delete its shuffle files on completion."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def source_bytes(df: DataFrame) -> int | None:
    """Return the total size of the plan's source tables, or None if any size is unknown."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [
        int(str(leaves.apply(n).stats().sizeInBytes())) for n in range(leaves.size())
    ]
    return sum(sizes) if max(sizes) < _UNKNOWN_SIZE else None


def repartition_single_file(df: DataFrame) -> DataFrame:
    """Repartition a single-file table no larger than a row group, which one task would read.

    Any other table keeps its file splits and is not shuffled.
    """
    size = source_bytes(df) or 0
    num_partitions = min(
        size // _MIN_TASK_BYTES, df.sparkSession.sparkContext.defaultParallelism
    )
    if num_partitions > 1 and size <= _ROW_GROUP_BYTES and len(df.inputFiles()) == 1:
        return df.repartition(num_partitions)
    return df


def checkpoint_and_free_shuffles(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame in the shared scratch directory and delete upstream shuffle files.

    Shuffle partitions are sized for the corpus, but derived tables are often far smaller. To avoid
    small files, the output is coalesced to one partition per megabyte of source data or one per
    core, whichever is more.
    """
    spark = df.sparkSession
    if (size := source_bytes(df)) is not None:
        df = df.coalesce(max(size >> 20, spark.sparkContext.defaultParallelism))
    with freeing_shuffles(spark):
        return materialize(df)


def broadcast_if_small(ids: DataFrame) -> DataFrame:
    """Count a materialized id table and broadcast it if small, to avoid shuffling the texts."""
    return broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids


def sample_balanced_by_label(df: DataFrame, label_col: str, size: int) -> DataFrame:
    """Sample about ``size`` labelled documents, split equally across labels with enough rows.

    Sampling is deterministic, based on a hash of id and text. The added ``draw`` column gives the
    sample a pseudorandom order.
    """
    label_counts = checkpoint_and_free_shuffles(
        df.where(col(label_col).isNotNull()).groupBy(label_col).count()
    )
    rows_per_label = size / max(label_counts.count(), 1)
    uniform = pmod(xxhash64("doc_id", "text"), lit(1 << 52)) / (1 << 52)
    draw = uniform * col("count") / rows_per_label
    return (
        df.join(label_counts, label_col)
        .withColumn("draw", draw)
        .where("draw < 1")
        .drop("count")
    )
