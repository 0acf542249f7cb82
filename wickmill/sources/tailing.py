"""Tail text files from stored byte offsets, reading appended data in bounded blocks.

The *file state* records what has been read: the ``size`` through the last newline, the number of
``lines``, the ``header``, and the ``digests`` of each block of ``block_bytes``. Tasks open files
directly and read one block at a time, so a file may be far larger than executor memory.
"""

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    floor,
    isnull,
    lit,
    make_valid_utf8,
    posexplode,
    sequence,
    sort_array,
    struct,
    substring_index,
    try_element_at,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wickmill.sources.landing import get_executor_file_system

FILE_STATE_SCHEMA = "size bigint, lines bigint, header string, digests array<string>, block_bytes bigint"


@dataclass(frozen=True)
class TailConfig:
    """Settings for tailing files.

    With ``thorough``, every previously read block of a changed file is rehashed, which detects any
    rewrite. Otherwise only the first and last blocks are checked, so the cost does not grow with
    file size.
    """

    block_bytes: int = 8 << 20
    thorough: bool = True


def find_resume_points(files: DataFrame, tail_config: TailConfig) -> DataFrame:
    """Find the offset at which to resume reading each file.

    ``files`` has ``path``, ``location``, ``length`` and any previous file state. ``continues`` is
    true if the file still starts with the content already read; otherwise its state is reset.
    ``end`` is the offset just past its current last newline.
    """
    size, block = col("size"), col("block")
    known_blocks = files.where(size <= col("length")).select(
        *("path", "location", "size", "block_bytes"),
        F.size("digests").alias("blocks"),
        posexplode("digests").alias("block", "digest"),
    )
    if not tail_config.thorough:
        known_blocks = known_blocks.where((block == 0) | (block == col("blocks") - 1))
    rewritten_files = (
        _distribute_reads(known_blocks, _verify_block, "altered boolean")
        .where("altered")
        .distinct()
    )
    non_empty_files = files.where("length > 0").select("path", "location", "length")
    end_offsets = _distribute_reads(non_empty_files, _find_end_offset, "end bigint")

    initial_state = {
        "size": lit(0),
        "lines": lit(0),
        "header": lit(None),
        "digests": array().cast("array<string>"),
        "block_bytes": lit(tail_config.block_bytes),
    }
    is_continuation = col("continues")
    return (
        files.join(rewritten_files, "path", "left")
        .join(end_offsets, "path", "left")
        .fillna({"end": 0})
        .withColumn(
            "continues", (size <= col("end")).eqNullSafe(True) & isnull("altered")
        )
        .withColumns(
            {
                n: when(is_continuation, col(n)).otherwise(default)
                for n, default in initial_state.items()
            }
        )
    )


def read_blocks(resume_points: DataFrame) -> DataFrame:
    """Read the unread blocks, returning one row per ``path`` and ``block`` with its ``digest``.

    ``content`` holds the new lines that start in the block, and ``line_count`` counts them.
    A previously blank file has no recorded lines and is read from the beginning.
    """
    start = when(col("lines") > 0, col("size")).otherwise(0)
    block_bytes = col("block_bytes")
    block_indices = sequence(
        floor(start / block_bytes), floor((col("end") - 1) / block_bytes)
    )
    unread_blocks = resume_points.where("end > size").select(
        *("path", "location", "size", "end", "block_bytes"),
        start.alias("start"),
        try_element_at("digests", lit(-1)).alias("last_digest"),
        explode(block_indices).alias("block"),
    )
    schema = "block bigint, digest string, line_count bigint, content binary"
    content = make_valid_utf8(col("content").cast("string"))
    return _distribute_reads(unread_blocks, _read_block, schema).withColumn(
        "content", content
    )


def update_file_states(resume_points: DataFrame, blocks: DataFrame) -> DataFrame:
    """Update the states from :func:`find_resume_points` with the output of :func:`read_blocks`."""
    first_line = when(col("block") == 0, substring_index("content", "\n", 1))
    read_summary = blocks.groupBy("path").agg(
        F.min("block").cast("int").alias("first_block"),
        sort_array(collect_list(struct("block", "digest")))["digest"].alias(
            "new_digests"
        ),
        F.sum("line_count").alias("new_lines"),
        F.max(first_line).alias("first_line"),
        bool_or(col("content").rlike(r"[^\r\n]")).alias("has_text"),
    )
    lines = col("lines")
    total_lines = when((lines > 0) | col("has_text"), lines + col("new_lines"))
    merged_digests = concat(F.slice("digests", 1, col("first_block")), "new_digests")
    updated_state = {
        "size": col("end"),
        "lines": coalesce(total_lines, lines),
        "header": when(lines > 0, col("header")).otherwise(col("first_line")),
        "digests": coalesce(merged_digests, "digests"),
    }
    return (
        resume_points.join(read_summary, "path", "left")
        .withColumns(updated_state)
        .select(resume_points.columns)
    )


def with_line_offsets(
    blocks: DataFrame, file_states: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return each block's ``content`` and ``lines_before``, plus file header and ``extra_cols``."""
    reverse_window = Window.partitionBy("path").orderBy(desc("block"))
    lines_before = (col("lines") - F.sum("line_count").over(reverse_window)).alias(
        "lines_before"
    )
    line_offsets = blocks.select("path", "block", "line_count").join(
        file_states, "path"
    )
    line_offsets = line_offsets.select(
        "path", "block", lines_before, "header", *extra_cols
    )
    return blocks.select("path", "block", "content").join(
        line_offsets, ["path", "block"]
    )


def _distribute_reads(
    requests: DataFrame, read_fn: Callable[[pa.NativeFile, dict], dict], schema: str
) -> DataFrame:
    """Run ``read_fn`` on the executors for each request, returning ``path`` and the result."""
    schema = f"path string, {schema}"
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for location, file_requests in groupby(rows, itemgetter("location")):
            file_system, file_path = get_executor_file_system(location)
            with file_system.open_input_file(file_path) as file:
                for row in file_requests:
                    yield pa.RecordBatch.from_pylist(
                        [row | read_fn(file, row)], arrow_schema
                    )

    # Set the partition count explicitly: each tiny request row can trigger megabytes of I/O.
    num_partitions = int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        requests.repartition(num_partitions)
        .sortWithinPartitions("location")
        .mapInArrow(read_partition, schema)
    )


def _digest(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def _verify_block(file: pa.NativeFile, known: dict) -> dict:
    block_start = known["block"] * known["block_bytes"]
    block_end = min(block_start + known["block_bytes"], known["size"])
    is_intact = (
        block_end <= file.size()
        and _digest(file.read_at(block_end - block_start, block_start))
        == known["digest"]
    )
    return {"altered": not is_intact}


def _find_end_offset(file: pa.NativeFile, listed: dict, step: int = 1 << 16) -> dict:
    for chunk_end in range(min(listed["length"], file.size()), 0, -step):
        chunk_start = max(chunk_end - step, 0)
        if (
            newline_pos := file.read_at(chunk_end - chunk_start, chunk_start).rfind(
                b"\n"
            )
        ) >= 0:
            return {"end": chunk_start + newline_pos + 1}
    return {"end": 0}


def _read_block(file: pa.NativeFile, request: dict, step: int = 1 << 16) -> dict:
    block_start = request["block"] * request["block_bytes"]
    end_offset = request["end"]
    block_end = min(block_start + request["block_bytes"], end_offset)
    overlap_size = request["size"] - block_start
    block = file.read_at(block_end - block_start, block_start)
    overlap_differs = (
        0 < overlap_size <= len(block)
        and _digest(block[:overlap_size]) != request["last_digest"]
    )
    if len(block) < block_end - block_start or overlap_differs:
        raise OSError(
            f"{request['path']} was rewritten while it was read; follow it again"
        )

    if block_start <= request["start"]:
        content = block[request["start"] - block_start :]
    else:
        content = (file.read_at(1, block_start - 1) + block).partition(b"\n")[2]
    for offset in range(block_end, end_offset, step):
        if not content or content.endswith(b"\n"):
            break
        content += b"".join(
            file.read_at(min(step, end_offset - offset), offset).partition(b"\n")[:2]
        )
    return {
        "digest": _digest(block),
        "line_count": content.count(b"\n"),
        "content": content,
    }
