"""Read and write WARC archives as a table of chunks, keyed by ``record_id`` and ``chunk_no``.

Payloads of any size are split into rows of bounded size, so neither the writer nor the reader
holds a whole record in memory. Tasks open the archives through PyArrow file systems, which support
shared directories, HDFS, S3 and Google Cloud Storage.
"""

from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from urllib.parse import unquote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    greatest,
    least,
    length,
    lit,
    md5,
    posexplode,
    regexp_replace,
    sequence,
    sha1,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from wickmill.llm.blocks import iter_block_slices
from wickmill.llm.frames import Columns, map_batches, checkpoint_and_free_shuffles
from wickmill.llm.warc_format import read_records, write_records
from wickmill.sources.folders import HadoopPath, publishing
from wickmill.sources.landing import get_executor_file_system

CHUNK_BYTES = 64 << 10
#: ``payload_digest`` is the record's declared SHA-1, ``stored_bytes`` the size of the payload
#: stored in the record itself, and ``running_digest`` the SHA-1 of that payload through this chunk.
CHUNK_SCHEMA = (
    "record_id string, chunk_no int, is_last boolean, record_type string, page_id long, "
    "url string, date string, refers_to string, content_type string, payload_digest string, "
    "stored_bytes long, http_head binary, data binary, running_digest string"
)
_HTTP_HEADER_PREFIX = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
_BATCH_BYTES = 2 << 20
_BYTES_PER_ROW = 1024


def pages_to_chunks(
    pages: DataFrame,
    captured_at: datetime,
    min_revisit_bytes: int = 1000,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Convert each page to the chunk rows of one record, with its UTF-8 ``html`` as the payload.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    ``page_id`` becomes the response, and the others become revisits that refer to it and store no
    payload. Ties go to the largest ``url``, and null ids sort lowest. Null ``html`` gives a single
    empty chunk, and a null ``url`` is omitted. Record ids are derived from the page id, URL, payload
    and capture time, so a duplicate row yields the same record twice. Other columns are ignored.
    """
    if chunk_bytes < 1:
        raise ValueError("chunk_bytes must be positive")
    date = captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = coalesce(col("html").cast("binary"), lit(b""))
    records = pages.select(
        col("page_id").cast("long"), "url", payload.alias("payload")
    ).select(
        "*",
        length("payload").cast("long").alias("size"),
        sha1("payload").alias("digest"),
    )
    # A second hash guards against crafted SHA-1 collisions.
    records = records.withColumns(
        {"record_id": _record_id(date), "check": xxhash64("payload")}
    )
    originals = (
        records.where(col("size") >= min_revisit_bytes)
        .groupBy("digest", "check")
        .agg(
            F.max(struct("page_id", "url", "record_id")).alias("top"),
            count("*").alias("n"),
        )
        .where("n > 1")
        .select("digest", "check", col("top.record_id").alias("original"))
    )

    is_revisit = coalesce(col("original") != col("record_id"), lit(False))
    stored_bytes = when(is_revisit, 0).otherwise(col("size"))
    last_chunk_no = greatest(ceil(stored_bytes / chunk_bytes) - 1, lit(0)).cast("int")
    chunk_length = least(stored_bytes, lit(chunk_bytes)).cast("int")
    payload_chunks = transform(
        sequence(lit(0), last_chunk_no),
        lambda n: col("payload").substr(n * chunk_bytes + 1, chunk_length),
    )
    http_header = concat(
        lit(_HTTP_HEADER_PREFIX), col("size").cast("string"), lit("\r\n\r\n")
    )
    chunks = records.join(
        checkpoint_and_free_shuffles(originals), ["digest", "check"], "left"
    ).select("*", posexplode(payload_chunks).alias("chunk_no", "data"))
    return chunks.select(
        "record_id",
        "chunk_no",
        (col("chunk_no") == last_chunk_no).alias("is_last"),
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        "page_id",
        "url",
        lit(date).alias("date"),
        when(is_revisit, col("original")).alias("refers_to"),
        lit("application/http; msgtype=response").alias("content_type"),
        col("digest").alias("payload_digest"),
        stored_bytes.alias("stored_bytes"),
        when(col("chunk_no") == 0, http_header.cast("binary")).alias("http_head"),
        "data",
    )


def regroup_record_chunks(chunks: DataFrame) -> DataFrame:
    """Co-locate and sort each record's chunks after a shuffle or a round trip through a table.

    Duplicate records are dropped.
    """
    deduplicated = chunks.repartition("record_id").dropDuplicates(
        ["record_id", "chunk_no"]
    )
    return deduplicated.sortWithinPartitions("record_id", "chunk_no")


def write_archives(chunks: DataFrame, folder: str, level: int = 1) -> int:
    """Write each partition to a ``.warc.gz`` file in a new directory and return the record count.

    Chunks must be in the order produced by :func:`pages_to_chunks`, :func:`read_archives` or
    :func:`regroup_record_chunks`. Each payload is verified against its digest as it is written. A
    retried task replaces its own file with a rename, and the directory is published only when
    complete. Empty input gives an empty directory. Whitespace and control characters in URLs are
    percent-encoded.
    """
    spark = chunks.sparkSession
    if HadoopPath(spark, folder).exists():
        raise FileExistsError(folder)
    with publishing(spark, folder.rstrip("/")) as path:
        staging_dir = HadoopPath(spark, path)
        staging_dir.create()
        write_partition = partial(_write, folder=staging_dir.qualified(), level=level)
        return (
            map_batches(chunks, "records long", write_partition)
            .agg(F.sum("records"))
            .first()[0]
            or 0
        )


def read_archives(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Stream a directory's ``.warc`` and ``.warc.gz`` files into rows of ``CHUNK_SCHEMA``.

    All record types are read, and each record yields at least one chunk. The HTTP header is set on
    the first chunk. A corrupt or truncated file fails the job with an error that names the file.
    """
    if chunk_bytes < 1:
        raise ValueError("chunk_bytes must be positive")
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc{,.gz}")
        .load(folder)
    )
    files = listing.select(col("_metadata.file_path").alias("uri"))
    return map_batches(
        files, CHUNK_SCHEMA, partial(_read_archive_batches, chunk_bytes=chunk_bytes)
    )


def build_record_index(chunks: DataFrame) -> DataFrame:
    """Return one row per record read, with the size and SHA-1 of its full payload.

    A revisit inherits both from the original record, and its ``refers_to`` is that record's page
    id; all are null if the original is missing. ``intact`` is true if the declared digest matches.
    """
    last_chunks = chunks.where("is_last").drop(
        "data", "http_head", "content_type", "date"
    )
    records = checkpoint_and_free_shuffles(last_chunks)
    is_revisit = col("record_type").eqNullSafe("revisit")
    originals = records.where(~is_revisit).select(
        col("record_id").alias("refers_to"),
        col("page_id").alias("original_page"),
        "stored_bytes",
        "running_digest",
    )
    revisits = records.where(is_revisit).drop("stored_bytes", "running_digest")
    referenced_originals = originals.join(
        revisits.select("refers_to").distinct(), "refers_to"
    ).distinct()
    resolved = revisits.join(
        checkpoint_and_free_shuffles(referenced_originals), "refers_to", "left"
    )
    return resolved.unionByName(
        records.where(~is_revisit), allowMissingColumns=True
    ).select(
        "page_id",
        col("stored_bytes").alias("payload_bytes"),
        col("running_digest").alias("payload_digest"),
        "record_type",
        col("original_page").alias("refers_to"),
        "record_id",
        "url",
        (col("chunk_no") + 1).alias("n_chunks"),
        (col("running_digest") == col("payload_digest")).alias("intact"),
    )


def _record_id(date: str) -> Column:
    """Build a deterministic, name-based UUID so that task retries produce the same id."""
    name_hash = md5(
        to_json(struct("page_id", "url", "digest", lit(date).alias("date")))
    )
    return regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "urn:uuid:$1-$2-3$3-8$4-$5"
    )


def _write(
    batches: Iterator[pa.RecordBatch], folder: str, level: int
) -> Iterator[Columns]:
    task_context = TaskContext.get()
    chunks = (
        chunk
        for batch in batches
        for block_slice in iter_block_slices(batch["data"])
        for chunk in batch[block_slice].to_pylist()
    )
    first_chunk = next(chunks, None)
    if first_chunk is None:
        return
    fs, path = get_executor_file_system(folder)
    attempt_path = f"{path}/_attempt-{task_context.taskAttemptId()}"
    with fs.open_output_stream(
        attempt_path, compression=None, buffer_size=_BATCH_BYTES
    ) as sink:
        record_count = write_records(chain([first_chunk], chunks), sink, level)
    fs.move(attempt_path, f"{path}/part-{task_context.partitionId():06d}.warc.gz")
    yield {"records": [record_count]}


def _read_archive_batches(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[Columns]:
    buffer, buffered_bytes = [], 0
    for uri in (uri for batch in batches for uri in batch["uri"].to_pylist()):
        for chunk in _read_file_chunks(uri, chunk_bytes):
            buffer.append(chunk)
            buffered_bytes += len(chunk["data"]) + _BYTES_PER_ROW
            if buffered_bytes >= _BATCH_BYTES:
                yield _rows_to_columns(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield _rows_to_columns(buffer)


def _read_file_chunks(uri: str, chunk_bytes: int) -> Iterator[dict]:
    fs, path = get_executor_file_system(unquote(uri))
    with fs.open_input_stream(
        path, compression=None, buffer_size=_BATCH_BYTES
    ) as source:
        try:
            yield from read_records(source, chunk_bytes)
        except ValueError as error:
            raise ValueError(f"{uri}: {error}") from error


def _rows_to_columns(rows: list[dict]) -> Columns:
    return {name: [row[name] for row in rows] for name in rows[0]}
