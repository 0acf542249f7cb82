"""The pages and archives in these tests are synthetic, and some are deliberately corrupted."""

import gzip
import hashlib
import io
import tracemalloc
from datetime import datetime, timezone

import pytest
from pyspark import TaskContext

from tests.builders import create_df, records
from tests.llm.corpus import generate_text, with_conflicting_columns
from wickmill.llm import warc
from wickmill.llm.tables import TABLE_SCHEMAS
from wickmill.llm.warc_format import read_records, write_records

NOON = datetime(2025, 1, 2, 12, tzinfo=timezone.utc)


def sha1(content: bytes) -> str:
    return hashlib.sha1(content).hexdigest()


def record(payload: bytes) -> bytes:
    header = (
        "WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <urn:x:1>\r\n"
        f"WARC-Payload-Digest: sha1:{sha1(payload)}\r\nContent-Length: {len(payload)}\r\n\r\n"
    )
    return header.encode() + payload + b"\r\n\r\n"


def test_pages_round_trip_and_large_duplicates_become_revisit_records(spark, tmp_path):
    large_html = "é" * 500
    small_html = "x" * 999
    multi_chunk_html = generate_text(50_000) + "\r\n\r\nWARC/1.1\r\n"
    htmls = [
        large_html,
        large_html,
        large_html,
        small_html,
        small_html,
        None,
        "",
        multi_chunk_html,
    ]
    rows = [
        (n, f"http://example.org/{n}\r\nX: y", html) for n, html in enumerate(htmls)
    ]
    rows += [rows[0], rows[2], (None, None, large_html)]
    pages_df = with_conflicting_columns(
        create_df(spark, TABLE_SCHEMAS["pages"], rows), "payload", "size"
    ).coalesce(2)

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError

    chunks_df = warc.pages_to_chunks(pages_df, NOON, chunk_bytes=333)
    archive_dir = tmp_path / "my archives"
    assert warc.write_archives(
        chunks_df.mapInArrow(fail_first_attempt, chunks_df.schema), str(archive_dir)
    ) == len(rows)
    archive_df = warc.read_archives(spark, str(archive_dir), chunk_bytes=4096)
    index_df = warc.build_record_index(archive_df).where("intact")
    actual = records(
        index_df,
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    payloads = [
        (page_id, (html or "").encode()) for page_id, _, html in sorted(rows, key=str)
    ]
    revisits = dict.fromkeys((0, 1, None), ("revisit", 2))
    assert actual == [
        (page_id, len(body), sha1(body), *revisits.get(page_id, ("response", None)))
        for page_id, body in payloads
    ]

    page_chunks = records(
        archive_df.where("page_id = 7"), "chunk_no", "data", "running_digest"
    )
    assert b"".join(data for _, data, _ in page_chunks) == multi_chunk_html.encode()
    assert page_chunks[2][2] == sha1(multi_chunk_html.encode()[: 3 * 4096])
    warc_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in archive_dir.glob("*.warc.gz")
    )
    assert (
        warc_bytes.count(large_html.encode()) == 2
        and b"example.org/7%0D%0AX:%20y\r\n" in warc_bytes
    )
    regrouped_df = warc.regroup_record_chunks(archive_df.repartition(3))
    assert warc.write_archives(regrouped_df, str(tmp_path / "copy")) == len(rows) - 2


def test_large_record_is_streamed_with_bounded_memory():
    source = io.BytesIO(gzip.compress(record(bytes(40 << 20)), 1))
    sink = io.BytesIO()
    tracemalloc.start()
    assert write_records(read_records(source, warc.CHUNK_BYTES), sink, 1) == 1
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        peak_bytes < 2 << 20 and gzip.decompress(sink.getvalue()).count(0) == 40 << 20
    )


@pytest.mark.parametrize(
    "content",
    [
        record(b"abcdef")[:-7],
        gzip.compress(record(b"abc"))[:-12],
        record(b"") + b"junk",
    ],
)
def test_read_raises_on_corrupt_archive(content):
    with pytest.raises(ValueError):
        list(read_records(io.BytesIO(content), 2))


def test_read_raises_on_oversized_http_header():
    content = record(b"x" * (17 << 20))
    content = content.replace(b"warc-type: resource", b"Content-Type: application/http")
    with pytest.raises(ValueError, match="header is longer"):
        list(read_records(io.BytesIO(content), warc.CHUNK_BYTES))


def test_write_raises_on_missing_or_corrupt_chunks():
    first, second, third = read_records(io.BytesIO(record(b"abcdef")), 2)
    for chunks in (
        [first, third],
        [first, second],
        [first, second | {"data": b"??"}, third],
    ):
        with pytest.raises(ValueError):
            write_records(chunks, io.BytesIO(), 1)
