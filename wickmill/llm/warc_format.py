"""Stream WARC 1.1 records to and from chunk rows, holding at most one chunk in memory."""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_FIELD = "Page-ID"
_RECORD_END = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WBITS = 31
_MAX_HEADER_BYTES = 1 << 24
_UNSAFE_URI_CHARS_RE = re.compile(r"[\x00-\x20\x7f]")


def write_records(chunks: Iterable[dict], sink: BinaryIO, level: int) -> int:
    """Write one gzip member per record and return the record count. Chunks must be in order."""
    record_count, expected_key = 0, None
    for chunk in chunks:
        if (chunk["record_id"], chunk["chunk_no"]) != (
            expected_key or (chunk["record_id"], 0)
        ):
            raise ValueError(
                f"chunk {chunk['chunk_no']} of {chunk['record_id']} is out of order"
            )
        if expected_key is None:
            compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
            digest = hashlib.sha1()
            sink.write(compressor.compress(_format_record_header(chunk)))
        digest.update(chunk["data"])
        sink.write(compressor.compress(chunk["data"]))
        expected_key = (chunk["record_id"], chunk["chunk_no"] + 1)
        if chunk["is_last"]:
            if (
                chunk["record_type"] != "revisit"
                and digest.hexdigest() != chunk["payload_digest"]
            ):
                raise ValueError(
                    f"the chunks of {chunk['record_id']} do not match its digest"
                )
            sink.write(compressor.compress(_RECORD_END) + compressor.flush())
            record_count = record_count + 1
            expected_key = None
    if expected_key:
        raise ValueError(f"the last chunk of {expected_key[0]} is missing")
    return record_count


def read_records(source: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    """Yield chunk rows from a plain or gzipped archive. Raises ``ValueError`` if it is corrupt."""
    stream = io.BufferedReader(source)
    if stream.peek(2)[:2] == _GZIP_MAGIC:
        stream = gzip.GzipFile(fileobj=stream)
    try:
        while line := stream.readline(_MAX_HEADER_BYTES):
            if line.startswith(b"WARC/"):
                yield from _read_record_chunks(stream, chunk_bytes)
            elif line.strip():
                raise ValueError(f"expected a WARC record, found {line[:40]!r}")
    except (EOFError, zlib.error, gzip.BadGzipFile) as error:
        raise ValueError(f"damaged compression: {error}") from error


def _format_record_header(chunk: dict) -> bytes:
    http_header = chunk["http_head"] or b""
    url = chunk["url"]
    digest = chunk["payload_digest"]
    digest = digest and base64.b32encode(bytes.fromhex(digest)).decode()
    fields = {
        "WARC-Type": chunk["record_type"],
        "WARC-Record-ID": f"<{chunk['record_id']}>",
        "WARC-Date": chunk["date"],
        "WARC-Target-URI": url
        and _UNSAFE_URI_CHARS_RE.sub(lambda match: quote(match[0]), url),
        "WARC-Refers-To": chunk["refers_to"] and f"<{chunk['refers_to']}>",
        "WARC-Profile": REVISIT_PROFILE if chunk["record_type"] == "revisit" else None,
        "WARC-Payload-Digest": digest and f"sha1:{digest}",
        PAGE_FIELD: chunk["page_id"],
        "Content-Type": chunk["content_type"],
        "Content-Length": len(http_header) + chunk["stored_bytes"],
    }
    lines = [
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    ]
    return "".join(["WARC/1.1\r\n", *lines, "\r\n"]).encode() + http_header


def _read_header(stream: BinaryIO, max_bytes: int = _MAX_HEADER_BYTES + 1) -> bytes:
    """Read up to and including the first blank line, or until ``max_bytes`` have been read."""
    header = bytearray()
    limit = min(max_bytes, _MAX_HEADER_BYTES + 1)
    while line := stream.readline(limit - len(header)):
        header += line
        if line in (b"\r\n", b"\n"):
            break
    if len(header) > _MAX_HEADER_BYTES:
        raise ValueError(f"a header is longer than {_MAX_HEADER_BYTES} bytes")
    return bytes(header)


def _read_record_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    header = _read_header(stream).decode(errors="replace")
    unfolded = re.sub(r"\r?\n[ \t]+", " ", header)
    pairs = (line.partition(":") for line in unfolded.split("\n"))
    fields = {name.lower(): value.strip(" \t\r") for name, _, value in pairs}
    if (
        not fields.get("content-length", "").isdecimal()
        or "warc-record-id" not in fields
    ):
        raise ValueError("a record lacks its length or its id")
    remaining = int(fields["content-length"])
    content_type = fields.get("content-type")
    http_header = None
    if content_type and content_type.startswith("application/http"):
        http_header = _read_header(stream, remaining)
        remaining -= len(http_header)
    raw_page_id = fields.get(PAGE_FIELD.lower(), "")
    record = {
        "record_id": fields["warc-record-id"].strip("<>"),
        "record_type": fields.get("warc-type"),
        "page_id": (
            int(raw_page_id) if raw_page_id.removeprefix("-").isdecimal() else None
        ),
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
        "content_type": content_type,
        "payload_digest": _parse_sha1_digest(fields.get("warc-payload-digest", "")),
        "stored_bytes": remaining,
    }
    digest = hashlib.sha1()
    for chunk_no in range(max(-(-remaining // chunk_bytes), 1)):
        read_size = min(remaining, chunk_bytes)
        data = stream.read(read_size)
        if len(data) < read_size:
            raise ValueError(f"record {record['record_id']} is cut short")
        digest.update(data)
        remaining -= read_size
        yield record | {
            "chunk_no": chunk_no,
            "is_last": not remaining,
            "http_head": None if chunk_no else http_header,
            "data": data,
            "running_digest": digest.hexdigest(),
        }


def _parse_sha1_digest(value: str) -> str | None:
    """Parse a ``sha1:``-prefixed Base32 or hex digest into hex; return ``None`` for other formats."""
    if re.fullmatch(r"(?i)sha1:[a-z2-7]{32}", value):
        return base64.b32decode(value[5:], casefold=True).hex()
    return value[5:].lower() if re.fullmatch(r"(?i)sha1:[0-9a-f]{40}", value) else None
