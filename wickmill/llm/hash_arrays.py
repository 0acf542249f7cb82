"""Sorted arrays of hashed keys, range-partitioned into shards and compressed for shuffles.

Each row stores a delta-encoded run of keys. This takes a few bytes per key, compared with over
twenty when each key has its own Spark row.
"""

import struct
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from wickmill.llm.blocks import find_run_starts
from wickmill.llm.frames import Columns, map_batches

COUNTS_SCHEMA = "shard int, keys binary, counts binary"
# Header fields: number of values, bytes per value.
_HEADER_FORMAT = "<IB"
_MERGE_THRESHOLD_KEYS = 1 << 20


def pack(values: np.ndarray) -> bytes:
    """Compress non-negative integers with zstd, one byte plane at a time."""
    width = max((int(values.max(initial=0)).bit_length() + 7) // 8, 1)
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T[:width]
    frames = [pa.compress(plane.tobytes(), "zstd", asbytes=True) for plane in planes]
    return b"".join([struct.pack(_HEADER_FORMAT, len(values), width), *frames])


def unpack(packed: bytes) -> np.ndarray:
    """Decompress integers encoded by :func:`pack`."""
    count, width = struct.unpack_from(_HEADER_FORMAT, packed)
    planes = pa.decompress(
        packed[struct.calcsize(_HEADER_FORMAT) :], count * width, "zstd", asbytes=True
    )
    values = np.zeros((count, 8), np.uint8)
    values[:, :width] = np.frombuffer(planes, np.uint8).reshape(width, count).T
    return values.view("<i8").ravel()


def pack_sorted(keys: np.ndarray) -> bytes:
    """Delta-encode and compress keys sorted in ascending order."""
    return pack(np.diff(keys, prepend=0))


def unpack_sorted(packed: bytes) -> np.ndarray:
    """Decompress keys encoded by :func:`pack_sorted`."""
    return np.cumsum(unpack(packed))


def count_sorted_keys(sorted_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys of a sorted array and their counts."""
    starts = find_run_starts(sorted_keys)
    return sorted_keys[starts], np.diff(starts, append=len(sorted_keys))


def lookup_counts(
    keys: np.ndarray, counts: np.ndarray, wanted: np.ndarray
) -> np.ndarray:
    """Look up counts by binary search over sorted keys, returning 0 for missing keys."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64)
    indices = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[indices] == wanted, counts[indices], 0)


def find_matching_keys(
    keys: np.ndarray, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices into ``wanted`` and into the sorted ``keys`` of each match."""
    indices = np.searchsorted(keys, wanted)
    matched = (
        np.flatnonzero(keys.take(indices, mode="clip") == wanted)
        if len(keys)
        else indices[:0]
    )
    return matched, indices[matched]


def get_shard_slices(
    keys: np.ndarray, key_bits: int, num_shards: int
) -> dict[int, slice]:
    """Map each non-empty shard to the slice of sorted keys that falls in its range."""
    shard_ids = keys.view(np.uint64) // -(-(1 << key_bits) // num_shards)
    boundaries = [*find_run_starts(shard_ids).tolist(), len(keys)]
    return {
        int(shard_ids[start]): slice(start, end)
        for start, end in zip(boundaries, boundaries[1:])
    }


def build_count_rows(
    keys: np.ndarray, counts: np.ndarray, shard_slices: dict[int, slice]
) -> Columns:
    """Pack sorted keys and their counts into one ``COUNTS_SCHEMA`` row per shard."""
    return {
        "shard": list(shard_slices),
        "keys": [
            pack_sorted(keys[shard_slice]) for shard_slice in shard_slices.values()
        ],
        "counts": [pack(counts[shard_slice]) for shard_slice in shard_slices.values()],
    }


def counts_of(row: Columns) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the keys and counts of a ``COUNTS_SCHEMA`` row."""
    return unpack_sorted(row["keys"]), unpack(row["counts"])


def iter_batch_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield the rows of Arrow batches as dicts, converting only a few at a time."""
    for batch in batches:
        for start in range(0, len(batch), 16):
            yield from batch.slice(start, 16).to_pylist()


def partition_by_shard(df: DataFrame, num_shards: int, *sort_cols: Column) -> DataFrame:
    """Give each shard its own partition. Hash partitioning would cause shards to collide."""
    return df.repartitionById(num_shards, "shard").sortWithinPartitions(
        "shard", *sort_cols
    )


def iter_shard_totals(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Aggregate a stream of ``COUNTS_SCHEMA`` rows, yielding each shard's id, keys and totals.

    The rows must be grouped by shard, as produced by :func:`partition_by_shard`.
    """
    for shard, rows in groupby(iter_batch_rows(batches), itemgetter("shard")):
        runs, num_pending = [], 0
        for row in rows:
            runs.append(counts_of(row))
            num_pending += len(runs[-1][0])
            if num_pending > max(_MERGE_THRESHOLD_KEYS, len(runs[0][0])):
                runs, num_pending = [merge(runs)], 0
        yield shard, *merge(runs)


def sum_counts_by_key(counts: DataFrame, num_shards: int) -> DataFrame:
    """Sum ``COUNTS_SCHEMA`` rows by key, producing one row per shard."""

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard, keys, totals in iter_shard_totals(batches):
            yield build_count_rows(keys, totals, {shard: slice(None)})

    return map_batches(
        partition_by_shard(counts, num_shards), COUNTS_SCHEMA, aggregate_partition
    )


def merge(runs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Merge runs of keys and counts into sorted distinct keys and their summed counts."""
    keys, counts = map(np.concatenate, zip(*runs))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = find_run_starts(keys)
    return keys[starts], np.add.reduceat(counts[order], starts)
