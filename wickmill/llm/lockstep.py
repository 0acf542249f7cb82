"""Align two tokenisations of a batch of texts within a task, using a vectorised two-pointer merge."""

from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Longer texts are split into parallel lanes so that one text cannot dominate the iteration count.
LANE_TOKENS = 256


class TokenBatch(NamedTuple):
    """The concatenated tokens of a batch of texts.

    ``ends`` holds each token's exclusive end byte offset. Text n starts at token ``bounds[n]``.
    """

    ids: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


class TokenAlignment(NamedTuple):
    """Index pairs of overlapping tokens, in order. ``cut`` marks pairs ending at the same byte."""

    a: np.ndarray
    b: np.ndarray
    cut: np.ndarray


def merge(
    first: TokenBatch, second: TokenBatch, lane_tokens: int = LANE_TOKENS
) -> TokenAlignment:
    """Align two tokenisations of the same bytes.

    The state holds each lane's two pointers and its stop index. Each iteration pairs the current
    tokens in every lane, advances the pointer whose token ends first (both on a tie), and drops
    finished lanes.
    """
    lane_bounds = np.union1d(first.bounds, np.arange(0, len(first.ids), lane_tokens))
    lane_start_bytes = np.append(0, first.ends)[lane_bounds[:-1]]
    state = np.array(
        [
            lane_bounds[:-1],
            np.searchsorted(second.ends, lane_start_bytes, "right"),
            lane_bounds[1:],
        ]
    )

    # The sum of a lane's pointers strictly increases, so it gives each pair a unique output index.
    a_indices = np.full(len(first.ids) + len(second.ids), -1)
    is_boundary = np.zeros(len(a_indices), bool)
    while state.size:
        a, b, stop = state
        end_diff = first.ends.take(a) - second.ends.take(b)
        pair_index = a + b
        a_indices[pair_index], is_boundary[pair_index] = a, end_diff == 0
        a += end_diff <= 0
        b += end_diff >= 0
        if not (is_active := a < stop).all():
            state = state.compress(is_active, axis=1)
    pair_indices = np.flatnonzero(a_indices >= 0)
    a = a_indices.take(pair_indices)
    return TokenAlignment(a, pair_indices - a, is_boundary.take(pair_indices))


def format_alignment_groups(
    first: TokenBatch, second: TokenBatch, alignment: TokenAlignment
) -> pa.Array:
    """Format each text's token ids, grouped at shared boundaries, as ``a1,a2|b1;a3|b2,b3``."""
    last_tokens = np.column_stack(
        (alignment.a[alignment.cut], alignment.b[alignment.cut])
    )
    group_sizes = np.diff(last_tokens, axis=0, prepend=-1).ravel()
    is_second = np.repeat(np.tile([False, True], len(last_tokens)), group_sizes)
    ids = np.empty(len(is_second), np.int32)
    ids[~is_second], ids[is_second] = first.ids, second.ids

    label_indices = 3 * ids
    group_ends = np.cumsum(group_sizes) - 1
    label_indices[group_ends[0::2]] += 1
    label_indices[group_ends[1::2]] += 2
    labels = _labels(int(ids.max(initial=0)).bit_length()).take(label_indices)
    return pc.ascii_rtrim(joined(labels, first.bounds + second.bounds), ";")


def byte_offsets(values: pa.Array) -> np.ndarray:
    """Return the offsets buffer of a newly built (unsliced) large string or large binary array."""
    return np.frombuffer(values.buffers()[1], np.int64, len(values) + 1)


def joined(values: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Concatenate the values between consecutive bounds without copying the data.

    ``values`` must meet the requirements of :func:`byte_offsets`.
    """
    offsets = pa.py_buffer(byte_offsets(values)[bounds])
    return pa.Array.from_buffers(
        values.type, len(bounds) - 1, [None, offsets, values.buffers()[2]]
    )


@cache
def _labels(bits: int) -> pa.Array:
    """Build a lookup table of every id below ``2**bits`` with each of the three separators."""
    return pa.array(
        (
            f"{token_id}{separator}"
            for token_id in range(1 << bits)
            for separator in ",|;"
        ),
        pa.large_string(),
    )
