"""A Bloom filter over a table's hashes, to prune most rows before a join with no false negatives."""

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr, shiftright, shiftrightunsigned

_BITS_PER_HASH = 512
_MAX_BITS = 1 << 28
_PROBE_SHIFTS = (0, 32)


def build_bloom_filter(df: DataFrame, num_hashes: int) -> Broadcast:
    """Build and broadcast a filter on ``hash``, sized for ``num_hashes`` values and capped at 32 MB."""
    num_bits = min(_BITS_PER_HASH << num_hashes.bit_length(), _MAX_BITS)
    probes = (
        shiftrightunsigned("hash", shift).bitwiseAND(num_bits - 1)
        for shift in _PROBE_SHIFTS
    )
    words = (
        df.select(explode(array(*probes)).alias("bit"))
        .groupBy(shiftright("bit", 6).alias("word"))
        .agg(expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(num_bits // 64, np.int64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
    return df.sparkSession.sparkContext.broadcast(bitmap)


def probe_bloom_filter(bitmap: Broadcast, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the signed hashes that may be in the filter."""
    words = bitmap.value
    indices = np.arange(len(hashes))
    for shift in _PROBE_SHIFTS:
        bit_positions = hashes >> shift & (64 * len(words) - 1)
        hits = np.flatnonzero(words[bit_positions >> 6] >> (bit_positions & 63) & 1)
        indices, hashes = indices[hits], hashes[hits]
    return indices
