"""Shingle sets, MinHash samples and odd sketches for estimating Jaccard similarity.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) flips one bit for each sample. Samples on which
two documents agree cancel in the XOR of their sketches, so its population count measures only the
few on which they differ. That makes a short bitmap most precise where similarity is high.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from wickmill.llm.blocks import (
    SpanHasher,
    TextBlock,
    mix64,
    sizes_to_offsets,
    hash_word_windows,
)

# A pair is verified exactly unless its estimate is this many standard deviations below threshold.
_MARGIN = 5.5


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and accuracy settings for near-duplicate detection.

    ``threshold`` is the minimum Jaccard similarity of two documents' sets of ``shingle_words``
    consecutive words. ``miss_rate`` is the maximum probability that a pair exactly at the
    threshold shares no LSH band.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    samples: int = 256
    sketch_bits: int = 512
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError("need shingle_words >= 1 and 0 < threshold <= 1")
        if self.sketch_bits < 64 or self.sketch_bits % 64:
            raise ValueError("sketch_bits must be a multiple of 64")
        self.banding()

    def banding(self) -> tuple[int, int]:
        """Return ``(bands, rows_per_band)`` for the longest bands that satisfy the miss rate."""
        for rows_per_band in range(self.samples, 0, -1):
            for bands in range(1, self.samples // rows_per_band + 1):
                if (1 - self.threshold**rows_per_band) ** bands <= self.miss_rate:
                    return bands, rows_per_band
        raise ValueError("too few samples for this threshold and miss rate")

    def estimate(self, distances: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from the Hamming distances between sketches."""
        parity_bias = np.maximum(1 - 2 * distances / self.sketch_bits, 1e-300)
        return np.maximum(
            1 + self.sketch_bits / (4 * self.samples) * np.log(parity_bias), 0
        )

    def most_odd_bits(self) -> int:
        """Return the largest Hamming distance at which a pair may still meet the threshold."""
        sampling_variance = self.threshold * (1 - self.threshold) / self.samples
        load = 8 * self.samples * (1 - self.threshold) / self.sketch_bits
        sketch_variance = (
            self.sketch_bits * (math.expm1(load) - load) / (4 * self.samples) ** 2
        )
        min_estimate = self.threshold - _MARGIN * math.sqrt(
            sampling_variance + sketch_variance
        )
        return (
            int(
                np.count_nonzero(
                    self.estimate(np.arange(self.sketch_bits + 1)) >= min_estimate
                )
            )
            - 1
        )

    def exact_threshold(self) -> Fraction:
        """Return the threshold as an exact fraction, without floating-point rounding error."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def reached_by(self, numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        """Check whether ``numerator / denominator`` meets the threshold, in integer arithmetic."""
        ratio = self.exact_threshold()
        return numerator * ratio.denominator >= denominator * ratio.numerator


def shingle_sets(texts: Sequence[str], width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, lowercasing only ASCII.

    A text with fewer than ``width`` words has one shingle of all its words. A text with no words
    has no shingles.
    """
    block = TextBlock(texts)
    words = block.words()
    hashes = SpanHasher(block, lambda c: c.lower() if c.isascii() else c)(
        words.starts, words.ends
    )
    starts, shingles = hash_word_windows(hashes, words.owners, width)
    word_offsets = sizes_to_offsets(block.per_text(words.owners))
    shingle_offsets = np.searchsorted(starts, word_offsets)
    sets = []
    for i in range(block.size):
        word_slice = slice(*word_offsets[i : i + 2])
        num_words = word_slice.stop - word_slice.start
        if 0 < num_words < width:
            sets.append(
                hash_word_windows(
                    hashes[word_slice], words.owners[word_slice], num_words
                )[1]
            )
        else:
            ordered = np.sort(shingles[shingle_offsets[i] : shingle_offsets[i + 1]])
            sets.append(
                np.concatenate((ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]))
            )
    return sets


def minhash_samples(sets: Sequence[np.ndarray], num_permutations: int) -> np.ndarray:
    """Return each set's minimum under each permutation, hashed with the permutation's id."""
    permutation_ids = np.arange(1, num_permutations + 1, dtype=np.uint64)
    sizes = np.array([len(shingles) for shingles in sets])
    non_empty = np.flatnonzero(sizes)
    starts = sizes_to_offsets(sizes)[non_empty]
    values = (np.concatenate(sets) >> 32).astype(np.uint32) | 1
    minima = np.zeros((len(sets), num_permutations), np.uint64)
    multipliers = mix64(permutation_ids).astype(np.uint32) | 1
    minima[non_empty] = np.array(
        [np.minimum.reduceat(values * m, starts) for m in multipliers]
    ).T
    return mix64(minima | permutation_ids << 32)


def odd_sketches(samples: np.ndarray, num_bits: int) -> np.ndarray:
    """Build a parity bitmap from each row of samples, packed into 64-bit words."""
    bit_indices = (samples % num_bits).astype(np.intp) + num_bits * np.arange(
        len(samples)
    )[:, None]
    flip_counts = np.bincount(bit_indices.ravel(), minlength=num_bits * len(samples))
    return np.packbits(flip_counts & 1).view(np.uint64).reshape(len(samples), -1)


def hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the row-wise Hamming distances between two arrays of sketches."""
    return np.bitwise_count(left ^ right).sum(axis=-1, dtype=np.int64)


def band_hashes(samples: np.ndarray, bands: int, rows_per_band: int) -> np.ndarray:
    """Return one LSH bucket for each band of ``rows_per_band`` consecutive samples."""
    return (
        samples[:, : bands * rows_per_band]
        .reshape(-1, bands, rows_per_band)
        .sum(axis=2)
        .view(np.int64)
    )
