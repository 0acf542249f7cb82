"""Vectorised word splitting and hashing for blocks of texts within a task."""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

BLOCK_BYTES = 1 << 19
# Per-row overhead added to the text size, so that blocks of short texts also stay small.
_BYTES_PER_ROW = 128
# Odd 64-bit multiplier for the rolling hashes: 2^64 divided by the golden ratio.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15
# With any multiplier, a rolling hash collides on some regular patterns of a few hundred characters.
_MAX_ROLLING_HASH_LENGTH = 200


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate(([True], values[1:] != values[:-1]))[: len(values)]
    )


def iter_block_slices(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Return slices that split the texts into blocks of at most ``block_bytes`` plus one text."""
    starts = sizes_to_offsets(pc.binary_length(texts).to_numpy() + _BYTES_PER_ROW)[:-1]
    boundaries = [*find_run_starts(starts // block_bytes).tolist(), len(texts)]
    return map(slice, boundaries, boundaries[1:])


def find_hash_positions(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the index of each hash in the small array ``known``, or -1 if it is absent."""
    return (
        pc.index_in(hashes, value_set=pa.array(known, pa.uint64()))
        .fill_null(-1)
        .to_numpy()
    )


class Spans(NamedTuple):
    """Ordered character ranges in a block. ``owners`` holds the index of each range's text."""

    starts: np.ndarray
    ends: np.ndarray
    owners: np.ndarray


class TextBlock:
    """Texts concatenated into one array of code points, with a newline after each text."""

    def __init__(self, texts: Sequence[str]):
        self.size = len(texts)
        self.joined = "\n".join([*texts, ""])
        self.points = np.frombuffer(self.joined.encode("utf-32-le"), np.uint32).astype(
            np.intp
        )
        self.offsets = sizes_to_offsets([len(text) + 1 for text in texts])
        self._alphabet = np.flatnonzero(np.bincount(self.points))

    def per_character(self, func: Callable[[str], int], dtype: type) -> np.ndarray:
        """Map ``func`` over every character, calling it only once per distinct character."""
        lookup_table = np.zeros(self._alphabet.max(initial=0) + 1, dtype)
        lookup_table[self._alphabet] = [
            func(chr(code_point)) for code_point in self._alphabet
        ]
        return lookup_table.take(self.points)

    def runs(self, char_classes: np.ndarray) -> Spans:
        """Return the maximal runs of each character class except 0. Newlines must have class 0."""
        boundaries = find_run_starts(char_classes)
        nonzero_runs = np.flatnonzero(char_classes[boundaries])
        starts = boundaries[nonzero_runs]
        runs_per_text = np.diff(np.searchsorted(starts, self.offsets))
        return Spans(
            starts,
            boundaries[nonzero_runs + 1],
            np.repeat(np.arange(self.size), runs_per_text),
        )

    def words(self) -> Spans:
        """Return the spans of the words, splitting on ASCII whitespace."""
        return self.runs(self.per_character(lambda c: c not in " \t\n\v\f\r", bool))

    def per_text(
        self, text_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        """Count each text's occurrences in ``text_indices``, or sum their integer ``weights``."""
        return np.bincount(text_indices, weights, self.size).astype(np.int64)


class SpanHasher:
    """Computes 64-bit hashes of a block's spans. Spans that are equal after normalisation hash equally."""

    def __init__(self, block: TextBlock, normalize: Callable[[str], str] = str):
        self._codes = codes = block.per_character(
            lambda c: ord(normalize(c)[0]) + 1, np.uint64
        )
        self._powers = np.cumprod(np.full(len(codes), HASH_MULTIPLIER, np.uint64))
        self._sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * self._powers, out=self._sums[1:])
        self._inverse = np.uint64(pow(HASH_MULTIPLIER, -len(codes), 1 << 64))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        inverse_powers = self._powers[::-1][starts] * self._inverse
        hashes = mix64((self._sums[ends] - self._sums[starts]) * inverse_powers)
        long_indices = np.flatnonzero(ends - starts > _MAX_ROLLING_HASH_LENGTH)
        long_spans = zip(starts[long_indices].tolist(), ends[long_indices].tolist())
        hashes[long_indices] = [
            xxh3_64_intdigest(self._codes[start:end]) for start, end in long_spans
        ]
        return hashes


def hash_words(words: Sequence[str]) -> np.ndarray:
    """Hash each word with :class:`SpanHasher`."""
    block = TextBlock(words)
    return SpanHasher(block)(block.offsets[:-1], block.offsets[1:] - 1)


def hash_word_windows(
    word_hashes: np.ndarray, text_indices: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and hash of every n-gram of ``width`` words within a single text."""
    num_windows = max(len(word_hashes) - width + 1, 0)
    window_hashes = word_hashes[:num_windows].copy()
    for offset in range(1, width):
        window_hashes *= np.uint64(HASH_MULTIPLIER)
        window_hashes += word_hashes[offset : offset + num_windows]
    starts = np.flatnonzero(
        text_indices[:num_windows] == text_indices[width - 1 : width - 1 + num_windows]
    )
    return starts, mix64(window_hashes[starts])
