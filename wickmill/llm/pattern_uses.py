"""Count the occurrences of lexical patterns across a corpus."""

from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wickmill.llm.blocks import HASH_MULTIPLIER, SpanHasher, TextBlock, hash_words
from wickmill.llm.bloom import build_bloom_filter, probe_bloom_filter
from wickmill.llm.frames import (
    Columns,
    map_batches,
    checkpoint_and_free_shuffles,
    iter_text_blocks,
    sanitize_text,
    with_computed_columns,
)

_LETTER, _DIGIT, _MARK = 1, 2, 3


def with_pattern_counts(patterns: DataFrame, documents: DataFrame) -> DataFrame:
    """Add ``uses``, the number of occurrences of each ``pattern`` in the full document texts.

    A pattern's slot is a wildcard. A slot between two words is assumed to be one token wide.
    """
    hashed_patterns = checkpoint_and_free_shuffles(
        with_computed_columns(patterns, [col("pattern")], "hash long", _hash_patterns)
    )
    count_matches = partial(
        _count, bitmap=build_bloom_filter(hashed_patterns, hashed_patterns.count())
    )
    partial_counts = map_batches(
        documents.select(sanitize_text().alias("text")),
        "hash long, uses long",
        count_matches,
    )
    total_counts = partial_counts.groupBy("hash").agg(F.sum("uses").alias("uses"))
    return (
        hashed_patterns.join(total_counts, "hash", "left")
        .fillna({"uses": 0})
        .drop("hash")
    )


def _positional_hashes(
    first: np.ndarray, second: np.ndarray, third: np.ndarray
) -> list[np.ndarray]:
    """Return the additive hash term for each trigram position. A wildcard contributes nothing."""
    multiplier = np.uint64(HASH_MULTIPLIER)
    return [
        terms.view(np.int64)
        for terms in (first * multiplier * multiplier, second * multiplier, third)
    ]


def _hash_patterns(patterns: Sequence[str]) -> Columns:
    tokens = [
        t for pattern in patterns for t in f"_ _ {pattern.strip('_ ')}".split(" ")[-3:]
    ]
    hashes = hash_words(tokens) * np.array([token != "_" for token in tokens])
    return {"hash": sum(_positional_hashes(*hashes.reshape(-1, 3).T))}


def _classify_character(character: str) -> int:
    if character.isalnum():
        return _DIGIT if character.isdecimal() else _LETTER
    return 0 if character.isspace() or character == "_" else _MARK


def _count(batches: Iterator[pa.RecordBatch], bitmap: Broadcast) -> Iterator[Columns]:
    occurrences = Counter()
    for _, texts in iter_text_blocks(batches):
        block = TextBlock(texts)
        char_classes = block.per_character(_classify_character, np.uint8)
        # Alternate the class of punctuation so that adjacent marks become separate tokens.
        char_classes[::2] += char_classes[::2] == _MARK
        starts, ends, text_indices = block.runs(char_classes)
        hashes = SpanHasher(block, str.lower)(starts, ends)
        hashes[char_classes[starts] == _DIGIT] = hash_words(["0"])
        # Insert two padding tokens before each text so that no trigram spans two texts.
        padded = np.ones(len(hashes) + 2 * block.size, np.uint64)
        padded[np.arange(len(hashes)) + 2 * text_indices + 2] = hashes
        first, second, third = _positional_hashes(padded[:-2], padded[1:-1], padded[2:])
        for keys in (third, second + third, first + third, first + second + third):
            matched_keys, counts = np.unique(
                keys[probe_bloom_filter(bitmap, keys)], return_counts=True
            )
            occurrences.update(dict(zip(matched_keys.tolist(), counts.tolist())))
    yield {"hash": list(occurrences), "uses": list(occurrences.values())}
