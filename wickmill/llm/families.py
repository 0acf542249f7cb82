"""Cluster exact and near duplicates so that corpus statistics count each cluster once."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    lit,
    size,
    struct,
    xxhash64,
)

from wickmill.llm.blocks import (
    SpanHasher,
    Spans,
    TextBlock,
    mix64,
    find_run_starts,
    hash_word_windows,
)
from wickmill.llm.frames import (
    Columns,
    broadcast_if_small,
    checkpoint_and_free_shuffles,
    sanitize_text,
)

FINGERPRINT_SCHEMA = "bands array<long>, passages array<long>"
# MinHash LSH: texts match with probability 0.997 at 70% Jaccard similarity, and 0.024 at 20%.
_SHINGLE_WORDS = 3
_BANDS = 16
_HASHES_PER_BAND = 2
_ENOUGH_BANDS = 3
# Winnowing: a passage's fingerprint is the minimum hash of 32 consecutive eight-word windows.
_PASSAGE_WORDS, _WINDOWS_PER_PASSAGE = 8, 32


def text_key() -> Column:
    """Return a content hash that identifies exact duplicates regardless of their ids."""
    return xxhash64(sanitize_text())


def compute_fingerprints(block: TextBlock, words: Spans) -> Columns:
    """Compute the ``FINGERPRINT_SCHEMA`` columns from lowercased texts.

    MinHash bands detect edited copies, and passage hashes detect excerpts.
    """
    word_hashes = SpanHasher(block, str.lower)(words.starts, words.ends)
    columns = {}
    for name, width, fingerprint_fn in (
        ("bands", _SHINGLE_WORDS, _compute_minhash_bands),
        ("passages", _PASSAGE_WORDS, _winnow_passage_hashes),
    ):
        starts, windows = hash_word_windows(word_hashes, words.owners, width)
        fingerprints, owners = fingerprint_fn(windows, words.owners[starts])
        offsets = np.searchsorted(owners, np.arange(block.size + 1)).astype(np.int32)
        columns[name] = pa.ListArray.from_arrays(offsets, fingerprints.view(np.int64))
    return columns


def find_duplicate_clusters(fingerprinted: DataFrame) -> DataFrame:
    """Return ``text_key`` and ``family`` for exact duplicates and near duplicates of longer texts.

    The input needs ``text_key``, ``n_words`` and the columns from :func:`compute_fingerprints`.
    Each fingerprint is assigned to the longest text that contains it. A text is a near duplicate
    if at least three of its bands or most of its passages are assigned to other texts, and the key
    of the longest of those is its cluster id (``family``). Any other text represents its own
    cluster.
    """
    rank = struct((-col("n_words")).alias("shortness"), "text_key").alias("rank")

    def explode_fingerprints(column: str, min_matches: Column) -> DataFrame:
        rule = struct(
            lit(column == "bands").alias("banded"),
            min_matches.cast("int").alias("enough"),
        )
        texts = fingerprinted.select("text_key", rank, rule.alias("rule"), column)
        return texts.withColumn("mark", explode(array_distinct(column))).drop(column)

    min_passages = size(array_distinct("passages")) / 2 + 1
    members = explode_fingerprints("bands", lit(_ENOUGH_BANDS)).unionByName(
        explode_fingerprints("passages", min_passages)
    )
    shared = checkpoint_and_free_shuffles(
        members.groupBy("mark").count().where("count > 1").select("mark")
    )
    members = checkpoint_and_free_shuffles(
        members.join(shared, "mark", "left_semi").distinct()
    )
    representatives = checkpoint_and_free_shuffles(
        members.groupBy("mark").agg(F.min("rank").alias("head"))
    )
    near_duplicates = (
        members.join(representatives, "mark")
        .where("head != rank")
        .groupBy("text_key", "rule")
        .agg(F.min("head").alias("head"), count("*").alias("count"))
        .where("count >= rule.enough")
        .drop("rule")
    )
    exact_duplicates = (
        fingerprinted.groupBy("text_key", rank.alias("head")).count().where("count > 1")
    )
    cluster_id = F.min("head")["text_key"].alias("family")
    return checkpoint_and_free_shuffles(
        near_duplicates.unionByName(exact_duplicates)
        .groupBy("text_key")
        .agg(cluster_id)
    )


def select_cluster_representatives(
    documents: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Keep one row per cluster representative. Only repeated texts go through deduplication."""
    join_condition = text_key() == col("text_key")
    representatives = clusters.where("text_key = family").select("text_key")
    unique = documents.join(
        broadcast_if_small(clusters.select("text_key")), join_condition, "left_anti"
    )
    duplicated = documents.join(
        broadcast_if_small(representatives), join_condition, "left_semi"
    )
    return unique.unionByName(
        checkpoint_and_free_shuffles(duplicated.dropDuplicates(["text"]))
    )


def _compute_minhash_bands(
    shingles: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the MinHash bands of each text that has a shingle, and each band's text index."""
    text_starts = find_run_starts(owners)
    multipliers = (
        mix64(np.arange(1, _BANDS * _HASHES_PER_BAND + 1, dtype=np.uint64)) | 1
    )
    bands = np.zeros((_BANDS, len(text_starts)), np.uint64)
    for band, band_multipliers in zip(bands, multipliers.reshape(_BANDS, -1)):
        for multiplier in band_multipliers:
            band[:] = mix64(
                band + np.minimum.reduceat(shingles * multiplier, text_starts)
            )
    return bands.T.ravel(), np.repeat(owners[text_starts], _BANDS)


def _winnow_passage_hashes(
    windows: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum hash of each run of consecutive windows, and its text index.

    A text shorter than one run contributes its overall minimum.
    """
    min_hashes, span = windows.copy(), 1
    while span < _WINDOWS_PER_PASSAGE:
        same_text = owners[:-span] == owners[span:]
        np.minimum(
            min_hashes[:-span],
            min_hashes[span:].copy(),
            out=min_hashes[:-span],
            where=same_text,
        )
        span *= 2
    selected = np.zeros(len(windows), bool)
    selected[: 1 - span] = owners[: 1 - span] == owners[span - 1 :]
    selected[1:] &= min_hashes[1:] != min_hashes[:-1]
    selected[find_run_starts(owners)] = True
    return min_hashes[selected], owners[selected]
