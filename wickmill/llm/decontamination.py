"""Detect benchmark items in documents, including variants with different numbers, names or units.

Items and documents are normalized to canonical templates, split into token windows and joined on
the window hashes. A size-bounded Bloom filter of the benchmark's windows removes nearly all
non-matching windows before the join, with no false negatives.
"""

from collections.abc import Iterator
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_size,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from wickmill.llm.bloom import build_bloom_filter, probe_bloom_filter
from wickmill.llm.frames import (
    Columns,
    join_on_row_key,
    broadcast_if_small,
    select_keyed_texts,
    map_batches,
    row_key,
    checkpoint_and_free_shuffles,
    iter_text_blocks,
    make_temp_column_name,
    sanitize_text,
    with_computed_columns,
)
from wickmill.llm.question_templates import (
    WORD,
    tokenize_literal_and_slotted,
    hash_template_windows,
    hash_text_templates,
)

# Minimum non-placeholder words per alignment, and the default minimum tokens per searched item.
MIN_WORDS = 4
# Lower minimum for an alignment that spans its entire item.
MIN_FULL_MATCH_WORDS = 2

_ITEM_WINDOWS_SCHEMA = (
    "item_id long, item_key long, item_tokens long, item_position long, reading long, hash long, "
    "item_values array<long>, types array<long>, template long"
)
_TEXT_WINDOWS_SCHEMA = (
    "row_key string, position long, reading long, hash long, values array<long>"
)


def find_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_coverage: float = 0.5,
    min_copied: int = 13,
    min_consistency: float = 0.5,
    min_tokens: int = MIN_WORDS,
    max_sharing: int = 10,
) -> DataFrame:
    """Find the benchmark items (``item_id``, ``text``) in each document, keyed by ``row_key``.

    Matching windows of ``window`` tokens at the same offset form an alignment. Where the item
    repeats a number, name or unit, the document must repeat the same substitute: an alignment is
    valid if at least ``min_consistency`` of the repeats are consistent. An item matches when valid
    alignments cover at least ``min_coverage`` of its tokens or copy at least ``min_copied`` tokens
    verbatim. ``changed_slots`` counts the placeholders with a different value, regardless of that
    value's word count. An item shorter than a window must match in full. Items with fewer than
    ``min_tokens`` tokens would cause false positives, so they are skipped (see
    :func:`find_skipped_items`). Each pair is compared under both tokenizations from
    :func:`tokenize_literal_and_slotted`, and the better match is reported.

    Boilerplate shared by more than ``max_sharing`` distinct item templates, such as a common
    instruction, is not evidence of contamination and is excluded from the join: only an item's
    remaining tokens count. An item that is entirely boilerplate must match in full.

    Substituted values are accepted only in alignments with at least four non-placeholder words, not
    necessarily adjacent, or two if the alignment spans the entire item. In other alignments only
    verbatim windows count; otherwise a list of names and numbers would match every similar list.
    """
    if window < MIN_WORDS or not 1 <= min_tokens <= window:
        raise ValueError(
            f"need a window of at least {MIN_WORDS} and 1 <= min_tokens <= window"
        )
    texts = benchmark.select(
        col("item_id").cast("long"), sanitize_text().alias("text")
    ).distinct()
    texts = texts.withColumn("item_key", xxhash64("text"))
    extract_windows = partial(_iter_item_windows, widths=range(min_tokens, window + 1))
    item_windows = checkpoint_and_free_shuffles(
        map_batches(texts, _ITEM_WINDOWS_SCHEMA, extract_windows)
    )
    item_windows = checkpoint_and_free_shuffles(
        _drop_boilerplate_windows(item_windows, max_sharing)
    )
    shape = struct("reading", size("types"))
    num_windows, shapes = item_windows.agg(count("*"), collect_set(shape)).first()
    bitmap = build_bloom_filter(item_windows, num_windows)
    probe = partial(
        _iter_text_windows, shapes=sorted(map(tuple, shapes)), bitmap=bitmap
    )
    text_windows = map_batches(
        select_keyed_texts(documents), _TEXT_WINDOWS_SCHEMA, probe
    )
    joined = text_windows.join(item_windows, ["reading", "hash"])

    pair_keys = [
        "row_key",
        "item_id",
        "item_key",
        "reading",
        "item_tokens",
        "only_whole",
    ]
    token = col("token")
    zipped = arrays_zip("item_values", "values", "types", "own")
    tokens = joined.select("*", posexplode(zipped).alias("step", "token")).select(
        *pair_keys,
        token["own"].alias("own"),
        (col("position") - col("item_position")).alias("offset"),
        (col("item_position") + col("step")).alias("place"),
        when(token["types"] != WORD, token["item_values"]).alias("original"),
        when(token["types"] != WORD, token["values"]).alias("substitute"),
        (col("item_values") == col("values")).alias("literal"),
    )
    # The collected sets are bounded: an alignment has at most one entry per item token.
    aligned_token = struct("place", "original", "substitute", "own")
    alignments = tokens.groupBy(*pair_keys, "offset").agg(
        collect_set(aligned_token).alias("tokens"),
        collect_set(when(col("literal"), aligned_token)).alias("literal_tokens"),
    )
    num_words = size(F.filter("tokens", lambda entry: entry["original"].isNull()))
    is_full_match = size(F.filter("tokens", lambda entry: entry["own"])) == col(
        "item_tokens"
    )
    has_enough_words = num_words >= when(is_full_match, MIN_FULL_MATCH_WORDS).otherwise(
        MIN_WORDS
    )
    alignments = alignments.withColumn(
        "tokens", when(has_enough_words, col("tokens")).otherwise(col("literal_tokens"))
    )
    slots = F.filter("tokens", lambda entry: entry["original"].isNotNull())
    num_originals = size(array_distinct(slots["original"]))
    num_mappings = size(
        array_distinct(
            zip_with(slots["original"], slots["substitute"], _hash_substitution)
        )
    )
    is_consistent = size(slots) - num_mappings >= min_consistency * (
        size(slots) - num_originals
    )

    matched_positions = (
        alignments.where(is_consistent & (is_full_match | ~col("only_whole")))
        .select(*pair_keys, inline("tokens"))
        .where("own")
        .groupBy(*pair_keys, "place")
        .agg(bool_or(col("original").eqNullSafe(col("substitute"))).alias("unchanged"))
    )
    match_stats = matched_positions.groupBy(*pair_keys).agg(
        (count("*") / col("item_tokens")).alias("coverage"),
        count_if("unchanged").alias("copied"),
        count_if(~col("unchanged")).alias("changed_slots"),
    )
    meets_threshold = (col("coverage") >= min_coverage) | (col("copied") >= min_copied)
    best_match = F.min(struct((-col("coverage")).alias("rank"), "changed_slots"))
    return (
        match_stats.where(meets_threshold)
        .groupBy("row_key", "item_id", "item_key")
        .agg(
            (-best_match["rank"]).alias("coverage"),
            best_match["changed_slots"].alias("changed_slots"),
        )
        .drop("item_key")
    )


def find_skipped_items(benchmark: DataFrame, min_tokens: int = MIN_WORDS) -> DataFrame:
    """Return items too short to search for, including null and empty ones, with ``n_tokens``."""

    def count_tokens(texts: list[str]) -> Columns:
        return {
            "n_tokens": np.bincount(
                tokenize_literal_and_slotted(texts)[0].owners, minlength=len(texts)
            )
        }

    with_counts = with_computed_columns(
        benchmark, [sanitize_text()], "n_tokens long", count_tokens
    )
    return with_counts.where(col("n_tokens") < min_tokens)


def with_contamination(
    documents: DataFrame, benchmark: DataFrame, **match_options: float
) -> DataFrame:
    """Add ``contaminated``, ``n_items``, and the best match from :func:`find_benchmark_matches`.

    The best match has the highest ``coverage``, then the fewest ``changed_slots``, then the lowest
    ``item_id``. Clean, null and empty texts get a null ``item_id`` and zero metrics, as do all rows
    if the benchmark is empty. Texts are searched in full, and rows with null or duplicate ids are
    evaluated on their own text. Empty input gives empty output, and existing columns with the same
    names are overwritten.
    """
    matches = find_benchmark_matches(documents, benchmark, **match_options)
    best_match = F.min(
        struct((-col("coverage")).alias("rank"), "changed_slots", "item_id")
    )
    results = matches.groupBy("row_key").agg(
        lit(True).alias("contaminated"),
        count("*").alias("n_items"),
        best_match["item_id"].alias("item_id"),
        (-best_match["rank"]).alias("coverage"),
        best_match["changed_slots"].alias("changed_slots"),
    )
    defaults = {
        "contaminated": False,
        "n_items": 0,
        "coverage": 0.0,
        "changed_slots": 0,
    }
    return join_on_row_key(
        documents, checkpoint_and_free_shuffles(results)
    ).withColumns(
        {name: coalesce(name, lit(value)) for name, value in defaults.items()}
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **match_options: float
) -> DataFrame:
    """Drop the rows that :func:`with_contamination` would flag, leaving the rest unchanged."""
    join_key = make_temp_column_name()
    matches = find_benchmark_matches(documents, benchmark, **match_options)
    matched_keys = checkpoint_and_free_shuffles(
        matches.select(col("row_key").alias(join_key)).distinct()
    )
    return documents.join(
        broadcast_if_small(matched_keys), row_key() == col(join_key), "left_anti"
    )


def _hash_substitution(original: Column, substitute: Column) -> Column:
    return xxhash64(original, substitute)


def _drop_boilerplate_windows(windows: DataFrame, max_sharing: int) -> DataFrame:
    """Drop windows shared by many templates, and flag non-boilerplate tokens in ``own``.

    An item that is entirely boilerplate keeps all its windows and is flagged ``only_whole``.
    """
    window_keys = ["reading", "hash"]
    item_keys = ["item_key", "reading"]
    template_counts = windows.groupBy(window_keys).agg(
        count_distinct("template").alias("templates")
    )
    boilerplate = checkpoint_and_free_shuffles(
        template_counts.where(col("templates") > max_sharing)
    )
    start = col("item_position")
    common_positions = col("common")
    positions = sequence(start, start + size("types") - 1)
    covered = windows.join(boilerplate, window_keys).select(
        *item_keys, explode(positions).alias("place")
    )
    return (
        windows.join(boilerplate, window_keys, "left")
        .join(
            covered.groupBy(item_keys).agg(collect_set("place").alias("common")),
            item_keys,
            "left",
        )
        .withColumn(
            "only_whole", array_size(common_positions).eqNullSafe(col("item_tokens"))
        )
        .where("only_whole OR templates IS NULL")
        .withColumn(
            "common", coalesce(when(~col("only_whole"), common_positions), array())
        )
        .withColumn(
            "own",
            transform(positions, lambda pos: ~array_contains(common_positions, pos)),
        )
        .withColumn("item_tokens", col("item_tokens") - size(common_positions))
        .drop("common", "template", "templates")
    )


def _build_window_lists(
    values: np.ndarray, starts: np.ndarray, width: int
) -> pa.ListArray:
    flat = values[starts[:, None] + np.arange(width)].view(np.int64).ravel()
    return pa.ListArray.from_arrays(
        np.arange(len(starts) + 1, dtype=np.int32) * width, flat
    )


def _iter_item_windows(
    batches: Iterator[pa.RecordBatch], widths: range
) -> Iterator[Columns]:
    for rows, texts in iter_text_blocks(batches):
        tokenizations = tokenize_literal_and_slotted(texts)
        templates = hash_text_templates(tokenizations[-1], len(texts)).view(np.int64)
        for (tokenization_id, tokens), width in product(
            enumerate(tokenizations), widths
        ):
            lengths = np.bincount(tokens.owners, minlength=len(texts))
            for starts, hashes in hash_template_windows(tokens, width):
                matches_width = (
                    np.minimum(lengths[tokens.owners[starts]], widths[-1]) == width
                )
                starts = starts[matches_width]
                row_indices = tokens.owners[starts]
                yield {
                    "item_id": rows["item_id"].take(row_indices),
                    "item_key": rows["item_key"].take(row_indices),
                    "item_tokens": lengths[row_indices],
                    "item_position": tokens.positions[starts],
                    "reading": np.full(len(starts), tokenization_id),
                    "hash": hashes[matches_width].view(np.int64),
                    "item_values": _build_window_lists(tokens.values, starts, width),
                    "types": _build_window_lists(tokens.types, starts, width),
                    "template": templates[row_indices],
                }


def _iter_text_windows(
    batches: Iterator[pa.RecordBatch], shapes: list[tuple[int, int]], bitmap: Broadcast
) -> Iterator[Columns]:
    for rows, texts in iter_text_blocks(batches):
        tokenizations = tokenize_literal_and_slotted(texts)
        for tokenization_id, width in shapes:
            tokens = tokenizations[tokenization_id]
            for starts, hashes in hash_template_windows(tokens, width):
                is_candidate = probe_bloom_filter(bitmap, hashes.view(np.int64))
                starts = starts[is_candidate]
                hashes = hashes.view(np.int64)[is_candidate]
                yield {
                    "row_key": rows["row_key"].take(tokens.owners[starts]),
                    "position": tokens.positions[starts],
                    "reading": np.full(len(starts), tokenization_id),
                    "hash": hashes,
                    "values": _build_window_lists(tokens.values, starts, width),
                }
