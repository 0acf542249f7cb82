"""A word bigram model with modified Kneser-Ney smoothing (Chen and Goodman, 1998).

Every word of a text is predicted once and used as a context once, so the text's log probability
is that of an equally long sequence of unknown words plus a sum of log-ratio terms, called gains.
A word's gain comes from its continuation probability and back-off weight, and a bigram's gain
from the probability its count adds to the back-off estimate.

Word and bigram gains are stored in sorted hash arrays, one per shard. The shards grow with the
corpus and are never collected: during scoring, each block of documents shuffles its keys to their
shards and receives one partial sum per document. Only the few hot keys frequent enough to
overload a shard are broadcast.

During fitting, bigrams are partitioned first by context and then by word. To avoid skew, the
bigrams of a hot word such as "the" are salted across many shards and its statistics are broadcast.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, exp, isnull

from wickmill.llm import hash_arrays as arrays
from wickmill.llm.blocks import (
    HASH_MULTIPLIER,
    SpanHasher,
    TextBlock,
    mix64,
    sizes_to_offsets,
    find_run_starts,
)
from wickmill.llm.frames import (
    Columns,
    join_on_row_key,
    freeing_shuffles,
    select_keyed_texts,
    map_batches,
    checkpoint_and_free_shuffles,
    source_bytes,
    iter_text_blocks,
)
from wickmill.sources.scratch import materialized

# Words and bigrams with this share of all occurrences are scored map-side. At most 2 / share exist.
_FREQUENT_SHARE = 1e-6
# A word is a hot key if it accounts for at least this share of an average shard.
_CROWDED_SHARE = 1 / 8
_BIGRAMS_PER_BLOCK = 1 << 21
_DOCUMENTS_PER_BLOCK = 1 << 16
_INPUT_BYTES_PER_SHARD = 16 << 20
_BIGRAMS_BEFORE_MERGING = 1 << 20
# Fallback discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
_USUAL_DISCOUNTS = (0.5, 1.0, 1.5)
# Gains are quantized to integer multiples of this unit, so sums are independent of order.
_LOG_UNIT = 2.0**-16
# Counts at or above this value share the same discount.
_MANY = 5
# Keys are 64-bit hashes with the sign bit cleared. Word 0 marks the start or end of a text.
_KEY_BITS = 63
# A large corpus is scanned once per key range, so only one range's shuffle is on disk at a time.
_PASSES = 3

# ``keys`` holds the contexts, and ``counts`` the number of entries in ``words`` for each context.
_BIGRAMS = f"{arrays.COUNTS_SCHEMA}, words binary, occurrences binary"
_DESCRIBED = f"{_BIGRAMS}, totals binary, followers binary, summary array<long>"
_CONTINUATIONS = f"{arrays.COUNTS_SCHEMA}, summary array<long>"
_WEIGHTS = "shard int, keys binary, bigrams binary, weights binary"
_REQUESTS = "shard int, block long, keys binary, counts binary, owners binary, rows array<string>"
_REPLIES = "block long, keys binary, counts binary, owners binary, rows array<string>"

Arrays = tuple[np.ndarray, ...]


@dataclass(frozen=True)
class KeySpace:
    """Range partitioning of keys into shards, and of shards into passes over the corpus."""

    shards: int
    passes: int

    @property
    def width(self) -> int:
        """The size of each shard's key range."""
        return -(-(1 << _KEY_BITS) // self.shards)

    def parts(self, keys: np.ndarray) -> dict[int, slice]:
        """Split sorted keys into one slice per shard."""
        return arrays.get_shard_slices(keys, _KEY_BITS, self.shards)

    def turns(self) -> list[range]:
        """Return the range of shards processed in each pass."""
        bounds = sorted(
            {self.shards * n // self.passes for n in range(self.passes + 1)}
        )
        return list(map(range, bounds, bounds[1:]))

    def within(self, keys: np.ndarray, turn: range) -> np.ndarray:
        """Return the indices of the keys that fall in the shard range ``turn``."""
        min_key = turn.start * self.width
        max_key = turn.stop * self.width - 1
        return np.flatnonzero((keys >= min_key) & (keys <= max_key))

    def dealt(
        self, keys: np.ndarray, salts: np.ndarray, crowded: np.ndarray, turn: range
    ) -> dict[int, np.ndarray]:
        """Return the sorted indices of each shard's keys, salting hot keys across ``turn``."""
        shard_ids = (keys.view(np.uint64) // self.width).astype(
            np.min_scalar_type(self.shards)
        )
        hot_idx, _ = arrays.find_matching_keys(crowded, keys)
        shard_ids[hot_idx] = turn.start + (keys[hot_idx] ^ salts[hot_idx]) % len(turn)
        order = np.argsort(shard_ids, kind="stable")
        starts = find_run_starts(shard_ids[order])
        return dict(zip(shard_ids[order[starts]].tolist(), np.split(order, starts[1:])))


class _HotWordStats(NamedTuple):
    """The sorted keys of the hot words, with their corpus-wide statistics."""

    keys: np.ndarray
    totals: np.ndarray
    released: np.ndarray
    predecessors: np.ndarray


@dataclass(frozen=True)
class BigramModel:
    """A fitted bigram model. ``shards`` is a checkpointed table with one sorted hash array per row.

    ``unknown`` is the continuation probability of an out-of-vocabulary word.
    """

    space: KeySpace
    shards: DataFrame
    unknown: float
    frequent: Broadcast


def fit_bigram_model(
    documents: DataFrame,
    min_count: int = 2,
    shards: int | None = None,
    min_vocab_size: int = 1 << 22,
) -> BigramModel:
    """Count the word bigrams of each full text, and estimate discounts and back-off weights.

    Texts are split on ASCII whitespace and words are identified by the hash of their lowercase
    form; the vocabulary is unbounded. All bigrams contribute to the statistics, but those seen
    fewer than ``min_count`` times are pruned and their whole mass goes to the back-off. With 2,
    gibberish in a training document does not score well on the strength of its own one-off
    bigrams; 1 is the textbook model. The default is one shard per 16 MB of input files, and at
    least one per shuffle partition. Null and blank texts are ignored, and an empty corpus yields
    the uniform model.

    The discounted mass is spread over the observed words plus one unknown word, or over
    ``min_vocab_size`` words if that is larger. This keeps unknown words improbable on a small
    corpus; with 0 the probabilities sum to one over the actual vocabulary, as in the textbook.
    """
    if not 1 <= min_count <= _MANY:
        raise ValueError(f"need 1 <= min_count <= {_MANY}")
    input_bytes = source_bytes(documents)
    is_small = (
        input_bytes is not None and input_bytes <= _PASSES * _INPUT_BYTES_PER_SHARD
    )
    space = KeySpace(
        shards or _default_shard_count(documents), 1 if is_small else _PASSES
    )
    spark = documents.sparkSession
    texts = select_keyed_texts(documents)
    broadcast = spark.sparkContext.broadcast
    hot_words = broadcast(crowded_words(texts, space.shards))

    def compute_pass_stats(turn: range) -> DataFrame:
        count_fn = partial(_count, space=space, turn=turn, crowded=hot_words)
        counts_df = map_batches(texts, _BIGRAMS, count_fn)
        stats_fn = partial(_compute_shard_stats, space=space, min_count=min_count)
        return map_batches(
            arrays.partition_by_shard(counts_df, len(turn)), _DESCRIBED, stats_fn
        )

    with freeing_shuffles(
        spark
    ), ExitStack() as outer_stack, ExitStack() as inner_stack:
        pass_dfs = [
            inner_stack.enter_context(materialized(compute_pass_stats(t), spark))
            for t in space.turns()
        ]
        stats_df = reduce(DataFrame.unionByName, pass_dfs)
        contexts = stats_df.where("summary IS NOT NULL")
        words = stats_df.where("summary IS NULL").select("shard", "keys", "counts")
        words = map_batches(
            arrays.partition_by_shard(words, space.shards),
            _CONTINUATIONS,
            _aggregate_continuation_counts,
        )
        words = outer_stack.enter_context(materialized(words, spark))

        occurrences, _, *count_of_counts = _merge_shard_summaries(contexts)
        threshold = max(occurrences * _FREQUENT_SHARE, _MANY)
        frequent_keys = map_batches(
            contexts, "key long", partial(_find_frequent_keys, least=threshold)
        ).toArrow()
        buckets = np.arange(_MANY + 1)
        bigram_discounts = np.where(
            buckets < min_count, buckets, estimate_discounts(count_of_counts)
        )
        hot_stats = broadcast(
            _aggregate_hot_word_stats(contexts, words, hot_words, bigram_discounts)
        )
        weights_fn = partial(
            _compute_backoff_weights,
            space=space,
            given_up=bigram_discounts,
            figures=hot_stats,
        )
        weights = outer_stack.enter_context(
            materialized(map_batches(contexts, _WEIGHTS, weights_fn), spark)
        )
        inner_stack.close()

        num_bigrams, vocab_size, *count_of_counts = _merge_shard_summaries(words)
        unigram_discounts = estimate_discounts(count_of_counts)
        discounted_mass = (
            unigram_discounts[1:]
            @ [*count_of_counts, vocab_size - sum(count_of_counts)]
            / num_bigrams
            if num_bigrams
            else 1
        )
        unknown_prob = float(discounted_mass / max(vocab_size + 1, min_vocab_size))
        by_word = weights.unionByName(words.drop("summary"), allowMissingColumns=True)
        by_word = arrays.partition_by_shard(by_word, space.shards, isnull("counts"))
        continuation = partial(
            _continuation_probabilities,
            cuts=unigram_discounts,
            bigrams=num_bigrams,
            unknown=unknown_prob,
        )
        gains_fn = partial(
            _compute_gains, space=space, continuation=continuation, figures=hot_stats
        )
        unsorted_gains = inner_stack.enter_context(
            materialized(map_batches(by_word, arrays.COUNTS_SCHEMA, gains_fn), spark)
        )
        outer_stack.close()
        gains = checkpoint_and_free_shuffles(
            arrays.sum_counts_by_key(unsorted_gains, space.shards)
        )

    lookup_keys = broadcast(
        np.union1d(frequent_keys["key"].to_numpy(), hot_words.value)
    )
    lookup_fn = partial(_look_up_counts, wanted=lookup_keys)
    lookup = (
        map_batches(gains, "key long, value long", lookup_fn).toArrow().sort_by("key")
    )
    return BigramModel(
        space, gains, unknown_prob, broadcast([c.to_numpy() for c in lookup.columns])
    )


def compute_perplexities(documents: DataFrame, model: BigramModel) -> DataFrame:
    """Return per-word ``perplexity`` by ``row_key``, counting the end-of-text token as a word.

    Texts without words are omitted.
    """
    # Sort so that a retried task builds the same blocks as its first attempt.
    texts = select_keyed_texts(documents).sortWithinPartitions("row_key")

    def sum_pass_gains(turn: range) -> DataFrame:
        request_fn = partial(
            _build_shard_requests, space=model.space, turn=turn, frequent=model.frequent
        )
        shards = model.shards.where(col("shard").between(turn[0], turn[-1]))
        by_shard = map_batches(texts, _REQUESTS, request_fn).unionByName(shards, True)
        by_shard = arrays.partition_by_shard(
            by_shard, len(turn), asc_nulls_first("block")
        )
        responses = map_batches(by_shard, _REPLIES, _answer_shard_requests)
        by_block = responses.repartition("block").sortWithinPartitions(
            "block", isnull("rows")
        )
        return checkpoint_and_free_shuffles(
            map_batches(
                by_block,
                "row_key string, gain long, length long",
                _aggregate_shard_responses,
            )
        )

    # Duplicate rows scale the gain and the length equally, and every pass reports the full length.
    pass_dfs = list(map(sum_pass_gains, model.space.turns()))
    mean_gain = F.sum("gain") * len(pass_dfs) / F.sum("length")
    perplexity = (exp(-_LOG_UNIT * mean_gain) / model.unknown).alias("perplexity")
    return checkpoint_and_free_shuffles(
        reduce(DataFrame.unionByName, pass_dfs).groupBy("row_key").agg(perplexity)
    )


def with_perplexity(documents: DataFrame, model: BigramModel) -> DataFrame:
    """Add the ``perplexity`` of each full text, or null if the text is null or has no words."""
    return join_on_row_key(documents, compute_perplexities(documents, model))


def crowded_words(texts: DataFrame, shards: int, probe: float = 1 / 128) -> np.ndarray:
    """Return the sorted keys of the hot words that would overload a shard (at most a million).

    Like range partition bounds, they are estimated from a sample of the texts, with fraction
    ``probe``. They only determine which task counts a bigram, so no count or score depends on them.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for _, block in iter_text_blocks(batches):
            keys, counts = np.unique(_extract_bigrams(block)[0], return_counts=True)
            yield {"key": keys, "uses": counts}

    partial_counts = map_batches(
        texts.sample(probe, 0).select("text"), "key long, uses long", count_words
    )
    word_counts = checkpoint_and_free_shuffles(
        partial_counts.groupBy("key").agg(F.sum("uses").alias("uses"))
    )
    threshold = word_counts.agg(F.sum("uses")).scalar() * max(
        _CROWDED_SHARE / shards, _FREQUENT_SHARE
    )
    return np.sort(
        word_counts.where(col("uses") >= threshold).toArrow()["key"].to_numpy()
    )


def _default_shard_count(documents: DataFrame) -> int:
    partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(partitions, (source_bytes(documents) or 0) // _INPUT_BYTES_PER_SHARD)


def estimate_discounts(count_of_counts: Sequence[float]) -> np.ndarray:
    """Estimate the discounts for counts 0 to 5 from the number of n-grams seen 1 to 4 times."""
    discounts = _USUAL_DISCOUNTS
    if all(count_of_counts):
        ratio = count_of_counts[0] / (count_of_counts[0] + 2 * count_of_counts[1])
        estimates = [
            k - (k + 1) * ratio * count_of_counts[k] / count_of_counts[k - 1]
            for k in (1, 2, 3)
        ]
        discounts = estimates if min(estimates) > 0 else discounts
    return np.array([0, *discounts, discounts[2], discounts[2]])


def _extract_bigrams(texts: Sequence[str]) -> Arrays:
    """Return the context key, word key and text index of every bigram."""
    block = TextBlock(texts)
    words = block.words()
    keys = (SpanHasher(block, str.lower)(words.starts, words.ends) >> 1).view(np.int64)
    first_idx = find_run_starts(words.owners)
    last_idx = np.append(first_idx, len(keys))[1:] - 1
    contexts = np.roll(keys, 1)
    contexts[first_idx] = 0
    return (
        np.concatenate((contexts, keys[last_idx])),
        np.concatenate((keys, np.zeros_like(last_idx))),
        np.concatenate((words.owners, words.owners[last_idx]), dtype=np.int32),
    )


def _bigram_keys(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    pairs = contexts.view(np.uint64) * np.uint64(HASH_MULTIPLIER) + words.view(
        np.uint64
    )
    return (mix64(pairs) >> 1).view(np.int64)


def _iter_bigram_blocks(
    batches: Iterator[pa.RecordBatch], select_fn: Callable[..., Arrays]
) -> Iterator[tuple[list[str], list[np.ndarray]]]:
    """Yield each large document block's row keys, then its lengths and ``select_fn`` outputs."""

    def flush() -> tuple[list[str], list[np.ndarray]]:
        columns = list(map(np.concatenate, zip(*chunks)))
        chunks.clear()
        return row_keys, columns

    row_keys, chunks, num_bigrams = [], [], 0
    for rows, texts in iter_text_blocks(batches):
        contexts, words, doc_indices = _extract_bigrams(texts)
        lengths = np.bincount(doc_indices, minlength=len(texts))
        chunks.append(
            (lengths, *select_fn(contexts, words, doc_indices + len(row_keys)))
        )
        row_keys += rows["row_key"].to_pylist()
        num_bigrams += len(words)
        if num_bigrams >= _BIGRAMS_PER_BLOCK or len(row_keys) >= _DOCUMENTS_PER_BLOCK:
            yield flush()
            row_keys, num_bigrams = [], 0
    if chunks:
        yield flush()


def _merged(runs: list[Arrays]) -> Arrays:
    """Merge (contexts, words, counts) runs into bigram totals sorted by context; clear ``runs``."""
    contexts, words, counts = map(np.concatenate, zip(*runs))
    runs.clear()
    keys = _bigram_keys(contexts, words)
    order = np.argsort(keys)
    starts = find_run_starts(keys[order])
    unique_idx = order[starts]
    counts = np.add.reduceat(counts[order], starts)
    del keys, starts
    order = np.argsort(contexts[unique_idx])
    unique_idx = unique_idx[order]
    return contexts[unique_idx], words[unique_idx], counts[order]


def _encode_bigram_row(
    shard: int, keys: np.ndarray, followers: np.ndarray, *bigrams: np.ndarray
) -> dict:
    words, counts = bigrams
    return {
        **arrays.build_count_rows(keys, followers, {shard: slice(None)}),
        "words": [pa.compress(words.tobytes(), "zstd", asbytes=True)],
        "occurrences": [arrays.pack(counts)],
    }


def _decode_bigram_row(row: Columns) -> Arrays:
    """Decode one ``_BIGRAMS`` row into contexts, words and counts."""
    counts = arrays.unpack(row["occurrences"])
    words = pa.decompress(row["words"], counts.nbytes, "zstd", asbytes=True)
    return np.repeat(*arrays.counts_of(row)), np.frombuffer(words, np.int64), counts


def _count(
    batches: Iterator[pa.RecordBatch], space: KeySpace, turn: range, crowded: Broadcast
) -> Iterator[Columns]:
    def select_pass_bigrams(
        contexts: np.ndarray, words: np.ndarray, _: np.ndarray
    ) -> Arrays:
        pass_idx = space.within(contexts, turn)
        return contexts[pass_idx], words[pass_idx]

    for _, (_, contexts, words) in _iter_bigram_blocks(batches, select_pass_bigrams):
        contexts, words, counts = _merged([(contexts, words, np.ones_like(words))])
        for shard, idx in space.dealt(contexts, words, crowded.value, turn).items():
            yield _encode_bigram_row(
                shard, *arrays.count_sorted_keys(contexts[idx]), words[idx], counts[idx]
            )


def _summarize_counts(counts: np.ndarray) -> list[int]:
    """Return the sum and length of ``counts``, followed by how many equal 1, 2, 3 and 4."""
    count_of_counts = np.bincount(np.minimum(counts, _MANY), minlength=_MANY)[1:_MANY]
    return [int(counts.sum()), len(counts), *count_of_counts.tolist()]


def _merge_shard_summaries(shards: DataFrame) -> list[int]:
    """Sum the :func:`_summarize_counts` results across all shards."""
    sums = shards.agg(*(F.sum(col("summary")[n]) for n in range(_MANY + 1))).first()
    return [total or 0 for total in sums]


def _compute_shard_stats(
    batches: Iterator[pa.RecordBatch], space: KeySpace, min_count: int
) -> Iterator[Columns]:
    """Yield each shard's contexts and retained bigrams, then its words' predecessor counts."""
    for shard, rows in groupby(arrays.iter_batch_rows(batches), itemgetter("shard")):
        runs, num_pending = [], 0
        for row in rows:
            runs.append(_decode_bigram_row(row))
            num_pending += len(runs[-1][0])
            if num_pending > max(_BIGRAMS_BEFORE_MERGING, len(runs[0][0])):
                runs, num_pending = [_merged(runs)], 0
        contexts, words, counts = _merged(runs)

        starts, keep_mask, buckets = (
            find_run_starts(contexts),
            counts >= min_count,
            counts.clip(max=_MANY),
        )
        sum_by_context = partial(np.add.reduceat, indices=starts, dtype=np.int64)
        followers = np.concatenate(
            [sum_by_context(buckets == k) for k in range(1, _MANY + 1)]
        )
        keys = contexts[starts]
        yield {
            **_encode_bigram_row(
                shard,
                keys,
                sum_by_context(keep_mask),
                words[keep_mask],
                counts[keep_mask],
            ),
            "totals": [arrays.pack(sum_by_context(counts))],
            "followers": [arrays.pack(followers)],
            "summary": [_summarize_counts(counts)],
        }
        keys, predecessors = arrays.count_sorted_keys(np.sort(words))
        shard_slices = space.parts(keys)
        unused_names = ("words", "occurrences", "totals", "followers", "summary")
        null_columns = dict.fromkeys(unused_names, [None] * len(shard_slices))
        yield {
            **arrays.build_count_rows(keys, predecessors, shard_slices),
            **null_columns,
        }


def _aggregate_continuation_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    for shard, keys, predecessors in arrays.iter_shard_totals(batches):
        row = arrays.build_count_rows(keys, predecessors, {shard: slice(None)})
        yield {**row, "summary": [_summarize_counts(predecessors)]}


def _find_frequent_keys(
    batches: Iterator[pa.RecordBatch], least: float
) -> Iterator[Columns]:
    for row in arrays.iter_batch_rows(batches):
        contexts, words, counts = _decode_bigram_row(row)
        yield {"key": _bigram_keys(contexts[counts >= least], words[counts >= least])}
        yield {
            "key": arrays.unpack_sorted(row["keys"])[
                arrays.unpack(row["totals"]) >= least
            ]
        }


def _look_up_counts(
    batches: Iterator[pa.RecordBatch], wanted: Broadcast
) -> Iterator[Columns]:
    for keys, values in map(arrays.counts_of, arrays.iter_batch_rows(batches)):
        values = arrays.lookup_counts(keys, values, wanted.value)
        yield {"key": wanted.value[values > 0], "value": values[values > 0]}


def _aggregate_hot_word_stats(
    contexts: DataFrame, words: DataFrame, crowded: Broadcast, given_up: np.ndarray
) -> _HotWordStats:
    """Aggregate the hot words' partial statistics across all shards."""
    bucket_columns = [f"seen{count}" for count in range(1, _MANY + 1)]
    stat_columns = ["total", *bucket_columns]

    def extract_partial_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for row in arrays.iter_batch_rows(batches):
            local_idx, hot_idx = arrays.find_matching_keys(
                crowded.value, arrays.unpack_sorted(row["keys"])
            )
            followers = arrays.unpack(row["followers"]).reshape(_MANY, -1)[:, local_idx]
            stats = (arrays.unpack(row["totals"])[local_idx], *followers)
            yield {"key": crowded.value[hot_idx], **dict(zip(stat_columns, stats))}

    schema = ", ".join(f"{name} long" for name in ("key", *stat_columns))
    partial_stats = map_batches(
        contexts.select("keys", "totals", "followers"), schema, extract_partial_stats
    )
    context_stats = partial_stats.groupBy("key").agg(
        *(F.sum(name).alias(name) for name in stat_columns)
    )
    predecessor_counts = map_batches(
        words, "key long, value long", partial(_look_up_counts, wanted=crowded)
    )
    table = context_stats.join(predecessor_counts, "key").toArrow().sort_by("key")
    keys, totals, *followers, predecessors = (
        column.to_numpy() for column in table.columns
    )
    return _HotWordStats(keys, totals, given_up[1:] @ followers, predecessors)


def _compute_backoff_weights(
    batches: Iterator[pa.RecordBatch],
    space: KeySpace,
    given_up: np.ndarray,
    figures: Broadcast,
) -> Iterator[Columns]:
    """Yield each shard's back-off weights, then its bigram weights partitioned by word.

    A bigram's weight is its discounted count divided by the total discount of its context.
    """
    hot_stats = figures.value
    for row in arrays.iter_batch_rows(batches):
        local_idx, hot_idx = arrays.find_matching_keys(
            hot_stats.keys, arrays.unpack_sorted(row["keys"])
        )
        total_discounts = given_up[1:] @ arrays.unpack(row["followers"]).reshape(
            _MANY, -1
        )
        total_discounts[local_idx] = hot_stats.released[hot_idx]
        backoffs = np.delete(total_discounts / arrays.unpack(row["totals"]), local_idx)
        backoffs = backoffs.astype(np.float32).tobytes()
        yield {
            "shard": [row["shard"]],
            "keys": [None],
            "bigrams": [None],
            "weights": [backoffs],
        }

        contexts, words, counts = _decode_bigram_row(row)
        weights = counts - given_up[np.minimum(counts, _MANY)]
        weights = (
            weights / np.repeat(total_discounts, arrays.unpack(row["counts"]))
        ).astype(np.float32)
        order = np.argsort(words)
        keys, words, weights = (
            _bigram_keys(contexts, words)[order],
            words[order],
            weights[order],
        )
        indices_by_shard = space.dealt(words, keys, hot_stats.keys, range(space.shards))
        yield {
            "shard": list(indices_by_shard),
            "keys": [
                arrays.pack_sorted(words[idx]) for idx in indices_by_shard.values()
            ],
            "bigrams": [keys[idx].tobytes() for idx in indices_by_shard.values()],
            "weights": [weights[idx].tobytes() for idx in indices_by_shard.values()],
        }


def _continuation_probabilities(
    predecessors: np.ndarray, cuts: np.ndarray, bigrams: int, unknown: float
) -> np.ndarray:
    """Compute continuation probabilities from each word's number of distinct predecessors."""
    return (predecessors - cuts[np.minimum(predecessors, _MANY)]) / bigrams + unknown


def _compute_gains(
    batches: Iterator[pa.RecordBatch],
    space: KeySpace,
    continuation: Callable,
    figures: Broadcast,
) -> Iterator[Columns]:
    """Yield the gains of each shard's words and of the bigrams routed to it, partitioned by key.

    The row of predecessor counts must come first. Every observed word is also a context, so the
    back-off weights of the non-hot words are in the same order as their predecessor counts.
    """
    hot_stats = figures.value

    def build_gain_rows(keys: np.ndarray, factors: np.ndarray) -> Columns:
        order = np.argsort(keys)
        keys = keys[order]
        gains = np.rint(np.log(factors[order]) / _LOG_UNIT)
        return arrays.build_count_rows(keys, _zigzag_encode(gains), space.parts(keys))

    def build_word_rows(
        keys: np.ndarray, predecessors: np.ndarray, backoffs: np.ndarray
    ) -> Columns:
        return build_gain_rows(
            keys, backoffs * continuation(predecessors) / continuation(0)
        )

    for _, rows in groupby(arrays.iter_batch_rows(batches), itemgetter("shard")):
        non_hot_counts = np.zeros((2, 0), np.int64)
        runs = []
        for row in rows:
            if row["counts"] is not None:
                words, predecessors = arrays.counts_of(row)
                local_idx, hot_idx = arrays.find_matching_keys(hot_stats.keys, words)
                backoffs = (
                    hot_stats.released[hot_idx] / hot_stats.totals[hot_idx]
                ).astype(np.float32)
                yield build_word_rows(
                    words[local_idx], predecessors[local_idx], backoffs
                )
                non_hot_counts = np.delete(words, local_idx), np.delete(
                    predecessors, local_idx
                )
            elif row["keys"] is None:
                yield build_word_rows(
                    *non_hot_counts, np.frombuffer(row["weights"], np.float32)
                )
            else:
                words = arrays.unpack_sorted(row["keys"])
                local_idx, hot_idx = arrays.find_matching_keys(hot_stats.keys, words)
                predecessors = arrays.lookup_counts(*non_hot_counts, words)
                predecessors[local_idx] = hot_stats.predecessors[hot_idx]
                lift = np.frombuffer(row["weights"], np.float32) / continuation(
                    predecessors
                )
                runs.append((np.frombuffer(row["bigrams"], np.int64), 1 + lift))
        if runs:
            yield build_gain_rows(*map(np.concatenate, zip(*runs)))


def _zigzag_encode(gains: np.ndarray) -> np.ndarray:
    """Zigzag-encode integers, moving the sign to the lowest bit so that they can be packed."""
    gains = gains.astype(np.int64)
    return (gains << 1) ^ (gains >> 63)


def _zigzag_decode(encoded: np.ndarray) -> np.ndarray:
    return (encoded >> 1) ^ -(encoded & 1)


def _partial_sums(
    gains: np.ndarray, key_counts: np.ndarray, owners: np.ndarray
) -> Columns:
    """Sum zigzag-encoded gains by document: indices in ``keys``, nonzero sums in ``counts``."""
    sums = np.bincount(owners, np.repeat(_zigzag_decode(gains), key_counts))
    nonzero_idx = np.flatnonzero(sums)
    return {
        "keys": [arrays.pack_sorted(nonzero_idx)],
        "counts": [arrays.pack(_zigzag_encode(sums[nonzero_idx]))],
    }


def _build_shard_requests(
    batches: Iterator[pa.RecordBatch], space: KeySpace, turn: range, frequent: Broadcast
) -> Iterator[Columns]:
    """Yield each block's lookup requests, one per shard, and a header row sent via any one shard.

    The header row holds the block's row keys, text lengths and partial sums for frequent keys.
    """

    def select_pass_keys(
        contexts: np.ndarray, words: np.ndarray, owners: np.ndarray
    ) -> Arrays:
        keys = np.concatenate((words, _bigram_keys(contexts, words)))
        pass_idx = space.within(keys, turn)
        return keys[pass_idx], np.tile(owners, 2)[pass_idx]

    for block_index, (row_keys, (lengths, keys, doc_indices)) in enumerate(
        _iter_bigram_blocks(batches, select_pass_keys)
    ):
        block_id = block_index << 32 | TaskContext.get().partitionId()
        order = np.argsort(keys)
        (keys, key_counts), doc_indices = (
            arrays.count_sorted_keys(keys[order]),
            doc_indices[order],
        )
        gains = arrays.lookup_counts(*frequent.value, keys)
        is_frequent = gains > 0
        is_frequent_occurrence = np.repeat(is_frequent, key_counts)
        yield {
            "shard": [turn[block_id % len(turn)]],
            "block": [block_id],
            "rows": [row_keys],
            "owners": [arrays.pack(lengths)],
            **_partial_sums(
                gains[is_frequent],
                key_counts[is_frequent],
                doc_indices[is_frequent_occurrence],
            ),
        }
        keys, key_counts, doc_indices = (
            keys[~is_frequent],
            key_counts[~is_frequent],
            doc_indices[~is_frequent_occurrence],
        )
        shard_slices, offsets = space.parts(keys), sizes_to_offsets(key_counts)
        shard_doc_indices = (
            doc_indices[offsets[s.start] : offsets[s.stop]]
            for s in shard_slices.values()
        )
        yield {
            **arrays.build_count_rows(keys, key_counts, shard_slices),
            "block": [block_id] * len(shard_slices),
            "rows": [None] * len(shard_slices),
            "owners": list(map(arrays.pack, shard_doc_indices)),
        }


def _answer_shard_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Look up each request in its shard's gain array, which must precede the requests."""
    for _, rows in groupby(arrays.iter_batch_rows(batches), itemgetter("shard")):
        shard_gains = np.zeros((2, 0), np.int64)
        for row in rows:
            if row["block"] is None:
                shard_gains = arrays.counts_of(row)
            elif row["rows"] is not None:
                yield {name: [value] for name, value in row.items()}
            else:
                keys, key_counts = arrays.counts_of(row)
                gains = arrays.lookup_counts(*shard_gains, keys)
                doc_indices = arrays.unpack(row["owners"])
                sums = _partial_sums(gains, key_counts, doc_indices)
                yield {
                    "block": [row["block"]],
                    "owners": [None],
                    "rows": [None],
                    **sums,
                }


def _aggregate_shard_responses(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Add each block's responses to the sums in its header row, which must precede them."""
    for _, rows in groupby(arrays.iter_batch_rows(batches), itemgetter("block")):
        for row in rows:
            if row["rows"] is not None:
                row_keys = pa.array(row["rows"])
                lengths = arrays.unpack(row["owners"])
                gains = np.zeros(len(lengths), np.int64)
            doc_indices, sums = arrays.counts_of(row)
            gains[doc_indices] += _zigzag_decode(sums)
        nonempty_idx = np.flatnonzero(lengths)
        yield {
            "row_key": row_keys.take(nonempty_idx),
            "gain": gains[nonempty_idx],
            "length": lengths[nonempty_idx],
        }
