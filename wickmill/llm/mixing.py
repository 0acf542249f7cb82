"""Mix sources to target weights on a low-discrepancy schedule, using only built-in expressions.

Each source's documents are reshuffled every epoch, concatenated and split into blocks with a fixed
word count. The mix is a sequence of slots, one per block. Each slot maps to a golden-ratio point
that falls in one source's interval of the cumulative weights, and a source's n-th slot receives its
n-th shuffled block. As a result, any contiguous range of slots approximates the target weights,
not just the mix as a whole.

Planning shuffles only sizes and offsets. The sources table also stays distributed, so it can have
high cardinality (e.g. one row per web host), and no window partition or join key holds more than
one stripe of a source.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    ceil,
    coalesce,
    collect_list,
    concat,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    regexp_extract_all,
    rint,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from wickmill.llm.frames import (
    select_keyed_texts,
    row_key,
    checkpoint_and_free_shuffles,
    sanitize_text,
)
from wickmill.operators.ranking import with_rank

_WORD = r"[^\x20\x09-\x0D]+"
_WORD_AND_SPACE = rf"{_WORD}[\x20\x09-\x0D]*"
_INVERSE_GOLDEN_RATIO = (math.sqrt(5) - 1) / 2
_MAX_STRIDE_CANDIDATES = 200


@dataclass(frozen=True)
class Recipe:
    """Mix configuration: its size as a ``share`` of all words, the block size and the shuffle seed.

    No source is read more than ``max_epochs`` times.
    """

    share: float = 1.0
    max_epochs: int = 3
    block_words: int = 2048
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 <= self.share < math.inf
            and self.max_epochs >= 1
            and self.block_words >= 1
        ):
            raise ValueError(f"no mix can follow {self}")


@dataclass(frozen=True)
class MixPlan:
    """The plan for a mix, as returned by :func:`mix_sources`.

    Attributes:
        sources: One row per ``source``, with ``weight``, ``source_size``, ``target`` and ``blocks``.
        members: One row per document, with its ``row`` id, ``size`` and source-level statistics.
        pieces: The document spans in each slot. A span covers ``words`` words of document ``row``
            starting at ``first_word``, and is placed at offset ``place`` in ``slot``. All indices
            are zero-based.
    """

    sources: DataFrame
    members: DataFrame
    pieces: DataFrame

    def per_document(self) -> DataFrame:
        """Return each document with its ``first_slot`` and words ``taken``, including repeats."""
        usage = self.pieces.groupBy("row").agg(
            F.sum("words").alias("taken"), F.min("slot").alias("first_slot")
        )
        return (
            self.members.join(usage, "row", "left")
            .fillna({"taken": 0})
            .select(
                "doc_id",
                "size",
                "source_size",
                "target",
                "taken",
                "source",
                "first_slot",
            )
        )

    def blocks(self, documents: DataFrame) -> DataFrame:
        """Build the mix: one row per ``slot``, with its ``source`` and ordered ``passages``.

        ``documents`` must be the data the mix was planned from. Passages preserve the whitespace
        after each word. Each text is split into words once, however many slots it fills.
        """
        span = struct("slot", "place", "first_word", "words")
        spans_by_doc = self.pieces.groupBy("row", "row_key", "doc_id", "source")
        spans_by_doc = spans_by_doc.agg(collect_list(span).alias("pieces"))

        def with_text(span: Column) -> Column:
            words = F.slice(
                "spelled", (span["first_word"] + 1).cast("int"), span["words"]
            )
            return span.withField("text", array_join(words, ""))

        passage = struct("place", "doc_id", "first_word", "text")
        return (
            spans_by_doc.join(
                select_keyed_texts(documents).dropDuplicates(["row_key"]), "row_key"
            )
            .withColumn("spelled", regexp_extract_all("text", lit(_WORD_AND_SPACE), 0))
            .select("doc_id", "source", inline(transform("pieces", with_text)))
            .groupBy("slot", "source")
            .agg(sort_array(collect_list(passage)).alias("passages"))
        )


def assign_cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""
    sources = checkpoint_and_free_shuffles(documents.select("source").distinct())
    weight_index = ((F.col("rank") - 1) % len(cycle)).cast("int")
    weight = get(lit([float(weight) for weight in cycle]), weight_index)
    return with_rank(sources, [asc_nulls_last("source")]).select(
        "source", weight.alias("weight")
    )


def mix_sources(
    documents: DataFrame, weights: DataFrame, recipe: Recipe = Recipe()
) -> MixPlan:
    """Plan a mix of documents (``doc_id``, ``source``, ``text``) given a ``weight`` per ``source``.

    A source's ``target`` is its weighted share of the mix. Any excess over ``max_epochs`` is
    redistributed to the other sources by weight, and the mix is shorter if all are exhausted. Each
    source contributes its target rounded to the nearest word: only its last block can be partial,
    and at most one of its documents is truncated.

    Null is treated as a regular source. Sources without a positive, finite weight contribute
    nothing, and multiple weights for a source are summed. Null and blank texts have size 0, and
    long texts span multiple blocks. Duplicate rows and rows with a null or duplicate id count as
    separate documents. The result is independent of row order and partitioning, other columns are
    ignored, and empty input produces an empty mix.
    """
    doc_sizes = checkpoint_and_free_shuffles(
        documents.select(
            monotonically_increasing_id().alias("row"),
            row_key().alias("row_key"),
            "doc_id",
            "source",
            _source_join_key(),
            regexp_count(sanitize_text(), lit(_WORD)).cast("long").alias("size"),
        )
    ).withColumn("salt", pmod(xxhash64("row"), lit(_stripe_count(documents))))
    partial_sizes = checkpoint_and_free_shuffles(
        doc_sizes.groupBy("key", "source", "salt").agg(F.sum("size").alias("size"))
    )
    sources = checkpoint_and_free_shuffles(
        _with_quotas(_join_source_weights(partial_sizes, weights), recipe)
    )

    source_stats = sources.select("key", "source_size", "target", "quota")
    salted_stats = partial_sizes.select("key", "salt").join(source_stats, "key")
    doc_stats = checkpoint_and_free_shuffles(
        doc_sizes.join(salted_stats, ["key", "salt"]).drop("salt")
    )
    spans = _split_into_blocks(doc_stats, recipe).join(
        _schedule_blocks(sources, recipe), ["key", "block"]
    )
    return MixPlan(
        sources.select("source", "weight", "source_size", "target", "blocks"),
        doc_stats.drop("key", "quota"),
        spans.drop("key", "block"),
    )


def golden_stride(num_slots: int) -> int:
    """Return the stride near ``num_slots`` / golden ratio whose multiples are most evenly spread.

    The stride is coprime to ``num_slots``, so its multiples visit every block exactly once. Their
    discrepancy is bounded by the sum of the continued fraction terms of the ratio of the two
    numbers (Niederreiter, 1992).
    """

    def discrepancy_bound(stride: int) -> int:
        total, dividend = 0, num_slots
        while stride:
            total, dividend, stride = (
                total + dividend // stride,
                stride,
                dividend % stride,
            )
        return total

    min_stride = max(
        1, round(num_slots * _INVERSE_GOLDEN_RATIO) - _MAX_STRIDE_CANDIDATES // 2
    )
    candidates = (
        n
        for n in range(min_stride, min_stride + _MAX_STRIDE_CANDIDATES)
        if math.gcd(n, num_slots) == 1
    )
    return min(
        candidates,
        key=lambda n: (
            discrepancy_bound(n),
            abs(n - num_slots * _INVERSE_GOLDEN_RATIO),
        ),
    )


def _source_join_key() -> Column:
    """Return a non-null join key derived from ``source``."""
    return coalesce(concat(lit("="), F.col("source").cast("string")), lit("")).alias(
        "key"
    )


def _join_source_weights(partial_sizes: DataFrame, weights: DataFrame) -> DataFrame:
    weight = F.col("weight").cast("double")
    valid_weights = weights.where((weight > 0) & (weight < math.inf))
    source_weights = valid_weights.groupBy(_source_join_key()).agg(
        F.sum(weight).alias("weight")
    )
    source_sizes = partial_sizes.groupBy("key", "source").agg(
        F.sum("size").alias("source_size")
    )
    return checkpoint_and_free_shuffles(
        source_sizes.join(source_weights, "key", "left").fillna({"weight": 0.0})
    )


def _with_quotas(sources: DataFrame, recipe: Recipe) -> DataFrame:
    """Add each source's ``target``, ``quota`` (the rounded target) and number of ``blocks``."""
    max_words = F.col("source_size") * recipe.max_epochs
    target = least(
        max_words,
        _solve_words_per_weight(sources, max_words, recipe.share) * F.col("weight"),
    )
    return (
        sources.withColumn("target", target)
        .withColumn("quota", rint("target").cast("long"))
        .withColumn("blocks", ceil(F.col("quota") / recipe.block_words))
    )


def _solve_words_per_weight(
    sources: DataFrame, max_words: Column, share: float
) -> float:
    """Compute the number of words per unit of weight by water-filling.

    The shortfall from exhausted sources is redistributed until no further source runs out.
    """
    words_per_weight = 0.0
    while True:
        is_exhausted = max_words <= words_per_weight * F.col("weight")
        remaining_words = share * F.sum("source_size") - F.sum(
            when(is_exhausted, max_words).otherwise(0)
        )
        next_estimate = try_divide(
            remaining_words, F.sum(when(~is_exhausted, F.col("weight")))
        )
        next_estimate = sources.agg(next_estimate).first()[0]
        if next_estimate is None or next_estimate <= words_per_weight:
            return words_per_weight
        words_per_weight = next_estimate


def _split_into_blocks(doc_stats: DataFrame, recipe: Recipe) -> DataFrame:
    """Concatenate each source's shuffled epochs up to its quota and split at block boundaries."""
    size = F.col("size")
    start = F.col("start")
    block = F.col("block")
    block_size = recipe.block_words
    epochs = sequence(lit(0), ceil(F.col("quota") / F.col("source_size")) - 1)
    doc_epochs = (
        doc_stats.where(size > 0)
        .where("quota > 0")
        .withColumn("epoch", explode(epochs))
    )
    stripe, sort_key = _shuffle_sort_keys(doc_epochs, recipe.seed, "row_key")
    doc_offsets = _with_prefix_sum(
        doc_epochs, ["key"], stripe, [sort_key, "row_key", "row"], size, "start"
    )

    end = least(start + size, "quota")
    span_start = greatest(start, block * block_size)
    span_end = least(end, (block + 1) * block_size)
    block_ids = sequence(floor(start / block_size), floor((end - 1) / block_size))
    return (
        doc_offsets.where("start < quota")
        .withColumn("block", explode(block_ids))
        .select(
            *("key", "block", "source", "epoch", "row", "row_key", "doc_id"),
            (span_start - block * block_size).cast("int").alias("place"),
            (span_start - start).alias("first_word"),
            (span_end - span_start).cast("int").alias("words"),
        )
    )


def _schedule_blocks(sources: DataFrame, recipe: Recipe) -> DataFrame:
    """Assign a ``slot`` to every ``block`` of each source, keeping its epochs in order."""
    num_slots = sources.agg(F.sum("blocks")).first()[0] or 0
    assignments = checkpoint_and_free_shuffles(
        _assign_slots_to_sources(sources.where("blocks > 0"), num_slots)
    )
    one = lit(1)
    slot_stripe = floor(F.col("slot") / max(num_slots, 1) * _stripe_count(assignments))
    ranked_slots = _with_prefix_sum(
        assignments.select("key", "slot"), ["key"], slot_stripe, ["slot"], one, "turn"
    )

    epoch = floor(F.col("block") * recipe.block_words / F.col("source_size"))
    blocks = assignments.select("key", "block", epoch.alias("epoch"))
    stripe, sort_key = _shuffle_sort_keys(blocks, recipe.seed, "block")
    blocks = _with_prefix_sum(blocks, ["key"], stripe, [sort_key, "block"], one, "turn")
    return ranked_slots.join(blocks, ["key", "turn"]).select("key", "block", "slot")


def _assign_slots_to_sources(sources: DataFrame, num_slots: int) -> DataFrame:
    """Map each slot to the source whose interval contains its point, and to a ``block`` in it.

    This is a range join using equal-width bins. There are about as many bins as sources, so each
    point is compared with two intervals on average.
    """
    start = F.col("start")
    num_blocks = F.col("blocks")
    point = F.col("point")
    stripe, sort_key = _shuffle_sort_keys(sources, 0)
    intervals = _with_prefix_sum(
        sources.withColumn("epoch", lit(0)),
        [],
        stripe,
        [sort_key, "key"],
        num_blocks,
        "start",
    )
    bin_width = num_slots // (sources.count() + 16 * _stripe_count(sources)) + 1
    bin_ids = sequence(
        floor(start / bin_width), floor((start + num_blocks - 1) / bin_width)
    )

    modulus = max(num_slots, 1)
    stride_multiple = F.col("slot").cast("decimal(19,0)") * golden_stride(modulus)
    slots = sources.sparkSession.range(
        num_slots, numPartitions=_stripe_count(sources)
    ).toDF("slot")
    return (
        slots.withColumn("point", (stride_multiple % modulus).cast("long"))
        .withColumn("cell", floor(point / bin_width))
        .join(intervals.withColumn("cell", explode(bin_ids)), "cell")
        .where((point >= start) & (point < start + num_blocks))
        .select("key", "source_size", "slot", (point - start).alias("block"))
    )


def _shuffle_sort_keys(
    df: DataFrame, seed: int, *id_cols: str
) -> tuple[Column, Column]:
    """Return the stripe and within-stripe sort key for a seeded shuffle of each ``epoch``."""
    sort_key = pmod(xxhash64(lit(seed), "key", "epoch", *id_cols), lit(1 << 32))
    return (
        F.col("epoch") * _stripe_count(df)
        + shiftright(sort_key * _stripe_count(df), 32),
        sort_key,
    )


def _with_prefix_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    stripe: Column,
    order_by: Sequence[Column | str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the exclusive prefix sum of ``value`` per group, ordered by ``stripe``, then ``order_by``.

    The sum is computed within each stripe and offset by the totals of earlier stripes, so no
    window partition holds all of a group's rows.
    """

    def sum_preceding(
        col: Column, partition_cols: Sequence[str], order_by: Sequence[Column | str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(col).over(window) - col

    striped = df.withColumn("stripe", stripe)
    stripe_keys = [*group_cols, "stripe"]
    stripe_totals = striped.groupBy(*stripe_keys).agg(F.sum(value).alias(output_col))
    stripe_offsets = stripe_totals.withColumn(
        output_col, sum_preceding(F.col(output_col), group_cols, ["stripe"])
    )
    prefix_sum = F.col(output_col) + sum_preceding(value, stripe_keys, order_by)
    return (
        striped.join(stripe_offsets, stripe_keys)
        .withColumn(output_col, prefix_sum)
        .drop("stripe")
    )


def _stripe_count(df: DataFrame) -> int:
    """Return the number of stripes per source. They are ranges, so the count never affects results."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
