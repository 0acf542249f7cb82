"""Quality filters on length and repetition, followed by per-language perplexity bounds."""

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    exp,
    floor,
    greatest,
    lit,
    log,
    when,
)

from wickmill.llm.blocks import (
    SpanHasher,
    TextBlock,
    mix64,
    find_hash_positions,
    hash_word_windows,
)
from wickmill.llm.families import (
    FINGERPRINT_SCHEMA,
    find_duplicate_clusters,
    compute_fingerprints,
    select_cluster_representatives,
    text_key,
)
from wickmill.llm.frames import (
    Columns,
    freeing_shuffles,
    row_key,
    checkpoint_and_free_shuffles,
    sanitize_text,
    with_computed_columns,
)
from wickmill.llm.kneser_ney import BigramModel, fit_bigram_model, compute_perplexities
from wickmill.sources.scratch import materialized

STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8
# Histogram bin width for the natural log of perplexity. Quantiles are accurate to one bin.
_STEP = 0.01
_STATISTICS_SCHEMA = ", ".join(f"{name} long" for name in STATISTIC_COLUMNS)


def with_text_statistics(documents: DataFrame) -> DataFrame:
    """Add five counts computed over each full text, all 0 for a null or blank text.

    ``n_words`` and ``word_chars`` count the words delimited by ASCII whitespace and their code
    points, and ``n_symbols`` counts the characters in ``SYMBOLS``. ``n_dup_lines`` counts the
    non-blank lines that duplicate an earlier line, and ``n_repeat_words`` counts the words covered
    by any eight-word window that occurs more than once in the text.
    """
    return with_computed_columns(
        documents, [sanitize_text()], _STATISTICS_SCHEMA, _compute_text_statistics
    )


def evaluate_quality(
    documents: DataFrame,
    model: BigramModel | None = None,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    **band_options: float,
) -> DataFrame:
    """Return the id, language, text statistics, perplexity, bounds and verdict of each input row.

    ``base_failed`` flags a text that is too short or too repetitive. Any other text is ``kept`` if
    its perplexity is within the inclusive bounds for its ``lang`` (see :func:`perplexity_bands`).
    ``reason`` names the first rule that rejects it. If no model is given, one is fitted on these
    documents, using one text per duplicate cluster so that duplicates cannot lower each other's
    perplexity.

    Null and blank texts have no perplexity and are too short. Documents with a null language share
    one set of bounds. Rows with null or duplicate ids are evaluated like any other, repeated rows
    count as duplicates, other columns are ignored, and empty input gives empty output.
    """
    documents = documents.select("doc_id", "text", "lang")
    spark = documents.sparkSession
    schema = f"{_STATISTICS_SCHEMA}, {FINGERPRINT_SCHEMA}"
    features = (
        with_computed_columns(
            documents,
            [sanitize_text()],
            schema,
            partial(_compute_text_statistics, with_marks=True),
        )
        .withColumns({"row_key": row_key(), "text_key": text_key()})
        .drop("text")
    )
    with freeing_shuffles(spark), materialized(features, spark) as stored_features:
        clusters = find_duplicate_clusters(stored_features)
        statistics = checkpoint_and_free_shuffles(
            stored_features.drop("bands", "passages")
        )
    perplexities = compute_perplexities(
        documents,
        model or fit_bigram_model(select_cluster_representatives(documents, clusters)),
    )
    too_short = col("n_words") < max(min_words, 1)
    repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    metrics = checkpoint_and_free_shuffles(
        statistics.join(clusters, "text_key", "left")
        .join(perplexities, "row_key", "left")
        .withColumn("family", coalesce("family", "text_key"))
        .withColumn("base_failed", too_short | repetitive)
    )
    candidates = metrics.where("NOT base_failed")
    bands = checkpoint_and_free_shuffles(
        perplexity_bands(candidates, family="family", **band_options)
    )
    bands = bands.withColumnRenamed("lang", "band_lang")
    reason = (
        when(too_short, "too_short")
        .when(repetitive, "repetitive")
        .when(col("perplexity") < col("lower"), "low_perplexity")
        .when(col("perplexity") > col("upper"), "high_perplexity")
    )
    return metrics.join(bands, col("lang").eqNullSafe(col("band_lang")), "left").select(
        "doc_id",
        *STATISTIC_COLUMNS,
        "base_failed",
        reason.isNull().alias("kept"),
        reason.alias("reason"),
        "lang",
        "perplexity",
        "lower",
        "upper",
    )


def perplexity_bands(
    scored: DataFrame,
    fence: float = 5.0,
    least_factor: float = 4.0,
    family: str | None = None,
) -> DataFrame:
    """Return the ``lower`` and ``upper`` bound on ``perplexity`` for each ``lang``.

    Gibberish falls above the band and boilerplate below it, regardless of their row counts. On a
    log scale, each bound is ``fence`` times as far from the median as the quartile on its side.
    Both are at least a factor of ``least_factor`` from the median, so nothing is dropped from a
    corpus without such texts.

    Rows with the same value in the column named by ``family`` count once, at their mean, so that
    large duplicate clusters do not skew the bounds. The quantiles come from a histogram over all
    clusters, so a dominant language sends only its few hundred bins through one task.
    """
    bin_index = floor(log("perplexity") / _STEP)
    binned = scored.where("perplexity IS NOT NULL").withColumn("step", bin_index)
    if family:
        binned = binned.groupBy("lang", family).agg(floor(avg("step")).alias("step"))
    lang_window = Window.partitionBy("lang")
    cumulative_share = F.sum("count").over(lang_window.orderBy("step")) / F.sum(
        "count"
    ).over(lang_window)

    def quantile(probability: float) -> Column:
        return F.min(when(col("share") >= probability, col("step"))) * _STEP

    median = quantile(0.5)
    min_margin = log(lit(least_factor))
    lower = median - greatest(fence * (median - quantile(0.25)), min_margin)
    upper = median + greatest(fence * (quantile(0.75) - median), min_margin)
    return (
        binned.groupBy("lang", "step")
        .count()
        .withColumn("share", cumulative_share)
        .groupBy("lang")
        .agg(exp(lower).alias("lower"), exp(upper).alias("upper"))
    )


def _compute_text_statistics(texts: list[str], with_marks: bool = False) -> Columns:
    block = TextBlock(texts)
    words, hasher = block.words(), SpanHasher(block)
    symbol_positions = np.flatnonzero(block.per_character(lambda c: c in SYMBOLS, bool))
    # Salt the hashes per text so that duplicates are only detected within the same text.
    salts = mix64(np.arange(block.size, dtype=np.uint64))

    lines = block.runs(block.points != ord("\n"))
    has_words = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    line_hashes = hasher(lines.starts, lines.ends) + salts[lines.owners]
    _, first_occurrences = np.unique(line_hashes[has_words], return_index=True)

    starts, window_hashes = hash_word_windows(
        hasher(words.starts, words.ends), words.owners, REPEAT_WINDOW
    )
    window_hashes += salts[words.owners[starts]]
    sorted_hashes = np.sort(window_hashes)
    repeat_starts = starts[
        find_hash_positions(
            sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]], window_hashes
        )
        >= 0
    ]
    is_repeated = np.zeros(len(words.starts), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[repeat_starts + offset] = True

    return {
        "n_words": block.per_text(words.owners),
        "word_chars": block.per_text(words.owners, words.ends - words.starts),
        "n_symbols": np.diff(np.searchsorted(symbol_positions, block.offsets)),
        "n_dup_lines": block.per_text(
            np.delete(lines.owners[has_words], first_occurrences)
        ),
        "n_repeat_words": block.per_text(words.owners[is_repeated]),
        **(compute_fingerprints(block, words) if with_marks else {}),
    }
