"""PII detection by bootstrapping from identifiers with known formats.

Email addresses, IP addresses, card and phone numbers, and credentials are the seeds. The words
around a mention are its context patterns, and patterns and distinct strings form a bipartite graph.
A pattern that mostly matches known identifiers is trusted, the other strings that it matches become
known, and these in turn support further patterns. The graph stays in Spark and scales with the
corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    isnull,
    lit,
    sort_array,
    struct,
    transform,
)

from wickmill.functions.numeric import is_true
from wickmill.llm import identifiers
from wickmill.llm.frames import (
    Columns,
    join_on_row_key,
    select_keyed_texts,
    map_batches,
    checkpoint_and_free_shuffles,
    iter_text_blocks,
    make_temp_column_name,
    sanitize_text,
    with_computed_columns,
)
from wickmill.llm.pattern_uses import with_pattern_counts

PII_KINDS = (
    *identifiers.SEED_KINDS,
    identifiers.SECRET_KIND,
    identifiers.DISCOVERED_KIND,
)
_MENTION_COLUMNS = ("row_key", "start", "end", "kind", "instance", "patterns")
_MENTIONS_SCHEMA = "row_key string, start int, end int, kind string, instance string, patterns array<string>"


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings that control when a context pattern is trusted.

    A pattern's confidence is the summed confidence of its known strings divided by the number of
    all its distinct strings plus one, multiplied by the fraction of its corpus occurrences that
    contain such a string at all. That fraction penalizes generic patterns: "the" often precedes an
    address, but mostly precedes other words. A pattern is trusted once it reaches
    ``min_confidence`` and has ``min_support`` known strings. A string that it discovers gets its
    confidence times ``decay``, which limits semantic drift.
    """

    iterations: int = 3
    min_confidence: float = 0.7
    min_support: int = 3
    decay: float = 0.95


def find_mentions(documents: DataFrame) -> DataFrame:
    """Return every seed and candidate in the full texts, with its string and context patterns."""
    return map_batches(
        select_keyed_texts(documents.where(_may_contain_pii())),
        _MENTIONS_SCHEMA,
        _extract_mentions,
    )


def discover_identifiers(
    mentions: DataFrame,
    documents: DataFrame,
    config: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return each known ``instance`` with its ``confidence`` and the ``pattern`` that found it.

    Seeds have confidence 1 and a null pattern. A string counts once per pattern however often it
    is repeated. Confidence ties go to the last pattern in alphabetical order. Corpus occurrences
    can only lower a pattern's confidence, so ``documents`` are scanned only for patterns that
    already meet the thresholds in the graph.
    """
    edges = mentions.select("instance", explode("patterns").alias("pattern"))
    edges = checkpoint_and_free_shuffles(edges.groupBy("instance", "pattern").count())
    seeds = mentions.where(col("kind") != identifiers.DISCOVERED_KIND).select(
        "instance"
    )
    known = checkpoint_and_free_shuffles(
        seeds.distinct().select(
            "instance",
            lit(1.0).alias("confidence"),
            lit(None).cast("string").alias("pattern"),
        )
    )
    for _ in range(config.iterations):
        scored_edges = edges.join(known.drop("pattern"), "instance", "left")
        pattern_stats = scored_edges.groupBy("pattern").agg(
            count("confidence").alias("support"),
            count_if(isnull("confidence")).alias("unknown"),
            F.sum("count").alias("held"),
            # Round so that floating-point summation order cannot break a tie.
            F.round(F.sum("confidence") / (count("*") + 1), 9).alias("trust"),
        )
        is_confident = col("trust") >= config.min_confidence
        has_support = col("support") >= config.min_support
        candidate_patterns = checkpoint_and_free_shuffles(
            pattern_stats.where(has_support & is_confident).where("unknown > 0")
        )
        if candidate_patterns.isEmpty():
            break
        adjusted_confidence = col("trust") * (col("held") / greatest("held", "uses"))
        trusted_patterns = (
            with_pattern_counts(candidate_patterns, documents)
            .withColumn("trust", adjusted_confidence)
            .where(is_confident)
        )
        best_pattern = F.max(struct("trust", "pattern"))
        discovered = checkpoint_and_free_shuffles(
            scored_edges.where("confidence IS NULL")
            .join(checkpoint_and_free_shuffles(trusted_patterns), "pattern")
            .groupBy("instance")
            .agg(
                (best_pattern["trust"] * config.decay).alias("confidence"),
                best_pattern["pattern"].alias("pattern"),
            )
        )
        if discovered.isEmpty():
            break
        known = known.unionByName(discovered)
    return known


def with_pii_spans(
    documents: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Add ``spans``: the ``kind``, ``start`` and ``end`` (code points, exclusive) of PII matches.

    All seeds are spans, and may overlap if their kinds differ. A discovered string is a span of
    kind ``identifier`` wherever it occurs in the corpus. Spans are ordered by start, then as in
    ``PII_KINDS``. Null, empty and PII-free texts get an empty list. Full texts are searched, and
    rows with null or duplicate ids get the spans of their own text. Empty input gives empty output,
    and an existing ``spans`` column is replaced.
    """
    joined = join_on_row_key(documents, _find_pii_spans(documents, config))
    return joined.withColumn("spans", coalesce("spans", array()))


def redact_personal_data(
    documents: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Replace each span from :func:`with_pii_spans` in ``text`` with a tag such as ``[EMAIL]``.

    Overlapping spans get the tag of the first. A null text stays null; nothing else changes. Only
    texts that could contain an identifier are joined with the spans.
    """
    spans_column = make_temp_column_name()
    spans = _find_pii_spans(documents, config).withColumnRenamed("spans", spans_column)
    joined = join_on_row_key(documents.where(_may_contain_pii()), spans)
    redacted = with_computed_columns(
        joined, [sanitize_text(), col(spans_column)], "text string", _redact
    )
    return redacted.drop(spans_column).union(documents.where(~_may_contain_pii()))


def _may_contain_pii() -> Column:
    return is_true(col("text").rlike(r"[\p{Nd}@_]"))


def _find_pii_spans(documents: DataFrame, config: BootstrapConfig) -> DataFrame:
    mentions = checkpoint_and_free_shuffles(find_mentions(documents))
    is_seed = col("kind") != identifiers.DISCOVERED_KIND
    known = discover_identifiers(mentions, documents, config)
    pii_mentions = mentions.where(is_seed).unionByName(
        mentions.where(~is_seed).join(known, "instance", "left_semi")
    )
    rank = array_position(lit(list(PII_KINDS)), col("kind"))
    sorted_spans = sort_array(
        collect_set(struct("start", rank.alias("rank"), "end", "kind"))
    )
    spans = transform(
        sorted_spans,
        lambda span: struct(*(span[f].alias(f) for f in ("kind", "start", "end"))),
    )
    return checkpoint_and_free_shuffles(
        pii_mentions.groupBy("row_key").agg(spans.alias("spans"))
    )


def _extract_mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for rows, texts in iter_text_blocks(batches):
        mentions = []
        for key, text in zip(rows["row_key"].to_pylist(), texts):
            seeds = identifiers.find_seed_spans(text) + identifiers.find_secret_spans(
                text
            )
            for span in (*seeds, *identifiers.find_candidate_spans(text, seeds)):
                instance = identifiers.instance_key(text[span.start : span.end])
                mentions.append(
                    (
                        key,
                        *span,
                        instance,
                        identifiers.extract_context_patterns(text, span),
                    )
                )
        if mentions:
            yield dict(zip(_MENTION_COLUMNS, map(list, zip(*mentions))))


def _redact(texts: list[str], spans: list[list[dict] | None]) -> Columns:
    def redact_text(text: str, text_spans: list[dict]) -> str:
        parts, position = [], 0
        for span in text_spans:
            if span["start"] >= position:
                parts += [text[position : span["start"]], f"[{span['kind'].upper()}]"]
            position = max(position, span["end"])
        return "".join([*parts, text[position:]])

    return {
        "text": [
            redact_text(text, text_spans or [])
            for text, text_spans in zip(texts, spans)
        ]
    }
