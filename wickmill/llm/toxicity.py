"""Score toxicity by matching clauses against a weighted finite-state grammar.

The grammar is fixed. Labeled data is used to learn additional insults (words and stems in any
language) and to calibrate a probability from a text's total clause weight and its length.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    exp,
    explode,
    left,
    lit,
    log,
    log1p,
    when,
    xxhash64,
)

from wickmill.llm import clause_grammar as grammar
from wickmill.llm.blocks import (
    SpanHasher,
    Spans,
    TextBlock,
    mix64,
    find_hash_positions,
    hash_words,
)
from wickmill.llm.frames import (
    Columns,
    map_batches,
    checkpoint_and_free_shuffles,
    iter_text_blocks,
    sanitize_text,
    with_computed_columns,
)

_STEM_LENGTHS = range(3, 9)
# A stem must be a prefix of at least this many distinct words to represent a word family.
_MIN_STEM_FORMS = 3
# Strength of the L2 regularization toward the default calibration weights.
_PRIOR_STRENGTH = 0.25
_FEATURE_STEP = 0.05
_PUNCTUATION_SYMBOLS = {
    ".!?;": grammar.END,
    ",:()": grammar.PAUSE,
    '"“”„«»': grammar.QUOTE,
}
_LETTER = len(grammar.SYMBOLS)


@dataclass(frozen=True)
class ToxicityModel:
    """Learned insults, plus weights for the intercept, ln(1 + attack weight) and ln(20 + words).

    The defaults work for English without training: one insult aimed at a person, or a threat,
    makes a short text toxic, while an isolated profanity does not.
    """

    words: tuple[str, ...] = ()
    stems: tuple[str, ...] = ()
    weights: tuple[float, float, float] = (-1.0, 6.0, -0.9)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    min_evidence: float = 14.0,
    min_ratio: float = 30.0,
) -> ToxicityModel:
    """Learn insults and weights from the documents that ``labels`` marks ``toxic`` (1) or not (0).

    Samples at most ``max_examples`` labels by a hash of ``doc_id``, trains on their full texts, and
    keeps all results of :func:`find_insult_candidates`. Null ids, texts and labels are ignored, and
    duplicates count once. Returns the default model unless both classes are present.
    """
    valid_labels = (
        labels.select("doc_id", col("toxic").cast("int"))
        .where("toxic IN (0, 1)")
        .dropna()
    )
    sampled_labels = (
        valid_labels.distinct().orderBy(xxhash64("doc_id"), "toxic").limit(max_examples)
    )
    texts = documents.where("text IS NOT NULL").select(
        "doc_id", sanitize_text().alias("text")
    )
    examples = checkpoint_and_free_shuffles(
        texts.join(broadcast(sampled_labels), "doc_id")
        .groupBy("text", "toxic")
        .agg(F.min("doc_id").cast("long").alias("example"))
    )
    if examples.select("toxic").distinct().count() < 2:
        return ToxicityModel()

    candidates = find_insult_candidates(examples, min_evidence, min_ratio).collect()
    stems = {row.entry for row in candidates if row.is_stem}
    model = ToxicityModel(
        words=tuple(sorted(row.entry for row in candidates if not row.is_stem)),
        stems=tuple(
            sorted(s for s in stems if stems.isdisjoint(s[:n] for n in range(len(s))))
        ),
    )
    # Binning the log-scaled features leaves at most a few thousand rows to collect.
    binned_features = [
        F.round(feature / _FEATURE_STEP) * _FEATURE_STEP
        for feature in _feature_columns()
    ]
    histogram = (
        _with_attack_features(examples, model)
        .groupBy(*binned_features, "toxic")
        .count()
    )
    return replace(
        model,
        weights=_fit_logistic_regression(
            np.array(sorted(histogram.collect())), model.weights
        ),
    )


def find_insult_candidates(
    examples: DataFrame, min_evidence: float, min_ratio: float
) -> DataFrame:
    """Find words and stems at least ``min_ratio`` times as frequent in toxic examples as in others.

    ``evidence`` is the log-likelihood ratio against equal frequency in both classes. A word counts
    once per distinct context (previous and next word), so near-duplicates of one toxic text cannot
    turn its rare words into insults. A candidate must also occur in at least two toxic texts.
    """
    schema = "word string, context long, toxic int, example long"
    occurrences = map_batches(examples, schema, _extract_word_occurrences).groupBy(
        "word", "context", "toxic"
    )
    toxic_example = when(col("toxic") == 1, col("example"))
    word_stats = checkpoint_and_free_shuffles(
        occurrences.agg(F.min("example").alias("example"))
        .groupBy("word")
        .agg(
            F.sum("toxic").alias("bad"),
            F.sum(1 - col("toxic")).alias("good"),
            F.min(toxic_example).alias("first"),
            F.max(toxic_example).alias("last"),
        )
    )
    total_toxic, total_nontoxic = (
        n or 1 for n in word_stats.agg(F.sum("bad"), F.sum("good")).first()
    )
    toxic_fraction = total_toxic / (total_toxic + total_nontoxic)

    # Length 0 is a sentinel for the whole word.
    lengths = F.filter(lit([0, *_STEM_LENGTHS]), lambda n: n <= F.length("word"))
    is_stem = col("length") > 0
    term = when(is_stem, left("word", "length")).otherwise(col("word"))
    term_stats = (
        word_stats.withColumn("length", explode(lengths))
        .groupBy(term.alias("entry"), is_stem.alias("is_stem"))
        .agg(
            count_if(col("bad") > 0).alias("forms"),
            F.max("bad").alias("commonest"),
            F.sum("bad").alias("bad"),
            F.sum("good").alias("good"),
            (F.min("first") != F.max("last")).alias("widespread"),
        )
    )
    toxic_count = col("bad")
    nontoxic_count = col("good")

    def compute_llr_term(count: Column, expected_fraction: float) -> Column:
        return when(
            count > 0,
            count * log(count / (toxic_count + nontoxic_count) / expected_fraction),
        ).otherwise(0)

    evidence = compute_llr_term(toxic_count, toxic_fraction) + compute_llr_term(
        nontoxic_count, 1 - toxic_fraction
    )
    is_word_family = (col("forms") >= _MIN_STEM_FORMS) & (
        2 * col("commonest") <= toxic_count
    )
    return (
        term_stats.where(col("widespread") & (is_word_family | ~col("is_stem")))
        .where(toxic_count / total_toxic >= min_ratio * nontoxic_count / total_nontoxic)
        .select("entry", "is_stem", evidence.alias("evidence"))
        .where(col("evidence") >= min_evidence)
    )


def with_toxicity(
    documents: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1, based only on each full text, and supporting columns.

    ``attack_weight`` is the total score of the ``n_clauses`` matched clauses, ``worst_clause`` is
    the highest-scoring one (the first on ties), and ``n_words`` counts alphanumeric runs. Texts
    with no matched clause, including null or empty ones, score 0. Duplicate rows get identical
    results, empty input gives empty output, and existing columns with these names are overwritten.
    """
    logit = sum(
        weight * feature
        for weight, feature in zip(model.weights, [1, *_feature_columns()])
    )
    score = when(col("n_clauses") > 0, 1 / (1 + exp(-logit))).otherwise(0.0)
    return _with_attack_features(documents, model).withColumn("score", score)


def _feature_columns() -> list[Column]:
    return [log1p("attack_weight"), log(col("n_words") + 20)]


def _fit_logistic_regression(
    histogram: np.ndarray, prior: Sequence[float]
) -> tuple[float, ...]:
    """Fit logistic regression to (features, label, count) rows, L2-regularized toward ``prior``."""
    features = np.column_stack((np.ones(len(histogram)), histogram[:, :-2]))
    labels = histogram[:, -2]
    counts = histogram[:, -1]
    weights = np.zeros(len(prior))
    for _ in range(100):
        probabilities = 0.5 + 0.5 * np.tanh(features @ weights / 2)
        gradient = features.T @ (
            counts * (probabilities - labels)
        ) + _PRIOR_STRENGTH * (weights - prior)
        hessian = (features.T * counts * probabilities * (1 - probabilities)) @ features
        step = np.linalg.solve(hessian + _PRIOR_STRENGTH * np.eye(len(prior)), gradient)
        weights -= step / max(np.abs(step).max(), 1)
    return tuple(weights.round(6).tolist())


def _with_attack_features(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    symbol_by_word = dict.fromkeys(model.words, grammar.INSULT)
    symbol_by_word |= {
        word: symbol
        for symbol, words in grammar.LEXICON.items()
        for word in words.split()
    }
    stem_lengths = {len(stem) for stem in model.stems}
    score_texts = partial(
        _score_attacks,
        table=grammar.build_abuse_grammar(),
        known=hash_words(list(symbol_by_word)),
        meanings=np.array([*symbol_by_word.values(), grammar.WORD]),
        stems={
            n: hash_words([s for s in model.stems if len(s) == n]) for n in stem_lengths
        },
    )
    schema = "attack_weight double, n_clauses long, worst_clause string, n_words long"
    return with_computed_columns(documents, [sanitize_text()], schema, score_texts)


def _normalize_character(character: str) -> str:
    return "'" if character == "’" else character.lower()[0]


def _classify_character(character: str) -> int:
    if character.isalnum():
        return _LETTER
    return next(
        (
            symbol
            for chars, symbol in _PUNCTUATION_SYMBOLS.items()
            if character in chars
        ),
        0,
    )


def _tokenize(block: TextBlock) -> tuple[Spans, np.ndarray]:
    """Return the spans and classes of word and punctuation tokens. Words keep inner apostrophes."""
    char_classes = block.per_character(_classify_character, np.uint8)
    apostrophes = np.flatnonzero(block.per_character(lambda c: c in "'’", bool))
    char_classes[
        apostrophes[
            (char_classes[apostrophes - 1] == _LETTER)
            & (char_classes[apostrophes + 1] == _LETTER)
        ]
    ] = _LETTER
    tokens = block.runs(char_classes)
    return tokens, char_classes[tokens.starts]


def _extract_word_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for rows, texts in iter_text_blocks(batches):
        block = TextBlock(texts)
        tokens, token_classes = _tokenize(block)
        starts, ends, text_ids = (column[token_classes == _LETTER] for column in tokens)
        hashes = SpanHasher(block, _normalize_character)(starts, ends)
        context_hashes = np.zeros((2, len(hashes)), np.uint64)
        same_text = text_ids[1:] == text_ids[:-1]
        context_hashes[0, 1:], context_hashes[1, :-1] = (
            hashes[:-1] * same_text,
            hashes[1:] * same_text,
        )
        normalized = (
            block.per_character(lambda c: ord(_normalize_character(c)), "<u4")
            .tobytes()
            .decode("utf-32-le")
        )
        yield {
            "word": [
                normalized[start:end]
                for start, end in zip(starts.tolist(), ends.tolist())
            ],
            "context": (mix64(context_hashes[0]) + context_hashes[1] >> 32).view(
                np.int64
            ),
            "toxic": rows["toxic"].take(text_ids),
            "example": rows["example"].take(text_ids),
        }


def _within_quotes(
    symbols: np.ndarray, line_ends: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return whether each token is inside a quotation that opens and closes on the same line."""
    quote_positions = np.flatnonzero(symbols == grammar.QUOTE)
    line_idx = np.searchsorted(line_ends, positions, side="right")
    offsets = np.append(0, line_ends)[line_idx], positions, line_ends[line_idx]
    quotes_at_start, quotes_at_token, quotes_at_end = np.searchsorted(
        quote_positions, offsets
    )
    return ((quotes_at_token - quotes_at_start) % 2 == 1) & (
        quotes_at_end > quotes_at_token
    )


def _score_attacks(
    texts: list[str],
    table: grammar.Grammar,
    known: np.ndarray,
    meanings: np.ndarray,
    stems: dict[int, np.ndarray],
) -> Columns:
    block = TextBlock(texts)
    (starts, ends, text_ids), token_classes = _tokenize(block)
    hasher = SpanHasher(block, _normalize_character)
    symbols = np.where(
        token_classes == _LETTER,
        meanings[find_hash_positions(known, hasher(starts, ends))],
        token_classes,
    )
    for length, stem_hashes in stems.items():
        candidates = np.flatnonzero(
            (symbols == grammar.WORD) & (ends - starts >= length)
        )
        prefix_hashes = hasher(starts[candidates], starts[candidates] + length)
        symbols[candidates[find_hash_positions(stem_hashes, prefix_hashes) >= 0]] = (
            grammar.INSULT
        )

    # Only clauses that contain an insult or a harm word can match, so skip scoring the rest.
    is_clause_start = np.zeros(len(symbols) + 1, bool)
    is_clause_start[0] = True
    is_clause_start[1:] = symbols == grammar.END
    line_ends = np.searchsorted(starts, np.flatnonzero(block.points == ord("\n")))
    is_clause_start[line_ends] = True
    boundaries = np.flatnonzero(is_clause_start)
    trigger_tokens = np.flatnonzero(
        np.isin(symbols, (grammar.INSULT, grammar.HARM, grammar.DEFEAT))
    )
    clauses = np.unique(np.searchsorted(boundaries, trigger_tokens, side="right"))
    is_quoted = _within_quotes(symbols, line_ends, boundaries[clauses - 1])
    scores = table.clause_scores(
        symbols, boundaries[clauses - 1], boundaries[clauses], is_quoted
    )
    clauses = clauses[scores > 0]
    scores = scores[scores > 0]
    first_tokens = boundaries[clauses - 1]
    last_tokens = boundaries[clauses] - 1

    ranking = np.argsort(-scores, kind="stable")
    worst_clauses = [None] * block.size
    for clause in ranking[
        np.unique(text_ids[first_tokens[ranking]], return_index=True)[1]
    ]:
        worst_clauses[text_ids[first_tokens[clause]]] = block.joined[
            starts[first_tokens[clause]] : ends[last_tokens[clause]]
        ]
    return {
        "attack_weight": np.bincount(text_ids[first_tokens], scores, block.size),
        "n_clauses": block.per_text(text_ids[first_tokens]),
        "worst_clause": worst_clauses,
        "n_words": block.per_text(text_ids[token_classes == _LETTER]),
    }
