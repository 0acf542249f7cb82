"""Licence detection using the Dice coefficient of word bigrams and only built-in expressions.

Templates are embedded in the query plan as a literal, so detection is a single projection with
no shuffle.
"""

import json
import math
import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_min,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    from_json,
    get,
    isnotnull,
    lit,
    lower,
    map_keys,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from wickmill.llm.frames import sanitize_text
from wickmill.llm.license_templates import LICENSE_KEYWORDS, TEMPLATES, UNKNOWN_LICENSE

_WORD_SEPARATOR = r"[^\p{L}\p{N}]+"
# A line with no words ends a paragraph, unless the next line is a list item.
_PARAGRAPH_END = r"\n[^\p{L}\p{N}\n]*+\n(?![^\p{L}\p{N}\n]*+\d[.)] |(?<=\n\n) *+[*-] )"
_SENTENCE_END = r"(?<=[.!?])\s+"
# Don't split on a comma before a version number, as it is part of the licence name.
_CLAUSE_END = r"[;|·•]|,(?!\s*+(?i:(?:either\s++)?v(?:ersion|\.)?)\s*+\d)"
_PASSAGE_DELIMITERS = (
    _PARAGRAPH_END,
    r"\n",
    _SENTENCE_END,
    rf"{_SENTENCE_END}|\n",
    rf"{_SENTENCE_END}|\n|{_CLAUSE_END}",
)
# These words are too common to be useful as a prefilter.
_STOP_WORDS = frozenset(
    "a and by for in is it of or that the this to under with".split()
)
_TEMPLATE_TYPE = (
    "array<struct<license string, phrase string, bigrams array<string>, least int, most int, "
    "names array<string>>>"
)
_ANCHORS_TYPE = "map<string, array<string>>"
# Longer templates are excerpts of the licence text, so they can match without the licence name.
_MAX_NOTICE_WORDS = 20
_NEGATED_NOTICE = (
    r"(?i)(?:\b(?:not|never|no longer)|n['’]t)\s+(?:be(?:en)?\s+)?"
    r"(?:licen[sc]ed|released|distributed)\s+under\b.*?(?=[,;\r\n]|[.!?]\s|\bbut\b|$)"
)


def with_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Add the licences detected in each text, given (licence name, template text) pairs.

    The full text and each paragraph, line, sentence and clause is lowercased, stripped of
    punctuation and compared with the templates whose distinct bigram count allows a score at or
    above the threshold. Each passage matches its best template if that meets the threshold. A
    licence that no passage matches is still added, with a ``dice`` of 1, if one of its templates
    appears verbatim anywhere in the text. A notice missing a keyword or version number from its
    template's licence name is reported as ``UNKNOWN_LICENSE``, and negated notices ("not released
    under") are ignored. ``license_matches`` lists each detected licence with its highest ``dice``,
    in descending order; ``license`` and ``dice`` come from its first element.

    Ties are broken by larger overlap, then by licence name. Null, empty and unlicensed texts get
    an empty list, a null licence and a ``dice`` of 0. Each row is scored independently, regardless
    of length. Empty input gives empty output, and existing columns with the output names are
    overwritten.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    prepared_templates = [
        _prepare_template(name, template_text, threshold)
        for name, template_text in templates
    ]
    table = from_json(lit(json.dumps(prepared_templates)), _TEMPLATE_TYPE)
    has_anchor = _build_anchor_predicate(prepared_templates)

    text = regexp_replace(sanitize_text(), _NEGATED_NOTICE, "not")
    bigram_sets = transform(
        F.filter(transform(_split_passages(text), _split_words), has_anchor),
        _distinct_bigrams,
    )
    best_matches = transform(
        bigram_sets, lambda bigrams: _find_best_match(bigrams, table)
    )
    fuzzy_matches = F.filter(best_matches, lambda match: -match["rank"] >= threshold)

    def append_exact_matches(existing_matches: Column) -> Column:
        def is_new(match: Column) -> Column:
            return ~array_contains(existing_matches["license"], match["license"])

        return concat(
            existing_matches, F.filter(_find_exact_matches(text, table), is_new)
        )

    ranked_matches = sort_array(
        flatten(transform(array(fuzzy_matches), append_exact_matches))
    )
    may_match = exists(array(_split_words(sanitize_text())), has_anchor)
    ranked_matches = when(may_match, ranked_matches).otherwise(array())

    matches_col = col("license_matches")
    best_per_license = F.filter(
        matches_col,
        lambda m, i: array_position(matches_col["license"], m["license"]) == i + 1,
    )
    matches = transform(
        best_per_license,
        lambda m: struct(m["license"].alias("license"), (-m["rank"]).alias("dice")),
    )
    top_match = get(matches_col, 0)
    return (
        documents.withColumn("license_matches", ranked_matches)
        .withColumn("license_matches", matches)
        .withColumns(
            {
                "license": top_match["license"],
                "dice": coalesce(top_match["dice"], lit(0.0)),
            }
        )
    )


def _prepare_template(name: str, template_text: str, threshold: float) -> dict:
    """Compute a template's bigrams and the passage size range that can meet the threshold."""
    words = re.findall(r"[^\W_]+", template_text.lower().replace("licenc", "licens"))
    bigrams = sorted({f"{first} {second}" for first, second in zip(words, words[1:])})
    if not bigrams:
        raise ValueError(f"a template of {name} has fewer than two words")
    min_dice = Fraction(threshold).limit_denominator(1_000_000)
    min_size_ratio = min_dice / (2 - min_dice)
    name_tokens = [
        word for word in words if word in LICENSE_KEYWORDS or word[-1].isdigit()
    ]
    return {
        "license": name,
        "phrase": " ".join(["", *words, ""]),
        "bigrams": bigrams,
        "least": math.ceil(len(bigrams) * min_size_ratio),
        "most": math.floor(len(bigrams) / min_size_ratio),
        "names": name_tokens if len(words) <= _MAX_NOTICE_WORDS else [],
    }


def _select_anchor_bigrams(templates: Sequence[dict]) -> dict[str, list[str]]:
    """Select the bigrams used for prefiltering, keyed by a long anchor word they contain.

    Every match must contain at least one, because the rest are too few to meet the threshold.
    """
    anchors = defaultdict(set)
    for template in templates:
        remaining = [bigram.split() for bigram in template["bigrams"]]
        while len(remaining) >= template["least"]:
            words = (word for pair in remaining for word in pair)
            anchor = max(words, key=lambda word: (word not in _STOP_WORDS, len(word)))
            anchors[anchor].update(
                " ".join(pair) for pair in remaining if anchor in pair
            )
            remaining = [pair for pair in remaining if anchor not in pair]
    return {word: sorted(bigrams) for word, bigrams in anchors.items()}


def _build_anchor_predicate(templates: Sequence[dict]) -> Callable[[Column], Column]:
    """Build a predicate that checks whether an array of words contains an anchor bigram.

    Only bigrams whose anchor word is in the array are searched for.
    """
    anchors = from_json(
        lit(json.dumps(_select_anchor_bigrams(templates))), _ANCHORS_TYPE
    )

    def has_anchor(words: Column) -> Column:
        present_anchors = array_intersect(words, map_keys(anchors))
        candidate_bigrams = flatten(
            transform(present_anchors, lambda word: anchors[word])
        )
        phrase = array(array_join(words, " "))
        return exists(
            phrase,
            lambda text: exists(
                candidate_bigrams, lambda bigram: text.contains(bigram)
            ),
        )

    return has_anchor


def _split_passages(text: Column) -> Column:
    splits = (split(text, pattern) for pattern in _PASSAGE_DELIMITERS)
    return array_distinct(concat(array(text), *splits))


def _split_words(text: Column) -> Column:
    normalized = replace(lower(text), lit("licenc"), lit("licens"))
    return array_remove(split(normalized, _WORD_SEPARATOR), "")


def _distinct_bigrams(words: Column) -> Column:
    next_words = F.slice(words, 2, size(words))
    pairs = zip_with(
        words, next_words, lambda first, second: concat(first, lit(" "), second)
    )
    return array_distinct(F.filter(pairs, isnotnull))


def _find_exact_matches(text: Column, table: Column) -> Column:
    """Return exact word-sequence matches, excluding templates contained in a longer match."""

    def find_contained_templates(phrase: Column) -> Column:
        return F.filter(table, lambda template: phrase.contains(template["phrase"]))

    def drop_nested_matches(matches: Column) -> Column:
        def is_nested(phrase: Column) -> Column:
            return exists(
                matches["phrase"],
                lambda other: (other != phrase) & other.contains(phrase),
            )

        return F.filter(matches, lambda template: ~is_nested(template["phrase"]))

    # Wrap in a single-element array so each step is evaluated once rather than once per template.
    phrase = array(concat(lit(" "), array_join(_split_words(text), " "), lit(" ")))
    return transform(
        flatten(
            transform(transform(phrase, find_contained_templates), drop_nested_matches)
        ),
        lambda template: struct(
            lit(-1.0).alias("rank"),
            (-size(template["bigrams"])).alias("tie_rank"),
            template["license"].alias("license"),
        ),
    )


def _find_best_match(bigrams: Column, table: Column) -> Column:
    """Return the closest template's negated Dice coefficient, negated overlap and licence."""
    num_bigrams = size(bigrams)
    candidates = F.filter(
        table, lambda template: num_bigrams.between(template["least"], template["most"])
    )
    overlaps = transform(
        candidates,
        lambda template: struct(
            size(array_intersect(bigrams, template["bigrams"])).alias("common"),
            (num_bigrams + size(template["bigrams"])).alias("sizes"),
            template["license"].alias("license"),
            template["names"].alias("names"),
        ),
    )
    best_match = array_min(
        transform(
            overlaps,
            lambda overlap: struct(
                (-2 * overlap["common"] / overlap["sizes"]).alias("rank"),
                (-overlap["common"]).alias("tie_rank"),
                overlap["license"].alias("license"),
                overlap["names"].alias("names"),
            ),
        )
    )

    def resolve_license_name(match: Column) -> Column:
        missing_tokens = array_except(
            match["names"], split(array_join(bigrams, " "), " ")
        )
        name = when(size(missing_tokens) > 0, UNKNOWN_LICENSE).otherwise(
            match["license"]
        )
        return match.withField("license", name).dropFields("names")

    return transform(array(best_match), resolve_license_name)[0]
