"""All addresses, numbers, keys and handles in these tests are synthetic."""

import re
from collections import Counter

from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.builders import create_df
from tests.llm.corpus import (
    collect_by_id,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from wickmill.llm.identifiers import (
    find_candidate_spans,
    find_secret_spans,
    find_seed_spans,
)
from wickmill.llm.pattern_uses import with_pattern_counts
from wickmill.llm.personal_data import (
    BootstrapConfig,
    redact_personal_data,
    with_pii_spans,
)


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    weighted = "".join(
        str(digit << n % 2) for n, digit in enumerate(extract_digits(value)[::-1])
    )
    return sum(extract_digits(weighted)) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda v: 12 <= len(extract_digits(v)) <= 19 and passes_luhn(v),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_reference_matches(text):
    return [
        (*match.span(), kind)
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_seed_spans_match_reference_regexes():
    fragments = [
        *"a@._+- (é٣01",
        "@b.c",
        ".255",
        ".256",
        ".0007",
        "0000",
        "4111 1111 1111 1111",
    ]

    @settings(deadline=None, database=None, max_examples=500)
    @given(st.lists(st.sampled_from(fragments), max_size=40).map("".join))
    @example("a@b.c_d@e.f @g.h@i.j 1.2.3.4.5.6.7.8 999.1.1.1.1 +4111 1111 1117")
    def assert_matches_reference(text):
        assert find_seed_spans(text) == find_reference_matches(text)

    assert_matches_reference()


def test_long_repetitive_input_is_scanned_in_linear_time():
    text = " ".join(
        ["a" * 300_000 + "@", "1" * 300_000, "@b.c " * 20_000, "x," * 50_000 + "7"]
    )
    assert find_seed_spans(text) == [] == find_secret_spans(text)
    assert [end - start for start, end, _ in find_candidate_spans(text, [])] == [
        300_000
    ] + [4] * 20_000


def test_detects_secrets_and_candidates_of_any_length():
    text = f'token = "00aa11bb22", AKIA{"X0" * 8}; key: patience, @kim7 or {"k1" * 65} at 12'
    secret_spans = find_secret_spans(text)
    assert [text[start:end] for start, end, _ in secret_spans] == [
        "00aa11bb22",
        f"AKIA{'X0' * 8}",
    ]
    assert [
        text[start:end] for start, end, _ in find_candidate_spans(text, secret_spans)
    ] == ["@kim7", "k1" * 65]


def test_pattern_counts_match_reference(spark):
    texts = [
        f"{generate_text(300, n)}!? Ka 12 ka, {generate_text(2, n)}".replace("ku", " ")
        for n in range(30)
    ]
    counts = Counter()
    for text in texts:
        tokens = re.findall(r"\w+|\S", text.lower().replace("12", "0"))
        for n in range(1, len(tokens) + 1):
            counts.update(
                " ".join([*tokens[n - k : n], "_"]) for k in (1, 2, 3) if k <= n
            )
        counts.update(f"{left} _ {right}" for left, right in zip(tokens, tokens[2:]))
        counts.update(f"_ {left} {right}" for left, right in zip(tokens, tokens[1:]))
    patterns_df = create_df(spark, "pattern string", zip([*counts, "never _"]))
    actual = collect_by_id(
        with_pattern_counts(patterns_df, documents(spark, enumerate(texts))), "uses"
    )
    assert actual == {**counts, "never _": 0}


def test_pattern_that_mostly_precedes_ordinary_words_detects_no_identifiers(spark):
    texts = [*(f"see the user{n}@example.org" for n in range(20)), "see the mark_2"]
    for num_non_pii_docs, expected_span_count in ((0, 1), (30, 0)):
        docs_df = documents(
            spark, enumerate(texts + ["see the sea"] * num_non_pii_docs)
        )
        assert (
            len(collect_by_id(with_pii_spans(docs_df), "spans")[20])
            == expected_span_count
        )


def test_bootstrapping_discovers_identifiers_over_multiple_iterations(spark):
    seed_texts = [f"Please reach me at user{n}@example.org" for n in range(40)]
    handles = [f"wolf_{n}" for n in range(9)]
    texts = [
        *seed_texts,
        *(f"Do reach me at {handle}" for handle in handles),
        *(
            f"gamer tag: {known_text.split()[-1]}"
            for known_text in handles + seed_texts[:5]
        ),
        *(f"order number {n}00{n}1234" for n in range(9)),
        *["order number 10.0.0.1"] * 30,
        "reach me at 2025-01-31, or reach me at noon",
        "gamer tag: otter_77",
        "I saw Otter_77 online",
    ]
    docs_df = documents(spark, enumerate(texts))

    def discover_identifiers(iterations):
        spans = collect_by_id(
            with_pii_spans(docs_df, BootstrapConfig(iterations)), "spans"
        )
        identifier_spans = (
            (doc_id, span)
            for doc_id in spans
            for span in spans[doc_id]
            if span.kind == "identifier"
        )
        return {
            texts[doc_id][span.start : span.end] for doc_id, span in identifier_spans
        }

    assert discover_identifiers(1) == set(handles)
    assert discover_identifiers(3) == {*handles, "otter_77", "Otter_77"}


def test_redaction_handles_edge_case_rows_and_overlapping_spans(spark):
    raw_text = "😀 1.2.3.4@example.org, +4111 1111 1117."
    masked_text = "😀 [EMAIL], [PHONE]."
    raw_text = f'{raw_text} token = "00aa11bb22"'
    masked_text = f'{masked_text} token = "[SECRET]"'
    docs_df = with_conflicting_columns(
        documents(spark, make_edge_case_rows(raw_text)), "spans", "kind"
    )
    redacted_df = redact_personal_data(docs_df)
    assert redacted_df.columns == docs_df.columns and redacted_df.count() == 7
    assert collect_by_id(redacted_df, "text") == dict(make_edge_case_rows(masked_text))
