import hashlib
import os
import re
from collections import Counter
from functools import cache
from itertools import groupby

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from wickmill.llm import queries
from wickmill.llm.alignment import (
    count_token_pairs,
    with_alignment,
    with_link_statistics,
)
from wickmill.llm.lockstep import merge, format_alignment_groups
from wickmill.llm.tables import ALIGNMENT_TOKENIZER_FILES, standard_pair

EDGE_CASE_TEXTS = [
    "It's <|endoftext|> and <s>, <unk> or <0x41>.",
    "  two  spaces \r\n\tand a tail   ",
    "日本語 👩‍🔬 ﬁ① é \x00 �",
    "a block ▁ reads as a space",
]
pair = cache(standard_pair)


@cache
def libraries() -> tuple[Tokenizer, SentencePieceProcessor]:
    a_path, b_path = (
        os.path.join(os.environ["TOKENIZER_DIR"], name)
        for name in ALIGNMENT_TOKENIZER_FILES
    )
    tokenizer = Tokenizer.from_file(a_path)
    tokenizer.encode_special_tokens = True
    return tokenizer, SentencePieceProcessor(model_file=b_path)


@cache
def plain_alignment(text: str | None) -> tuple[list, list, list, str]:
    """Compute a reference alignment by linking the two tokens that cover each byte.

    Returns tokenizer A's ids, tokenizer B's ids, the links and the formatted groups.
    """
    if not text:
        return [], [], [], ""
    tokenizer_a, tokenizer_b = libraries()
    a_encoding = tokenizer_a.encode(f" {text}", add_special_tokens=False)
    b_ids = tokenizer_b.encode(text)
    b_bytes = [
        bytes.fromhex(piece[3:5]) if re.fullmatch("<0x..>", piece) else piece.encode()
        for piece in (
            tokenizer_b.id_to_piece(token).replace("▁", " ") for token in b_ids
        )
    ]
    if b"".join(b_bytes) != f" {text}".encode():
        return [], [], [], ""
    a_ids = a_encoding.ids
    byte_to_token = [
        [n for n, t in enumerate(side) for _ in t]
        for side in (a_encoding.tokens, b_bytes)
    ]
    links = [link for link, _ in groupby(zip(*byte_to_token))]
    groups = []
    for (i, j), (prev_i, prev_j) in zip(links, [(-1, -1), *links]):
        if i != prev_i and j != prev_j:
            groups.append(({}, {}))
        groups[-1][0][i], groups[-1][1][j] = str(a_ids[i]), str(b_ids[j])
    formatted_groups = ";".join(
        "|".join(",".join(side.values()) for side in group) for group in groups
    )
    return a_ids, b_ids, links, formatted_groups


def compute_reference_counts(texts: list) -> tuple[list, Counter, Counter]:
    """Return linked id pairs per text, document frequency per pair, and its maximum per A id."""
    pairs_by_text = [
        [(a[i], b[j]) for i, j in links]
        for a, b, links, _ in map(plain_alignment, texts)
    ]
    counts = Counter(ids for pairs in pairs_by_text for ids in set(pairs))
    max_counts = Counter()
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    return pairs_by_text, counts, max_counts


def compute_reference_rows(rows: list[tuple]) -> list[tuple]:
    pairs_by_text, counts, max_counts = compute_reference_counts(
        [text for _, text in rows]
    )
    results = []
    for (doc_id, text), pairs in zip(rows, pairs_by_text):
        a_ids, b_ids, links, groups = plain_alignment(text)
        n_best = sum(counts[p] == max_counts[p[0]] for p in pairs)
        count_sum = sum(counts[p] for p in pairs)
        results.append(
            (
                doc_id,
                len(a_ids),
                len(b_ids),
                groups.count("|"),
                len(links),
                n_best,
                count_sum,
                groups,
            )
        )
    return results


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.text() | st.text("ab é\n▁'s1😀"), min_size=1, max_size=6),
    st.integers(1, 9),
)
def test_merge_links_tokens_with_overlapping_bytes(texts, lane_tokens):
    a_tokens, b_tokens = pair().encode(texts)
    links = merge(a_tokens, b_tokens, lane_tokens)
    expected = [plain_alignment(text) for text in texts]
    assert format_alignment_groups(a_tokens, b_tokens, links).to_pylist() == [
        groups for *_, groups in expected
    ]
    assert list(zip(links.a, links.b)) == [
        (a_tokens.bounds[n] + i, b_tokens.bounds[n] + j)
        for n, (_, _, text_links, _) in enumerate(expected)
        for i, j in text_links
    ]


@pytest.mark.parametrize("most_broadcast", [0, 40, 1_000_000])
def test_link_statistics_are_exact_for_any_broadcast_limit(spark, most_broadcast):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(30, n, lang) for n in range(4) for lang in ("aa", "bb", "cc")),
    ]
    rows = [*enumerate(texts), *make_edge_case_rows(EDGE_CASE_TEXTS[0])]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "groups", "n_best", "pair", "times", "documents"
    )
    stats_df = with_link_statistics(with_alignment(docs_df, pair()), most_broadcast)
    columns = (
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups",
        "pair",
    )
    expected = [(*row, "the caller's") for row in compute_reference_rows(rows)]
    assert Counter(map(tuple, stats_df.select(*columns).collect())) == Counter(expected)


def test_link_positions_and_pair_counts_match_reference(spark):
    aligned_df = with_alignment(
        documents(spark, enumerate(EDGE_CASE_TEXTS * 2)), pair(), positions=True
    )
    for row in aligned_df.collect():
        assert list(zip(row.link_a, row.link_b)) == plain_alignment(row.text)[2]
    _, counts, max_counts = compute_reference_counts(EDGE_CASE_TEXTS * 2)
    expected = [
        (*ids, count, count == max_counts[ids[0]]) for ids, count in counts.items()
    ]
    assert sorted(count_token_pairs(aligned_df).collect()) == sorted(expected)


def test_sample_corpus_alignment_matches_reference(spark, data_root):
    table = pq.read_table(
        f"{data_root}/sf0.001/documents.parquet", columns=["doc_id", "text"]
    )
    expected = [
        (*values, groups and hashlib.sha256(groups.encode()).hexdigest())
        for *values, groups in compute_reference_rows(
            list(zip(*table.to_pydict().values()))
        )
    ]
    actual = queries.token_alignment(spark, f"{data_root}/sf0.001").collect()
    assert sorted(actual) == sorted(expected)
