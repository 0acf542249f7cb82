import random
import re
import string
from itertools import combinations

import numpy as np
import pytest

from tests.builders import create_df, records
from tests.llm.corpus import (
    collect_by_id,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from wickmill.llm import near_duplicates, odd_sketches
from wickmill.llm.components import EDGE_SCHEMA, connected_components
from wickmill.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from wickmill.llm.odd_sketches import SimilarityConfig
from wickmill.llm.rare_shingles import assign_blocking_keys

STRICT_SIMILARITY = SimilarityConfig(shingle_words=3, threshold=0.85)


def shingles(text):
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {tuple(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))}


def deduplicate_brute_force(rows):
    shingle_sets = {
        doc_id: shingles(text) for doc_id, text in rows if doc_id is not None
    }
    roots = {doc_id: doc_id for doc_id in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= 85 * (len(left) + len(right) - overlap):
            min_root, max_root = sorted((roots[left_id], roots[right_id]))
            roots = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in roots.items()
            }
    return {
        doc_id: (len(shingle_sets[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id in shingle_sets
    }


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.randrange(3)}"
    return " ".join(words)


def test_groups_match_brute_force_when_buckets_are_split_into_blocks(spark):
    rng = random.Random(0)
    numbered_words = [f"w{n}" for n in range(400)]
    texts = [
        *(
            apply_random_edits(generate_text(120), rng.randrange(7), rng)
            for _ in range(150)
        ),
        *(" ".join(numbered_words[start : start + 100]) for start in range(0, 300, 7)),
        *(
            generate_text(40, seed=1) + " " + generate_text(8, seed)
            for seed in range(2, 40)
        ),
        # Jaccard similarity exactly at the threshold (17/20 shingles) and just below it (16/19).
        *(" ".join(f"a{n}" for n in range(size)) for size in (19, 22)),
        *(" ".join(f"b{n}" for n in range(size)) for size in (18, 21)),
        *("One two", "one\tTWO", "one", "É", "é", "one two", "z z z z z", "z z z"),
    ]
    rows = [
        *zip(rng.sample(range(-400, 400), len(texts)), texts),
        *make_edge_case_rows(generate_text(30, seed=50)),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "kept", "group")
    groups_df = near_duplicate_groups(docs_df, STRICT_SIMILARITY, block_size=16)

    actual = collect_by_id(groups_df, "n_shingles", "component_id", "kept")
    assert actual.pop(None) == (28, None, True) and groups_df.count() == len(rows)
    assert actual == deduplicate_brute_force(rows)


def make_templated_page(page_id, num_unique_words):
    """Return a page with 100 shared template shingles followed by page-specific words."""
    return " ".join(
        [
            *(f"t{n}" for n in range(102)),
            *(f"p{page_id}w{n}" for n in range(num_unique_words)),
        ]
    )


def test_templated_pages_avoid_all_pairs_comparison_without_missing_duplicates(
    spark, monkeypatch
):
    pages = [make_templated_page(page_id, 14) for page_id in range(400)]
    rows = list(enumerate([*pages, *(f"{page} more" for page in pages[:10])]))
    original_fn = near_duplicates._seats_across_components
    row_counts = []

    def count_assignments(members, block_size):
        row_counts.append((assignments_df := original_fn(members, block_size)).count())
        return assignments_df

    monkeypatch.setattr(near_duplicates, "_seats_across_components", count_assignments)
    groups_df = near_duplicate_groups(
        documents(spark, rows), STRICT_SIMILARITY, block_size=16
    )
    assert collect_by_id(
        groups_df, "n_shingles", "component_id", "kept"
    ) == deduplicate_brute_force(rows)
    assert 0 < row_counts[-1] < len(rows)


def test_every_similar_pair_shares_a_blocking_key(spark):
    rng = random.Random(4)
    texts = [
        *(
            apply_random_edits(generate_text(90), rng.randrange(6), rng)
            for _ in range(60)
        ),
        *(make_templated_page(page_id, page_id % 20) for page_id in range(60)),
        # Exactly at the threshold: 17/20 shingles, and 34/40 with three unique shingles per side.
        *(" ".join(f"a{n}" for n in range(size)) for size in (19, 22)),
        *(" ".join(f"b{n}" for n in range(start, start + 39)) for start in (0, 3)),
    ]
    rows = [(0, *row) for row in enumerate(texts)]
    members_df = create_df(spark, "group long, doc_id long, text string", rows)
    keys_by_doc = {}
    for doc_id, blocking_key in assign_blocking_keys(
        members_df, STRICT_SIMILARITY
    ).collect():
        keys_by_doc.setdefault(doc_id, set()).add(blocking_key)
    for (left_id, left), (right_id, right) in combinations(
        enumerate(map(shingles, texts)), 2
    ):
        if 100 * len(left & right) >= 85 * len(left | right):
            assert keys_by_doc[left_id] & keys_by_doc[right_id]
    assert texts.index(make_templated_page(19, 19)) not in keys_by_doc


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(200)
    rows = [
        (5, text),
        (2, text + " more"),
        (2, text + " more"),
        (3, None),
        (4, None),
        (None, text),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows).select("text", "doc_id"), "kept", "row"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert records(deduplicated_df, "doc_id") == [(2,), (3,), (4,), (None,)]


def test_connected_components_handles_path_and_star_graphs_across_partitions(
    spark, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    path = random.Random(1).sample(range(100, 160), 60)
    pairs = [*zip(path, path[1:]), *((1000, leaf) for leaf in range(500, 900))]
    edges_df = create_df(spark, EDGE_SCHEMA, [(max(pair), min(pair)) for pair in pairs])
    expected = [(n, 100) for n in range(101, 160)] + [
        (n, 500) for n in (*range(501, 900), 1000)
    ]
    assert (
        records(connected_components(edges_df, links_per_task=150), "node", "root")
        == expected
    )


def test_odd_sketches_estimate_high_jaccard_similarity_accurately():
    rng = random.Random(2)
    pairs = [
        (generate_text(400, n), apply_random_edits(generate_text(400, n), n % 12, rng))
        for n in range(120)
    ]
    exact_jaccard = [
        len(a & b) / len(a | b) for a, b in (map(shingles, pair) for pair in pairs)
    ]
    shingle_sets = (odd_sketches.shingle_sets(side, 3) for side in zip(*pairs))
    signatures = (
        odd_sketches.minhash_samples(side, STRICT_SIMILARITY.samples)
        for side in shingle_sets
    )
    distances = odd_sketches.hamming_distances(
        *(
            odd_sketches.odd_sketches(s, STRICT_SIMILARITY.sketch_bits)
            for s in signatures
        )
    )
    errors = STRICT_SIMILARITY.estimate(distances) - exact_jaccard
    assert abs(errors.mean()) < 0.005 and errors.std() < 0.02
    assert (
        distances[np.array(exact_jaccard) >= STRICT_SIMILARITY.threshold].max()
        <= STRICT_SIMILARITY.most_odd_bits()
    )


def test_config_rejects_too_few_samples_for_target_false_negative_rate():
    with pytest.raises(ValueError, match="too few samples"):
        SimilarityConfig(threshold=0.3, samples=16)
