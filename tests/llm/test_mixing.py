import math
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.builders import NAN, create_df, records
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from wickmill.llm import queries
from wickmill.llm.mixing import (
    Recipe,
    assign_cyclic_weights,
    golden_stride,
    mix_sources,
)

ROWS = [
    (n, generate_text(1 + n * 7 % 60, n).replace(" ka", "\n\tka"), None, source)
    for n, source in enumerate(
        ["hot"] * 120 + ["mid"] * 40 + ["rare"] * 4 + [None] * 30
    )
]
WEIGHTS = {"hot": 2.0, "mid": 3.0, "rare": 4.0, None: 0.5}


def weights(spark, pairs):
    return create_df(spark, "source string, weight double", pairs)


def size(text: str | None) -> int:
    return len((text or "").encode().split())


def compute_reference_targets(sizes: dict, source_weights: dict) -> dict:
    """Compute per-source targets, capping each at three epochs and redistributing the excess."""
    capped = {}
    while True:
        uncapped = {
            source: Fraction(source_weights[source])
            for source in sizes
            if source not in capped
        }
        remaining = sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining * w / sum(uncapped.values())
            for source, w in uncapped.items()
        }
        newly_capped = {s: 3 * sizes[s] for s in uncapped if targets[s] > 3 * sizes[s]}
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def assert_meets_targets(actual: list, rows: list[tuple], source_weights: dict) -> None:
    sizes, sampled_words = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += size(text)
    targets = compute_reference_targets(sizes, source_weights)
    assert Counter(row[:2] for row in actual) == Counter(
        (doc_id, size(text)) for doc_id, text, _ in rows
    )
    for row in actual:
        sampled_words[row.source] += row.taken
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(float(targets[row.source]), rel=1e-12)
        epochs = targets[row.source] / max(row.source_size, 1)
        assert (
            math.floor(epochs) * row.size <= row.taken <= math.ceil(epochs) * row.size
        )
    assert all(abs(sampled_words[source] - targets[source]) <= 0.5 for source in sizes)


def test_sample_corpus_mix_meets_targets(spark, data_root):
    table = pq.read_table(f"{data_root}/sf0.01/documents.parquet")
    rows = list(zip(*table.select(["doc_id", "text", "source"]).to_pydict().values()))
    sources = sorted(
        {row[2] for row in rows}, key=lambda source: (source is None, source)
    )
    source_weights = {source: (5, 2, 1)[n % 3] for n, source in enumerate(sources)}
    assert_meets_targets(
        queries.source_mix(spark, f"{data_root}/sf0.01").collect(), rows, source_weights
    )


def test_mix_handles_edge_case_rows_and_cascading_epoch_caps(spark):
    word_counts = {"": 5, "B": 20_000, "a": 0, "é": 11_000, "￿": 3, "😀": 40_000}
    rows = [(*row, None) for row in make_edge_case_rows("a\x0bb c")]
    rows += [
        (n, "w " * count, source)
        for n, (source, count) in enumerate(word_counts.items())
    ]
    docs_df = documents(
        spark, [(doc_id, text, None, source) for doc_id, text, source in rows]
    )
    docs_df = with_conflicting_columns(
        docs_df, "size", "key", "row", "weight", "taken", "slot"
    )
    actual = (
        mix_sources(docs_df, assign_cyclic_weights(docs_df, (5, 2, 1)))
        .per_document()
        .collect()
    )
    assert_meets_targets(
        actual, rows, dict(zip([*word_counts, None], (5, 2, 1, 5, 2, 1, 5)))
    )


def test_blocks_have_fixed_size_preserve_text_and_interleave_by_weight(spark):
    docs_df = documents(spark, ROWS)
    mix = mix_sources(docs_df, weights(spark, WEIGHTS.items()), Recipe(block_words=16))
    blocks = sorted(mix.blocks(docs_df).collect())
    assert [block.slot for block in blocks] == list(range(len(blocks)))
    for passage in (passage for block in blocks for passage in block.passages):
        suffix = ROWS[passage.doc_id][1].split(maxsplit=passage.first_word)[-1]
        assert suffix.startswith(passage.text)

    for source in mix.sources.collect():
        source_blocks = [
            block.passages for block in blocks if block.source == source.source
        ]
        sizes = sorted(
            sum(size(passage.text) for passage in passages)
            for passages in source_blocks
        )
        assert sum(sizes) == round(source.target) and set(sizes[1:]) == {16}
        doc_ids = [passages[0].doc_id for passages in source_blocks]
        assert doc_ids != sorted(doc_ids)
        source_mask = np.array([block.source == source.source for block in blocks])
        assert np.ptp(np.cumsum(source_mask - source_mask.mean())) < 5


def test_mix_depends_on_seed_but_not_row_order_or_partitioning(spark, configure):
    def collect_pieces(rows, seed):
        recipe = Recipe(block_words=50, seed=seed)
        mix = mix_sources(
            documents(spark, rows), weights(spark, WEIGHTS.items()), recipe
        )
        return records(mix.pieces, "slot", "place", "doc_id", "first_word", "words")

    baseline = collect_pieces(ROWS, seed=1)
    assert collect_pieces(ROWS, seed=2) != baseline
    configure(
        {
            "spark.sql.shuffle.partitions": "7",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    assert collect_pieces(ROWS[::-1], seed=1) == baseline


def test_sources_with_missing_or_invalid_weights_are_not_sampled(spark):
    weights_df = weights(
        spark, [("rare", 1.0), ("rare", 1.0), ("mid", NAN), ("hot", -1.0), ("x", 1.0)]
    )
    mix = mix_sources(documents(spark, ROWS), weights_df, Recipe(max_epochs=2))
    for row in mix.per_document().collect():
        assert row.taken == (2 * row.size if row.source == "rare" else 0)


@pytest.mark.parametrize("slots", [1, 2, 6, 610, 30_030, 1 << 20])
def test_golden_stride_yields_low_discrepancy_permutation(slots):
    points = np.arange(slots) * golden_stride(slots) % slots
    assert len(np.unique(points)) == slots
    in_first_third = points < slots / 3
    assert (
        np.abs(np.cumsum(in_first_third - in_first_third.mean())).max()
        <= 1 + math.log(slots) / 2
    )
