import hashlib
from collections import Counter

import pytest
from pyspark.sql.functions import isnull

from tests.builders import arrow
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from wickmill.llm.merkle import MerkleLayout, build_manifest, load_manifest
from wickmill.llm.tables import TABLE_SCHEMAS


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def compute_reference_leaf_hash(row: dict) -> str:
    values = [row[name] for name in ("doc_id", "source", "lang", "n_chars", "text")]
    return digest(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
    )


def build_reference_tree(
    nodes: list[str], fanout: int
) -> tuple[str, list[list[tuple]]]:
    """Return the Merkle root and each leaf's proof: the sibling hashes on its path to the root."""
    positions = list(range(len(nodes)))
    proofs = [[] for _ in nodes]
    while len(nodes) > 1:
        sibling_groups = [
            nodes[start : start + fanout] for start in range(0, len(nodes), fanout)
        ]
        for leaf_index, proof in enumerate(proofs):
            positions[leaf_index], offset = divmod(positions[leaf_index], fanout)
            siblings = sibling_groups[positions[leaf_index]]
            proof.append(("".join(siblings[:offset]), "".join(siblings[offset + 1 :])))
        nodes = [digest(*siblings) for siblings in sibling_groups]
    return nodes[0], proofs


def compute_reference_proofs(rows: list[dict], fanout: int = 8) -> list[tuple]:
    langs = sorted(
        {row["lang"] for row in rows}, key=lambda v: () if v is None else (v.encode(),)
    )
    groups = [
        [
            (r["doc_id"], compute_reference_leaf_hash(r))
            for r in rows
            if r["lang"] == lang
        ]
        for lang in langs
    ]
    groups = [
        sorted(g, key=lambda v: (v[0] is not None, v[0] or 0, v[1])) for g in groups
    ]
    subtrees = [
        build_reference_tree([leaf for _, leaf in group], fanout) for group in groups
    ]
    root, subroot_proofs = build_reference_tree(
        [subroot for subroot, _ in subtrees], fanout
    )
    return [
        (*entry, subroot, root, (*leaf_proof, *subroot_proof))
        for group, (subroot, leaf_proofs), subroot_proof in zip(
            groups, subtrees, subroot_proofs
        )
        for entry, leaf_proof in zip(group, leaf_proofs)
    ]


def assert_matches_reference(manifest, rows: list[tuple]) -> None:
    expected = compute_reference_proofs(
        arrow(TABLE_SCHEMAS["documents"], rows).to_pylist(), manifest.layout.fanout
    )
    actual = [
        (*row[:4], tuple(map(tuple, row.proof))) for row in manifest.proofs().collect()
    ]
    assert Counter(actual) == Counter(expected)
    assert manifest.root() == expected[0][3]


@pytest.mark.parametrize("fanout", [3, 8])
def test_proofs_match_reference_at_fanout_boundaries(spark, fanout):
    group_sizes = {
        "": 1,
        "a": 2,
        "b": 8,
        "c": 9,
        "Z": 64,
        "é": 65,
        "￿": 73,
        "😀": 3,
        "e": 1,
    }
    langs = [lang for lang, size in group_sizes.items() for _ in range(size)]
    rows = [
        (n * 37 % 251 - 9, generate_text(3, n), lang, "ß", n)
        for n, lang in enumerate(langs)
    ]
    rows += [*make_edge_case_rows("Grüße"), (901, "another text under the same id")]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "tree", "position", "digest", "leaf", "proof"
    )
    assert_matches_reference(
        build_manifest(docs_df.repartition(5), MerkleLayout(fanout=fanout)), rows
    )


def test_single_leaf_is_root_and_empty_input_has_no_root(spark):
    assert_matches_reference(build_manifest(documents(spark, [(1, None)])), [(1, None)])
    empty_manifest = build_manifest(documents(spark, []))
    assert (
        empty_manifest.root() is None
        and empty_manifest.verify(documents(spark, [(1, "a")])).collect() == []
    )


def test_saved_manifest_detects_modified_missing_and_added_rows(spark, output):
    rows = [(1, "a"), (2, "b"), (3, None), (4, "d"), (5, "e"), (5, "f"), (None, "g")]
    # A deliberately corrupted copy.
    corrupted = [(1, "a"), (2, "B"), (3, ""), (5, "E"), (5, "f"), (None, "g"), (6, "h")]
    build_manifest(
        documents(spark, rows), MerkleLayout(("doc_id", "text"), fanout=4)
    ).save(output)
    manifest, corrupted = load_manifest(spark, output), documents(spark, corrupted)
    audit_df = manifest.verify(corrupted).select(
        "doc_id", "verified", isnull("folded_root")
    )
    expected_failed = [
        (2, False, False),
        (3, False, False),
        (4, False, True),
        (5, False, False),
    ]
    expected_passed = [(doc_id, True, False) for doc_id in (1, 5, None)]
    assert Counter(map(tuple, audit_df.collect())) == Counter(
        expected_failed + expected_passed
    )
    assert sorted(row.doc_id for row in manifest.unlisted(corrupted).collect()) == [
        2,
        3,
        5,
        6,
    ]
