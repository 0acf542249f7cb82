"""Near-duplicate detection with banded MinHash, odd sketches and exact verification.

1. Documents with the same shingle set are deduplicated to one representative.
2. Representatives that share an LSH bucket and have similar odd sketches form candidate clusters.
3. Only the texts of cluster members are shuffled, and pairs are verified on their full sets.

Steps 2 and 3 work in tiles of bounded size, and a tile returns at most one edge per member, so a
group of duplicates is neither loaded by one task nor expanded into all pairs. A large cluster whose
members are mostly unconnected, such as the pages of one template, is split by its rarest shingles.
"""

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from wickmill.llm import odd_sketches as sketching
from wickmill.llm.blocks import iter_block_slices, sizes_to_offsets, find_run_starts
from wickmill.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    compute_star_edges,
)
from wickmill.llm.frames import (
    Columns,
    broadcast_if_small,
    map_batches,
    checkpoint_and_free_shuffles,
    iter_text_blocks,
    sanitize_text,
)
from wickmill.llm.odd_sketches import SimilarityConfig
from wickmill.llm.rare_shingles import assign_blocking_keys

# A member takes one slot in a block, or one per this many shingles when its text is shuffled.
_SHINGLES_PER_PLACE = 2048
# One in this many members is also assigned to a second block, which connects a group's blocks.
_VISITOR_SPACING = 8
_ROWS_AT_ONCE = 1024
_COLUMNS_AT_ONCE = 2048


def near_duplicate_groups(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_size: int = 512,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Two documents share an edge when the Jaccard similarity of their shingle sets is at least the
    threshold. A component is identified by its smallest id, and that document is kept.
    ``block_size`` is roughly how many members of a bucket a task compares at once; it does not
    affect the result.

    A null, empty or blank text has no shingles and no edges. Long texts are not truncated. Rows
    that share an id are one node and get the same component. A row with a null id has no edges,
    has a null component and is kept. Other columns are ignored, and empty input gives empty output.
    """
    texts = documents.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    schema = "doc_id long, n_shingles long, fingerprint binary, sketch binary, buckets array<long>"
    signatures = checkpoint_and_free_shuffles(
        map_batches(texts, schema, partial(_compute_signatures, similarity=similarity))
    )
    eligible = signatures.where("n_shingles > 0 AND doc_id IS NOT NULL")
    representatives = checkpoint_and_free_shuffles(
        eligible.groupBy("fingerprint").agg(
            F.min("doc_id").alias("doc_id"),
            count("*").alias("copies"),
            *(
                F.first(name).alias(name)
                for name in ("n_shingles", "sketch", "buckets")
            ),
        )
    )
    near_edges = _find_near_duplicate_edges(
        texts, representatives, similarity, block_size
    )
    exact_roots = representatives.where("copies > 1").select(
        "fingerprint", col("doc_id").alias("root")
    )
    exact_edges = eligible.join(exact_roots, "fingerprint").select(
        col("doc_id").alias("node"), "root"
    )
    components = connected_components(
        near_edges.union(exact_edges.where("node != root"))
    )

    component_id = coalesce("root", "doc_id")
    return signatures.join(components, col("doc_id") == col("node"), "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents that :func:`near_duplicate_groups` keeps, with all their columns.

    Among rows that share an id, the one with the smallest text is kept. All rows with a null id
    are kept.
    """
    groups = near_duplicate_groups(documents, similarity).where("doc_id IS NOT NULL")
    duplicates = checkpoint_and_free_shuffles(
        groups.groupBy("doc_id", "kept").count().where("NOT kept OR count > 1")
    )
    unique_rows = documents.join(
        broadcast_if_small(duplicates.select("doc_id")), "doc_id", "left_anti"
    )
    repeated_ids = duplicates.where("kept").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_rows.to(documents.schema)
    repeated_rows = documents.join(
        broadcast_if_small(repeated_ids), "doc_id", "left_semi"
    )
    deduplicated = repeated_rows.groupBy("doc_id").agg(
        min_by(struct("*"), sanitize_text()).alias("row")
    )
    return (
        deduplicated.select("row.*")
        .unionByName(unique_rows)
        .select(*map(_quote_identifier, documents.columns))
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[Columns]:
    bands, rows_per_band = similarity.banding()
    for rows, texts in iter_text_blocks(batches):
        sets = sketching.shingle_sets(texts, similarity.shingle_words)
        samples = sketching.minhash_samples(sets, similarity.samples)
        sketches = sketching.odd_sketches(samples, similarity.sketch_bits)
        yield {
            "doc_id": rows["doc_id"],
            "n_shingles": [len(shingles) for shingles in sets],
            "fingerprint": [
                hashlib.sha256(shingles).digest()[:16] for shingles in sets
            ],
            "sketch": [sketch.tobytes() for sketch in sketches],
            "buckets": list(sketching.band_hashes(samples, bands, rows_per_band)),
            "text": rows["text"],
        }


def _find_near_duplicate_edges(
    texts: DataFrame,
    representatives: DataFrame,
    similarity: SimilarityConfig,
    block_size: int,
) -> DataFrame:
    """Return verified edges that span the connected components of the representatives."""
    buckets = representatives.select(
        explode("buckets").alias("group"), "doc_id", lit(1).alias("load")
    )
    sketches = representatives.select("doc_id", "n_shingles", "sketch")
    components = connected_components(
        _find_spanning_edges(buckets, sketches, similarity, block_size)
    )
    clusters = components.union(components.select("root", "root")).toDF(
        "doc_id", "group"
    )

    # Recomputing the members' signatures is cheaper than joining their sketches to every text.
    members = texts.join(
        broadcast_if_small(clusters.select("doc_id")), "doc_id", "left_semi"
    )
    schema = "doc_id long, n_shingles long, sketch binary, text string"
    signatures = checkpoint_and_free_shuffles(
        map_batches(
            members.distinct(),
            schema,
            partial(_compute_signatures, similarity=similarity),
        )
    )
    load = ceil(col("n_shingles") / _SHINGLES_PER_PLACE).alias("load")
    weighted_members = clusters.dropDuplicates(["doc_id"]).join(
        signatures.select("doc_id", load), "doc_id"
    )
    return _find_spanning_edges(weighted_members, signatures, similarity, block_size)


def _find_spanning_edges(
    members: DataFrame,
    signatures: DataFrame,
    similarity: SimilarityConfig,
    block_size: int,
) -> DataFrame:
    """Return edges with the same connectivity as all similar pairs within each ``group``.

    A large group is first compared block by block, which merges nearly all of a large set of
    duplicates into one component. Each member outside that component is then compared with every
    other member, so no connection is missed. If ``signatures`` includes texts, comparisons with
    members that cannot be similar are pruned.
    """

    def find_edges(assignments: DataFrame) -> DataFrame:
        tiles = (
            assignments.join(signatures, "doc_id")
            .repartition("tile")
            .sortWithinPartitions("tile")
        )
        return map_batches(
            tiles, EDGE_SCHEMA, partial(_find_tile_edges, similarity=similarity)
        )

    group_sizes = members.groupBy("group").agg(
        count("*").alias("size"), ceil(F.sum("load") / block_size).alias("blocks")
    )
    # Spark can split a skewed key only in a join with materialized rows, not with an aggregate.
    multi_member_groups = checkpoint_and_free_shuffles(
        group_sizes.where("size > 1").drop("size")
    )
    edges = find_edges(
        _assign_tiles_by_block(members.join(multi_member_groups, "group"))
    )
    large_groups = multi_member_groups.where("blocks > 1").select("group")
    if large_groups.isEmpty():
        return edges
    components = connected_components(edges)
    large_group_members = members.join(broadcast_if_small(large_groups), "group")
    labelled = large_group_members.join(
        components.toDF("doc_id", "root"), "doc_id", "left"
    ).select("group", "doc_id", "load", coalesce("root", "doc_id").alias("node"))
    if "text" in signatures.columns:
        labelled = _split_groups_if_cheaper(
            checkpoint_and_free_shuffles(labelled), signatures, similarity, block_size
        )
    return components.union(find_edges(_seats_across_components(labelled, block_size)))


def _hash_bucket(num_buckets: Column | str, salt: int = 0) -> Column:
    """Hash each member of a group to a deterministic bucket in ``[0, num_buckets)``."""
    return pmod(xxhash64("group", "doc_id", lit(salt)), num_buckets)


def _assign_tiles_by_block(members: DataFrame) -> DataFrame:
    """Assign each block's members to one tile. Rows with the same ``party`` are not compared."""
    extra_block = when(
        _hash_bucket(lit(_VISITOR_SPACING), 1) == 0, _hash_bucket("blocks", 2)
    )
    blocks = array_distinct(array_compact(array(_hash_bucket("blocks"), extra_block)))
    return members.withColumn("block", explode(blocks)).select(
        "doc_id",
        xxhash64("group", "block").alias("tile"),
        col("doc_id").alias("node"),
        col("doc_id").alias("party"),
    )


def _plan_group_layouts(members: DataFrame, block_size: int, *keys: str) -> DataFrame:
    """Return the block layout of each group with blocks ``outside`` its ``main`` component.

    ``seats`` is the cost of the layout: its number of tile assignments, weighted by load.
    """
    component_loads = members.groupBy(*keys, "group", "node").agg(
        F.sum("load").alias("load")
    )
    main_load = F.max("load")
    other_load = F.sum("load") - F.max("load")
    inside_blocks = ceil(main_load / block_size)
    outside_blocks = ceil(other_load / block_size)
    layouts = component_loads.groupBy(*keys, "group").agg(
        F.max(struct("load", "node"))["node"].alias("main"),
        inside_blocks.alias("inside"),
        outside_blocks.alias("outside"),
        (
            other_load * (inside_blocks + outside_blocks) + main_load * outside_blocks
        ).alias("seats"),
    )
    return layouts.where("outside > 0")


def _split_groups_if_cheaper(
    members: DataFrame,
    signatures: DataFrame,
    similarity: SimilarityConfig,
    block_size: int,
) -> DataFrame:
    """Split a cluster with :func:`assign_blocking_keys` if that needs fewer tile assignments.

    With only one block outside the largest component, the cost is already linear in the number of
    members.
    """
    costly_groups = (
        _plan_group_layouts(members, block_size)
        .where("outside > 1")
        .select("group", "seats")
    )
    if (costly_groups := checkpoint_and_free_shuffles(costly_groups)).isEmpty():
        return members
    texts = members.join(costly_groups, "group").join(
        signatures.select("doc_id", "text"), "doc_id"
    )
    blocking_keys = assign_blocking_keys(texts, similarity).withColumnRenamed(
        "place", "group"
    )
    split_members = checkpoint_and_free_shuffles(
        members.withColumnRenamed("group", "family").join(blocking_keys, "doc_id")
    )
    split_costs = _plan_group_layouts(split_members, block_size, "family").select(
        "family", "seats"
    )
    savings = costly_groups.union(
        split_costs.withColumn("seats", -col("seats"))
    ).groupBy("group")
    groups_to_split = checkpoint_and_free_shuffles(
        savings.agg(F.sum("seats").alias("saved")).where("saved > 0").select("group")
    )
    return members.join(groups_to_split, "group", "left_anti").unionByName(
        split_members.join(groups_to_split.toDF("family"), "family").drop("family")
    )


def _seats_across_components(members: DataFrame, block_size: int) -> DataFrame:
    """Assign tiles that pair each block outside a group's largest component with every block."""
    in_main = col("node") == col("main")
    block = when(in_main, col("outside") + _hash_bucket("inside")).otherwise(
        _hash_bucket("outside")
    )
    num_paired_blocks = col("outside") + when(in_main, 0).otherwise(col("inside"))
    assignments = members.join(
        checkpoint_and_free_shuffles(_plan_group_layouts(members, block_size)), "group"
    ).select(
        "*",
        block.alias("block"),
        explode(sequence(lit(0), num_paired_blocks - 1)).alias("other"),
    )
    tile = xxhash64("group", least("block", "other"), greatest("block", "other"))
    exclusion_key = when(col("block") == col("other"), col("node")).otherwise(
        col("block")
    )
    return assignments.select(
        "doc_id", tile.alias("tile"), "node", exclusion_key.alias("party")
    )


def _find_tile_edges(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[Columns]:
    """Find edges by sketch, and verify them on the full shingle sets if the rows include texts."""
    for table in _rebatch_by_tile(batches):
        left, right = _find_candidate_pairs(table, similarity)
        if "text" in table.column_names and len(left):
            left, right = _verify_pairs(table, left, right, similarity)
        nodes = table["node"].to_numpy()
        yield compute_star_edges(nodes[left], nodes[right])


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch rows that are sorted by tile into small tables, without splitting any tile."""
    pending = []
    for batch in batches:
        for start in range(0, len(batch), _ROWS_AT_ONCE):
            table = pa.Table.from_batches([*pending, batch.slice(start, _ROWS_AT_ONCE)])
            last_tile_start = pc.index(table["tile"], table["tile"][-1]).as_py()
            pending = table[last_tile_start:].to_batches()
            if last_tile_start:
                yield table[:last_tile_start]
    if pending:
        yield pa.Table.from_batches(pending)


def _find_candidate_pairs(table: pa.Table, similarity: SimilarityConfig) -> np.ndarray:
    """Return the row indices of the pairs that pass both the size and the sketch filter."""
    tile, exclusion_key, size = (
        table[name].to_numpy() for name in ("tile", "party", "n_shingles")
    )
    sketch = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint64).reshape(
        len(table), -1
    )
    tile_end = np.searchsorted(tile, tile, side="right")
    max_distance = similarity.most_odd_bits()
    left, offset, pairs = np.arange(len(table)), 0, []
    while len(left):
        offset += 1
        left = left[left + offset < tile_end[left]]
        pair = np.stack((left, left + offset))
        is_candidate = (
            (exclusion_key[pair[0]] != exclusion_key[pair[1]])
            & similarity.reached_by(size[pair].min(axis=0), size[pair].max(axis=0))
            & (sketching.hamming_distances(*sketch[pair]) <= max_distance)
        )
        pairs.append(pair[:, is_candidate])
    return np.hstack(pairs)


def _verify_pairs(
    table: pa.Table, left: np.ndarray, right: np.ndarray, similarity: SimilarityConfig
) -> np.ndarray:
    """Return the pairs whose exact Jaccard similarity meets the threshold."""
    pairs = np.stack((left, right))[:, np.argsort(left)]
    width, verified = similarity.shingle_words, []
    for tile_pairs in np.split(
        pairs, find_run_starts(table["tile"].to_numpy()[pairs[0]])[1:], axis=1
    ):
        rows = np.flatnonzero(np.bincount(tile_pairs.ravel()))
        first, second = np.searchsorted(rows, tile_pairs)
        texts = pa.array([table["text"][row] for row in rows])
        blocks = (
            texts[block_slice].to_pylist() for block_slice in iter_block_slices(texts)
        )
        sets = [s for block in blocks for s in sketching.shingle_sets(block, width)]
        sizes = np.array([len(shingles) for shingles in sets])
        intersection = _intersection_sizes(sets)[first, second]
        union = sizes[first] + sizes[second] - intersection
        verified.append(tile_pairs[:, similarity.reached_by(intersection, union)])
    return np.hstack(verified)


def _intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes from the incidence matrix of shared shingles.

    Only the off-diagonal entries are valid.
    """
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    frequencies = np.diff(find_run_starts(shingles[order]), append=len(shingles))
    set_indices = np.repeat(
        np.arange(len(sets)), [len(shingle_set) for shingle_set in sets]
    )
    set_indices = set_indices[order[np.repeat(frequencies > 1, frequencies)]]
    frequencies = frequencies[frequencies > 1]
    offsets = sizes_to_offsets(frequencies)
    intersections = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, len(frequencies), _COLUMNS_AT_ONCE):
        counts = frequencies[start : start + _COLUMNS_AT_ONCE]
        columns = np.repeat(np.arange(len(counts)), counts)
        incidence = np.zeros((len(sets), len(counts)), np.float32)
        incidence[set_indices[offsets[start] :][: len(columns)], columns] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections
