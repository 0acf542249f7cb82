"""Merkle manifest of a dataset: a root hash covering every row, and an inclusion proof per row.

Each group of rows (by default, each language) has its own tree, so it can be shared and verified
independently. A top-level tree combines the group roots (subroots). Digests are SHA-256 in
lowercase hex, and a parent's digest is the hash of its children's concatenated hex digests.

At each level, lag and lead fetch a node's neighbours. Masking them by the node's index among its
siblings and by the sibling count leaves only its siblings, and the first child computes the
parent's digest. Each window partition covers a small tile of nodes regardless of group size, and
document text is never shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    asc_nulls_first,
    coalesce,
    col,
    concat,
    concat_ws,
    floor,
    isnotnull,
    lag,
    last,
    lead,
    least,
    lit,
    octet_length,
    sha2,
    struct,
    when,
)

from wickmill.llm.frames import checkpoint_and_free_shuffles
from wickmill.operators.ranking import with_rank
from wickmill.sources.folders import HadoopPath, publishing

_METADATA_SCHEMA = (
    "fields array<string>, group_by string, fanout int, forest int, crown int"
)


@dataclass(frozen=True)
class MerkleLayout:
    """Tree configuration: the columns hashed into each leaf, the grouping column and the fanout."""

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    group_by: str = "lang"
    fanout: int = 8

    def __post_init__(self) -> None:
        if self.fanout < 2 or not self.fields:
            raise ValueError(
                "a manifest needs a field, and at least two children to a parent"
            )

    def leaf(self) -> Column:
        """Return a row's digest, encoding each field as '<byte length>:<value>', or '-' if null."""
        values = (col(name).cast("string") for name in self.fields)
        length_prefixed = (
            concat(octet_length(v).cast("string"), lit(":"), v) for v in values
        )
        return _hash_concat(*(coalesce(field, lit("-")) for field in length_prefixed))


@dataclass(frozen=True)
class Manifest:
    """Stored levels of the group trees (``forest``) and the top-level tree (``crown``), bottom up.

    Each node has a ``tree``, a zero-based ``position`` and a ``digest``. Shorter trees carry their
    root up unchanged, so the last level of ``forest`` contains every subroot.
    """

    layout: MerkleLayout
    forest: Sequence[DataFrame]
    crown: Sequence[DataFrame]

    def root(self) -> str | None:
        """Return the root digest of the dataset, or None if it is empty."""
        root_row = self.crown[-1].first()
        return root_row["digest"] if root_row else None

    def proofs(self) -> DataFrame:
        """Return ``doc_id``, ``leaf``, ``subroot``, ``root`` and ``proof`` for each leaf.

        A proof has one step per level up to the root, holding the sibling digests ``before`` and
        ``after`` the node.
        """
        return self._proved(self.forest[0])

    def verify(self, documents: DataFrame) -> DataFrame:
        """Return :meth:`proofs` with ``verified`` and a ``folded_root`` computed from ``documents``.

        Each leaf is matched to a row with the same digest, falling back to a row with the same id
        (the lowest digest if there are several). An unmatched leaf has a null ``folded_root`` and
        fails verification.
        """
        row_digests = checkpoint_and_free_shuffles(
            documents.select("doc_id", self.layout.leaf().alias("digest"))
        )
        distinct_digests = (
            row_digests.select("digest").distinct().withColumn("equal", col("digest"))
        )
        min_digest_by_id = row_digests.groupBy(col("doc_id").alias("id")).agg(
            F.min("digest").alias("other")
        )
        leaves = (
            self.forest[0]
            .join(distinct_digests, "digest", "left")
            .join(min_digest_by_id, col("doc_id").eqNullSafe(col("id")), "left")
            .select(
                *self.forest[0].columns, coalesce("equal", "other").alias("offered")
            )
        )
        return (
            self._proved(leaves, "offered")
            .withColumn(
                "folded_root", compute_root_from_proof(col("offered"), col("proof"))
            )
            .withColumn("verified", col("folded_root").eqNullSafe(col("root")))
            .drop("offered")
        )

    def unlisted(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``leaf`` for added or modified rows, which the manifest lacks."""
        row_digests = documents.select("doc_id", self.layout.leaf().alias("leaf"))
        manifest_digests = self.forest[0].select("digest")
        return row_digests.join(
            manifest_digests, col("leaf") == col("digest"), "left_anti"
        )

    def save(self, folder: str) -> None:
        """Write the nodes and layout to a new folder that :func:`load_manifest` can read."""
        spark = self.forest[0].sparkSession
        layout = self.layout
        level_counts = len(self.forest), len(self.crown)
        metadata = [
            (list(layout.fields), layout.group_by, layout.fanout, *level_counts)
        ]
        with publishing(spark, HadoopPath(spark, folder).qualified()) as staging_dir:
            spark.createDataFrame(metadata, _METADATA_SCHEMA).write.parquet(
                f"{staging_dir}/layout"
            )
            for level, nodes in enumerate([*self.forest, *self.crown]):
                nodes.write.parquet(f"{staging_dir}/level-{level}")

    def _proved(self, leaves: DataFrame, *extra_cols: str) -> DataFrame:
        empty_proof = (
            array().cast("array<struct<before: string, after: string>>").alias("proof")
        )
        root_node = self.crown[-1].withColumn(
            "trail", struct(col("digest").alias("root"), empty_proof)
        )
        subroots = _propagate_proofs(
            root_node, self.crown[:-1], self.layout.fanout
        ).select(
            col("member").alias("tree"),
            lit(0).alias("position"),
            col("trail").withField("subroot", col("digest")).alias("trail"),
        )
        leaf_proofs = _propagate_proofs(
            subroots, [leaves, *self.forest[1:-1]], self.layout.fanout
        )
        leaf = col("digest").alias("leaf")
        return leaf_proofs.select(
            "doc_id", leaf, "trail.subroot", "trail.root", "trail.proof", *extra_cols
        )


def build_manifest(
    documents: DataFrame, layout: MerkleLayout = MerkleLayout()
) -> Manifest:
    """Hash each row into a leaf and build the Merkle trees, reading the documents only once.

    Leaves are sorted by ``doc_id`` (nulls first), then by digest. Subroots are sorted by group in
    byte order (nulls first). Duplicate rows produce duplicate leaves. Null and empty fields hash
    differently, texts are hashed in full regardless of length, and columns outside the layout are
    ignored. A single leaf is its own subroot, a single subroot is the root, and an empty table has
    no root and no proofs.
    """
    group_key = coalesce(concat(lit("="), col(layout.group_by).cast("string")), lit(""))
    leaves = checkpoint_and_free_shuffles(
        documents.select(
            group_key.alias("tree"), "doc_id", layout.leaf().alias("digest")
        )
    )
    group_levels = _build_tree_levels(leaves, ["doc_id", "digest"], layout.fanout)
    subroots = group_levels[-1].select(
        col("tree").alias("member"), lit("").alias("tree"), "digest"
    )
    return Manifest(
        layout, group_levels, _build_tree_levels(subroots, ["member"], layout.fanout)
    )


def load_manifest(spark: SparkSession, folder: str) -> Manifest:
    """Load a manifest written by :meth:`Manifest.save`."""
    fields, group_by, fanout, num_group_levels, num_top_levels = spark.read.parquet(
        f"{folder}/layout"
    ).first()
    levels = [
        spark.read.parquet(f"{folder}/level-{level}")
        for level in range(num_group_levels + num_top_levels)
    ]
    return Manifest(
        MerkleLayout(tuple(fields), group_by, fanout),
        levels[:num_group_levels],
        levels[num_group_levels:],
    )


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the root digest from a leaf and its proof, without needing the rest of the tree."""
    return aggregate(
        proof, leaf, lambda acc, step: _hash_concat(step["before"], acc, step["after"])
    )


def _hash_concat(*parts: Column | str) -> Column:
    return sha2(concat(*parts), 256)


def _build_tree_levels(
    leaves: DataFrame, order_by: Sequence[str], fanout: int
) -> list[DataFrame]:
    """Assign leaf positions within each tree, then add levels until each tree has a single root."""
    ranked = with_rank(leaves, order_by, "position", ["tree"])
    levels = [
        checkpoint_and_free_shuffles(ranked.withColumn("position", col("position") - 1))
    ]
    max_position = levels[0].agg(F.max("position")).first()[0] or 0
    while len(levels) == 1 or max_position:
        levels.append(
            checkpoint_and_free_shuffles(_build_parent_level(levels[-1], fanout))
        )
        max_position //= fanout
    return levels


def _tile_window(fanout: int) -> WindowSpec:
    """Return an ordered window over a tile of up to ``fanout`` whole sibling groups of one tree."""
    tile_id = floor(col("position") / fanout**2)
    return Window.partitionBy("tree", tile_id).orderBy(
        "position", asc_nulls_first("digest")
    )


def _with_siblings(nodes: DataFrame, fanout: int, **extra_cols: Column) -> DataFrame:
    """Add the concatenated sibling digests ``before`` and ``after`` each node, and ``is_top``."""
    window = _tile_window(fanout)
    position = col("position")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    child_index = position % fanout
    max_position = F.max(position).over(full_window)
    num_children = least(lit(fanout), max_position - (position - child_index) + 1)
    offsets = range(1, fanout)
    left_siblings = (
        when(child_index >= n, lag("digest", n).over(window)) for n in reversed(offsets)
    )
    right_siblings = (
        when(child_index + n < num_children, lead("digest", n).over(window))
        for n in offsets
    )
    sibling_cols = {
        "before": concat_ws("", *left_siblings),
        "after": concat_ws("", *right_siblings),
    }
    return nodes.withColumns(
        {**sibling_cols, "is_top": max_position == 0, **extra_cols}
    )


def _build_parent_level(nodes: DataFrame, fanout: int) -> DataFrame:
    digest = when(col("is_top"), col("digest")).otherwise(
        _hash_concat("digest", "after")
    )
    first_children = _with_siblings(nodes, fanout).where(col("position") % fanout == 0)
    position = floor(col("position") / fanout)
    return first_children.select(
        "tree", position.alias("position"), digest.alias("digest")
    )


def _propagate_proofs(
    parents: DataFrame, levels: Sequence[DataFrame], fanout: int
) -> DataFrame:
    """Propagate each parent's ``trail`` down to the lowest level, adding a proof step per level.

    Each parent is unioned in as a row sorted just before its children, where the sibling masks
    exclude it. Its proof is therefore shuffled once rather than once per child, and leaf proofs
    are never shuffled.
    """
    running_window = _tile_window(fanout).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    parent_trail = col("above")
    extended_trail = parent_trail.withField(
        "proof", array_prepend(parent_trail["proof"], struct("before", "after"))
    )
    for nodes in reversed(levels):
        parent_rows = parents.select(
            "tree", (col("position") * fanout).alias("position"), "trail"
        )
        combined = nodes.unionByName(parent_rows, allowMissingColumns=True)
        parents = (
            _with_siblings(
                combined,
                fanout,
                above=last("trail", ignorenulls=True).over(running_window),
            )
            .where(isnotnull("digest"))
            .select(
                *nodes.columns,
                when(col("is_top"), parent_trail)
                .otherwise(extended_trail)
                .alias("trail"),
            )
        )
    return parents
