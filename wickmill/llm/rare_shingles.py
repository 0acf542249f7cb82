"""Split large candidate groups into blocks by their rarest shingles, without losing any match.

A group's shingles are ordered from rare to common. The overlap of two texts is bounded by the
number of shingles each has from their first shared shingle onward, so that shingle must appear
early in both (the prefix and positional filters of Xiao, Wang, Lin and Yu, 2008). Pages that share
a template but differ too much have prefixes of unique shingles, so they never share a block.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, row_number, xxhash64

from wickmill.llm.frames import (
    Columns,
    map_batches,
    checkpoint_and_free_shuffles,
    iter_text_blocks,
)
from wickmill.llm.odd_sketches import SimilarityConfig, shingle_sets


def assign_blocking_keys(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Map rows of ``group``, ``doc_id`` and ``text`` to ``doc_id`` and blocking key (``place``).

    Any two members of a group that meet the similarity threshold share a blocking key. A member
    that cannot meet it with any other member may get no key.
    """
    texts = members.select("group", "doc_id", xxhash64("text").alias("version"), "text")
    schema = "group long, doc_id long, version long, shingles array<long>"
    doc_shingles = checkpoint_and_free_shuffles(
        map_batches(
            texts,
            schema,
            partial(_compute_shingle_sets, width=similarity.shingle_words),
        )
    )
    postings = doc_shingles.select(
        "group",
        "doc_id",
        "version",
        F.size("shingles").alias("size"),
        explode("shingles"),
    ).select("doc_id", "version", "size", xxhash64("group", "col").alias("place"))
    # Checkpoint first: Spark can split a skewed join key against stored rows, but not an aggregate.
    shared_keys = checkpoint_and_free_shuffles(
        postings.groupBy("place").count().where("count > 1")
    )

    most_frequent_first = Window.partitionBy("doc_id", "version").orderBy(
        desc("count"), "place"
    )
    suffix_length = row_number().over(most_frequent_first).cast("long")
    size = col("size").cast("long")
    numerator, denominator = similarity.exact_threshold().as_integer_ratio()
    # Maximum size of a matching set if the entire suffix overlaps, scaled by the numerator.
    max_match_size = col("left") * (numerator + denominator) - size * numerator
    prefixes = checkpoint_and_free_shuffles(
        postings.join(shared_keys, "place")
        .withColumn("left", suffix_length)
        .where(col("left") * denominator >= size * numerator)
        .select(
            "doc_id",
            "place",
            (size * numerator).alias("need"),
            max_match_size.alias("room"),
        )
    )
    size_bounds = prefixes.groupBy("place").agg(
        F.min("need").alias("least_need"), F.max("room").alias("most_room")
    )
    return (
        prefixes.join(
            checkpoint_and_free_shuffles(size_bounds.where("least_need <= most_room")),
            "place",
        )
        .where("least_need <= room AND need <= most_room")
        .select("doc_id", "place")
        .distinct()
    )


def _compute_shingle_sets(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[Columns]:
    for rows, texts in iter_text_blocks(batches):
        keys = {name: rows[name] for name in ("group", "doc_id", "version")}
        yield {
            **keys,
            "shingles": [
                shingles.view("int64") for shingles in shingle_sets(texts, width)
            ],
        }
