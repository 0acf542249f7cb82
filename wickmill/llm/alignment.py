"""Token alignment between two vocabularies, for cross-tokenizer model distillation.

Side A is a byte-level BPE and side B is a SentencePiece model. Tokens whose byte ranges overlap are
linked, and a group ends wherever both sides share a token boundary. Aggregated over a corpus, the
links show which ids of B correspond to each id of A.

Texts are tokenised once and never shuffled. Only the packed id pairs of each text are retained.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
    struct,
    when,
)
from sentencepiece import SentencePieceProcessor

from wickmill.llm.blocks import sizes_to_offsets
from wickmill.llm.bpe import Tokenizer, load_tokenizer
from wickmill.llm.frames import (
    Columns,
    map_batches,
    checkpoint_and_free_shuffles,
    make_temp_column_name,
    sanitize_text,
    with_computed_columns,
)
from wickmill.llm.lockstep import (
    TokenBatch,
    byte_offsets,
    joined,
    merge,
    format_alignment_groups,
)

# The most frequent id pairs are broadcast to every worker, at 17 bytes per pair.
MAX_BROADCAST_PAIRS = 2_000_000

_ALIGNMENT_SCHEMA = (
    "n_a long, n_b long, n_groups long, n_links long, groups string, id_pairs binary"
)
_POSITIONS_SCHEMA = "link_a array<int>, link_b array<int>"
_BLOCK_BYTES = 1 << 20
# Approximate number of pairs that a task buffers before emitting partial counts.
_PAIR_COUNT_BATCH_SIZE = 8_000_000


@dataclass(frozen=True)
class TokenizerPair:
    """Both tokenizers and the bytes of each B token. Create with :func:`load_tokenizer_pair`."""

    a: Tokenizer
    b: SentencePieceProcessor
    b_pieces: pa.Array

    def encode(self, texts: Sequence[str]) -> tuple[TokenBatch, TokenBatch]:
        """Tokenise each text, prefixed with a space, with both tokenizers.

        A text gets no tokens if either side fails to round-trip it byte for byte.
        """
        prefixed_texts = [f" {text}" for text in texts]
        b_ids = pa.array(
            self.b.encode(list(texts), num_threads=1), pa.large_list(pa.uint32())
        )
        a_ids = pa.array(self.a.encode(prefixed_texts), b_ids.type)
        sides = (a_ids, self.a.pieces.cast(pa.large_binary())), (b_ids, self.b_pieces)
        tokens, decoded = zip(
            *(_decode_token_ids(ids, pieces) for ids, pieces in sides)
        )
        expected = pa.array(prefixed_texts, pa.large_binary())
        is_lossless = pc.and_(*(pc.equal(side, expected) for side in decoded))
        if not is_lossless.false_count:
            return tokens
        empty_ids = pa.scalar([], b_ids.type)
        return tuple(
            _decode_token_ids(pc.if_else(is_lossless, ids, empty_ids), pieces)[0]
            for ids, pieces in sides
        )


def load_tokenizer_pair(byte_level_path: str, sentencepiece_path: str) -> TokenizerPair:
    """Load both tokenizers on the driver. Special-token strings are treated as plain text."""
    model = SentencePieceProcessor(model_file=sentencepiece_path)

    def get_piece_bytes(token_id: int) -> bytes:
        piece = model.id_to_piece(token_id)
        if model.is_byte(token_id):
            return bytes([int(piece[1:-1], 16)])
        return piece.replace("▁", " ").encode()

    pieces = pa.array(
        map(get_piece_bytes, range(model.get_piece_size())), pa.large_binary()
    )
    return TokenizerPair(
        replace(load_tokenizer(byte_level_path), specials={}), model, pieces
    )


def with_alignment(
    documents: DataFrame, tokenizer_pair: TokenizerPair, positions: bool = False
) -> DataFrame:
    """Add each text's token, group and link counts, plus ``groups`` and ``id_pairs``.

    ``groups`` formats all ids as ``a1,a2|b1;a3|b2,b3``, and ``id_pairs`` packs the linked ids for
    the functions below. With ``positions``, link n connects A's token ``link_a[n]`` to B's token
    ``link_b[n]``, both zero-based.

    A null or empty text has no tokens, so it gets zero counts and empty ``groups``. The same goes
    for a text that either tokenizer fails to round-trip byte for byte. Texts are never truncated.
    Rows are processed independently, so duplicate rows get identical results and empty input gives
    empty output. Existing columns with the output names are overwritten.
    """
    broadcast_tokenizers = documents.sparkSession.sparkContext.broadcast(tokenizer_pair)

    def align_batch(texts: list[str]) -> Columns:
        a_tokens, b_tokens = broadcast_tokenizers.value.encode(texts)
        links = merge(a_tokens, b_tokens)
        offsets = np.searchsorted(links.a, a_tokens.bounds)
        pairs = a_tokens.ids.astype(np.int64).take(links.a) << 32 | b_tokens.ids.take(
            links.b
        )
        columns = {
            "n_a": np.diff(a_tokens.bounds),
            "n_b": np.diff(b_tokens.bounds),
            "n_groups": _sums(links.cut, offsets),
            "n_links": np.diff(offsets),
            "groups": format_alignment_groups(a_tokens, b_tokens, links),
            "id_pairs": _pack_pairs(pairs, offsets),
        }
        if positions:
            for name, token_indices, tokens in (
                ("link_a", links.a, a_tokens),
                ("link_b", links.b, b_tokens),
            ):
                relative_indices = token_indices - tokens.bounds[:-1].repeat(
                    np.diff(offsets)
                )
                columns[name] = pa.ListArray.from_arrays(offsets, relative_indices)
        return columns

    schema = (
        f"{_ALIGNMENT_SCHEMA}, {_POSITIONS_SCHEMA}" if positions else _ALIGNMENT_SCHEMA
    )
    return with_computed_columns(
        documents, [sanitize_text()], schema, align_batch, _BLOCK_BYTES
    )


def count_token_pairs(aligned_df: DataFrame) -> DataFrame:
    """Count the rows that contain each linked ``a_id`` and ``b_id`` pair, as ``documents``.

    ``is_best`` flags the highest count for each ``a_id``, including ties. Skew is bounded: tasks
    pre-aggregate several million pairs at a time before the shuffle, and an id cannot have more
    pairs than the size of the other vocabulary.
    """

    def compute_partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffered_pairs = []
        for batch in batches:
            buffered_pairs.append(_unpack_pairs(batch["id_pairs"].to_pylist())[0])
            if sum(map(len, buffered_pairs)) >= _PAIR_COUNT_BATCH_SIZE:
                yield _count_buffered_pairs(buffered_pairs)
                buffered_pairs = []
        if buffered_pairs:
            yield _count_buffered_pairs(buffered_pairs)

    pair = col("pair")
    doc_count = col("documents")
    return (
        map_batches(
            aligned_df.select("id_pairs"),
            "pair long, documents long",
            compute_partial_counts,
        )
        .groupBy(pair)
        .agg(F.sum(doc_count).alias("documents"))
        .select(
            shiftright(pair, 32).alias("a_id"),
            (pair % (1 << 32)).alias("b_id"),
            doc_count,
        )
        .withColumn(
            "is_best", doc_count == F.max(doc_count).over(Window.partitionBy("a_id"))
        )
    )


def with_link_statistics(
    aligned_df: DataFrame, max_broadcast_pairs: int = MAX_BROADCAST_PAIRS
) -> DataFrame:
    """Add ``count_sum``, the :func:`count_token_pairs` counts summed over a row's links, and ``n_best``.

    The input is checkpointed first, so drop unneeded columns beforehand. Up to
    ``max_broadcast_pairs`` of the most frequent pairs are broadcast and looked up map-side. The
    rarer pairs are joined, which gives the same result and avoids hot keys. A row without links
    gets zeros, and duplicate rows are each counted.
    """
    row_id_col = make_temp_column_name()
    rare_pairs_col = make_temp_column_name()
    checkpointed_df = checkpoint_and_free_shuffles(
        aligned_df.withColumn(row_id_col, monotonically_increasing_id())
    )
    pair = (shiftleft("a_id", 32) + col("b_id")).alias("pair")
    pair_counts = checkpoint_and_free_shuffles(
        count_token_pairs(checkpointed_df).select(pair, "documents", "is_best")
    )
    is_common = col("documents") >= (
        min_count := _find_broadcast_count_threshold(pair_counts, max_broadcast_pairs)
    )
    common_pairs = pair_counts.where(is_common).toArrow().sort_by("pair")
    # Append a sentinel that matches no pair so that searchsorted always returns a valid index.
    sentinel_row = np.iinfo(np.int64).max, 0, False
    broadcast_lookup = checkpointed_df.sparkSession.sparkContext.broadcast(
        [
            np.append(column.to_numpy(), sentinel)
            for column, sentinel in zip(common_pairs.columns, sentinel_row)
        ]
    )

    def lookup_common_pairs(packed: list[bytes]) -> Columns:
        known_pairs, doc_counts, is_best = broadcast_lookup.value
        pairs, occurrences, offsets = _unpack_pairs(packed)
        indices = np.searchsorted(known_pairs, pairs)
        is_rare = known_pairs.take(indices) != pairs
        common_occurrences = np.where(is_rare, 0, occurrences)
        rare_pairs = pa.StructArray.from_arrays(
            [pairs[is_rare], occurrences[is_rare]], ["pair", "times"]
        )
        return {
            "n_best": _sums(common_occurrences * is_best.take(indices), offsets),
            "count_sum": _sums(common_occurrences * doc_counts.take(indices), offsets),
            rare_pairs_col: pa.ListArray.from_arrays(
                sizes_to_offsets(is_rare)[offsets], rare_pairs
            ),
        }

    schema = f"n_best long, count_sum long, {rare_pairs_col} array<struct<pair: long, times: long>>"
    scored_df = with_computed_columns(
        checkpointed_df, [col("id_pairs")], schema, lookup_common_pairs
    ).drop("id_pairs")
    if min_count > 1:
        scored_df = _add_rare_pair_statistics(
            checkpoint_and_free_shuffles(scored_df),
            pair_counts.where(~is_common),
            row_id_col,
            rare_pairs_col,
        )
    return scored_df.drop(row_id_col, rare_pairs_col)


def _find_broadcast_count_threshold(pair_counts: DataFrame, max_pairs: int) -> int:
    """Return the smallest power of two such that at most ``max_pairs`` pairs have a count that high."""
    pairs_by_bit_length = dict(
        pair_counts.groupBy(length(F.bin("documents"))).count().collect()
    )
    cumulative_counts = [
        sum(num_pairs for bits, num_pairs in pairs_by_bit_length.items() if bits > n)
        for n in range(64)
    ]
    return 1 << sum(num_pairs > max_pairs for num_pairs in cumulative_counts)


def _add_rare_pair_statistics(
    scored_df: DataFrame, pair_counts: DataFrame, row_id_col: str, rare_pairs_col: str
) -> DataFrame:
    """Add the contribution of each row's rare pairs to its ``n_best`` and ``count_sum``."""
    occurrences = col("times")
    terms = {
        "n_best": when(col("is_best"), occurrences),
        "count_sum": occurrences * col("documents"),
    }
    sums = struct(*(F.sum(term).alias(name) for name, term in terms.items())).alias(
        rare_pairs_col
    )
    rare_sums_df = (
        scored_df.select(row_id_col, inline(rare_pairs_col))
        .join(pair_counts, "pair")
        .groupBy(row_id_col)
        .agg(sums)
    )
    totals = {
        name: col(name) + coalesce(col(rare_pairs_col)[name], lit(0)) for name in terms
    }
    return (
        scored_df.drop(rare_pairs_col)
        .join(rare_sums_df, row_id_col, "left")
        .withColumns(totals)
    )


def _decode_token_ids(
    ids: pa.LargeListArray, pieces: pa.Array
) -> tuple[TokenBatch, pa.Array]:
    """Convert lists of ids to a token batch and the decoded bytes of each list."""
    flat_ids = ids.flatten().to_numpy()
    offsets = sizes_to_offsets(ids.value_lengths().to_numpy())
    token_bytes = pieces.take(flat_ids)
    return TokenBatch(flat_ids, byte_offsets(token_bytes)[1:], offsets), joined(
        token_bytes, offsets
    )


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(sizes_to_offsets(values)[offsets])


def _count_buffered_pairs(buffered_pairs: list[np.ndarray]) -> Columns:
    return dict(
        zip(
            ("pair", "documents"),
            np.unique(np.concatenate(buffered_pairs), return_counts=True),
        )
    )


def _pack_pairs(pairs: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Delta-encode and compress each text's distinct pairs, along with their occurrence counts."""
    compress = zstandard.ZstdCompressor(level=1).compress
    packed = []
    for start, end in pairwise(offsets):
        deltas, occurrences = np.unique(pairs[start:end], return_counts=True)
        deltas[1:] -= deltas[:-1]
        packed.append(
            compress(np.column_stack((deltas, occurrences)).astype("<i8").tobytes())
        )
    return packed


def _unpack_pairs(packed: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack a batch into each text's distinct pairs, their occurrence counts and per-text offsets."""
    decompressed = map(zstandard.ZstdDecompressor().decompress, packed)
    tables = [np.frombuffer(content, "<i8").reshape(-1, 2) for content in decompressed]
    pairs = np.concatenate([table[:, 0].cumsum() for table in tables])
    occurrences = np.concatenate([table[:, 1] for table in tables])
    return pairs, occurrences, sizes_to_offsets([len(table) for table in tables])
