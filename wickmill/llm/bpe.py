"""Byte-pair encoding and decoding with a pretrained vocabulary, using batched NumPy merge passes.

The distinct words in a block of texts are stored in one flat array of symbols. Each pass looks up
the rank of every adjacent pair by binary search in the sorted pair keys, then merges the
lowest-ranked pair of every word at once.
"""

import json
import re
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from wickmill.llm.blocks import sizes_to_offsets, find_run_starts
from wickmill.llm.frames import Columns, sanitize_text, with_computed_columns

# Default pre-tokenisation pattern for byte-level vocabularies that do not define their own.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
ID_TYPE = np.dtype("<u4")
_NO_MERGE = np.iinfo(np.int32).max
# Larger blocks contain more duplicate words, and each distinct word is merged only once.
_BLOCK_BYTES = 2 << 20
_BEYOND_LATIN_PATTERN = re.compile("[\u0350-\U0010ffff]")


@dataclass(frozen=True)
class Tokenizer:
    """An array-backed byte-level BPE tokenizer. Create with :func:`load_tokenizer`."""

    normalizers: list[dict]
    word_pattern: str
    #: Runs the same two steps in the ``tokenizers`` library: slower, but uses its Unicode tables.
    strict_splitter: tokenizers.Tokenizer
    specials: dict[str, int]
    #: The token id of each byte inside a word (row 0) and at the end of a word (row 1).
    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    #: The bytes that each id decodes to, and the separator inserted between tokens.
    pieces: pa.Array
    separator: bytes

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Encode each text as token ids. Special-token strings map to their special-token ids."""
        find_words = regex.compile(self.word_pattern).findall
        specials_longest_first = sorted(self.specials, key=len, reverse=True)
        split_specials = re.compile(
            f"({'|'.join(map(re.escape, specials_longest_first)) or '(?!)'})"
        ).split
        words, word_offsets, special_ids = [], [0], {}
        for text in texts:
            for index, segment in enumerate(split_specials(text)):
                if index % 2:
                    special_ids[len(words)] = self.specials[segment]
                    words.append(segment)
                elif _depends_on_unicode_version(segment):
                    words += self._strictly_split(segment)
                else:
                    words += find_words(self._normalized(segment))
            word_offsets.append(len(words))

        dict_encoded = pa.array(words, pa.large_string()).dictionary_encode()
        word_token_ids = self._merge_words(dict_encoded.dictionary)
        special_token_ids = pa.array(
            [[token_id] for token_id in special_ids.values()], word_token_ids.type
        )
        indices = dict_encoded.indices.to_numpy().copy()
        indices[list(special_ids)] = len(word_token_ids) + np.arange(
            len(special_token_ids)
        )
        ids = pa.concat_arrays([word_token_ids, special_token_ids]).take(indices)
        flat_ids = ids.values.to_numpy().astype(ID_TYPE)
        offsets = ids.offsets.to_numpy()[word_offsets]
        return [flat_ids[start:end] for start, end in zip(offsets, offsets[1:])]

    def decode(self, sequences: Sequence[np.ndarray]) -> list[str]:
        """Decode each sequence of ids to text, including special tokens. Unknown ids are skipped."""
        valid_ids = [ids[ids < len(self.pieces)] for ids in sequences]
        pieces = self.pieces.take(np.concatenate([np.zeros(0, ID_TYPE), *valid_ids]))
        piece_lists = pa.LargeListArray.from_arrays(
            sizes_to_offsets([len(ids) for ids in valid_ids]), pieces
        )
        joined = pc.binary_join(piece_lists, pa.scalar(self.separator, pieces.type))
        return [text.decode(errors="replace") for text in joined.to_pylist()]

    def _strictly_split(self, text: str) -> list[str]:
        splitter = self.strict_splitter
        normalized = (
            splitter.normalizer.normalize_str(text) if self.normalizers else text
        )
        return [word for word, _ in splitter.pre_tokenizer.pre_tokenize_str(normalized)]

    def _normalized(self, text: str) -> str:
        for step in self.normalizers:
            if step["type"] == "Lowercase":
                # Match per-character lowercasing, which never produces a word-final sigma.
                text = text.replace("Σ", "σ").lower()
            elif step["type"] == "Replace":
                pattern = step["pattern"].get("Regex") or regex.escape(
                    step["pattern"]["String"]
                )
                text = regex.sub(pattern, step["content"].replace("\\", r"\\"), text)
            else:
                text = unicodedata.normalize(step["type"], text)
        return text

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        dict_encoded = pa.array(left.astype(np.int64) << 32 | right).dictionary_encode()
        keys = dict_encoded.dictionary.to_numpy()
        indices = np.searchsorted(self.pair_keys, keys)
        ranks = np.where(
            self.pair_keys[indices] == keys, self.pair_ranks[indices], _NO_MERGE
        )
        return ranks[dict_encoded.indices.to_numpy()]

    def _merge_words(self, words: pa.LargeStringArray) -> pa.LargeListArray:
        """Return each word's token ids. ``ranks[i]`` is the rank of the pair starting at symbol i."""
        lengths = pc.binary_length(words).to_numpy()
        word_bytes = np.frombuffer(words.buffers()[2] or b"", np.uint8)[: lengths.sum()]
        last_positions = np.cumsum(lengths) - 1
        symbols = self.byte_ids[0][word_bytes]
        symbols[last_positions] = self.byte_ids[1][word_bytes[last_positions]]
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        ranks[last_positions] = _NO_MERGE
        active_words = np.arange(len(words))
        finished = [(active_words[:0], lengths[:0], symbols[:0])]

        while len(active_words):
            starts = sizes_to_offsets(lengths)[:-1]
            min_ranks = np.minimum.reduceat(ranks, starts)
            can_merge = min_ranks != _NO_MERGE
            keep_mask = np.repeat(can_merge, lengths)
            finished.append(
                (active_words[~can_merge], lengths[~can_merge], symbols[~keep_mask])
            )

            is_min_rank = ranks == np.repeat(min_ranks, lengths)
            merge_positions = _drop_overlapping_pairs(
                np.flatnonzero(keep_mask & is_min_rank)
            )
            symbols[merge_positions] = self.merged_ids[ranks[merge_positions]]
            keep_mask[merge_positions + 1] = False
            lengths = np.add.reduceat(keep_mask, starts, dtype=np.int64)[can_merge]
            changed = np.zeros(len(symbols), bool)
            changed[merge_positions] = True
            remaining = np.flatnonzero(keep_mask)
            active_words = active_words[can_merge]
            symbols = symbols[remaining]
            ranks = ranks[remaining]

            changed = changed[remaining]
            stale = np.flatnonzero(changed[:-1] | changed[1:])
            ranks[stale] = self._ranks(symbols[stale], symbols[stale + 1])
            ranks[np.cumsum(lengths) - 1] = _NO_MERGE

        word_indices, lengths, symbols = map(np.concatenate, zip(*finished))
        return pa.LargeListArray.from_arrays(sizes_to_offsets(lengths), symbols).take(
            np.argsort(word_indices)
        )


def _depends_on_unicode_version(text: str) -> bool:
    """Check for a combining mark newer than Unicode 3.2, or a character unknown to Python."""
    return not text.isascii() and any(
        unicodedata.category(character) in ("Mn", "Mc", "Cn")
        and unicodedata.ucd_3_2_0.category(character) == "Cn"
        for character in set(_BEYOND_LATIN_PATTERN.findall(text))
    )


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair, from the left, where pairs overlap (as in a repeated character)."""
    indices = np.arange(len(positions))
    starts = find_run_starts(positions - indices)
    return positions[
        (indices - np.repeat(starts, np.diff(starts, append=len(positions)))) & 1 == 0
    ]


def load_tokenizer(path: str) -> Tokenizer:
    """Load a byte-level BPE vocabulary in the JSON format of the ``tokenizers`` library.

    Raises ``ValueError`` for settings that would make the output differ from that library's.
    """
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    model, decoder = spec["model"], spec["decoder"]
    normalizers = _get_component_steps(spec["normalizer"], "normalizers")
    pre_tokenizers = _get_component_steps(spec["pre_tokenizer"], "pretokenizers")
    _validate_supported_settings(spec, normalizers, pre_tokenizers)

    vocabulary = model["vocab"]
    alphabet = _build_byte_alphabet()
    suffixes = ("", model.get("end_of_word_suffix") or "")
    merges = [
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    ]
    ranks = {
        vocabulary[a] << 32 | vocabulary[b]: rank for rank, (a, b) in enumerate(merges)
    }
    # Append a maximal sentinel key so that searchsorted always returns a valid index.
    keys = sorted([*ranks, np.iinfo(np.int64).max])
    specials = {token["content"]: token["id"] for token in spec["added_tokens"]}

    pieces = [b""] * (max([*vocabulary.values(), *specials.values()]) + 1)
    char_to_byte = {ord(character): byte for byte, character in enumerate(alphabet)}
    for token, token_id in (vocabulary | specials).items():
        is_byte_encoded = decoder and token not in specials
        pieces[token_id] = (
            token.translate(char_to_byte).encode("latin-1")
            if is_byte_encoded
            else token.encode()
        )
    pattern = (
        pre_tokenizers[0]["pattern"]["Regex"]
        if pre_tokenizers[1:]
        else BYTE_LEVEL_PATTERN
    )
    split_step = {
        "type": "Split",
        "pattern": {"Regex": pattern},
        "behavior": "Removed",
        "invert": True,
    }
    empty_model = {"type": "BPE", "vocab": {}, "merges": []}
    splitter_spec = {
        "normalizer": spec["normalizer"],
        "pre_tokenizer": split_step,
        "model": empty_model,
    }
    return Tokenizer(
        normalizers=normalizers,
        word_pattern=pattern,
        strict_splitter=tokenizers.Tokenizer.from_str(json.dumps(splitter_spec)),
        specials=specials,
        byte_ids=np.array(
            [[vocabulary[c + suffix] for c in alphabet] for suffix in suffixes],
            np.int32,
        ),
        pair_keys=np.array(keys),
        pair_ranks=np.array([ranks.get(key, _NO_MERGE) for key in keys], np.int32),
        merged_ids=np.array([vocabulary[a + b] for a, b in merges], np.int32),
        pieces=pa.array(pieces, pa.large_binary()),
        separator=b"" if decoder else b" ",
    )


def with_token_ids(
    documents: DataFrame, tokenizer: Tokenizer, decode: bool = False
) -> DataFrame:
    """Add ``token_ids``, packed as little-endian unsigned 32-bit integers, and ``n_tokens``.

    Texts are encoded in full, without truncation, padding or added tokens; a null or empty text has
    no ids. With ``decode``, the same pass also decodes the ids into a ``decoded`` column. Rows are
    processed independently.
    """

    def encode_batch(texts: list[str]) -> Columns:
        sequences = tokenizer.encode(texts)
        return {
            "token_ids": [ids.tobytes() for ids in sequences],
            "n_tokens": [len(ids) for ids in sequences],
            "decoded": tokenizer.decode(sequences) if decode else None,
        }

    schema = "token_ids binary, n_tokens long" + (", decoded string" if decode else "")
    return with_computed_columns(
        documents, [sanitize_text()], schema, encode_batch, _BLOCK_BYTES
    )


def with_decoded_text(encoded_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode the packed ``token_ids`` into a ``decoded`` column; null ids give an empty string.

    If the vocabulary has no decoder, the raw token strings are joined with spaces.
    """

    def decode_batch(packed: list[bytes]) -> Columns:
        return {
            "decoded": tokenizer.decode([np.frombuffer(ids, ID_TYPE) for ids in packed])
        }

    return with_computed_columns(
        encoded_df, [coalesce("token_ids", lit(b""))], "decoded string", decode_batch
    )


def _get_component_steps(component: dict | None, key: str) -> list[dict]:
    return [] if component is None else component.get(key, [component])


def _validate_supported_settings(
    spec: dict, normalizers: list[dict], pre_tokenizers: list[dict]
) -> None:
    model = spec["model"]
    last_step = pre_tokenizers[-1] if pre_tokenizers else {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    token_options = (
        "single_word",
        "lstrip",
        "rstrip",
        *(["normalized"] if normalizers else []),
    )
    supported_normalizers = {"NFC", "NFD", "NFKC", "NFKD", "Lowercase", "Replace"}
    split_settings = [
        (s["type"], s.get("behavior"), s.get("invert")) for s in pre_tokenizers[:-1]
    ]
    supported = {
        "model": model.get("type") == "BPE" and not any(map(model.get, model_options)),
        "added tokens": not any(
            t[name] for t in spec["added_tokens"] for name in token_options
        ),
        "normalizer": {step["type"] for step in normalizers} <= supported_normalizers,
        "pre-tokenizer": last_step.get("type") == "ByteLevel"
        and not last_step["add_prefix_space"]
        and split_settings
        == ([] if last_step.get("use_regex", True) else [("Split", "Removed", True)]),
        "decoder": spec["decoder"] is None or spec["decoder"]["type"] == "ByteLevel",
    }
    if unsupported := [
        component for component, is_supported in supported.items() if not is_supported
    ]:
        raise ValueError(f"unsupported settings in: {', '.join(unsupported)}")


def _build_byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible, otherwise the next one from U+0100 onwards."""
    replacement_chars = map(chr, range(0x100, 0x200))
    byte_chars = map(chr, range(0x100))
    return [
        c if c.isprintable() and c != " " else next(replacement_chars)
        for c in byte_chars
    ]
