"""Language identification using a byte-level convolutional network over all windows of a text."""

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from wickmill.llm.byte_network import BATCH_SIZE, ByteNetwork, train_network
from wickmill.llm.frames import (
    Columns,
    sample_balanced_by_label,
    map_batches,
    checkpoint_and_free_shuffles,
    make_temp_column_name,
    sanitize_text,
    with_computed_columns,
)

UNDETERMINED = "und"
# A UTF-8 lead byte roughly identifies the script. ASCII letters share one ID; other bytes map to 0.
_BYTE_TO_SCRIPT = np.array(
    [ord("a") if b in range(0x61, 0x7B) else b * (b >= 0xC0) for b in range(256)]
)
# Lead bytes of most punctuation, symbols and emoji, which can appear in any language.
_SYMBOL_BYTES = [0xC2, 0xE2, 0xEF, 0xF0]
# A script is known if it accounts for more than this share of any one language's letters.
_MIN_SCRIPT_SHARE = 0.01


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier. ``network`` is None if there was no training data.

    ``foreign`` is a mask of the lead bytes of scripts that none of the ``languages`` uses.
    """

    languages: tuple[str, ...]
    window_bytes: int
    network: ByteNetwork | None = None
    foreign: np.ndarray | None = None


def fit_language_model(
    labelled: DataFrame,
    max_examples: int = 12_000,
    window_bytes: int = 64,
    widths: Sequence[int] = (2, 3, 5),
    filters_per_width: int = 16,
    steps: int = 600,
) -> LanguageModel:
    """Train a ``lang`` classifier on the full texts of at most ``max_examples`` sampled documents.

    The sample is balanced across languages and stays on the executors, which count its scripts and
    sample windows uniformly from all its texts for ``steps`` steps of gradient descent. Rows with
    no language or no letters are ignored, and duplicate rows count once. The model is independent
    of row order, and empty input yields an untrained model.
    """
    examples = labelled.select("doc_id", sanitize_text().alias("text"), "lang")
    sample = checkpoint_and_free_shuffles(
        sample_balanced_by_label(examples, "lang", max_examples)
        .drop("doc_id")
        .distinct()
    )
    if (
        cutoff_rows := sample.select("draw")
        .orderBy("draw")
        .offset(max_examples)
        .head(1)
    ):
        sample = sample.where(col("draw") < cutoff_rows[0].draw)
    lang_sizes = sample.groupBy("lang").agg(F.sum(octet_length("text")) + 1).collect()
    fractions = {
        lang: steps * BATCH_SIZE * window_bytes / len(lang_sizes) / size
        for lang, size in lang_sizes
    }
    sample_fn = partial(_sample_windows, shares=fractions, size=window_bytes)
    window_rows = map_batches(
        sample, "lang string, windows binary, bytes array<long>", sample_fn
    ).collect()
    if not window_rows:
        return LanguageModel((), window_bytes)

    languages = sorted({row.lang for row in window_rows})
    windows = []
    byte_counts = []
    for lang_rows in (
        [row for row in window_rows if row.lang == language] for language in languages
    ):
        content = np.frombuffer(
            b"".join(row.windows for row in lang_rows), f"S{window_bytes}"
        )
        windows.append(np.sort(content).view(np.uint8).reshape(-1, window_bytes))
        byte_counts.append(np.sum([row.bytes for row in lang_rows], axis=0))
    labels = np.repeat(
        range(len(languages)), [len(lang_windows) for lang_windows in windows]
    )
    network = train_network(
        np.vstack(windows), labels, widths, filters_per_width, steps
    )
    return LanguageModel(
        tuple(languages), window_bytes, network, _unknown_script_mask(byte_counts)
    )


def with_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score``, computed independently for each full text.

    Every window is classified and the probabilities are averaged, weighted by letter count, so the
    score approximates the fraction of the text in the predicted language. Letters in an unknown
    script count toward no language, so a text with only such letters scores 0. Ties are broken
    alphabetically. Null texts, texts without letters and all texts under an untrained model get
    ``und`` with a score of 0. Duplicate rows get the same result, empty input yields empty output,
    and existing columns with the same names are replaced.
    """
    schema = "lang_pred string, score double"
    return with_computed_columns(
        documents, [sanitize_text()], schema, partial(_predict, model=model)
    )


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return, unchanged, the rows whose :func:`with_language` score is at least ``min_score``.

    Null texts and texts without letters are always dropped. An untrained model drops only those.
    """

    def compute_keep_flags(texts: list[str]) -> Columns:
        is_confident = (
            _predict(texts, model)["score"] >= min_score if model.languages else True
        )
        return {
            keep_col: np.array([_has_letter(text) for text in texts]) & is_confident
        }

    keep_col = make_temp_column_name()
    flagged_df = with_computed_columns(
        documents, [sanitize_text()], f"{keep_col} boolean", compute_keep_flags
    )
    return flagged_df.where(keep_col).drop(keep_col)


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def _split_byte_windows(
    texts: Sequence[str], size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return zero-padded ``size``-byte windows of lowercase UTF-8, and each window's text index."""
    encoded = [text.lower().encode() for text in texts]
    window_counts = [-(-len(content) // size) for content in encoded]
    padded = b"".join(
        content.ljust(size * n, b"\0") for content, n in zip(encoded, window_counts)
    )
    return np.frombuffer(padded, np.uint8).reshape(-1, size), np.repeat(
        range(len(texts)), window_counts
    )


def _sample_windows(
    batches: Iterator[pa.RecordBatch], shares: Mapping[str, float], size: int
) -> Iterator[Columns]:
    """Yield, per language, a sample of each text's windows and byte counts over the full texts."""
    sampled_windows = defaultdict(bytearray)
    byte_counts = defaultdict(int)
    for row in (row for batch in batches for row in batch.to_pylist()):
        if _has_letter(row["text"]):
            windows = _split_byte_windows([row["text"]], size)[0]
            lang = row["lang"]
            order = np.random.default_rng(int(row["draw"] * 2**53)).permutation(
                len(windows)
            )
            sampled_windows[lang] += windows[
                order[: math.ceil(shares[lang] * len(windows))]
            ].tobytes()
            byte_counts[lang] += np.bincount(windows.ravel(), minlength=256)
    for lang, windows in sampled_windows.items():
        yield {
            "lang": [lang],
            "windows": [bytes(windows)],
            "bytes": [byte_counts[lang]],
        }


def _unknown_script_mask(byte_counts: Sequence[np.ndarray]) -> np.ndarray:
    is_known = np.isin(np.arange(256), [0, *_SYMBOL_BYTES])
    for lang_byte_counts in byte_counts:
        script_counts = np.bincount(_BYTE_TO_SCRIPT, lang_byte_counts)
        is_known |= script_counts > _MIN_SCRIPT_SHARE * script_counts[1:].sum()
    return ~is_known[_BYTE_TO_SCRIPT]


def _predict(texts: list[str], model: LanguageModel) -> Columns:
    if model.network is None:
        return {"lang_pred": [UNDETERMINED] * len(texts), "score": np.zeros(len(texts))}
    scorable_texts = [text if _has_letter(text) else "" for text in texts]
    windows, doc_indices = _split_byte_windows(scorable_texts, model.window_bytes)
    letter_counts = (_BYTE_TO_SCRIPT > 0)[windows].sum(axis=1)
    known_letter_counts = letter_counts - model.foreign[windows].sum(axis=1)
    votes = np.zeros((len(texts), len(model.languages)))
    np.add.at(
        votes,
        doc_indices,
        model.network.probabilities(windows) * known_letter_counts[:, None],
    )
    scores = votes.max(axis=1) / np.maximum(
        np.bincount(doc_indices, letter_counts, len(texts)), 1
    )
    predictions = zip(votes.argmax(axis=1), scorable_texts)
    return {
        "lang_pred": [
            model.languages[lang_idx] if text else UNDETERMINED
            for lang_idx, text in predictions
        ],
        "score": scores,
    }
