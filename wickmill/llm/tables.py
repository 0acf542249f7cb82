"""Read corpus tables with explicit schemas and load the associated tokenizers."""

import os

from pyspark.sql import DataFrame, SparkSession

from wickmill.llm.alignment import TokenizerPair, load_tokenizer_pair
from wickmill.llm.bpe import Tokenizer, load_tokenizer
from wickmill.llm.frames import repartition_single_file

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality long, toxic long",
}
VOCABULARY_FILE = "word_bpe_49k.json"
ALIGNMENT_TOKENIZER_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or directory) with the table's declared schema."""
    return repartition_single_file(
        spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    )


def load_standard_tokenizer(folder: str | None = None) -> Tokenizer:
    """Load the word-level tokenizer from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return load_tokenizer(_vocabulary_path(folder, VOCABULARY_FILE))


def standard_pair(folder: str | None = None) -> TokenizerPair:
    """Load the byte-level and SentencePiece tokenizers from ``folder`` or ``$TOKENIZER_DIR``."""
    return load_tokenizer_pair(
        *(_vocabulary_path(folder, name) for name in ALIGNMENT_TOKENIZER_FILES)
    )


def _vocabulary_path(folder: str | None, name: str) -> str:
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)
