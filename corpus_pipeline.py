"""Five-stage sequential pipeline that converts raw documents into token ids for training.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus table directory.
All stages but the last preserve the input columns, regardless of their names, and every stage
returns an empty DataFrame for empty input. Texts are processed in full, without truncation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from wickmill.llm.bpe import with_token_ids
from wickmill.llm.decontamination import drop_contaminated
from wickmill.llm.frames import checkpoint_and_free_shuffles
from wickmill.llm.language_id import fit_language_model, filter_by_language_score
from wickmill.llm.near_duplicates import drop_near_duplicates
from wickmill.llm.personal_data import redact_personal_data
from wickmill.llm.tables import read_corpus_table, load_standard_tokenizer


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written mostly in one of the corpus's labelled languages.

    Null texts and texts with no letters are dropped. A missing label does not exclude a document.
    Duplicate rows are kept or dropped together, and the score threshold is inclusive.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at 80% five-word shingle similarity, keeping the smallest id.

    Identical rows are reduced to one. Rows with a null id or no words never count as duplicates.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table.

    Null and empty texts are kept. Each row is evaluated on its own text, regardless of its id,
    and match thresholds are inclusive.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data with placeholder tags and recompute ``n_chars``.

    Null and empty texts are unchanged, duplicate rows are preserved, and overlapping spans use
    the tag of the first span.
    """
    return redact_personal_data(docs).withColumn("n_chars", length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add packed ``token_ids`` and ``n_tokens``, overwriting existing columns with those names.

    Null and empty texts produce no tokens, and duplicate rows produce identical tokens.
    """
    return with_token_ids(docs, load_standard_tokenizer())


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_items),
    ("personal_data", mask_personal_data),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each output to the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_and_free_shuffles(stage(spark, docs, sf_dir))
    return docs
