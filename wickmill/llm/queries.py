"""Queries that apply each text operator to a full table, as functions of ``(spark, data_dir)``."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    isnotnull,
    lit,
    sha2,
    size,
    transform,
    when,
)

from wickmill.llm import warc
from wickmill.llm.alignment import with_alignment, with_link_statistics
from wickmill.llm.bpe import with_token_ids
from wickmill.llm.decontamination import with_contamination
from wickmill.llm.html_text import with_main_text
from wickmill.llm.identifiers import DISCOVERED_KIND, SEED_KINDS
from wickmill.llm.language_id import fit_language_model, with_language
from wickmill.llm.licenses import with_licenses
from wickmill.llm.mixing import Recipe, assign_cyclic_weights, mix_sources
from wickmill.llm.near_duplicates import near_duplicate_groups
from wickmill.llm.odd_sketches import SimilarityConfig
from wickmill.llm.personal_data import with_pii_spans
from wickmill.llm.quality import evaluate_quality
from wickmill.llm.tables import (
    read_corpus_table,
    standard_pair,
    load_standard_tokenizer,
)
from wickmill.llm.toxicity import fit_toxicity, with_toxicity
from wickmill.sources.scratch import create_scratch_dir

TOXICITY_THRESHOLD = 0.7
# Pages have no capture timestamp, so their WARC records use a fixed one.
_CAPTURED_AT = datetime.fromtimestamp(0, timezone.utc)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents at 85% similarity of three-word shingles and keep the first of each group."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return near_duplicate_groups(
        documents, SimilarityConfig(shingle_words=3, threshold=0.85)
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's license, if any, and score how closely its wording matches."""
    scanned = with_licenses(read_corpus_table(spark, data_dir, "documents"))
    return scanned.select(
        "doc_id",
        isnotnull("license").alias("has_license"),
        "license",
        "dice",
        array_join("license_matches.license", ",").alias("licenses"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document's length, repetition, and perplexity under a model of the corpus."""
    return evaluate_quality(read_corpus_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, with boilerplate removed."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return with_main_text(pages).select("page_id", "url", "text", "n_chars")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and return the token count and digests of both results."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return with_token_ids(documents, load_standard_tokenizer(), decode=True).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different values."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return with_contamination(documents, benchmark).drop("text")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list each document's PII spans. ``base_sha256`` covers only the seed spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def count_spans(kind: str) -> Column:
        return size(filter_spans(kind)).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    return with_pii_spans(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_spans, SEED_KINDS),
        sha2(format_spans(filter_spans(*SEED_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        count_spans(DISCOVERED_KIND),
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, duplicates as revisit records, then read and index them."""
    archive_dir = f"{create_scratch_dir(spark)}/archives"
    pages = read_corpus_table(spark, data_dir, "pages")
    warc.write_archives(warc.pages_to_chunks(pages, _CAPTURED_AT), archive_dir)
    return warc.build_record_index(warc.read_archives(spark, archive_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity with a model trained on the labels that are not held out."""
    documents = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels").where(~_is_held_out())
    return with_toxicity(documents, fit_toxicity(documents, labels)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "attack_weight",
        "n_clauses",
        "worst_clause",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on those that are not held out."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = fit_language_model(documents.where(~_is_held_out()))
    return with_language(documents, model).select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document a corpus-sized mix uses, at source weights of 5, 2 and 1."""
    documents = read_corpus_table(spark, data_dir, "documents")
    weights = assign_cyclic_weights(documents, (5, 2, 1))
    return mix_sources(
        documents, weights, Recipe(share=1.0, max_epochs=3)
    ).per_document()


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's tokens across two vocabularies and add link frequency statistics."""
    aligned = with_alignment(
        read_corpus_table(spark, data_dir, "documents"), standard_pair()
    )
    base_columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links"]
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    scored = with_link_statistics(
        aligned.select(*base_columns, "id_pairs", digest.alias("groups_sha256"))
    )
    return scored.select(*base_columns, "n_best", "count_sum", "groups_sha256")


def _is_held_out() -> Column:
    """Flag a deterministic third of the documents, whose labels are excluded from training."""
    return coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))
