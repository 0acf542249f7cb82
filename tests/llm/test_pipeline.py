"""End-to-end tests for the pipeline and the built-in queries. The email address is synthetic."""

import hashlib
import html
import os
import re
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
import tokenizers

import corpus_pipeline
from tests.builders import records, write_parquet_table
from tests.llm.corpus import (
    collect_by_id,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_near_duplicates import deduplicate_brute_force
from tests.llm.test_personal_data import find_reference_matches
from tests.llm.test_quality import compute_reference_statistics
from wickmill.llm import queries
from wickmill.llm.tables import TABLE_SCHEMAS, VOCABULARY_FILE


@pytest.fixture
def library_tokenizer():
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    return tokenizers.Tokenizer.from_file(path)


@pytest.fixture
def empty_tables(tmp_path) -> str:
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet_table(tmp_path / f"{name}.parquet", schema, [])
    return str(tmp_path)


def sample(data_root, table, column):
    columns = pq.read_table(f"{data_root}/sf0.01/{table}.parquet").to_pydict()
    return dict(zip(next(iter(columns.values())), columns[column]))


def test_each_stage_processes_previous_stage_output(spark, tmp_path, library_tokenizer):
    question = generate_text(30, seed=500)
    pii_text = f"{generate_text(40, seed=501)} Write to kim@example.org now"
    clean_rows = [
        (n, generate_text(60, n, lang), lang)
        for n, lang in enumerate(["aa", "bb"] * 20)
    ]
    rows = [
        *clean_rows,
        (100, "12345 67890"),
        (101, clean_rows[0][1] + " ka"),
        (102, f"{generate_text(50, seed=502)} {question}"),
        *make_edge_case_rows(pii_text),
    ]
    write_parquet_table(
        tmp_path / "benchmark.parquet", TABLE_SCHEMAS["benchmark"], [(0, question)]
    )
    docs_df = with_conflicting_columns(
        documents(spark, rows), "score", "kept", "contaminated", "spans"
    )
    columns, row_counts = docs_df.columns, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        row_counts.append(docs_df.count())

    assert row_counts == [46, 44, 43, 43, 43]
    for doc_id, text, n_chars, packed_ids in records(
        docs_df, "doc_id", "text", "n_chars", "token_ids"
    ):
        assert n_chars == len(text) and text.endswith("to [EMAIL] now") == (
            doc_id not in range(40)
        )
        expected = library_tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(packed_ids, "<u4").tolist() == expected


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.near_duplicates,
        queries.license_scan,
        queries.quality_verdicts,
        queries.page_texts,
        queries.token_round_trip,
        queries.benchmark_contamination,
        queries.personal_data_spans,
        queries.archive_round_trip,
        queries.toxicity_scores,
        queries.language_predictions,
        queries.source_mix,
        queries.token_alignment,
    ],
)
def test_empty_tables_return_no_rows(spark, empty_tables, query):
    assert query(spark, empty_tables).collect() == []


def test_last_three_stages_pass_through_edge_case_rows_and_empty_input(
    spark, empty_tables
):
    for rows in (make_edge_case_rows("some words"), []):
        docs_df = documents(spark, rows)
        for _, stage in corpus_pipeline.STAGES[2:]:
            result_df = stage(spark, docs_df, empty_tables)
            assert records(result_df, "doc_id", "text") == records(
                docs_df, "doc_id", "text"
            )


def test_near_duplicates_match_brute_force_on_sample_corpus(spark, data_root):
    result_df = queries.near_duplicates(spark, f"{data_root}/sf0.01")
    expected = deduplicate_brute_force(sample(data_root, "documents", "text").items())
    assert collect_by_id(result_df, "n_shingles", "component_id", "kept") == expected


def test_base_quality_rules_match_reference_on_sample_corpus(spark, data_root):
    result_df = queries.quality_verdicts(spark, f"{data_root}/sf0.01")
    actual = {row.doc_id: row for row in result_df.collect()}
    for doc_id, text in sample(data_root, "documents", "text").items():
        n_words, *_, n_repeated = stats = compute_reference_statistics(text or "")
        failed = n_words < 20 or 100 * n_repeated > 30 * n_words
        assert actual[doc_id][1:7] == (*stats, failed) and not (
            failed and actual[doc_id].kept
        )


def test_extracted_text_and_archive_digests_match_reference_on_sample_pages(
    spark, data_root
):
    texts = collect_by_id(queries.page_texts(spark, f"{data_root}/sf0.01"), "text")
    digests = collect_by_id(
        queries.archive_round_trip(spark, f"{data_root}/sf0.01"), "payload_digest"
    )
    for page_id, page in sample(data_root, "pages", "html").items():
        parts = re.split("<p>", re.search("(?s)<article>(.*)</article>", page)[1])
        paragraphs = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", part)).split())
            for part in parts
        )
        assert texts[page_id] == "\n\n".join(filter(None, paragraphs))
        assert digests[page_id] == hashlib.sha1(page.encode()).hexdigest()


def test_held_out_labels_do_not_leak_into_training(spark, data_root, tmp_path):
    for variant in ("true", "flipped"):
        for table in ("documents", "labels"):
            rows = pq.read_table(f"{data_root}/sf0.001/{table}.parquet").to_pylist()
            for row in rows:
                if (
                    variant == "flipped"
                    and zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1
                ):
                    row.update(lang="xx", toxic=int(not row.get("toxic")))
            write_parquet_table(
                tmp_path / variant / f"{table}.parquet", TABLE_SCHEMAS[table], rows
            )
    for query in (queries.language_predictions, queries.toxicity_scores):
        baseline_df, flipped_df = (
            query(spark, str(tmp_path / name)) for name in ("true", "flipped")
        )
        assert collect_by_id(baseline_df, "score") == collect_by_id(flipped_df, "score")


def test_token_digests_match_library_tokenizer_on_sample_corpus(
    spark, data_root, library_tokenizer
):
    result_df = queries.token_round_trip(spark, f"{data_root}/sf0.01")
    actual = collect_by_id(result_df, "n_tokens", "ids_sha256", "decoded_sha256")
    for doc_id, text in sample(data_root, "documents", "text").items():
        token_ids = library_tokenizer.encode(text or "", add_special_tokens=False).ids
        contents = (
            np.array(token_ids, "<u4"),
            library_tokenizer.decode(token_ids, False).encode(),
        )
        assert actual[doc_id] == (
            len(token_ids),
            *(hashlib.sha256(c).hexdigest() for c in contents),
        )


def test_pii_seed_digests_match_reference_on_sample_corpus(spark, data_root):
    result_df = queries.personal_data_spans(spark, f"{data_root}/sf0.01")
    actual = collect_by_id(result_df, "base_sha256", "spans")
    for doc_id, text in sample(data_root, "documents", "text").items():
        seed_spans = sorted(
            find_reference_matches(text or ""), key=lambda span: span[0]
        )
        serialized_spans = [f"{kind}:{start}:{end}" for start, end, kind in seed_spans]
        assert (
            actual[doc_id][0]
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(actual[doc_id][1].split(","))


@pytest.mark.parametrize(
    "query, prediction, table, truth, least",
    [
        (queries.language_predictions, "lang_pred", "documents", "lang", 0.98),
        (queries.toxicity_scores, "predicted", "labels", "toxic", 0.93),
    ],
)
def test_held_out_accuracy_meets_minimum_on_sample_corpus(
    spark, data_root, query, prediction, table, truth, least
):
    result_df = query(spark, f"{data_root}/sf0.01").where(
        "held_out AND score BETWEEN 0 AND 1"
    )
    predictions = collect_by_id(result_df, prediction)
    labels = sample(data_root, table, truth)
    held_out_ids = [
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 3 == 1
    ]
    assert (
        np.mean([predictions[doc_id] == labels[doc_id] for doc_id in held_out_ids])
        >= least
    )
