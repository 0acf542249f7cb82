"""Tests for benchmark decontamination. All benchmark questions are synthetic."""

import pytest

from tests.builders import create_df, records
from tests.llm.corpus import (
    collect_by_id,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from wickmill.llm.decontamination import (
    drop_contaminated,
    find_skipped_items,
    with_contamination,
)
from wickmill.llm.tables import TABLE_SCHEMAS

QUESTION_TEMPLATE = (
    "{} walks {} {} to the lake, while {} cycles {} {} to the hill. "
    "How much farther than {} does {} travel in the end?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Tom", 3, "miles", "Ann", 12, "miles", "Tom", "Ann"
)
PASSAGE = generate_text(60, seed=7)


@pytest.fixture
def benchmark(spark):
    items = [
        ORIGINAL_QUESTION,
        PASSAGE,
        "Name the largest moon of Saturn.",
        ORIGINAL_QUESTION,
        "Why not?",
        None,
        "",
    ]
    items += ["小明有三个苹果，他给了小红一个，还剩几个？"]
    rows = [*enumerate(items), (1, PASSAGE), (None, generate_text(20, 8))]
    return create_df(spark, TABLE_SCHEMAS["benchmark"], rows)


def test_flags_only_copies_and_consistent_substitutions(spark, benchmark):
    cases = [
        (ORIGINAL_QUESTION, (True, 0, 0)),
        (ORIGINAL_QUESTION.upper().replace(" ", " | "), (True, 0, 0)),
        (ORIGINAL_QUESTION.lower(), (True, 0, 0)),
        (
            QUESTION_TEMPLATE.format(
                "Zoë", "2.5", "km", "Raj", "forty", "km", "Zoë", "Raj"
            ),
            (True, 0, 8),
        ),
        (
            QUESTION_TEMPLATE.format("Zoë", 4, "km", "Raj", 9, "hours", "Ben", "Eve"),
            (False, None, 0),
        ),
        (" ".join(PASSAGE.split()[20:33]), (True, 1, 0)),
        (" ".join(PASSAGE.split()[20:32]), (False, None, 0)),
        (PASSAGE.replace(PASSAGE.split()[30], "two other"), (True, 1, 0)),
        ("Name the largest moon of Jupiter!", (True, 2, 1)),
        ("Why not? Tom walks 3 miles to the lake.", (False, None, 0)),
        ("问题：小明有三个苹果，他给了小红一个，还剩几个", (True, 7, 0)),
        (generate_text(20, 8), (True, None, 0)),
    ]
    texts = [
        f"{generate_text(30, lang='bb')} {text} {generate_text(9, lang='cc')}"
        for text, _ in cases
    ]
    result_df = with_contamination(documents(spark, enumerate(texts)), benchmark)
    actual = collect_by_id(result_df, "contaminated", "item_id", "changed_slots")
    assert actual == {doc_id: expected for doc_id, (_, expected) in enumerate(cases)}


def test_slots_match_multi_word_names_and_numbers(spark):
    def make_question(
        first_name, first_distance, second_name, second_distance, *closing_names
    ):
        closing_names = closing_names or (first_name, second_name)
        return QUESTION_TEMPLATE.format(
            first_name,
            first_distance,
            "miles",
            second_name,
            second_distance,
            "miles",
            *closing_names,
        )

    multi_word = make_question(
        "Mary Lou", "twenty-five", "Jean-Luc Roy", "one hundred six"
    )
    inconsistent = make_question(
        "Mary Lou", "twenty-five", "Jean-Luc Roy", 9, "Mary Roy", "Lou Mary"
    )
    docs_df = documents(
        spark,
        enumerate([ORIGINAL_QUESTION, multi_word, multi_word.lower(), inconsistent]),
    )

    def collect_matches(item):
        result_df = with_contamination(
            docs_df, create_df(spark, TABLE_SCHEMAS["benchmark"], [(0, item)])
        )
        return collect_by_id(
            result_df.where("contaminated"), "n_items", "coverage", "changed_slots"
        )

    assert collect_matches(ORIGINAL_QUESTION) == {0: (1, 1, 0), 1: (1, 1, 6)}
    assert (
        collect_matches(multi_word).items()
        >= {0: (1, 1, 6), 1: (1, 1, 0), 2: (1, 1, 0)}.items()
    )


def test_short_and_slot_dense_items_match_with_substituted_values(spark):
    race_template = (
        "{} drove {} miles in {} hours and {} drove {} miles in {} hours. Who won?"
    )
    scores_item = "Tom 1, Ann 2, Kim 3, Lee 4, Max 5"
    items = [
        "What is 12 plus 7?",
        race_template.format("Tom", 120, 3, "Ann", 80, 2),
        scores_item,
    ]
    cases = {
        "What is 30 plus 9?": (0, 1),
        "What is 30 minus 9?": (None, 0),
        race_template.format("Raj", 90, 5, "Eve", 60, 4): (1, 1),
        scores_item: (2, 1),
        "Raj 6, Eve 7, Ben 8, Sam 9, Ida 10": (None, 0),
    }
    docs_df = documents(
        spark,
        enumerate(f"{generate_text(9)} {text} {generate_text(9)}" for text in cases),
    )
    result_df = with_contamination(
        docs_df, create_df(spark, TABLE_SCHEMAS["benchmark"], enumerate(items))
    )
    assert collect_by_id(result_df, "item_id", "coverage") == dict(
        enumerate(cases.values())
    )


def test_instruction_shared_by_many_items_is_not_flagged(spark):
    instruction = generate_text(17, seed=1)
    suffix = generate_text(9, seed=2)
    items = [f"{instruction} {generate_text(6, n, 'bb')} {suffix}" for n in range(300)]
    items += [f"{instruction} {suffix}"]
    texts = [items[5], items[300], instruction, " ".join(items[7].split()[:18])]
    result_df = with_contamination(
        documents(spark, enumerate(texts)),
        create_df(spark, TABLE_SCHEMAS["benchmark"], enumerate(items)),
    )
    assert collect_by_id(result_df.where("contaminated"), "item_id", "n_items") == {
        0: (5, 1),
        1: (300, 1),
    }


def test_short_items_are_reported_as_skipped_unless_min_tokens_is_lowered(
    spark, benchmark
):
    assert records(find_skipped_items(benchmark), "item_id", "n_tokens") == [
        (4, 2),
        (5, 0),
        (6, 0),
    ]
    result_df = with_contamination(
        documents(spark, [(1, "So why not?")]), benchmark, min_tokens=1
    )
    assert collect_by_id(result_df, "item_id") == {1: 4}


def test_edge_case_rows_are_evaluated_independently(spark, benchmark):
    rows = [*make_edge_case_rows(ORIGINAL_QUESTION), (901, "clean"), (None, "clean")]
    docs_df = with_conflicting_columns(documents(spark, rows), "item_id", "hash")
    clean_df = drop_contaminated(docs_df, benchmark)
    assert clean_df.columns == docs_df.columns
    assert records(clean_df, "text") == [
        ("",),
        (" \n",),
        ("clean",),
        ("clean",),
        (None,),
    ]
    unflagged_df = with_contamination(docs_df, benchmark.limit(0))
    assert records(unflagged_df, "contaminated", "item_id") == [(False, None)] * len(
        rows
    )
