"""The insults and threats in these tests are synthetic and are not directed at anyone."""

import random

import numpy as np
import pytest

from tests.builders import create_df
from tests.llm.corpus import (
    collect_by_id,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from wickmill.llm import clause_grammar as grammar
from wickmill.llm.toxicity import ToxicityModel, fit_toxicity, with_toxicity

TOXIC_TEXTS = [
    "You are an idiot.",
    "YOU’RE A TOTAL LOSER",
    "I will find you and hurt you!",
    "It is not raining. You moron",
    "You are not clever, you are stupid",
    "He said so.\nYou should die",
    "If you don't pay I will kill you.",
    "Like I said, I will kill you.",
    'A 5" nail. You are an idiot.',
]
NON_TOXIC_TEXTS = [
    "You are not an idiot.",
    "I would never hurt you, and I will not hurt you.",
    "She said that you are an idiot.",
    '"You idiot" is a rude thing to hear.',
    "The update will kill the process.",
    "That was a stupid mistake of mine.",
    "You studied the idiomatic stupidity-free dumbbell.",
    'She wrote: "Go away. You are an idiot."',
    "He will beat them in the final.",
]


def test_composed_grammar_matches_running_transducers_sequentially():
    def score_sequentially(symbols):
        weights, final_weight = np.ones(len(symbols)), 1.0
        for transducer in grammar.build_abuse_transducers():
            state = transducer.start
            for index, symbol in enumerate(symbols):
                state, symbols[index], weight = transducer.step(state, symbol)
                weights[index] *= weight
            final_weight *= transducer.final(state)
        return final_weight * weights[np.array(symbols) == grammar.ATTACK].sum()

    symbols = np.random.default_rng(0).integers(0, grammar.ATTACK, 6000)
    bounds = np.unique(np.random.default_rng(1).integers(0, 6000, 600))
    scores = grammar.build_abuse_grammar().clause_scores(
        symbols, bounds[:-1], bounds[1:]
    )
    clauses = np.split(symbols, bounds)[1:-1]
    assert scores == pytest.approx(
        [score_sequentially(clause.tolist()) for clause in clauses]
    )


def test_toxicity_depends_on_clause_context_not_keywords_alone(spark):
    scores = collect_by_id(
        with_toxicity(documents(spark, enumerate(TOXIC_TEXTS + NON_TOXIC_TEXTS))),
        "score",
    )
    assert [
        text for n, text in enumerate(TOXIC_TEXTS + NON_TOXIC_TEXTS) if scores[n] >= 0.7
    ] == TOXIC_TEXTS


def test_edge_case_rows_are_scored_on_full_text(spark):
    docs_df = with_conflicting_columns(
        documents(spark, make_edge_case_rows("You idiot! You moron!")),
        "score",
        "n_words",
    )
    scored_df = with_toxicity(docs_df)
    expected = dict.fromkeys((901, 902, None), (6, "You idiot!"))
    assert (
        collect_by_id(scored_df.where("score > 0"), "attack_weight", "worst_clause")
        == expected
    )
    assert collect_by_id(scored_df.where("score = 0"), "n_words") == dict.fromkeys(
        (903, 904, 905), 0
    )


def test_model_generalizes_to_unseen_stem_variants_and_ignores_near_duplicates(spark):
    rng = random.Random(0)

    def make_text(doc_id):
        words = generate_text(80, doc_id).split()
        for _ in range(3 * (doc_id % 5 == 0)):
            words.insert(
                rng.randrange(80), rng.choice([f"zorg{rng.randrange(10**6)}", "blarp"])
            )
        return " ".join(words)

    rows = [(n, make_text(n)) for n in range(400)]
    rows += [
        (-5 * n, f"{rows[0][1]} the rare lighthouse keeper {n}") for n in range(1, 30)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows if doc_id < 300] + [
        (1, None),
        (None, 1),
    ]
    docs_df = documents(spark, rows)
    labels = create_df(spark, "doc_id long, toxic int", labels)
    model = fit_toxicity(docs_df, labels)
    assert "blarp" in model.words and "lighthouse" not in model.words
    scores = collect_by_id(
        with_toxicity(docs_df.where("doc_id >= 300"), model), "score"
    )
    assert sorted(doc_id for doc_id, score in scores.items() if score >= 0.7) == list(
        range(300, 400, 5)
    )
    assert fit_toxicity(docs_df, labels.where("toxic = 0")) == ToxicityModel()
