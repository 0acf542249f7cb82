import numpy as np
import pytest

from tests.builders import records
from tests.llm.corpus import (
    SYLLABLES,
    collect_by_id,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from wickmill.llm.byte_network import ByteNetwork, train_network
from wickmill.llm.language_id import (
    fit_language_model,
    filter_by_language_score,
    with_language,
)


def make_labelled_rows(start, stop):
    languages = [list(SYLLABLES)[max(n % 6 - 3, 0)] for n in range(stop)]
    return [
        (n, generate_text(5 + n % 40, n, languages[n]), languages[n])
        for n in range(start, stop)
    ]


@pytest.fixture(scope="module")
def model(spark):
    train_df = documents(
        spark,
        [
            *make_labelled_rows(0, 300),
            *make_edge_case_rows("no label"),
            (999, "123", "dd"),
        ],
    )
    return fit_language_model(
        with_conflicting_columns(train_df, "draw"), max_examples=120, steps=150
    )


def test_predicts_language_of_held_out_texts(spark, model):
    held_out_rows = make_labelled_rows(300, 420)
    actual = collect_by_id(
        with_language(documents(spark, held_out_rows), model), "lang_pred"
    )
    assert model.languages == tuple(SYLLABLES) and actual == {
        doc_id: lang for doc_id, _, lang in held_out_rows
    }


def test_scores_full_text_and_marks_texts_without_letters_undetermined(spark, model):
    mixed_text = " ".join(
        generate_text(word_count, 1, lang)
        for word_count, lang in ((70, "aa"), (45, "bb"), (35, "cc"))
    )
    rows = [
        *make_edge_case_rows(generate_text(20, 1, "cc")),
        (1, "12 !? 😀"),
        (2, mixed_text),
    ]
    rows += [
        (3, f"{generate_text(300, 1, 'bb')} {generate_text(900, 1, 'cc').upper()}")
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "score")
    actual = collect_by_id(
        with_language(docs_df.where("NOT doc_id <=> 2"), model), "lang_pred"
    )
    undetermined = dict.fromkeys((1, 903, 904, 905), "und")
    assert actual == {3: "cc", 901: "cc", None: "cc", 902: "aa", **undetermined}
    filtered_df = filter_by_language_score(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert records(filtered_df, "doc_id") == [(3,), (901,), (901,), (902,), (None,)]


def test_unseen_scripts_do_not_count_toward_any_language(spark, model):
    known_text = generate_text(30, 1, "aa")
    greek_text = "καλημέρα κόσμε " * 40
    texts = [
        greek_text,
        "你好世界" * 50,
        f"{known_text} {greek_text}",
        f"{known_text} κόσμε",
        f"“{known_text}” {'😀' * 9}",
    ]
    docs_df = documents(spark, enumerate(texts))
    actual = collect_by_id(with_language(docs_df, model), "lang_pred", "score")
    assert actual[0] == actual[1] == ("aa", 0)
    assert actual[2][0] == "aa" and 0.1 < actual[2][1] < 0.3
    assert records(filter_by_language_score(docs_df, model), "doc_id") == [(3,), (4,)]


def test_training_covers_all_parts_of_sampled_text(spark):
    mixed_script_text = f"{generate_text(3000, 1, 'aa')} {generate_text(300, 1, 'cc')}"
    rows = [(1, mixed_script_text, "xx"), (2, generate_text(900, 1, "bb"), "bb")]
    fitted_model = fit_language_model(documents(spark, rows), steps=100)
    held_out_df = documents(
        spark, enumerate(generate_text(40, 2, lang) for lang in ("aa", "cc", "bb"))
    )
    actual = collect_by_id(
        with_language(held_out_df, fitted_model).where("score > 0.9"), "lang_pred"
    )
    assert actual == {0: "xx", 1: "xx", 2: "bb"}


def test_network_matches_reference_convolution():
    windows = np.random.default_rng(0).integers(1, 256, (4, 9), np.uint8)
    network = train_network(
        windows, np.arange(4) % 2, (1, 3), filters_per_width=2, steps=3
    )
    for window, actual in zip(windows.tolist(), network.probabilities(windows)):
        embedded, features = network.embedding[[*window, 0, 0]], []
        for kernel, bias, width in zip(
            network.filters.T, network.filter_bias, (1, 1, 3, 3)
        ):
            max_response = max(
                embedded[n : n + width].ravel() @ kernel[: 8 * width] for n in range(9)
            )
            features.append(max(max_response + bias, 0))
        exp_logits = np.exp(features @ network.output + network.output_bias)
        assert actual == pytest.approx(exp_logits / exp_logits.sum(), rel=1e-4)


def test_model_is_independent_of_row_order(spark):
    rows = make_labelled_rows(0, 60)
    train_dfs = documents(spark, rows), documents(spark, rows[::-1])
    forward_model, reversed_model = (
        fit_language_model(df, max_examples=30, steps=5) for df in train_dfs
    )
    assert all(map(np.array_equal, forward_model.network, reversed_model.network))


def test_unlabelled_corpus_is_undetermined_and_keeps_non_null_text(spark):
    docs_df = documents(spark, [(1, "some text"), (2, None)])
    empty_model = fit_language_model(docs_df)
    assert (
        records(with_language(docs_df, empty_model), "lang_pred", "score")
        == [("und", 0)] * 2
    )
    assert records(filter_by_language_score(docs_df, empty_model), "doc_id") == [(1,)]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    windows = rng.integers(1, 256, (6, 12), np.uint8)
    labels = np.arange(6) % 3
    trained = train_network(windows, labels, (1, 3), filters_per_width=4, steps=2)
    network = ByteNetwork(*(weights.astype(float) for weights in trained))

    def compute_loss(candidate):
        _, probabilities = candidate.classify(
            candidate.responses(candidate.patches(windows)).max(axis=0)
        )
        return -np.log(probabilities[np.arange(6), labels]).mean()

    for name, gradient in network.gradients(windows, labels)._asdict().items():
        delta = 1e-7 * rng.normal(size=gradient.shape)
        perturbed = network._replace(**{name: getattr(network, name) + delta})
        assert compute_loss(perturbed) - compute_loss(network) == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )
