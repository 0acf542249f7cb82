import math
import random
import re
from collections import Counter
from itertools import islice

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
from wickmill.llm import hash_arrays, kneser_ney
from wickmill.llm.blocks import hash_words
from wickmill.llm.kneser_ney import (
    KeySpace,
    crowded_words,
    fit_bigram_model,
    with_perplexity,
)
from wickmill.llm.quality import (
    STATISTIC_COLUMNS,
    evaluate_quality,
    perplexity_bands,
    with_text_statistics,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def compute_reference_statistics(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[n : n + 8]) for n in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        n + k
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_statistics_match_reference(spark):
    rng = random.Random(0)
    fragments = [
        "a ",
        "a ",
        "a ",
        "a\n",
        "A ",
        "\n",
        "\r\n",
        "é😀 ",
        " ",
        "\x1c",
        "#|",
        "\v",
        "\0",
    ]
    texts = ["".join(rng.choices(fragments[: 4 + n % 10], k=n)) for n in range(200)]
    # A Thue-Morse word and its complement collide under naive rolling hashes.
    colliding_words = (
        "".join(alphabet[n.bit_count() % 2] for n in range(1024))
        for alphabet in ("ab", "ba")
    )
    texts += ["\n".join(colliding_words)]
    rows = [*enumerate(texts), *make_edge_case_rows("b c d e f g h i " * 2)]
    actual = collect_by_id(
        with_text_statistics(documents(spark, rows)), *STATISTIC_COLUMNS
    )
    assert actual == {
        doc_id: compute_reference_statistics(text or "") for doc_id, text in rows
    }


def fit_reference_bigram_model(texts, min_count, min_vocab_size=2**22):
    def extract_bigrams(text):
        words = [None, *text.lower().split(), None]
        return list(zip(words, words[1:]))

    def make_discount_fn(counts):
        count_of_counts = Counter(counts)
        ratio = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
        discounts = [
            0,
            *(
                k - (k + 1) * ratio * count_of_counts[k + 1] / count_of_counts[k]
                for k in (1, 2, 3)
            ),
        ]
        return lambda count: discounts[min(count, 3)]

    counts = Counter(bigram for text in texts for bigram in extract_bigrams(text))
    continuation_counts = Counter(word for _, word in counts)
    bigram_discount = make_discount_fn(counts.values())
    unigram_discount = make_discount_fn(continuation_counts.values())
    vocab_size = max(len(continuation_counts) + 1, min_vocab_size)
    uniform_mass = sum(map(unigram_discount, continuation_counts.values())) / vocab_size
    context_totals = Counter()
    discounted_counts = Counter()
    discounted_totals = Counter()
    for bigram, count in counts.items():
        discounted_counts[bigram] = (
            count - bigram_discount(count) if count >= min_count else 0
        )
        context_totals[bigram[0]] += count
        discounted_totals[bigram[0]] += discounted_counts[bigram]

    def probability(context, word):
        unigram_prob = (
            continuation_counts[word]
            - unigram_discount(continuation_counts[word])
            + uniform_mass
        ) / len(counts)
        total = context_totals[context] or 1
        return (
            discounted_counts[context, word]
            + (total - discounted_totals[context]) * unigram_prob
        ) / total

    return lambda text: math.exp(
        -np.mean([math.log(probability(*bigram)) for bigram in extract_bigrams(text)])
    )


@pytest.mark.parametrize("min_count, shards, vocabulary", [(1, 1, 0), (2, 7, 2**22)])
def test_perplexity_matches_reference_kneser_ney_model(
    spark, min_count, shards, vocabulary
):
    rng = random.Random(1)
    texts = [
        " ".join(f"W{int(rng.paretovariate(0.5))}" for _ in range(60))
        for _ in range(150)
    ]
    train_df = documents(spark, [*enumerate(texts[:120]), (-1, None)])
    eval_rows = [*enumerate(texts[100:]), (-1, "never seen"), (-2, "w1")]
    model = fit_bigram_model(train_df, min_count, shards, vocabulary)
    actual = collect_by_id(
        with_perplexity(documents(spark, [*eval_rows, (-3, " ")]), model), "perplexity"
    )
    reference_perplexity = fit_reference_bigram_model(
        texts[:120], min_count, vocabulary
    )
    assert actual.pop(-3) is None
    assert actual == pytest.approx(
        {doc_id: reference_perplexity(text) for doc_id, text in eval_rows}, rel=1e-4
    )


@pytest.mark.parametrize("size", [0, 1 << 30])
def test_words_with_colliding_hash_prefixes_do_not_share_counts(
    spark, monkeypatch, size
):
    monkeypatch.setattr(kneser_ney, "source_bytes", lambda _: size)
    words = [f"v{n}" for n in range(20_000)]
    first_word_by_prefix = {}
    prefixes = (hash_words(words) >> 40).tolist()
    pairs = [
        (first_word_by_prefix.setdefault(prefix, word), word)
        for prefix, word in zip(prefixes, words)
    ]
    known_word, unseen_word = next(pair for pair in pairs if pair[0] != pair[1])
    rng = random.Random(1)
    texts = [
        " ".join(f"w{int(rng.paretovariate(0.5))}" for _ in range(60))
        for _ in range(120)
    ]
    texts = [f"{known_word} {text}" for text in texts]
    eval_texts = dict(enumerate([f"{known_word} w1", f"{unseen_word} w1", *texts[:20]]))
    model = fit_bigram_model(documents(spark, enumerate(texts)), shards=7)
    actual = collect_by_id(
        with_perplexity(documents(spark, eval_texts.items()), model), "perplexity"
    )
    reference_perplexity = fit_reference_bigram_model(texts, 2)
    assert actual == pytest.approx(
        {doc_id: reference_perplexity(text) for doc_id, text in eval_texts.items()},
        rel=1e-4,
    )


def make_skewed_bigram_texts():
    rng = random.Random(2)
    bigrams = (f"the w{int(rng.paretovariate(0.2))}" for _ in range(6000))
    return [" ".join(islice(bigrams, 50)) for _ in range(120)]


def test_hot_key_bigrams_are_distributed_evenly_across_shards(spark):
    texts = make_skewed_bigram_texts()
    hot_keys = crowded_words(documents(spark, enumerate(texts)), 12, probe=1.0)
    next_words = (hash_words(sorted(set(" ".join(texts).split()))) >> 1).view(np.int64)
    contexts = (hash_words(["the"]) >> 1).view(np.int64).repeat(len(next_words))
    key_space = KeySpace(12, 3)
    shard_range = range(4, 8)
    assert len(key_space.dealt(contexts, next_words, hot_keys[:0], shard_range)) == 1
    indices_by_shard = key_space.dealt(contexts, next_words, hot_keys, shard_range)
    assert list(indices_by_shard) == list(shard_range)
    assert sorted(np.concatenate(list(indices_by_shard.values()))) == list(
        range(len(next_words))
    )
    assert max(map(len, indices_by_shard.values())) < 1.2 * len(next_words) / len(
        shard_range
    )


def test_perplexity_is_independent_of_hot_key_selection(spark, monkeypatch):
    texts = make_skewed_bigram_texts()
    docs_df = documents(spark, enumerate(texts))
    all_keys = np.union1d(
        (hash_words(" ".join(texts).split()) >> 1).view(np.int64), [0]
    )

    def compute_scores(hot_keys):
        monkeypatch.setattr(kneser_ney, "crowded_words", lambda *_: hot_keys)
        return collect_by_id(
            with_perplexity(docs_df, fit_bigram_model(docs_df, shards=5)), "perplexity"
        )

    assert (
        compute_scores(all_keys)
        == compute_scores(all_keys[::2])
        == compute_scores(all_keys[:0])
    )


def test_evaluate_quality_handles_blank_and_empty_corpora(spark):
    blank_df = documents(spark, [(0, None), (1, " ")])
    assert collect_by_id(evaluate_quality(blank_df), "reason") == {
        0: "too_short",
        1: "too_short",
    }
    assert evaluate_quality(blank_df.limit(0)).count() == 0


def test_each_rule_rejects_with_expected_reason(spark):
    clean_rows = [(n, generate_text(150, n), "aa") for n in range(400)]
    boilerplate = [f"the same old footer, part {n}" for n in "abcdefgh"]
    rows = [
        (doc_id, f"{text} {boilerplate[doc_id % 8]}", lang)
        for doc_id, text, lang in clean_rows
    ]
    rows += [
        (500, " ".join(f"x#{n}" for n in range(60)), "aa"),
        (501, " ".join(boilerplate), "aa"),
        (502, generate_text(19), "aa"),
        (503, f"{generate_text(10)} " * 3, "aa"),
        (504, generate_text(150, seed=601), None),
        *(
            (doc_id, text, "aa")
            for doc_id, text in make_edge_case_rows(generate_text(150, seed=600))
        ),
    ]
    result_df = evaluate_quality(
        with_conflicting_columns(documents(spark, rows), "kept", "perplexity")
    )
    expected = {500: "high_perplexity", 501: "low_perplexity", 503: "repetitive"}
    expected |= dict.fromkeys((502, 903, 904, 905), "too_short")
    assert collect_by_id(result_df.where("NOT kept"), "reason") == expected
    assert result_df.count() == len(rows)


def test_perplexity_bands_are_computed_per_language(spark):
    rows = [("aa", 100.0)] * 9 + [("bb", 10_000.0)] * 9 + [(None, 10.0), (None, None)]
    upper_bounds = collect_by_id(
        perplexity_bands(create_df(spark, "lang string, perplexity double", rows)),
        "upper",
    )
    assert upper_bounds == pytest.approx({"aa": 400, "bb": 40_000, None: 40}, rel=0.011)


@pytest.mark.parametrize("values", [[], [0], [255, 256, 2**62], range(100_000)])
def test_packed_arrays_round_trip(values):
    sorted_values = np.array(values, np.int64)
    assert hash_arrays.unpack_sorted(
        hash_arrays.pack_sorted(sorted_values)
    ).tolist() == list(values)


def test_heavy_duplication_does_not_skew_perplexity_bands(spark):
    unique_rows = [(n, generate_text(60, n, "bb"), "bb") for n in range(100)]
    other_lang_rows = [(n, generate_text(60, n), "aa") for n in range(100, 2000)]
    original_text = generate_text(300, -1, "bb")
    duplicate_rows = [
        (n, f"{original_text} {n if n % 2 else ''}", "bb") for n in range(2000, 3000)
    ]
    result_df = evaluate_quality(
        documents(spark, unique_rows + other_lang_rows + duplicate_rows)
    )
    assert collect_by_id(result_df.where("doc_id < 100"), "reason") == dict.fromkeys(
        range(100)
    )
    assert result_df.where("reason = 'low_perplexity'").count() <= 0.005 * 3000


@pytest.mark.parametrize("copies", [2, 2000])
def test_low_quality_text_is_rejected_regardless_of_duplicate_count(spark, copies):
    # The gibberish and footers are synthetic test data.
    exact_dup_text, near_dup_text, same_id_text = (
        " ".join(f"{letter}#{n}" for n in range(60)) for letter in "xyz"
    )
    footers = [f"the same old footer, part {n}" for n in "abcdefgh"]
    rows = [(n, f"{generate_text(150, n)} {footers[n % 8]}") for n in range(400)]
    expected = {}
    for n in range(copies):
        gibberish_by_id = {
            10_000 + n: exact_dup_text,
            20_000 + n: f"{near_dup_text} {n}",
            30_000: same_id_text,
        }
        rows += [*gibberish_by_id.items(), (40_000 + n, " ".join(footers))]
        expected |= dict.fromkeys(gibberish_by_id, "high_perplexity") | {
            40_000 + n: "low_perplexity"
        }
    assert (
        collect_by_id(
            evaluate_quality(documents(spark, rows)).where("NOT kept"), "reason"
        )
        == expected
    )


def test_lower_perplexity_bound_is_not_a_fixed_percentile(spark):
    rows = [("aa", 100.0)] * 90 + [("aa", 2.0)] * 10
    bands_df = perplexity_bands(
        create_df(spark, "lang string, perplexity double", rows)
    )
    assert collect_by_id(bands_df, "lower") == pytest.approx({"aa": 25}, rel=0.011)
