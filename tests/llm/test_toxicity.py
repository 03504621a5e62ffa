"""Tests for the string kernel and the toxicity model. All sentences and insults are synthetic."""

from __future__ import annotations

import itertools
import math
import random
import string
from collections import Counter

import numpy as np
import pytest

from keyloom.llm.string_kernel import (
    DECAY,
    MARGIN_FLOOR,
    MAX_SKIPS,
    ORDER,
    kernel_matrix,
    extract_kernel_features,
    train_svm,
)
from keyloom.llm.toxicity import fit_toxicity, score_toxicity
from keyloom.llm.words import split_letter_words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_labelled_documents,
    generate_prose,
    with_conflicting_columns,
    words,
)
from tests.support import to_tuples

INSULTS = ["blorghead", "snivelwick", "drozgut", "fümpfling"]


def generate_examples(seed, count):
    rng, rows = random.Random(seed), []
    for i in range(count):
        tokens, is_toxic = words(rng, 9), i % 3 == 0
        if is_toxic:
            tokens[rng.randrange(9)] = rng.choice(INSULTS)
        rows.append((" ".join(tokens), int(is_toxic)))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    return fit_toxicity(
        *make_labelled_documents(
            spark, [*generate_examples(1, 300), (None, 0), ("", 1), ("x", None)]
        )
    )


def get_scores(spark, texts, model):
    rows = to_tuples(
        score_toxicity(documents(spark, enumerate(texts)), model).drop("text")
    )
    return [score for _, score in sorted(rows)]


def tokenize_texts(texts):
    return split_letter_words([text.encode() for text in texts])


def test_kernel_matches_sum_over_all_subsequences():
    def build_feature_vector(word):
        padded, weights = f" {word} ", Counter()
        for indices in itertools.combinations(range(len(padded)), ORDER):
            if (skips := indices[-1] - indices[0] + 1 - ORDER) <= MAX_SKIPS:
                weights[tuple(padded[i] for i in indices)] += DECAY**skips
        return {
            key: weight / math.hypot(*weights.values())
            for key, weight in weights.items()
        }

    texts = ["banana", "bananas", "ananas", "baxnana", "a", "ab", "aaaaaaaa", "émile"]
    vectors = [*map(build_feature_vector, texts)]
    features = extract_kernel_features(tokenize_texts(texts))
    expected = [
        [sum(v * b.get(key, 0) for key, v in a.items()) for b in vectors]
        for a in vectors
    ]
    assert kernel_matrix(features, features) == pytest.approx(np.array(expected))


def test_primal_weights_match_kernel_expansion_over_landmarks():
    rng = random.Random(4)
    texts = [*INSULTS, *words(rng, 60)]
    svm = train_svm(
        tokenize_texts(texts),
        np.arange(64) < 4,
        np.full(64, 10.0),
        tokenize_texts(texts[:20]),
    )
    eval_tokens = tokenize_texts(
        [*texts, "blorghed", "drozgutdrozgut", *words(rng, 200)]
    )
    expected = (
        kernel_matrix(extract_kernel_features(eval_tokens), svm.landmarks)
        @ svm.coefficients
        + svm.bias
    )
    assert svm.margins(eval_tokens) == pytest.approx(
        np.maximum(expected, MARGIN_FLOOR), abs=1e-5
    )


def test_held_out_accuracy(spark, model):
    texts, labels = zip(*generate_examples(2, 150))
    assert [int(score >= 0.7) for score in get_scores(spark, texts, model)] == list(
        labels
    )


def test_detects_obfuscated_insults(spark, model):
    obfuscated = [
        "BLORGHEAD!",
        "b.l.o.r.g.h.e.a.d",
        "d r o z g u t",
        "sni-vel*wick",
        "blorgghead",
        "snivelqwick",
    ]
    assert (
        min(get_scores(spark, [f"bake {insult} lino" for insult in obfuscated], model))
        >= 0.7
    )


def test_detects_insults_with_inserted_letter_among_similar_clean_words(spark):
    rng = random.Random(7)
    syllables = "ax ex ix xo ba ke li mu no pa re so ta ve wi zu".split()
    insults = [
        stem + suffix for stem in ("lixoke", "munoex") for suffix in syllables[:12]
    ]

    def generate_sentence(is_toxic):
        tokens = [word for word in words(rng, 25, syllables) if word not in insults]
        return " ".join(tokens + rng.sample(insults, 2 * is_toxic)), int(is_toxic)

    fitted_model = fit_toxicity(
        *make_labelled_documents(
            spark, [generate_sentence(n % 8 == 0) for n in range(2_400)]
        )
    )
    obfuscated = [
        insult[:position] + letter + insult[position:]
        for insult, letter in itertools.product(insults, string.ascii_lowercase)
        for position in range(1, len(insult))
    ]
    clean = [generate_sentence(False)[0] for _ in range(500)]
    flagged = np.array(get_scores(spark, clean + obfuscated, fitted_model)) >= 0.7
    assert flagged[len(clean) :].mean() >= 0.9
    assert flagged[: len(clean)].mean() <= 0.02


def test_detects_single_insult_at_end_of_long_text(spark, model):
    text = generate_prose(random.Random(3), 400_000)
    clean_score, toxic_score = get_scores(spark, [text, f"{text} drozgut"], model)
    assert clean_score < 0.7 <= toxic_score


def test_edge_case_texts_are_not_toxic_and_tokens_do_not_span_documents(spark, model):
    scores = get_scores(spark, [*EDGE_CASE_TEXTS, "d r o z", "g u t"], model)
    assert 0 <= scores[0] == scores[1] == min(scores) and max(scores) < 0.7


def test_preserves_duplicate_rows_and_replaces_conflicting_columns(spark, model):
    scored_df = score_toxicity(
        with_conflicting_columns(
            documents(spark, [(None, "drozgut")] * 2), "score label"
        ),
        model,
    )
    first, second = to_tuples(scored_df)
    assert scored_df.columns == ["doc_id", "text", "label", "score"] and first == second


def test_duplicated_toxic_examples_do_not_make_cooccurring_words_toxic(spark):
    toxic_text = f"{generate_prose(random.Random(6), 60)} quixotry drozgut"
    duplicates = [(f"{toxic_text} {i}", 1) for i in range(50)]
    fitted_model = fit_toxicity(
        *make_labelled_documents(spark, generate_examples(1, 300) + duplicates)
    )
    assert get_scores(spark, ["quixotry"], fitted_model)[0] < 0.3


@pytest.mark.parametrize(
    ("rows", "score"), [([], 1 / 2), ([("fine words", 0), ("more", 0)], 1 / 4)]
)
def test_score_falls_back_to_prior_without_toxic_examples(spark, rows, score):
    assert get_scores(
        spark, ["drozgut"], fit_toxicity(*make_labelled_documents(spark, rows))
    ) == pytest.approx([score])
