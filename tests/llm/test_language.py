"""Test language identification on three synthetic languages."""

from __future__ import annotations

import math
import random

import pytest

from keyloom.llm.language import fit_language_model, identify_languages
from keyloom.llm.words import split_letter_words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_labelled_documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_rows, to_tuples

SYLLABLES = {
    "aa": ["ta", "ne", "ri", "so", "ka", "mi"],
    "bb": ["ta", "ne", "sch", "ung", "öl", "ber"],
    "cc": ["да", "нет", "ско", "ри", "во", "ли"],
}


def generate_examples(seed, count, length):
    rng = random.Random(seed)
    return [
        (generate_prose(rng, length, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for _ in range(count)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        *make_labelled_documents(
            spark, [*generate_examples(1, 20, 60), (None, "aa"), ("x", None)], "string"
        )
    )


def get_predictions(spark, texts, model):
    rows = sorted(
        to_tuples(
            identify_languages(documents(spark, enumerate(texts)), model).drop("text")
        )
    )
    return [row[1:] for row in rows]


def test_held_out_accuracy(spark, model):
    texts, expected_langs = zip(*generate_examples(2, 30, 8))
    assert [lang for lang, _ in get_predictions(spark, texts, model)] == list(
        expected_langs
    )


def test_word_scores_back_off_from_whole_word_to_longest_known_ngrams(spark):
    trigram_model = fit_language_model(
        *make_labelled_documents(spark, [("ab ab cd", "x"), ("ef", "y")], "string"),
        longest_ngram=3,
    )
    known, by_trigram, by_unigram, unknown = trigram_model.word_scores(
        split_letter_words([b"AB abq qfq zz"])
    )
    assert known == pytest.approx([math.log(2 / 3), math.log(0.2 / 3)])
    assert by_trigram == pytest.approx([math.log(1 / 4), math.log(0.2 / 4)])
    assert by_unigram == pytest.approx([math.log(0.2 / 4), math.log(1 / 2)])
    assert unknown.tolist() == [0, 0]


def test_prediction_uses_full_text_of_long_document(spark, model):
    rng = random.Random(3)
    text = f"{generate_prose(rng, 100_000, SYLLABLES['aa'])} {generate_prose(rng, 300_000, SYLLABLES['cc'])}"
    assert get_predictions(spark, [text], model) == [("cc", 1.0)]


def test_texts_without_letters_are_undetermined_and_ties_resolve_to_first_language(
    spark, model
):
    predictions = dict(
        zip(EDGE_CASE_TEXTS, get_predictions(spark, EDGE_CASE_TEXTS, model))
    )
    assert {
        predictions[text] for text in (None, "", " \t\r\n", "123 ... !!!", "\0")
    } == {("und", 0.0)}
    assert predictions["x"] == ("aa", pytest.approx(1 / 3))


def test_preserves_duplicate_rows_and_overwrites_conflicting_columns(spark, model):
    docs_df = with_conflicting_columns(
        documents(spark, [(None, "даско")] * 2), "score lang_pred lang"
    )
    assert_rows(
        identify_languages(docs_df, model).drop("score"),
        [(None, "даско", "clash", "cc")] * 2,
    )


def test_model_fitted_without_labels_predicts_undetermined(spark):
    untrained_model = fit_language_model(
        *make_labelled_documents(spark, [("word", None)], "string")
    )
    assert get_predictions(spark, ["word"], untrained_model) == [("und", 0.0)]
