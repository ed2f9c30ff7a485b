"""Test language identification on held-out synthetic text."""

import random

import numpy as np
import pyarrow as pa
import pytest

from alluvia.llm.language import (
    identify_languages,
    filter_known_languages,
    train_language_model,
)
from alluvia.llm.words import code_points
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_documents,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (0, generate_text(rng, 200, lang), lang)
        for lang in ["aa"] * 60 + ["bb", "cc"] * 8
    ]
    edge_case_rows = [(0, text, "aa") for text in EDGE_CASE_TEXTS] + [
        (0, "unlabelled", None)
    ]
    return train_language_model(make_documents(spark, *rows, *edge_case_rows))


def collect_language_predictions(spark, model, *texts: str | None) -> list:
    return sorted(
        identify_languages(make_documents(spark, *enumerate(texts)), model).collect()
    )


def test_next_character_probabilities_sum_to_one(model):
    letters = sorted(set("".join(SYLLABLES["bb"]) + " "))
    for prefix in ("", "c", "ció", "asque"):
        encoded_words = (
            code_points(pa.array([prefix + letter]))[0] for letter in letters
        )
        total = sum(
            np.exp(model.characters.along(codes)[len(prefix), 1])
            for codes in encoded_words
        )
        assert total == pytest.approx(1, abs=0.02)


def test_identifies_language_of_held_out_monolingual_texts(spark, model):
    rng = random.Random(2)
    languages = [*SYLLABLES] * 40
    texts = [
        generate_text(rng, rng.choice([5, 50, 2000]), lang).title()
        for lang in languages
    ]
    rows = collect_language_predictions(spark, model, *texts)
    assert [row.languages for row in rows] == [[(lang, 1.0)] for lang in languages]
    assert [row.lang_pred for row in rows] == languages and min(
        row.score for row in rows
    ) > 0.99


def test_reports_language_shares_and_ignores_single_foreign_word(spark, model):
    rng = random.Random(3)
    trilingual_text = f"{generate_text(rng, 200, 'aa')} {generate_text(rng, 500, 'cc')} {generate_text(rng, 300, 'bb')}"
    text_with_foreign_word = f"{generate_text(rng, 100, 'bb')} schungkeit"
    mixed, monolingual = collect_language_predictions(
        spark, model, trilingual_text, text_with_foreign_word
    )
    assert [entry.lang for entry in mixed.languages] == ["cc", "bb", "aa"]
    assert [entry.share for entry in mixed.languages] == pytest.approx(
        [0.5, 0.3, 0.2], abs=0.01
    )
    assert (mixed.lang_pred, mixed.score) == ("cc", pytest.approx(0.5, abs=0.01))
    assert monolingual.languages == [("bb", 1.0)]


def test_texts_without_letters_or_in_unknown_script_score_zero(spark, model):
    *non_alphabetic, unknown_script = collect_language_predictions(
        spark, model, None, "", "12 … \U0001f600", "это другой язык"
    )
    assert [row[-3:] for row in non_alphabetic] == [("und", 0, [])] * 3
    assert unknown_script.lang_pred in SYLLABLES and unknown_script.score == 0


def test_filter_keeps_known_languages_and_preserves_columns(spark, model):
    rows = [
        (1, "ther onan"),
        (1, "ther onan"),
        (2, None),
        (3, "42"),
        (4, "это другой язык"),
    ]
    docs = with_conflicting_columns(make_documents(spark, *rows)).selectExpr(
        "*", "7 AS score"
    )
    assert (
        collect_sorted_rows(filter_known_languages(docs, model))
        == collect_sorted_rows(docs)[:2]
    )
    assert filter_known_languages(make_documents(spark), model).collect() == []


def test_model_trained_without_labels_predicts_undetermined(spark):
    [row] = collect_language_predictions(
        spark, train_language_model(make_documents(spark)), "some words"
    )
    assert row[-3:] == ("und", 0, [])


def test_training_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 1 languages"):
        train_language_model(
            make_documents(spark, (1, "a", "aa"), (2, "b", "bb")), max_languages=1
        )
