"""Test text statistics against a Python reference, and robust estimates on injected outliers."""

import random
from collections import Counter

import numpy as np
import pytest

from alluvia.llm.quality import evaluate_quality, text_statistics
from alluvia.llm.robust import chi_square_quantile, fit_robust_estimates
from tests.build import get_executed_plan, make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_words,
    with_conflicting_columns,
    split_into_words,
)


def statistics_by_hand(text: str | None) -> tuple:
    words = split_into_words(text)
    lines = [line for line in (text or "").split("\n") if split_into_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(8)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_statistics_match_python_reference(spark):
    rng = random.Random(1)
    parts = ["a ", "a ", "a ", "b\n", "#<\t", " \n"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(90))) for _ in range(100)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        "ab c d e f g h i a bc d e f g h i",
        "a b " * 50_000,
    ]
    actual = (
        make_documents(spark, *enumerate(texts))
        .select("doc_id", text_statistics("text"))
        .collect()
    )
    assert [counts[:5] for _, counts in sorted(actual)] == list(
        map(statistics_by_hand, texts)
    )


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.975, 2) == pytest.approx(7.378, abs=1e-3)
    assert chi_square_quantile(0.5, 7) == pytest.approx(6.346, abs=1e-3)


def test_estimates_are_robust_to_twenty_percent_outliers(spark):
    rng = np.random.default_rng(1)
    covariance = np.array([[1, 0.8, 0], [0.8, 1, 0], [0, 0, 4]])
    inliers = rng.multivariate_normal([1, 2, 3], covariance, 4000)
    vectors = np.vstack([inliers, rng.normal([5, -3, 3], 0.3, (1000, 3))]).tolist()
    rows = [("spoilt", vector) for vector in vectors] + [("flat", [7.0, 0.0, 0.0])] * 9
    groups = make_df(spark, "group string, vector array<double>", *rows)
    estimates = fit_robust_estimates(groups, floors=[0.01] * 3)

    constant, contaminated = sorted(estimates.collect())
    estimated_covariance = np.linalg.inv(np.reshape(contaminated.precision, (3, 3)))
    assert contaminated.centre == pytest.approx([1, 2, 3], abs=0.1)
    assert estimated_covariance / estimated_covariance[0, 0] == pytest.approx(
        covariance, abs=0.25
    )
    assert contaminated.log_determinant == pytest.approx(
        np.log(np.linalg.det(estimated_covariance))
    )
    assert (constant.centre, constant.precision[0]) == (
        pytest.approx([7, 0, 0]),
        pytest.approx(1e4),
    )


def test_quality_is_evaluated_per_group(spark):
    rng = random.Random(1)
    styles = {
        "plain": " ".join,
        "table": " | ".join,
        "shouting": lambda words: "!! ".join(words).upper(),
        "stutter": lambda words: " ".join(word for word in words for _ in range(5)),
        "short": lambda words: " ".join(words[:19]),
        "looping": lambda words: " ".join(words * 2),
    }
    # (document count, style, language, source, expected base_failed, expected kept)
    cases = [
        (150, "plain", "aa", "web", False, True),
        (8, "table", "aa", "web", False, False),
        (8, "shouting", "aa", "web", False, False),
        (8, "stutter", "aa", "web", False, False),
        (3, "short", "aa", "web", True, False),
        (3, "looping", "aa", "web", True, False),
        (60, "table", None, "data", False, True),
        (4, "plain", None, "data", False, False),
        (2, "plain", "aa", None, False, True),
        (3, "shouting", "aa", None, False, False),
    ]
    rows = [
        (
            case_id,
            styles[style](generate_words(rng, rng.randint(40, 300))),
            lang,
            source,
        )
        for case_id, (count, style, lang, source, *_) in enumerate(cases)
        for _ in range(count)
    ]
    docs = with_conflicting_columns(
        make_documents(spark, *rows, *((None, text) for text in EDGE_CASE_TEXTS))
    )
    quality_df = evaluate_quality(docs)
    expected = {(case_id, *case[-2:]): case[0] for case_id, case in enumerate(cases)}
    actual = Counter(
        (row.doc_id, row.base_failed, row.kept) for row in quality_df.collect()
    )
    assert actual == expected | {(None, True, False): len(EDGE_CASE_TEXTS)}
    assert "Python" not in get_executed_plan(quality_df)


@pytest.mark.parametrize("count", [0, 1])
def test_falls_back_to_fixed_rules_with_too_few_rows(spark, count):
    text = " ".join(map(str, range(20)))
    quality_df = evaluate_quality(make_documents(spark, *[(1, text)] * count))
    assert [(row.kept, row.distance) for row in quality_df.collect()] == [
        (True, None)
    ] * count
