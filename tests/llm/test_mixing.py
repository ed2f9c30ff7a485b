"""Test hash-threshold sampling against a reference water-filling allocation and a full sort."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from alluvia.llm.mixing import Mixture, assign_cyclic_weights
from tests.build import get_executed_plan, make_df
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)

DOC_SIZES_SCHEMA = "doc_id long, source string, tokens long"
WEIGHTS_SCHEMA = "source string, weight double"


def reference_targets(
    sizes: Counter, weights: dict, budget: float, epochs: int
) -> dict:
    targets = dict.fromkeys(sizes, 0)
    remaining_tokens = budget * sizes.total()
    active_weights = dict(weights)
    while active_weights:
        tokens_per_weight = remaining_tokens / sum(active_weights.values())
        capped_sources = [
            source
            for source in active_weights
            if tokens_per_weight * active_weights[source] > epochs * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: tokens_per_weight * weight
                for source, weight in active_weights.items()
            }
        for source in capped_sources:
            targets[source] = epochs * sizes[source]
            remaining_tokens -= targets[source]
            del active_weights[source]
    return targets


def test_samples_match_sorted_selection_and_are_nested_across_budgets(spark):
    rng = random.Random(1)
    sources = (
        ["hot"] * 4000 + ["b"] * 900 + ["c"] * 300 + [None] * 40 + ["unweighed"] * 30
    )
    rows = [
        (doc_id, source, rng.choice([None, 0, 1, 7, 90]))
        for doc_id, source in enumerate(sources)
    ]
    rows += [(-1, "wordless", 0)]
    weights = {"hot": 1.0, "b": 2.0, "c": 0.5, None: 5.0, "wordless": 3.0}
    docs = make_df(spark, DOC_SIZES_SCHEMA, *rows)
    budgets = (0.1, 0.7, 1.5, 4.0)
    mixture = Mixture(
        docs,
        make_df(spark, WEIGHTS_SCHEMA, *weights.items()),
        "tokens",
        budgets=budgets,
        max_epochs=2,
    )
    sizes = Counter()
    for _, source, tokens in rows:
        sizes[source] += tokens or 0

    previous_copies = Counter()
    for budget in budgets:
        targets = reference_targets(sizes, weights, budget, epochs=2)
        sampling_hash = F.shiftrightunsigned(F.xxhash64(F.lit(0), "doc_id"), 4)
        assigned = mixture.assign(docs, budget).orderBy(sampling_hash).collect()
        for source, target in targets.items():
            source_rows = [row for row in assigned if row.source == source]
            assert (source_rows[0].source_size, source_rows[0].target) == (
                sizes[source],
                pytest.approx(target),
            )
            assert (
                abs(sum((row.tokens or 0) * row.copies for row in source_rows) - target)
                <= 45.5
            )
            copies = [row.copies for row in source_rows]
            assert (
                copies == sorted(copies, reverse=True) and copies[0] - copies[-1] <= 1
            )
        assert all(previous_copies[row.doc_id] <= row.copies <= 2 for row in assigned)
        previous_copies = {row.doc_id: row.copies for row in assigned}


def test_mixture_upsamples_rows_without_sort_shuffle_or_python_udfs(spark):
    rows = [(1, "a", 10), (1, "a", 10), (None, "a", 10), (2, "b", 100), (3, "b", 100)]
    docs = with_conflicting_columns(make_df(spark, DOC_SIZES_SCHEMA, *rows))
    weights = make_df(
        spark, WEIGHTS_SCHEMA, ("a", 1.0), ("b", 1.0), ("a", 2.0), ("absent", 9.0)
    )
    mixed_df = Mixture(docs, weights, "tokens", budgets=[0.7], max_epochs=2).take(docs)
    assert Counter(row.source for row in mixed_df.collect()) == {"a": 6, "b": 1}
    assert mixed_df.dtypes == docs.dtypes
    assert_conflicting_columns_preserved(mixed_df)
    assert not any(
        operator in get_executed_plan(mixed_df)
        for operator in ("Sort", "Python", "hashpartitioning")
    )


def test_cyclic_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    sources = ["b", None, "B", "é", "a10", "a2", "b"]
    weights = assign_cyclic_weights(
        make_df(spark, DOC_SIZES_SCHEMA, *((0, source) for source in sources)),
        (5, 2, 1),
    )
    assert dict(weights.collect()) == {
        "B": 5,
        "a10": 2,
        "a2": 1,
        "b": 5,
        "é": 2,
        None: 1,
    }


def test_empty_input_returns_no_rows(spark):
    docs = make_df(spark, DOC_SIZES_SCHEMA)
    assert (
        Mixture(docs, assign_cyclic_weights(docs, [1]), "tokens").assign(docs).collect()
        == []
    )
