"""Test the prefix-tree Jaccard join against a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from alluvia.llm.jaccard import JaccardJoin
from alluvia.llm.prefix_tree import PrefixTree, ProbeSets
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    ascii_lowercase,
    generate_words,
    generate_text,
    with_conflicting_columns,
    split_into_words,
)

ITEMS = st.sampled_from([0, 1, 2, 3, 63, 64, 65, 127, 128])
BLOCK = st.lists(st.sets(ITEMS), min_size=1, max_size=9)


@settings(deadline=None)
@given(BLOCK, BLOCK, st.sampled_from([Fraction(1, 3), Fraction(3, 5), Fraction(1)]))
def test_prefix_tree_matches_brute_force(indexed_sets, probe_sets, threshold):
    def make_block(sets):
        sizes = np.array([max(len(items), 1) for items in sets])
        return [np.array(sorted(items), int) for items in sets], sizes

    matches = PrefixTree(*make_block(indexed_sets)).matches(
        ProbeSets(*make_block(probe_sets), 129), threshold
    )
    actual = [
        (leaf, *hit)
        for leaf, probe_ids, overlaps in matches
        for hit in zip(probe_ids, overlaps)
    ]
    assert sorted(actual) == [
        (leaf, probe_id, len(indexed_set & probe_set))
        for leaf, indexed_set in enumerate(indexed_sets)
        for probe_id, probe_set in enumerate(probe_sets)
        if indexed_set
        and len(indexed_set & probe_set) >= threshold * len(indexed_set | probe_set)
    ]


def reference_shingles(text: str | None, width: int) -> frozenset:
    words = split_into_words(ascii_lowercase(text))
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return frozenset(tuple(words[start : start + width]) for start in starts)


def make_near_duplicate_corpus() -> list[tuple]:
    """Build rows with edit chains, a large cluster, duplicates, a shared passage and repeated edge cases."""
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE", "one two", "two one"]
    passage = generate_text(rng, 60)
    for length, num_variants, is_chain in (
        (90, 70, False),
        (120, 25, True),
        (12, 10, False),
    ):
        base = generate_words(rng, length)
        for _ in range(num_variants):
            edited = base if is_chain else list(base)
            for _ in range(rng.randrange(3)):
                edited[rng.randrange(length)] = generate_text(rng, rng.randrange(3))
            texts.append(" ".join(edited))
    texts += [f"{generate_text(rng, rng.randrange(40))} {passage}" for _ in range(40)]
    texts += [generate_text(rng, rng.randrange(200)) for _ in range(20)]
    long_text = generate_text(rng, 30_000)
    texts += [long_text, f"{long_text} {generate_text(rng, 500)}"]
    return list(zip(rng.sample(range(-99, 999), len(texts)), texts))


@pytest.mark.parametrize("width, percent, block_sets", [(4, 85, 1024), (5, 80, 7)])
def test_edges_components_and_pairs_match_brute_force(
    spark, width, percent, block_sets
):
    rows = make_near_duplicate_corpus()
    sets = {doc_id: reference_shingles(text, width) for doc_id, text in rows}
    edges = {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a, b in combinations(sorted(sets), 2)
        if sets[a] & sets[b]
        and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    }
    component = {doc_id: doc_id for doc_id in sets}
    while unmerged_edges := [(a, b) for a, b in edges if component[a] != component[b]]:
        for a, b in unmerged_edges:
            component[a] = component[b] = min(component[a], component[b])
    canonical_ids = {
        doc_id: min(d for d in sets if d == doc_id or sets[d] == sets[doc_id] != set())
        for doc_id in sets
    }

    docs = make_documents(spark, *rows)
    join = JaccardJoin(
        docs, width=width, threshold=percent / 100, block_sets=block_sets
    )
    assert collect_sorted_rows(join.classes()) == [
        (
            doc_id,
            len(sets[doc_id]),
            component[doc_id],
            sum(doc_id in edge for edge in edges),
        )
        for doc_id in sorted(sets)
    ]
    assert collect_sorted_rows(join.members()) == [
        (doc_id, len(sets[doc_id]), canonical_ids[doc_id]) for doc_id in sorted(sets)
    ]
    expected = [
        (a, b, similarity)
        for (a, b), similarity in edges.items()
        if (canonical_ids[a], canonical_ids[b]) == (a, b)
    ]
    assert collect_sorted_rows(join.pairs()) == expected and len(expected) > 100
    deduplicated_df = join.deduplicated().select("doc_id")
    assert collect_sorted_rows(deduplicated_df) == [
        (doc_id,) for doc_id in sorted(set(component.values()))
    ]


def test_pruning_preserves_pairs_near_threshold_across_set_sizes(spark):
    rng = random.Random(2)
    samples = (
        frozenset(rng.sample("abcdefghijklmn", rng.randint(1, 12))) for _ in range(400)
    )
    sets = [
        items | {f"own{n}"} if n % 3 else items
        for n, items in enumerate(dict.fromkeys(samples))
    ]
    docs = make_documents(spark, *enumerate(map(" ".join, sets)))
    pairs = JaccardJoin(docs, width=1, threshold=0.7, block_sets=40).pairs()
    assert collect_sorted_rows(pairs.drop("similarity")) == [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if 10 * len(sets[a] & sets[b]) >= 7 * len(sets[a] | sets[b])
    ]


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    rows = [
        (1, "a b c d e"),
        (1, "a b c d e"),
        (2, "A B C D"),  # Exactly at the threshold.
        (3, "a b c x"),
        (4, None),
        (5, None),
        (6, "p"),
        (6, "q"),
        (7, "q"),
        (None, "a b c d e"),
    ]
    docs = with_conflicting_columns(make_documents(spark, *rows))
    deduplicated_df = JaccardJoin(docs, width=1).deduplicated()
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_sorted_rows(deduplicated_df) == [
        collect_sorted_rows(docs)[i] for i in (0, 1, 4, 5, 6, 8)
    ]


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin(make_documents(spark)).classes().collect() == []
