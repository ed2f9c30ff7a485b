"""Test winnowing-based decontamination against a brute-force n-gram search."""

import random
import re
from itertools import groupby

import pytest

from alluvia.llm.decontamination import compute_benchmark_overlap, decontaminate
from tests.build import make_df
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    ascii_lowercase,
    generate_text,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def overlap(text: str | None, items: list[tuple], window: int) -> tuple:
    def tokenize(value: str | None) -> tuple:
        return tuple(
            re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lowercase(value))
        )

    words, matched_positions, matched_ids = tokenize(text), set(), set()
    for item_id, item_words in (
        (item_id, tokenize(item_text))
        for item_id, item_text in items
        if tokenize(item_text)
    ):
        width = min(len(item_words), window)
        windows = {
            item_words[i : i + width] for i in range(len(item_words) - width + 1)
        }
        for i in (i for i in range(len(words)) if words[i : i + width] in windows):
            matched_positions |= set(range(i, i + width))
            matched_ids |= {item_id} - {None}
    runs = (
        list(run)
        for is_match, run in groupby(range(len(words)), matched_positions.__contains__)
        if is_match
    )
    spans = [(run[0], run[-1] + 1) for run in runs]
    return (
        len(words),
        len(matched_positions),
        spans,
        sorted(matched_ids),
        bool(matched_positions) and 20 * len(matched_positions) >= len(words),
    )


@pytest.mark.parametrize("window, gram", [(13, 8), (6, 1)])
def test_benchmark_overlap_matches_brute_force(spark, window, gram):
    rng = random.Random(1)
    item_texts = [generate_text(rng, count) for count in (2, 5, 12, 13, 14, 30, 60, 60)]
    item_texts += [
        "la " * 20,
        " ".join(rng.choices("ab", k=40)),
        item_texts[-1],
        "İx",
        "...",
        None,
    ]
    items = [
        *enumerate(item_texts, 5),
        (None, generate_text(rng, 15)),
        (5, item_texts[0]),
    ]

    def sample_excerpt() -> str:
        words = (rng.choice(items)[1] or "").split()
        start = rng.choice([0, rng.randint(0, len(words))])
        words = words[start : start + rng.randint(5, 25)]
        return rng.choice([" ", ", ", "-\n"]).join(words).upper()

    texts = [
        f"{sample_excerpt()} {generate_text(rng, rng.choice([0, 3, 400]))} {sample_excerpt()}"
        for _ in range(150)
    ]
    texts += [*EDGE_CASE_TEXTS, "la " * 3000, " ".join(rng.choices("ab", k=5000))]
    rows = [*enumerate(texts), (0, texts[0]), (1, texts[2]), (None, texts[3])]
    overlap_df = compute_benchmark_overlap(
        make_documents(spark, *rows),
        make_df(spark, ITEMS_SCHEMA, *items),
        window=window,
        gram=gram,
    )
    actual = [
        (*row[:3], list(map(tuple, row.spans)), *row[4:])
        for row in overlap_df.collect()
    ]
    expected = [(doc_id, *overlap(text, items, window)) for doc_id, text in rows]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    rows = [
        (1, "secret " + "w " * 19),
        (2, "secret " + "w " * 20),
        (3, None),
        (None, "secret"),
    ]
    docs = with_conflicting_columns(make_documents(spark, *rows, rows[1]))
    clean_df = decontaminate(docs, make_df(spark, ITEMS_SCHEMA, (1, "Secret!")))
    assert (
        clean_df.dtypes == docs.dtypes
        and collect_sorted_rows(clean_df) == collect_sorted_rows(docs)[2:]
    )


def test_handles_empty_documents_or_benchmark(spark):
    overlap_df = compute_benchmark_overlap(
        make_documents(spark, (1, "two words")), make_df(spark, ITEMS_SCHEMA)
    )
    assert collect_sorted_rows(overlap_df) == [(1, 2, 0, [], [], False)]
    assert (
        compute_benchmark_overlap(
            make_documents(spark), make_df(spark, ITEMS_SCHEMA, (1, "one"))
        ).collect()
        == []
    )
