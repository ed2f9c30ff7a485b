"""Test line deduplication against a brute-force count of documents per line."""

import random
from collections import defaultdict

import pytest

from alluvia.llm.lines import LineIndex, LineDedupConfig, remove_repeated_lines
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents,
    ascii_lowercase,
    generate_text,
    with_conflicting_columns,
)

FOOTER = "All rights reserved, É"


def expected_stripped_rows(rows: list[tuple]) -> list[tuple]:
    def normalize(line: str) -> str:
        return ascii_lowercase(line.strip(" \t\n\v\f\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)] |= {doc_id} - {None}

    def should_drop(doc_id: int | None, line: str) -> bool:
        doc_ids = doc_ids_by_line[normalize(line)]
        return (
            doc_id is not None
            and len(normalize(line)) >= 20
            and len(doc_ids) >= 3
            and doc_id != max(doc_ids)
        )

    result = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [line for line in lines if not should_drop(doc_id, line)]
        result.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return sorted(result, key=repr)


def collect_results(df) -> list[tuple]:
    return sorted(
        collect_sorted_rows(df.select("doc_id", "text", "n_lines", "n_dropped")),
        key=repr,
    )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(1)
    common_lines = [
        FOOTER,
        f"\t{FOOTER.upper()} \r",
        FOOTER.lower(),
        "é" * 19,
        "é" * 20,
        "",
    ]
    lines = common_lines * 6 + [generate_text(rng, 8) for _ in range(80)]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 6))) for _ in range(60)]
    return list(
        enumerate([*texts, "\n".join([FOOTER] * 20_000), *EDGE_CASE_TEXTS * 3, FOOTER])
    )


def test_remove_repeated_lines_matches_brute_force(spark, rows):
    rows = [
        *rows,
        *rows[:5],
        (6, f"{FOOTER}\nanother text under one id"),
        (None, FOOTER),
    ]
    result = remove_repeated_lines(
        with_conflicting_columns(make_documents(spark, *rows))
    )
    assert collect_results(result) == expected_stripped_rows(rows)
    assert_conflicting_columns_preserved(result)


def test_index_compacts_interleaved_batches_by_level(spark, tmp_path, rows):
    def open_index() -> LineIndex:
        return LineIndex(spark, str(tmp_path), fanout=2, buckets=2)

    levels = []
    for batch_id in (0, 1, 1, 2, 3, 4):
        open_index().add(make_documents(spark, *rows[batch_id::5]), batch_id)
        levels.append([run.level for run in open_index().runs()])
    assert levels == [[0], [1], [1], [1, 0], [2], [2, 0]]
    assert collect_results(
        open_index().strip(make_documents(spark, *rows))
    ) == expected_stripped_rows(rows)
    with pytest.raises(ValueError, match="another rule"):
        LineIndex(spark, str(tmp_path), LineDedupConfig(min_documents=2))


def test_new_run_omits_lines_resolved_by_earlier_runs(spark, tmp_path):
    index = LineIndex(spark, str(tmp_path), buckets=2)
    (
        tmp_path / "level-0-batches-0-0-write-1"
    ).mkdir()  # Simulate a directory left by a failed write.
    index.add(make_documents(spark, *((doc_id, FOOTER) for doc_id in (7, 8, 9))), 0)
    index.add(make_documents(spark, (1, f"{FOOTER}\na line that nobody had before")), 1)
    latest_run_df = spark.read.parquet(str(tmp_path / index.runs()[-1].name))
    assert collect_sorted_rows(latest_run_df.drop("key")) == [(1, 1)]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(make_documents(spark)).collect() == []
