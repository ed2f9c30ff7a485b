"""Test corpus reports on the sample tables against reference SQL or held-out labels."""

import duckdb
import pytest

from alluvia.llm import queries, queries_sql
from tests.compare import collect_sorted_rows


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.similar_documents, queries_sql.SIMILAR_DOCUMENTS),
        (queries.repeated_lines, queries_sql.REPEATED_LINES),
        (queries.benchmark_contamination, queries_sql.BENCHMARK_CONTAMINATION),
        (queries.document_quality, queries_sql.TEXT_STATISTICS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_report_matches_reference_sql(spark, small_shop, query, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{small_shop}/{name}.parquet'"
            )
        expected = connection.sql(sql)
        actual = query(spark, small_shop).select(expected.columns)
        assert collect_sorted_rows(actual) == sorted(expected.fetchall())


def test_language_accuracy_on_held_out_documents(spark, small_shop):
    predictions_df = queries.document_languages(spark, small_shop).filter("held_out")
    rows = predictions_df.join(
        queries.table(spark, small_shop, "documents"), "doc_id"
    ).collect()
    assert sum(row.lang_pred == row.lang for row in rows) >= 0.98 * len(rows) > 0


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(
    spark, small_shop
):
    predictions_df = queries.toxicity_scores(spark, small_shop).filter("held_out")
    labeled_df = predictions_df.join(
        queries.table(spark, small_shop, "labels"), "doc_id"
    )
    positive_rates = dict(labeled_df.groupBy("toxic").avg("predicted").collect())
    assert positive_rates[1] >= 0.8 and positive_rates[0] <= 0.02
