"""Test the pipeline end to end on a corpus that exercises every stage."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.build import make_df
from tests.llm.corpus import make_documents, generate_text, with_conflicting_columns


@pytest.mark.parametrize("is_empty", [False, True])
def test_shards_contain_all_and_only_clean_documents(spark, tmp_path, is_empty):
    rng = random.Random(1)
    clean_rows = [
        (doc_id, generate_text(rng, 100, lang), lang, source)
        for doc_id, (lang, source) in enumerate([("aa", "books"), ("bb", None)] * 20)
    ]
    question = generate_text(rng, 30)
    rejected_rows = [
        (100, None, "aa", "books"),
        (101, "123 456", None, None),
        (102, clean_rows[0][1].upper(), "aa", "books"),
        (103, f"{clean_rows[1][1]} as que", "bb", "books"),
        (104, f"{generate_text(rng, 100)} {question}", "aa", "books"),
        clean_rows[2],
    ]
    docs = make_documents(spark, *([] if is_empty else clean_rows + rejected_rows))
    docs = with_conflicting_columns(docs.withColumn("n_chars", F.length("text")))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    benchmark = make_df(spark, "item_id long, text string", (1, question))
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))

    shards = corpus_pipeline.run(spark, str(tmp_path))
    assert shards.columns == [*docs.columns, "curve_index", "shard", "slot"]
    rows = shards.collect()
    # With 5:2 source weights and a 150% budget, books are sampled twice and the other documents once.
    expected = {} if is_empty else {row: 2 if row[3] else 1 for row in clean_rows}
    assert Counter(row[:4] for row in rows) == expected
    assert len({(row.shard, row.slot) for row in rows}) == len(rows)
