"""Five-stage pipeline that converts raw documents into training shards.

Each stage takes the Spark session, the previous stage's output, and the directory containing the
corpus tables. Each result is written to the shared checkpoint directory and read back, so losing
an executor requires recomputing at most part of one stage.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from alluvia.llm.decontamination import decontaminate
from alluvia.llm.frames import word_count
from alluvia.llm.jaccard import JaccardJoin
from alluvia.llm.language import filter_known_languages, train_language_model
from alluvia.llm.queries import (
    SHARD_DIMENSIONS,
    NUM_SHARDS,
    build_standard_mixture,
    table,
)
from alluvia.llm.sharding import assign_shards, write_shards
from alluvia.session import build_session
from alluvia.sources.scratch import checkpoint_to_parquet


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no labeled corpus language."""
    return filter_known_languages(docs, train_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 0.8 Jaccard similarity on 5-word shingles, keeping each group's lowest ID."""
    return JaccardJoin(docs, width=5, threshold=0.8).deduplicated()


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps with the benchmark."""
    return decontaminate(docs, table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights; a document sampled twice produces two rows."""
    return build_standard_mixture(docs, word_count("text")).take(docs)


def cut_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a unique (shard, slot) pair to every row, including duplicates."""
    return assign_shards(docs, SHARD_DIMENSIONS, NUM_SHARDS)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_text),
    ("mixing", mix_sources),
    ("sharding", cut_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input yields no rows."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the shards")
    arguments = parser.parse_args()
    write_shards(
        run(build_session("corpus pipeline"), arguments.corpus), arguments.output
    )
