"""Predefined reports over a directory of corpus tables, each stored as ``<name>.parquet``.

``documents`` has doc_id, text, lang, source and n_chars; ``labels`` has doc_id and toxic;
``benchmark`` has item_id and text.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alluvia.functions.text import null_to_empty
from alluvia.llm.decontamination import compute_benchmark_overlap
from alluvia.llm.frames import word_count
from alluvia.llm.jaccard import JaccardJoin
from alluvia.llm.language import identify_languages, train_language_model
from alluvia.llm.lines import remove_repeated_lines
from alluvia.llm.mixing import Mixture, assign_cyclic_weights
from alluvia.llm.quality import evaluate_quality
from alluvia.llm.sharding import assign_shards
from alluvia.llm.toxicity import train_toxicity_model, score_toxicity
from alluvia.sources.scratch import checkpoint_to_parquet

NUM_SHARDS = 24
SHARD_DIMENSIONS = ("lang", "source", "n_chars")
TOXICITY_THRESHOLD = 0.7


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def build_standard_mixture(docs: DataFrame, size: Column | str) -> Mixture:
    """Build a mixture with cyclic source weights 5, 2, 1, a 150% budget and at most two epochs."""
    return Mixture(
        docs, assign_cyclic_weights(docs, (5, 2, 1)), size, budgets=[1.5], max_epochs=2
    )


def _in_fold(fold: int, num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingle sets have a Jaccard similarity of at least 0.85."""
    return JaccardJoin(
        table(spark, sf_dir, "documents"), width=4, threshold=0.85
    ).classes()


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the boilerplate lines removed from each document and hash the remaining text."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs).select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(null_to_empty("text"), 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for toxicity, with a third of the labels held out."""
    docs = table(spark, sf_dir, "documents")
    held_out = _in_fold(1, 3)
    model = train_toxicity_model(docs, table(spark, sf_dir, "labels").filter(~held_out))
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to equal-sized shards, clustered by language, source and length."""
    text = null_to_empty("text")
    doc_metadata = table(spark, sf_dir, "documents").select(
        "doc_id",
        *SHARD_DIMENSIONS,
        (F.octet_length(text).cast("long") + 8).alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    return assign_shards(
        checkpoint_to_parquet(doc_metadata), SHARD_DIMENSIONS, NUM_SHARDS
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's languages, with a quarter of the labels held out."""
    docs = table(spark, sf_dir, "documents")
    held_out = _in_fold(2, 4)
    languages_json = F.to_json("languages").alias("languages")
    return identify_languages(
        docs, train_language_model(docs.filter(~held_out))
    ).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", languages_json)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many words each document contributes to the standard mixture."""
    docs = table(spark, sf_dir, "documents")
    doc_sizes = checkpoint_to_parquet(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    assigned = build_standard_mixture(doc_sizes, "size").assign(doc_sizes)
    return assigned.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarize the matching items."""
    overlap = compute_benchmark_overlap(
        table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate each document's quality against the baseline for its language and source."""
    scored = evaluate_quality(table(spark, sf_dir, "documents"))
    return scored.drop("n_lines", "n_letters", "n_capitals", "n_stutters")
