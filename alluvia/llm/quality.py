"""Document quality filtering with outlier detection per language and source.

Two fixed rules reject texts that are too short or too repetitive. Each remaining text is
represented by a feature vector of transformed statistics and scored by its Mahalanobis distance
from a robust estimate for its group. Low-quality documents cannot bias that estimate as long as
they are a minority. No step uses Python UDFs.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alluvia.functions.text import null_to_empty
from alluvia.llm.frames import WORD_PATTERN, bind
from alluvia.llm.robust import (
    chi_square_quantile,
    fit_robust_estimates,
    squared_mahalanobis_distance,
)
from alluvia.operators.joins import skew_join
from alluvia.sources.scratch import checkpoint_to_parquet

# Maps each variance-stabilized statistic to its minimum standard deviation. Smaller differences
# say nothing about quality, no matter how homogeneous a group is.
_FEATURES = {
    "ln(word_chars / n_words)": 0.05,
    "asin(sqrt(n_symbols / word_chars))": 0.025,
    "asin(sqrt(n_capitals / word_chars))": 0.05,
    "asin(sqrt(1 - n_letters / word_chars))": 0.04,
    "asin(sqrt(n_dup_lines / n_lines))": 0.15,
    "asin(sqrt(n_repeat_words / n_words))": 0.12,
    "asin(sqrt(n_stutters / n_words))": 0.08,
}
# Word count at which sampling noise accounts for half of a statistic's variance.
_NOISY_WORDS = 30


@dataclass(frozen=True)
class QualityRules:
    min_words: int = 20
    max_repeat_percent: int = 30
    """Maximum percentage of words covered by repeated n-grams of ``repeat_window`` words."""
    repeat_window: int = 8
    groups: Sequence[str] = ("lang", "source")
    """Grouping columns. A group with fewer than ``min_group_rows`` rows falls back to a coarser
    one by dropping the last column, and ultimately to all rows."""
    min_group_rows: int = 50
    support: float = 0.75
    """Fraction of each group assumed to be inliers."""
    false_alarm_rate: float = 1e-5
    """Probability of rejecting a row whose statistics are normally distributed."""


def text_statistics(text: Column | str, repeat_window: int = 8) -> Column:
    """Return a struct of text counts. Words are split on ASCII whitespace; null text has no words.

    The fields are ``n_words``, ``word_chars``, ``n_symbols`` (any of ``#*$%&|<>``), ``n_dup_lines``
    (non-blank lines that duplicate an earlier line), ``n_repeat_words``, ``n_lines`` (non-blank),
    ``n_letters``, ``n_capitals`` and ``n_stutters`` (words equal to the previous word).
    """
    text = null_to_empty(text)

    def compute_counts(tokenized: Column) -> Column:
        words = tokenized["words"]
        lines = tokenized["lines"]
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words, repeat_window),
            "n_lines": F.size(lines),
            "n_letters": F.length(F.regexp_replace(text, r"[^\p{L}\p{M}]+", "")),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_stutters": F.size(
                F.filter(words, lambda word, pos: word == F.get(words, pos - 1))
            ),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
        "lines"
    )
    return bind(F.struct(words, lines), compute_counts)


def _count_repeated_words(words: Column, ngram_size: int) -> Column:
    """Count the words covered by a repeated n-gram. N-grams are compared by their 64-bit hashes."""

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, pos: Column) -> Column:
            prev_hash, next_hash = (
                F.get(sorted_ngrams, pos + offset)["hash"] for offset in (-1, 1)
            )
            return (prev_hash == ngram["hash"]) | (next_hash == ngram["hash"])

        def merge_span(acc: Column, start: Column) -> Column:
            stop = start + ngram_size
            return F.array(acc[0] + stop - F.greatest(start, acc[1]), stop)

        starts = F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])
        return F.aggregate(starts, F.lit([0, 0]).cast("array<int>"), merge_span)[0]

    def count_from_hashes(hashes: Column) -> Column:
        def with_position(ngram_hash: Column, pos: Column) -> Column:
            return F.struct(ngram_hash.alias("hash"), pos.alias("start"))

        ngrams = F.transform(hashes, with_position)
        all_distinct = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(all_distinct, 0).otherwise(
            bind(F.sort_array(ngrams), count_covered_words)
        )

    starts = F.sequence(F.lit(0), F.size(words) - ngram_size)
    hashes = F.transform(
        starts, lambda pos: F.xxhash64(*(words[pos + i] for i in range(ngram_size)))
    )
    return F.when(
        F.size(words) > ngram_size, bind(hashes, count_from_hashes)
    ).otherwise(0)


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, :func:`text_statistics`, ``base_failed``, ``kept`` and ``distance``.

    Rows that fail a fixed rule, including all rows without words, get a null distance and are
    excluded from the estimates. Null is treated as a regular language or source, and duplicate
    rows are each counted. If the whole dataset has too few rows for an estimate, only the fixed
    rules apply. Other columns are ignored, and empty input produces empty output.
    """
    scopes = {
        f"scope{depth}": _scope_hash(rules.groups[:depth])
        for depth in range(len(rules.groups), -1, -1)
    }
    stats = docs.select(
        F.col(id_column).alias("doc"),
        F.inline(F.array(text_statistics(text_column, rules.repeat_window))),
        *(scope.alias(name) for name, scope in scopes.items()),
    )
    too_short = F.col("n_words") < max(rules.min_words, 1)
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    stats = checkpoint_to_parquet(
        stats.withColumn("base_failed", too_short | too_repetitive)
    )

    passed = ~F.col("base_failed")
    features = stats.withColumn(
        "vector", F.when(passed, F.array(*map(F.expr, _FEATURES)))
    )
    group_vectors = features.filter(passed).select(
        F.explode(F.array(*scopes)).alias("group"), "vector"
    )
    reference_scopes = checkpoint_to_parquet(
        _resolve_reference_scopes(
            features.filter(passed), list(scopes), rules.min_group_rows
        )
    )
    group_vectors = skew_join(
        group_vectors,
        checkpoint_to_parquet(reference_scopes.select("group").distinct()),
        "group",
        "left_semi",
    )
    estimates = fit_robust_estimates(
        group_vectors, list(_FEATURES.values()), support=rules.support
    )

    reliability = F.col("n_words") / (F.col("n_words") + _NOISY_WORDS)
    max_distance = (
        chi_square_quantile(1 - rules.false_alarm_rate, len(_FEATURES)) ** 0.5
    )
    return (
        skew_join(
            features,
            checkpoint_to_parquet(reference_scopes.join(estimates, "group")),
            next(iter(scopes)),
            "left",
        )
        .withColumn(
            "distance",
            F.sqrt(F.abs(squared_mahalanobis_distance(len(_FEATURES))) * reliability),
        )
        .select(
            F.col("doc").alias(id_column),
            *(name for name in stats.columns[1:] if name not in scopes),
            (passed & F.coalesce(F.col("distance") <= max_distance, F.lit(True))).alias(
                "kept"
            ),
            "distance",
        )
    )


def _scope_hash(columns: Sequence[str]) -> Column:
    """Hash the columns into a group id. Null flags are included because xxhash64 skips nulls."""
    return F.xxhash64(F.lit(len(columns)), *columns, *map(F.isnull, columns))


def _resolve_reference_scopes(
    df: DataFrame, scopes: list[str], min_rows: int
) -> DataFrame:
    """Map each finest-grained scope to a ``group``: the first of ``scopes`` with enough rows."""
    leaf_counts = scope_counts = checkpoint_to_parquet(df.groupBy(*scopes).count())
    for scope in scopes:
        totals = leaf_counts.groupBy(scope).agg(F.sum("count").alias(f"in_{scope}"))
        scope_counts = skew_join(scope_counts, totals, scope)
    group = F.coalesce(
        *(F.when(F.col(f"in_{name}") >= min_rows, F.col(name)) for name in scopes)
    )
    return scope_counts.select(scopes[0], group.alias("group")).dropna()
