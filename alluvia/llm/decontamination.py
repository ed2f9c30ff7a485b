"""Detect benchmark contamination in training documents using winnowing.

In each window of words, the k-gram with the minimum hash is selected as a fingerprint (Schleimer et
al., "Winnowing: Local Algorithms for Document Fingerprinting", 2003). A window shared by a document
and a benchmark item has the same fingerprint in both, so a join on fingerprints has no false
negatives. Each fingerprint stores its surrounding words, which are used to extend a match in both
directions until the texts differ.

Texts are never shuffled, and the benchmark can be any size: only a fixed-size bitmap is broadcast,
and it is used solely to drop fingerprints that cannot match before the join.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alluvia.llm.frames import pack_row, digest, unpack_row
from alluvia.llm.words import (
    NOT_ALPHANUMERIC,
    map_chunks,
    ngram_hashes,
    to_list_array,
    group_offsets,
    concat_ranges,
    split_words,
)
from alluvia.operators.joins import bloom_anti_join, skew_join, bloom_semi_join
from alluvia.sources.scratch import checkpoint_to_parquet

_FILTER_WORDS = 1 << 20
_FINGERPRINT_SCHEMA = (
    "n_words long, "
    "prints array<struct<print: long, place: long, width: long, before: array<long>, "
    "after: array<long>>>"
)


def compute_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 13,
    gram: int = 8,
    min_percent: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Compute the overlap of each row of ``docs`` with the benchmark items (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased, and are
    compared by 64-bit hash. A word matches if it is part of ``window`` consecutive words shared
    with an item, or of a complete occurrence of a shorter item. ``gram`` is the number of words per
    fingerprint; it affects performance but not the result.

    For each row, returns the id, ``n_words``, ``n_hit``, the ``spans`` of matched words (zero-based
    ``start``, exclusive ``stop``), the sorted distinct ``item_ids``, and ``contaminated``, which is
    true if at least one word and at least ``min_percent`` percent of all words match.

    Null text on either side is treated as empty. Items with a null id still match but are omitted
    from ``item_ids``. Results depend only on the text, so duplicate rows and rows with a null id
    each get a result. Other columns are ignored. Empty ``docs`` produces no rows, and an empty
    benchmark matches nothing.
    """
    texts_df = docs.select(
        F.col(id_column).alias("doc"), F.col(text_column).alias("text")
    )
    overlap_df = _compute_overlap(texts_df, benchmark, window, gram, min_percent)
    return overlap_df.drop("key").withColumnRenamed("doc", id_column)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 13,
    gram: int = 8,
    min_percent: int = 5,
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows of ``docs`` that :func:`compute_benchmark_overlap` flags as contaminated."""
    texts_df = docs.select(F.col(text_column).alias("text"))
    overlap_df = _compute_overlap(texts_df, benchmark, window, gram, min_percent)
    contaminated_df = checkpoint_to_parquet(
        overlap_df.filter("contaminated").select("key").distinct()
    )
    packed_df = pack_row(docs, key=digest(text_column))
    false_positives_df = skew_join(
        bloom_semi_join(packed_df, contaminated_df, "key"),
        contaminated_df,
        "key",
        "left_anti",
    )
    return unpack_row(bloom_anti_join(packed_df, contaminated_df, "key")).union(
        unpack_row(false_positives_df)
    )


def _compute_overlap(
    texts_df: DataFrame, benchmark: DataFrame, window: int, gram: int, min_percent: int
) -> DataFrame:
    if min(window, gram) < 1:
        raise ValueError("window and gram must be positive")
    gram = min(gram, window)
    item_fingerprints = checkpoint_to_parquet(
        _fingerprint_benchmark_items(benchmark, window, gram)
    )
    doc_fingerprints = checkpoint_to_parquet(
        _fingerprint_documents(texts_df, item_fingerprints, window, gram)
    )

    lookup_df = item_fingerprints.select(
        "item_id", "print", "width", "needed", F.struct("before", "after").alias("item")
    )
    start = F.col("place") - _match_extension_length("before")
    stop = F.col("place") + F.col("width") + _match_extension_length("after")
    word_positions = F.transform(
        "spans", lambda span: F.sequence(span["start"], span["stop"] - 1)
    )
    matches_df = (
        skew_join(
            doc_fingerprints.select("key", F.inline("prints")).distinct(),
            lookup_df,
            ["print", "width"],
        )
        .filter(stop - start >= F.col("needed"))
        .groupBy("key")
        .agg(
            F.collect_set(F.struct(start.alias("start"), stop.alias("stop"))).alias(
                "spans"
            ),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
        .select(
            "key",
            "item_ids",
            F.sort_array(F.array_distinct(F.flatten(word_positions))).alias("hit"),
        )
        .withColumn("following", F.transform("hit", lambda position: position + 1))
        .select(
            "key",
            "item_ids",
            F.size("hit").cast("long").alias("n_hit"),
            F.array_except("hit", "following").alias("start"),
            F.array_except("following", "hit").alias("stop"),
        )
    )
    n_hit = F.coalesce("n_hit", F.lit(0))
    word_counts_df = doc_fingerprints.drop("prints")
    return skew_join(word_counts_df, matches_df, "key", "left").select(
        *word_counts_df.columns,
        n_hit.alias("n_hit"),
        F.coalesce(F.arrays_zip("start", "stop"), F.array()).alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words"))).alias(
            "contaminated"
        ),
    )


def _match_extension_length(side: str) -> Column:
    """Count the consecutive words the document and item share on one side of a fingerprint."""
    is_equal = F.zip_with(
        side, F.col("item")[side], lambda left, right: left.eqNullSafe(right)
    )
    return F.array_position(F.array_append(is_equal, False), False) - 1


class _FingerprintSelector:
    """Selects fingerprints from a batch of texts, along with their surrounding words."""

    def __init__(
        self, texts: pa.Array, prefilter: Callable[[np.ndarray], np.ndarray] | None
    ):
        words = split_words(pc.ascii_lower(texts), NOT_ALPHANUMERIC)
        self.counts = words.counts
        self._bounds = group_offsets(words.counts)
        self._hashes = words.hashes()
        self._may_occur = prefilter
        self._chosen: list[np.ndarray] = []

    def winnow(self, window: int, gram: int) -> None:
        """Select the minimum-hash k-gram in each window, taking the leftmost on ties."""
        gram_hashes = ngram_hashes(self._hashes, gram)
        num_windows = max(len(self._hashes) - window + 1, 0)
        min_hashes = gram_hashes[:num_windows].copy()
        min_offsets = np.zeros(num_windows, np.int32)
        for offset in range(1, window - gram + 1):
            candidates = gram_hashes[offset : offset + num_windows]
            np.maximum(
                min_offsets,
                (candidates < min_hashes) * np.int32(offset),
                out=min_offsets,
            )
            np.minimum(min_hashes, candidates, out=min_hashes)
        window_starts = self._starts(window)
        is_selected = np.zeros(len(gram_hashes), bool)
        is_selected[window_starts + min_offsets[window_starts]] = True
        self._choose(gram_hashes, np.flatnonzero(is_selected), gram, window - gram)

    def take_all(self, width: int, only_whole_texts: bool = False) -> None:
        """Select every k-gram of ``width`` words, as if winnowing with one k-gram per window."""
        whole_text_starts = self._bounds[:-1][self.counts == width]
        positions = whole_text_starts if only_whole_texts else self._starts(width)
        self._choose(ngram_hashes(self._hashes, width), positions, width, 0)

    def _starts(self, width: int) -> np.ndarray:
        return concat_ranges(self._bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def _choose(
        self,
        gram_hashes: np.ndarray,
        positions: np.ndarray,
        width: int,
        context_size: int,
    ) -> None:
        fingerprints = gram_hashes[positions].view(np.int64)
        if self._may_occur:
            is_candidate = self._may_occur(fingerprints)
            fingerprints = fingerprints[is_candidate]
            positions = positions[is_candidate]
        self._chosen.append(
            np.array(np.broadcast_arrays(positions, fingerprints, width, context_size))
        )

    def by_text(self) -> pa.Array:
        selected = np.hstack(self._chosen)
        positions, fingerprints, widths, context_sizes = selected[
            :, np.argsort(selected[0], kind="stable")
        ]
        text_indices = np.searchsorted(self._bounds, positions, side="right") - 1
        num_before = np.minimum(context_sizes, positions - self._bounds[text_indices])
        num_after = np.minimum(
            context_sizes, self._bounds[text_indices + 1] - positions - widths
        )
        hashes = self._hashes.view(np.int64)
        fields = {
            "print": fingerprints,
            "place": positions - self._bounds[text_indices],
            "width": widths,
            "before": to_list_array(
                num_before, hashes[-concat_ranges(1 - positions, num_before)]
            ),
            "after": to_list_array(
                num_after, hashes[concat_ranges(positions + widths, num_after)]
            ),
        }
        fingerprint_counts = np.bincount(text_indices, minlength=len(self.counts))
        fingerprint_lists = to_list_array(
            fingerprint_counts, pa.record_batch(fields).to_struct_array()
        )
        return pa.record_batch(
            {"n_words": self.counts, "prints": fingerprint_lists}
        ).to_struct_array()


def _with_fingerprints(
    df: DataFrame, fingerprint_chunk: Callable[[pa.Array], pa.Array]
) -> DataFrame:
    @F.arrow_udf(_FINGERPRINT_SCHEMA)
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return map_chunks(fingerprint_chunk, texts)

    passthrough_columns = [name for name in df.columns if name != "text"]
    return df.withColumn("found", compute_fingerprints("text")).select(
        *passthrough_columns, "found.*"
    )


def _fingerprint_benchmark_items(
    benchmark: DataFrame, window: int, gram: int
) -> DataFrame:
    """Return each item's distinct fingerprints and minimum match length in words (``needed``)."""

    def fingerprint_chunk(texts: pa.Array) -> pa.Array:
        selector = _FingerprintSelector(texts, None)
        selector.winnow(window, gram)
        for width in set(selector.counts.tolist()) & set(range(1, window)):
            selector.take_all(width, only_whole_texts=True)
        return selector.by_text()

    min_match_length = F.least("n_words", F.lit(window)).alias("needed")
    items_df = _with_fingerprints(
        benchmark.select("item_id", "text"), fingerprint_chunk
    )
    return (
        items_df.select("item_id", min_match_length, F.inline("prints"))
        .drop("place")
        .distinct()
    )


def _fingerprint_documents(
    texts_df: DataFrame, item_fingerprints: DataFrame, window: int, gram: int
) -> DataFrame:
    short_item_lengths = (
        item_fingerprints.filter(F.col("needed") < window)
        .agg(F.collect_set("needed"))
        .first()[0]
    )
    bitmap_index = F.shiftright("print", 6).bitwiseAND(_FILTER_WORDS - 1)
    bitmasks = (
        item_fingerprints.groupBy(bitmap_index)
        .agg(F.bit_or(F.expr("shiftleft(1L, int(print & 63))")))
        .toArrow()
    )
    bitmap = np.zeros(_FILTER_WORDS, np.int64)
    bitmap[bitmasks[0].to_numpy()] = bitmasks[1].to_numpy()
    broadcast_bitmap = texts_df.sparkSession.sparkContext.broadcast(bitmap)

    def might_contain(fingerprints: np.ndarray) -> np.ndarray:
        return (
            broadcast_bitmap.value[(fingerprints >> 6) & (_FILTER_WORDS - 1)]
            >> (fingerprints & 63)
        ) & 1 == 1

    def fingerprint_chunk(texts: pa.Array) -> pa.Array:
        selector = _FingerprintSelector(texts, might_contain)
        selector.winnow(window, gram)
        for width in short_item_lengths:
            selector.take_all(width)
        return selector.by_text()

    return _with_fingerprints(
        texts_df.withColumn("key", digest("text")), fingerprint_chunk
    )
