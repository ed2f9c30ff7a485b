"""Exact Jaccard similarity join on word shingles, using prefix trees.

1. Filter out documents with too many unique shingles to match any other document.
2. Deduplicate identical shingle sets, keeping the smallest id as the representative.
3. Sort each set in a global order, rarest shingles first. Similar sets must then share a shingle
   in their prefixes, so each set is routed only to the groups for its prefix (prefix filtering).
4. Split large groups into blocks. Each task joins a pair of blocks (a tile) using a trie.

The number of matching pairs, and the cost of counting them, is quadratic in the size of a
near-duplicate cluster. When only connected components are needed, each group is first compared with
a sample of its members; sets connected by that pass need not be compared with each other.

Shingles are compared by 57-bit hashes. Nothing else is approximate.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from alluvia.llm.frames import pack_row, unpack_row
from alluvia.llm.prefix_tree import PrefixTree, ProbeSets
from alluvia.llm.words import (
    iter_chunks,
    ngram_hashes,
    to_list_array,
    group_offsets,
    group_indices,
    concat_ranges,
    split_words,
)
from alluvia.operators.components import connected_components
from alluvia.operators.joins import bloom_anti_join, skew_join, bloom_semi_join
from alluvia.session import get_shuffle_partitions
from alluvia.sources.scratch import checkpoint_to_parquet

# The bits above the hash store the shingle's log frequency, which determines the sort order.
_HASH_BITS = 57
_BLOCK_SHINGLES = 1 << 18
_MIN_BLOCK_SETS = 64


class JaccardJoin:
    """Match documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Words are split on ASCII whitespace with A-Z lowercased, and a shingle is ``width`` words.
    Shorter texts form a single shingle. Null or blank texts have no shingles and never match. Rows
    with the same id count as one document, using their maximum text. Rows with a null id are not
    matched. Other columns are ignored or passed through, and empty input produces empty output.

    Each task holds two blocks of at most about ``block_sets`` sets. The constructor eagerly runs
    steps 1 to 3 and checkpoints the results to the shared directory.
    """

    def __init__(
        self,
        docs: DataFrame,
        *,
        width: int = 5,
        threshold: float = 0.8,
        id_column: str = "doc_id",
        text_column: str = "text",
        block_sets: int = 1024,
    ):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "width must be positive, and threshold above 0 and at most 1"
            )
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        self._id_column = id_column
        self._block_sets = block_sets
        self._rows = pack_row(docs, doc=id_column, text=text_column)
        texts = self._rows.select("doc", "text").filter(F.col("doc").isNotNull())

        self._screened = checkpoint_to_parquet(
            _prefilter_documents(texts, width, self._threshold)
        )
        sets = checkpoint_to_parquet(
            _build_full_shingle_sets(
                texts, self._screened.filter("NOT alone").select("doc"), width
            )
        )
        self._members = sets.drop("shingles")
        self._ordered = checkpoint_to_parquet(
            _sort_shingles_by_frequency(sets, self._threshold)
        )
        self._routes = checkpoint_to_parquet(_routes(self._ordered, self._threshold))

    def pairs(self) -> DataFrame:
        """Return matching representative pairs (``one`` < ``other``) and their ``similarity``."""
        threshold = self._threshold
        return _group_into_tiles(
            self._ordered, self._routes, self._block_sets
        ).applyInArrow(
            lambda tile: _build_tile_pairs(tile, threshold),
            f"one {self._id_type}, other {self._id_type}, similarity double",
        )

    def members(self) -> DataFrame:
        """Return each document's id, ``n_shingles`` and the ``representative`` of its set."""
        candidates = self._with_representatives().select(
            "doc", "size", "representative"
        )
        singletons = self._screened.filter("alone").select("doc", "size", "doc")
        return candidates.union(singletons).toDF(
            self._id_column, "n_shingles", "representative"
        )

    def classes(self) -> DataFrame:
        """Return each document's id, ``n_shingles``, ``component_id`` and ``n_links``.

        Each connected component is labelled by its smallest id. Tasks count matches and keep only
        a spanning forest, so the pairs in a large group are never materialised.
        """
        forest = self._forest(self._routes)
        components = (
            forest.groupBy("node")
            .agg(F.sum("links").alias("links"))
            .join(connected_components(forest, "node", "root"), "node", "left")
        )
        link_count = F.coalesce("links", F.lit(0)) + F.coalesce(
            F.col("copies") - 1, F.lit(0)
        )
        candidates = self._with_components(components).select(
            "doc", "size", "component", link_count
        )
        singletons = self._screened.filter("alone").select(
            "doc", "size", "doc", F.lit(0)
        )
        return candidates.union(singletons).toDF(
            self._id_column, "n_shingles", "component_id", "n_links"
        )

    def deduplicated(self) -> DataFrame:
        """Return one input row per component, keeping the smallest id, plus all null-id rows."""
        members = self._with_components(self._components())
        duplicates = members.filter("component != doc").select("doc", F.lit(True))
        repeated_ids = self._screened.filter("repeated").select("doc", F.lit(False))
        affected_ids = duplicates.union(repeated_ids).toDF("doc", "goes")
        affected_ids = checkpoint_to_parquet(
            affected_ids.groupBy("doc").agg(F.max("goes").alias("goes"))
        )

        has_id = F.col("doc").isNotNull()
        row_number = F.row_number().over(
            Window.partitionBy("doc").orderBy(F.desc("text"))
        )
        deduped = (
            bloom_semi_join(self._rows.filter(has_id), affected_ids, "doc")
            .withColumn("place", row_number)
            .filter("place = 1")
            .join(affected_ids.filter("goes"), "doc", "left_anti")
        )
        unaffected = bloom_anti_join(self._rows.filter(has_id), affected_ids, "doc")
        return unpack_row(unaffected.union(self._rows.filter(~has_id))).union(
            unpack_row(deduped)
        )

    @property
    def _id_type(self) -> str:
        return self._rows.schema["doc"].dataType.simpleString()

    def _with_representatives(self) -> DataFrame:
        by_digest = self._members.filter("size > 0").groupBy("digest")
        by_digest = by_digest.agg(
            F.min("doc").alias("least"), F.count("*").alias("copies")
        )
        return skew_join(self._members, by_digest, "digest", "left").select(
            "doc", "size", "copies", F.coalesce("least", "doc").alias("representative")
        )

    def _with_components(self, components: DataFrame) -> DataFrame:
        components = components.withColumnRenamed("node", "representative")
        members = skew_join(
            self._with_representatives(), components, "representative", "left"
        )
        return members.withColumn(
            "component", F.coalesce("component", "representative")
        )

    def _forest(self, routes: DataFrame) -> DataFrame:
        threshold = self._threshold
        forest = _group_into_tiles(
            self._ordered, routes, self._block_sets
        ).applyInArrow(
            lambda tile: _tile_spanning_forest(tile, threshold),
            f"node {self._id_type}, root {self._id_type}, links long",
        )
        return checkpoint_to_parquet(forest)

    def _components(self) -> DataFrame:
        """Compute exact connected components without all-pairs comparisons within a cluster.

        In groups with many ``open`` sets, the first pass opens only about one block of sampled
        hubs. The second opens the sets outside the group's largest component, so only pairs that
        are already connected are skipped.
        """
        open_counts = self._routes.filter("open").groupBy("group").count()
        large_groups = checkpoint_to_parquet(
            open_counts.filter(F.col("count") > self._block_sets)
        )
        routes = skew_join(self._routes, large_groups, "group", "left")
        bucket = F.pmod(F.xxhash64("doc", "group"), "count")
        is_hub = bucket.isNull() | (bucket < self._block_sets)
        hub_forest = self._forest(routes.withColumn("open", F.col("open") & is_hub))
        components = connected_components(hub_forest, "node", "root")
        if large_groups.isEmpty():
            return components

        members = routes.dropna(subset="count").join(
            components.toDF("doc", "component"), "doc", "left"
        )
        members = checkpoint_to_parquet(
            members.withColumn("component", F.coalesce("component", "doc"))
        )
        sizes = members.groupBy("group", "component").count()
        largest = sizes.groupBy("group").agg(
            F.max(F.struct("count", "component")).alias("largest")
        )
        is_outside = F.col("component") != F.col("largest.component")
        residual_forest = self._forest(
            skew_join(members, largest, "group").withColumn("open", is_outside)
        )
        return connected_components(
            components.union(residual_forest.drop("links")), "node", "component"
        )


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, with their text indices."""
    words = split_words(pc.ascii_lower(texts))
    padding = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
    hashes = np.insert(
        words.hashes(), np.repeat(group_offsets(words.counts)[1:], padding), 0
    )
    lengths = words.counts + padding
    counts = np.maximum(lengths - width + 1, 0)
    shingles = ngram_hashes(hashes, width)[
        concat_ranges(group_offsets(lengths)[:-1], counts)
    ]
    shingles = (shingles >> (64 - _HASH_BITS)).view(np.int64)
    for start, stop in pairwise(group_offsets(counts).tolist()):
        shingles[start:stop].sort()
    text_idx = group_indices(counts)
    is_first = (np.diff(shingles, prepend=-1) != 0) | (
        np.diff(text_idx, prepend=-1) != 0
    )
    return shingles[is_first], text_idx[is_first]


def _shingle_documents(
    texts: DataFrame, width: int, hash_limit: int = 1 << _HASH_BITS
) -> DataFrame:
    """Return each row's ``doc``, full set ``size`` and ``shingles`` below ``hash_limit``."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch["text"]):
                ids = batch["doc"][chunk]
                shingles, text_idx = compute_shingle_sets(batch["text"][chunk], width)
                in_range = shingles < hash_limit
                shingle_lists = to_list_array(
                    np.bincount(text_idx[in_range], minlength=len(ids)),
                    shingles[in_range],
                )
                sizes = np.bincount(text_idx, minlength=len(ids))
                yield pa.record_batch(
                    {"doc": ids, "size": sizes, "shingles": shingle_lists}
                )

    id_type = texts.schema["doc"].dataType.simpleString()
    return texts.mapInArrow(
        shingle_batches, f"doc {id_type}, size long, shingles array<long>"
    )


def _min_overlap(threshold: Fraction) -> Column:
    """Return the minimum overlap required for a match: ``ceil(size * threshold)`` shingles."""
    numerator, denominator = threshold.as_integer_ratio()
    return F.expr(f"(size * {numerator} + {denominator - 1}) DIV {denominator}")


def _prefilter_documents(
    texts: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Flag duplicate ids as ``repeated``, and proven singletons as ``alone`` with their ``size``.

    A document cannot match if enough of its shingles occur in no other document. A single hash
    range proves this for most documents, so only that range is shuffled. Inconclusive documents
    go through the full join, so the range affects the cost but never the result.
    """
    sample_fraction = min(max(1.5 * (1 - threshold), 0.05), 1)
    singletons = (
        _shingle_documents(texts, width, int(sample_fraction * 2**_HASH_BITS))
        .select("doc", "size", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(
            F.count("*").alias("holders"),
            F.min("doc").alias("doc"),
            F.min("size").alias("size"),
        )
        .filter("holders = 1")
        .groupBy("doc")
        .agg(F.count("*").alias("own"), F.min("size").alias("size"))
        .filter(F.col("size") - F.col("own") < _min_overlap(threshold))
    )
    ids = texts.groupBy("doc").agg((F.count("*") > 1).alias("repeated"))
    is_singleton = F.col("size").isNotNull() & ~F.col("repeated")
    return ids.join(singletons, "doc", "left").select(
        "doc", "size", "repeated", is_singleton.alias("alone")
    )


def _build_full_shingle_sets(texts: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    candidates = (
        bloom_semi_join(texts, ids, "doc")
        .groupBy("doc")
        .agg(F.max("text").alias("text"))
    )
    digest_fields = F.xxhash64("shingles").alias("high"), F.xxhash64(
        "size", "shingles"
    ).alias("low")
    sets = _shingle_documents(candidates.join(ids, "doc", "left_semi"), width)
    return sets.withColumn("digest", F.struct(*digest_fields))


def _sort_shingles_by_frequency(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return candidate representatives with their shared shingles as ``items``, rarest first.

    The first item a set shares with any matching set is among its first ``prefix`` items.
    """
    postings = (
        sets.groupBy("digest", "size")
        .agg(F.min("doc").alias("doc"), F.first("shingles").alias("shingles"))
        .select("doc", F.explode("shingles").alias("shingle"))
    )
    frequency_bits = F.shiftleft(F.floor(F.log2("holders")), _HASH_BITS)
    doc_freqs = (
        postings.groupBy("shingle")
        .agg(F.count("doc").alias("holders"))
        .filter("holders > 1")
    )
    representatives = sets.groupBy("digest", "size").agg(
        F.min("doc").alias("doc"), F.count("*").alias("copies")
    )
    # A derived join key lets Spark split skewed shingle partitions without widening the rows.
    join_condition = postings["shingle"] == F.bitwise_not("inverse")
    return (
        postings.join(
            doc_freqs.select(F.bitwise_not("shingle").alias("inverse"), "holders"),
            join_condition,
        )
        .groupBy("doc")
        .agg(
            F.sort_array(F.collect_list(frequency_bits + F.col("shingle"))).alias(
                "items"
            )
        )
        .join(representatives.drop("digest"), "doc")
        .withColumn("prefix", F.size("items") - _min_overlap(threshold) + 1)
        .filter("prefix > 0")
    )


def _routes(sorted_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign each set to its groups, listing the prefix items that each group ``owns``.

    One group per item would replicate a set to hundreds of groups. Instead, each item is assigned
    to the group of the longest prefix containing it, which is the same for most items in a
    near-duplicate cluster.

    The smaller of two similar sets shares a larger fraction of its items, so their first common
    item falls in an even shorter prefix. A set is ``open`` in a group if it could be the smaller.
    """
    group_id = F.shiftleft("prefix", 36) + F.shiftrightunsigned(F.xxhash64("doc"), 28)
    prefix_items = F.posexplode(F.slice("items", 1, F.col("prefix").cast("int"))).alias(
        "place", "item"
    )
    max_open_pos = F.size("items") - _min_overlap(2 * threshold / (1 + threshold))
    prefixes = (
        sorted_sets.select(
            "doc",
            "size",
            "items",
            "prefix",
            group_id.alias("name"),
            max_open_pos.alias("latest"),
        )
        .select("doc", "size", "name", "latest", prefix_items)
        .withColumn("open", F.col("place") <= F.col("latest"))
    )
    any_open = F.max("open").alias("open")
    groups = (
        prefixes.groupBy("item")
        .agg(F.max("name").alias("group"), F.count("*").alias("holders"), any_open)
        .filter("holders > 1 AND open")
    )
    return (
        skew_join(prefixes, groups.drop("open"), "item")
        .groupBy("group", "doc", "size")
        .agg(F.collect_list("item").alias("owns"), any_open)
    )


def _group_into_tiles(
    sorted_sets: DataFrame, routes: DataFrame, block_sets: int
) -> GroupedData:
    """Split each group into block pairs, with enough blocks to bound task size and parallelise.

    ``open`` sets fill the first blocks and are compared with all sets. The remaining sets are
    compared only with the open ones.
    """
    target_blocks = math.isqrt(4 * get_shuffle_partitions(sorted_sets.sparkSession))

    def count_blocks(condition: Column) -> Column:
        num_sets = F.count_if(condition)
        num_shingles = F.sum(F.when(condition, F.col("size")))
        min_blocks = F.greatest(
            num_sets / block_sets, F.least(num_shingles / _BLOCK_SHINGLES, num_sets)
        )
        return F.ceil(
            F.greatest(
                min_blocks, F.least(num_sets / _MIN_BLOCK_SETS, F.lit(target_blocks))
            )
        )

    is_open = F.col("open")
    doc_hash = F.xxhash64("doc")
    open_blocks = F.col("first_blocks")
    other_blocks = F.col("other_blocks")
    block_counts = routes.groupBy("group").agg(
        count_blocks(is_open).alias("first_blocks"),
        count_blocks(~is_open).alias("other_blocks"),
    )
    block = F.when(is_open, F.pmod(doc_hash, open_blocks)).otherwise(
        open_blocks + F.pmod(doc_hash, other_blocks)
    )
    paired_blocks = F.sequence(
        F.lit(0), F.when(is_open, open_blocks + other_blocks).otherwise(open_blocks) - 1
    )
    return (
        skew_join(routes, block_counts.filter(open_blocks > 0), "group")
        .join(sorted_sets.drop("size", "prefix"), "doc")
        .select("*", block.alias("block"), F.explode(paired_blocks).alias("partner"))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .select(
            "group", "low", "high", "block", "doc", "size", "copies", "items", "owns"
        )
        .groupBy("group", "low", "high")
    )


def _find_tile_matches(
    tile: pa.Table, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(row, matching rows, overlap counts)`` for the matches in a tile.

    A pair may occur in several groups. Only the group that owns its first common item emits it.
    """
    block, low, high = (tile[name].to_numpy() for name in ("block", "low", "high"))
    build_rows = np.flatnonzero(block == low)
    probe_rows = np.flatnonzero(block == high)
    if not len(build_rows) or not len(probe_rows):
        return
    vocab, item_ids, doc_freqs = np.unique(
        pc.list_flatten(tile["items"]).to_numpy(),
        return_inverse=True,
        return_counts=True,
    )
    is_owned = np.zeros(len(vocab), bool)
    is_owned[np.searchsorted(vocab, pc.list_flatten(tile["owns"]).to_numpy())] = True

    is_shared = doc_freqs > 1
    is_owned = is_owned[is_shared]
    new_ids = np.cumsum(is_shared) - 1
    split_points = np.cumsum(pc.list_value_length(tile["items"]).to_numpy())[:-1]
    sets = [new_ids[ids[is_shared[ids]]] for ids in np.split(item_ids, split_points)]
    sizes = tile["size"].to_numpy()

    tree = PrefixTree([sets[row] for row in build_rows], sizes[build_rows])
    probes = ProbeSets(
        [sets[row] for row in probe_rows], sizes[probe_rows], len(is_owned)
    )
    for leaf, probe_idx, overlaps in tree.matches(probes, threshold):
        row, matched_rows = build_rows[leaf], probe_rows[probe_idx]
        emit_mask = is_owned[probes.first_common(sets[row], probe_idx)] & (
            (low[0] < high[0]) | (row < matched_rows)
        )
        if emit_mask.any():
            yield row, matched_rows[emit_mask], overlaps[emit_mask]


def _build_tile_pairs(tile: pa.Table, threshold: Fraction) -> pa.Table:
    tile = tile.sort_by("doc")
    matches = [
        np.broadcast_arrays(*match) for match in _find_tile_matches(tile, threshold)
    ]
    rows, matched_rows, overlaps = np.hstack([np.empty((3, 0), int), *matches])
    sizes = tile["size"].to_numpy()
    return pa.table(
        {
            "one": tile["doc"].take(np.minimum(rows, matched_rows)),
            "other": tile["doc"].take(np.maximum(rows, matched_rows)),
            "similarity": overlaps / (sizes[rows] + sizes[matched_rows] - overlaps),
        }
    )


def _tile_spanning_forest(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return each matched set's root (smallest reachable id) and link count within the tile."""
    tile = tile.sort_by("doc")
    copies = tile["copies"].to_numpy()
    roots = np.arange(len(tile))
    link_counts = np.zeros(len(tile), np.int64)
    for row, matched_rows, _ in _find_tile_matches(tile, threshold):
        link_counts[row] += copies[matched_rows].sum()
        link_counts[matched_rows] += copies[row]
        if (roots[matched_rows] != roots[row]).any():
            roots_to_merge = np.append(roots[matched_rows], roots[row])
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    forest = pa.table(
        {"node": tile["doc"], "root": tile["doc"].take(roots), "links": link_counts}
    )
    return forest.take(np.flatnonzero(link_counts))
