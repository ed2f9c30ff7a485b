"""Exact item co-occurrence statistics for baskets of any size.

All operators take the output of :func:`build_basket_memberships`. Enumerating a basket's pairs is
quadratic in its width, so each operator avoids it for wide baskets without losing accuracy:
PageRank aggregates per basket, partner counts use the size of an item's widest basket, and
frequent pair mining only probes those baskets for candidates. The remaining self-joins are tiled
so that a wide basket is spread across tasks.

Spark would size those joins by their input rows. Partition counts are derived from the number of
output pairs instead, so more baskets produce more tasks rather than larger ones.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alluvia.functions.text import id_set
from alluvia.operators.joins import skew_join
from alluvia.operators.versions import latest_per_key, union_by_name, top_per_key
from alluvia.sources.scratch import cached, checkpointed, checkpoint_to_parquet

WIDE_BASKET = 16
TILE_ITEMS = 256
TASK_PAIRS = 500_000
# Each row is two numbers (node ID and score), so this many rows broadcast as about 64 MB.
BROADCAST_NODES = 2_000_000
ITERATIONS_PER_WRITE = 5


def build_basket_memberships(rows: DataFrame, items_col: str) -> DataFrame:
    """Explode ``items_col`` into one row per ``basket`` and ``item``, with the basket's ``width``.

    Rows with the same item set are merged into one basket, whose ``weight`` is their row count.
    Basket IDs are nondeterministic, so the result is checkpointed to keep them stable.
    """
    baskets = rows.groupBy(id_set(items_col).alias("items")).agg(
        F.count("*").alias("weight")
    )
    baskets = baskets.withColumn("basket", F.monotonically_increasing_id())
    width = F.size("items").alias("width")
    return checkpointed(
        baskets.select("basket", "weight", width, F.explode("items").alias("item"))
    )


def _estimate_num_tasks(rows: DataFrame, pairs_per_row: Column | str) -> int:
    """Estimate the number of tasks needed for the pairs that ``rows`` will generate."""
    return math.ceil((rows.agg(F.sum(pairs_per_row)).first()[0] or 0) / TASK_PAIRS)


def _repartition_by_key(rows: DataFrame, tasks: int, keys: list[str]) -> DataFrame:
    """Repartition by key into at least ``tasks`` partitions; a no-op if one task is enough."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(tasks, parallelism), *keys) if tasks > 1 else rows


def _tiled_join(
    memberships: DataFrame, partners: DataFrame, group_cols: list[str], tasks: int
) -> DataFrame:
    """Join ``memberships`` to ``partners`` on ``group_cols``, splitting wide groups into tiles."""
    num_tiles = F.ceil(F.col("width") / TILE_ITEMS)
    replicated = memberships.withColumn(
        "tile", F.explode(F.sequence(F.lit(0), num_tiles - 1))
    )
    salted = partners.withColumn("tile", F.pmod(F.xxhash64("partner"), num_tiles)).drop(
        "width"
    )
    keys = [*group_cols, "tile"]
    replicated, salted = (
        _repartition_by_key(side, tasks, keys) for side in (replicated, salted)
    )
    return replicated.join(salted.hint("merge"), keys).drop("tile")


def _rarer_first_pairs(
    memberships: DataFrame, group_cols: list[str], tasks: int
) -> DataFrame:
    """Pair each item with every ``partner`` in its group that has a greater (``support``, ID)."""
    partners = memberships.select(
        *group_cols,
        "width",
        F.col("item").alias("partner"),
        F.col("support").alias("partner_support"),
    )
    is_rarer = F.struct("support", "item") < F.struct("partner_support", "partner")
    return _tiled_join(memberships, partners, group_cols, tasks).filter(is_rarer)


_PAIR_COLUMNS = ["item", "support", "partner", "partner_support"]


@dataclass(frozen=True)
class _PairSearchResult:
    frequent: DataFrame
    sightings: DataFrame
    """Pair occurrences by basket: all those of frequent pairs, plus some of infrequent pairs."""
    tasks: int
    """Estimated number of tasks needed to process the occurrences."""


def _find_pairs(memberships: DataFrame, min_support: int) -> _PairSearchResult:
    """Find frequent pairs by prefix filtering (Chaudhuri, Ganti and Kaushik, 2006).

    Each item defers its widest baskets, up to a total weight below ``min_support``. Neither item
    of a frequent pair can then have deferred their narrowest shared basket, so the remaining
    baskets generate every candidate, and deferred baskets are only probed for those candidates.
    """
    item_support = memberships.groupBy("item").agg(F.sum("weight").alias("support"))
    frequent_items = item_support.filter(F.col("support") >= min_support)
    memberships = skew_join(memberships.filter("width > 1"), frequent_items, "item")

    wide_memberships = memberships.filter(F.col("width") > WIDE_BASKET)
    widest_baskets = top_per_key(
        wide_memberships, "item", [F.desc("width"), "basket"], min_support, "place"
    )
    cumulative_weight = F.sum("weight").over(
        Window.partitionBy("item").orderBy("place")
    )
    deferred = widest_baskets.withColumn("so_far", cumulative_weight).filter(
        F.col("so_far") < min_support
    )
    deferred_flags = deferred.select("item", "basket", F.lit(True).alias("aside"))
    memberships = checkpointed(
        memberships.join(deferred_flags, ["item", "basket"], "left")
    )

    non_deferred = memberships.filter("aside IS NULL")
    # Only wide baskets can have deferred items, and thus fewer pairs than their width implies.
    by_basket = non_deferred.groupBy(
        F.when(F.col("width") > WIDE_BASKET, F.col("basket"))
    )
    pair_count = F.least(F.sum("width"), F.pow(F.count("*"), 2))
    tasks = _estimate_num_tasks(by_basket.agg(pair_count.alias("pairs")), "pairs")
    occurrences = _rarer_first_pairs(non_deferred, ["basket"], tasks)
    candidates = checkpointed(
        occurrences.groupBy(*_PAIR_COLUMNS).agg(F.sum("weight").alias("weight"))
    )
    deferred_matches = _match_deferred_baskets(candidates, memberships, tasks)
    totals = (
        union_by_name([candidates, deferred_matches])
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.sum("weight").alias("together"))
    )
    return _PairSearchResult(
        frequent=totals.filter(F.col("together") >= min_support),
        sightings=deferred_matches.unionByName(
            occurrences.select(*deferred_matches.columns)
        ),
        tasks=tasks,
    )


def _match_deferred_baskets(
    candidates: DataFrame, memberships: DataFrame, tasks: int
) -> DataFrame:
    """Find baskets deferred by one item of a candidate pair that also contain the other item."""
    directions = F.array(
        F.struct(F.col("item").alias("owner"), F.col("partner").alias("other")),
        F.struct(F.col("partner").alias("owner"), F.col("item").alias("other")),
    )
    wide_memberships = memberships.filter(
        F.col("width") > WIDE_BASKET
    ).withColumnRenamed("item", "other")

    # Salt a hot item's candidates, and replicate its few deferred baskets to every salt bucket.
    owner_support = F.when(F.col("owner") == F.col("item"), F.col("support"))
    support_per_bucket = TASK_PAIRS / WIDE_BASKET
    salt = F.pmod(
        F.xxhash64("other"),
        F.ceil(owner_support.otherwise(F.col("partner_support")) / support_per_bucket),
    )
    salted_candidates = candidates.select(
        *_PAIR_COLUMNS, F.inline(directions)
    ).withColumn("lane", salt)
    all_salts = F.explode(
        F.sequence(F.lit(0), F.ceil(F.col("support") / support_per_bucket) - 1)
    )
    deferred = memberships.filter("aside").select(
        F.col("item").alias("owner"), "basket", "weight", all_salts.alias("lane")
    )
    owner_keys = ["owner", "lane"]
    membership_keys = ["basket", "other"]
    probes = _repartition_by_key(salted_candidates, tasks, owner_keys).join(
        _repartition_by_key(deferred, tasks, owner_keys), owner_keys
    )
    return (
        _repartition_by_key(probes, tasks, membership_keys)
        .join(
            _repartition_by_key(
                wide_memberships.select(*membership_keys), tasks, membership_keys
            ),
            membership_keys,
            "left_semi",
        )
        .select("basket", "weight", *_PAIR_COLUMNS)
        .distinct()
    )


def find_frequent_pairs(memberships: DataFrame, min_support: int) -> DataFrame:
    """Return the (``item``, ``partner``) pairs that co-occur in at least ``min_support`` baskets.

    Each pair appears once, with its co-occurrence count in ``together``. ``support`` and
    ``partner_support`` count all baskets containing the respective item.
    """
    return _find_pairs(memberships, min_support).frequent


def _extend_itemsets(pairs: DataFrame, prefix: Column) -> DataFrame:
    """Convert pairs to itemsets: append ``item`` to ``prefix``; ``partner`` is the last item."""
    return pairs.withColumns(
        {
            "prefix": F.concat(prefix, F.array("item")),
            "item": F.col("partner"),
            "support": F.col("partner_support"),
        }
    )


_ITEMSET_COLUMNS = ["prefix", "item", "lanes"]
_SALTED_ITEMSET_COLUMNS = [*_ITEMSET_COLUMNS, "lane"]


def _salt_occurrences(sightings: DataFrame, tasks: int) -> DataFrame:
    """Partition occurrences by itemset, salting itemsets that may have too many for one task."""
    salt = F.pmod(F.xxhash64("basket"), F.col("lanes"))
    return _repartition_by_key(
        sightings.withColumn("lane", salt), tasks, _SALTED_ITEMSET_COLUMNS
    )


def _count_frequent_itemsets(
    sightings: DataFrame, min_support: int, tasks: int
) -> DataFrame:
    """Return frequent itemsets with their support, pruning rare single-bucket itemsets early."""
    is_frequent = F.col("together") >= min_support
    partial_counts = (
        _salt_occurrences(sightings, tasks)
        .groupBy(*_SALTED_ITEMSET_COLUMNS)
        .agg(F.sum("weight").alias("together"))
    )
    by_itemset = partial_counts.filter(is_frequent | (F.col("lanes") > 1)).groupBy(
        *_ITEMSET_COLUMNS
    )
    return by_itemset.agg(F.sum("together").alias("together")).filter(is_frequent)


def _filter_frequent_occurrences(
    frequent: DataFrame, sightings: DataFrame, tasks: int
) -> DataFrame:
    replicated = frequent.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
    )
    salted_itemsets = _repartition_by_key(
        replicated, tasks, _SALTED_ITEMSET_COLUMNS
    ).hint("merge")
    return (
        _salt_occurrences(sightings, tasks)
        .join(salted_itemsets, _SALTED_ITEMSET_COLUMNS)
        .select(*sightings.columns)
    )


def frequent_sets(memberships: DataFrame, min_support: int, max_size: int) -> DataFrame:
    """Return frequent itemsets of two to ``max_size`` ``items``, with support in ``together``.

    Itemsets grow one item at a time, rarest items first, and only where a basket contains two
    frequent itemsets that differ in their last item. MLlib's FP-growth has no size limit, so a few
    baskets sharing fifty items would make it enumerate 2**50 itemsets.
    """
    pairs = _find_pairs(memberships, min_support)
    # An itemset's support is bounded by that of its first (rarest) item.
    num_salt_buckets = F.ceil(F.col("support") / TASK_PAIRS)
    occurrences = _extend_itemsets(
        pairs.sightings.withColumn("lanes", num_salt_buckets), F.array()
    )
    frequent = _extend_itemsets(
        pairs.frequent.withColumn("lanes", num_salt_buckets), F.array()
    )
    frequent = frequent.select(*_ITEMSET_COLUMNS, "together")

    levels, tasks = [], pairs.tasks
    prefix_keys = ["basket", "prefix"]
    for _ in range(2, max_size):
        levels.append(checkpointed(frequent))
        extendable = checkpointed(
            _repartition_by_key(
                _filter_frequent_occurrences(levels[-1], occurrences, tasks),
                tasks,
                prefix_keys,
            )
            .select("basket", "weight", *_ITEMSET_COLUMNS, "support")
            .withColumn("width", F.count("*").over(Window.partitionBy(*prefix_keys)))
            .filter("width > 1")
        )
        tasks = _estimate_num_tasks(extendable, "width")
        occurrences = _extend_itemsets(
            _rarer_first_pairs(extendable, prefix_keys, tasks), F.col("prefix")
        )
        frequent = _count_frequent_itemsets(occurrences, min_support, tasks)
    items = F.sort_array(F.array_append("prefix", F.col("item")))
    return union_by_name([*levels, frequent]).select(items.alias("items"), "together")


def count_distinct_partners(memberships: DataFrame) -> DataFrame:
    """Count the distinct ``partners`` of each ``item`` that shares a basket with another item.

    If an item's widest basket is wide, the partners in it are counted from its width. Only partners
    from the item's other baskets are enumerated, excluding any that are also in the widest one.
    """
    memberships = memberships.filter("width > 1")
    wide_memberships = memberships.filter(F.col("width") > WIDE_BASKET)
    widest_baskets = latest_per_key(
        wide_memberships, "item", ["width", "basket"]
    ).select(
        "item", F.col("basket").alias("home"), (F.col("width") - 1).alias("partners")
    )
    other_memberships = skew_join(
        memberships, widest_baskets.drop("partners"), "item", "left"
    ).filter(~F.equal_null("basket", "home"))
    partner = F.col("item").alias("partner")
    tasks = _estimate_num_tasks(other_memberships, "width")
    other_partners = (
        _tiled_join(
            other_memberships,
            memberships.select("basket", "width", partner),
            ["basket"],
            tasks,
        )
        .filter("item != partner")
        .select("item", "home", "partner")
        .distinct()
        .join(
            wide_memberships.select(F.col("basket").alias("home"), partner),
            ["home", "partner"],
            "left_anti",
        )
        .select("item", F.lit(1).alias("partners"))
    )
    return (
        union_by_name([other_partners, widest_baskets])
        .groupBy("item")
        .agg(F.sum("partners").alias("partners"))
    )


def page_rank(memberships: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute the PageRank ``score`` of each ``item`` in the basket co-occurrence graph.

    The edges are never materialized. From each basket, an item receives the sum of all members'
    contributions minus its own, so an iteration is linear in the number of memberships. Items are
    mapped to numeric IDs for the iterations, as these are cheaper to join and have a fixed size.
    """
    memberships = memberships.filter("width > 1")
    weighted_degree = F.sum(F.col("weight") * (F.col("width") - 1)).alias("strength")
    nodes = memberships.groupBy("item").agg(weighted_degree)
    nodes = checkpoint_to_parquet(
        nodes.withColumn("node", F.monotonically_increasing_id())
    )
    num_nodes = nodes.count()
    uniform_score = 1 / max(num_nodes, 1)
    scores = nodes.withColumn("score", F.lit(uniform_score))

    node_ids = nodes.select("item", "node")
    links = skew_join(memberships, node_ids, "item").drop("item")
    neighbor_contributions = F.sum("sent").over(Window.partitionBy("basket")) - F.col(
        "sent"
    )
    score = (1 - damping) * uniform_score + damping * F.sum("received")
    with cached(links.repartition("basket").sortWithinPartitions("basket")) as links:
        for iteration in range(1, iterations + 1):
            contributions = scores.select(
                "node", (F.col("score") / F.col("strength")).alias("sent")
            )
            if num_nodes <= BROADCAST_NODES:
                outgoing = links.join(F.broadcast(contributions), "node")
            else:
                outgoing = skew_join(links, contributions, "node")
            incoming = outgoing.withColumn(
                "received", F.col("weight") * neighbor_contributions
            )
            scores = incoming.groupBy("node").agg(weighted_degree, score.alias("score"))
            if iteration % ITERATIONS_PER_WRITE == 0 or iteration == iterations:
                scores = checkpoint_to_parquet(scores)
    return node_ids.join(scores.select("node", "score"), "node").drop("node")
