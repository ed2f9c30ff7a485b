"""Test the generic operators against brute-force implementations on skewed inputs."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from alluvia.operators import cooccurrence, ordered, versions
from alluvia.operators.components import connected_components
from alluvia.operators.fold import fold_in_order
from alluvia.operators.joins import as_of_join, skew_join, bloom_semi_join
from alluvia.operators.ranges import (
    count_in_ranges,
    with_earliest_range_end,
    filter_outside_ranges,
)
from alluvia.operators.sketches import frequent_values
from tests.build import make_df
from tests.compare import collect_sorted_rows

few_examples = settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
keys = st.sampled_from(["hot", "hot", "hot", "a", "b", None])
small_ints = st.integers(-5, 5)


def make_timestamp(half_days: int) -> datetime:
    return datetime(2024, 1, 1) + timedelta(hours=12 * half_days)


def test_current_state_keeps_latest_row_including_nulls(spark):
    log_rows = [("a", 2, None), ("a", 1, "x"), ("a", 2, None)]
    log_df = make_df(spark, "k string, seq long, v string", *log_rows)
    snapshot_df = make_df(spark, "k string, v string", ("a", "stored"), ("b", "stored"))
    assert collect_sorted_rows(versions.current_state(log_df, snapshot_df, "k")) == [
        ("a", 2, None),
        ("b", None, "stored"),
    ]


def test_replace_where_with_empty_source_deletes_matching_rows(spark):
    target_df = make_df(spark, "n int", (1,), (5,), (None,))
    result_df = versions.replace_where(target_df, target_df.limit(0), F.col("n") > 3)
    assert collect_sorted_rows(result_df) == [(None,), (1,)]


@few_examples
@given(st.lists(st.tuples(keys, st.none() | small_ints), min_size=40, max_size=80))
def test_sliced_window_matches_sequential_scan_per_key(spark, tiny_slices, samples):
    rows = [(key, position, value) for position, (key, value) in enumerate(samples)]
    df = make_df(spark, "k string, place int, v int", *rows)
    result_df = ordered.SlicedWindow(df, "k", "place").scan(
        df,
        number=ordered.row_position(),
        so_far=ordered.running_sum("v"),
        best_before=ordered.running_max("v", before=True),
        total=ordered.key_total("place"),
        earlier=ordered.previous_value("v"),
        later=ordered.following("v"),
    )

    expected = set()
    for key in {row[0] for row in rows}:
        positions, values = zip(
            *((position, value) for k, position, value in rows if k == key)
        )
        for index, (position, value) in enumerate(zip(positions, values)):
            preceding = [v for v in values[:index] if v is not None]
            running_aggs = (
                index + 1,
                sum(preceding) + (value or 0),
                max(preceding, default=None),
            )
            lag_and_lead = ((None, *values)[index], (*values, None)[index + 1])
            expected.add(
                (key, position, value, *running_aggs, sum(positions), *lag_and_lead)
            )
    assert Counter(collect_sorted_rows(result_df)) == Counter(expected)


def test_bloom_semi_join_keeps_all_matches_with_few_false_positives(spark):
    df = bloom_semi_join(spark.range(400_000), spark.range(0, 400_000, 4), "id")
    matches, false_positives = df.agg(
        F.count_if(df.id % 4 == 0), F.count_if(df.id % 4 != 0)
    ).first()
    assert matches == 100_000 and false_positives < 300


def test_skew_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="same types"):
        skew_join(spark.range(3), make_df(spark, "id int", (1,)), "id")


def test_sliced_window_handles_boundaries_from_another_dataframe(spark, tiny_slices):
    planning_df = spark.range(1000).select(F.lit("hot").alias("k"), "id")
    sparse_df = make_df(
        spark, "k string, id long", *(("hot", n) for n in (-7, 3, 500, 5000))
    )
    result_df = ordered.SlicedWindow(planning_df, "k", "id").scan(
        sparse_df, earlier=ordered.previous_value("id")
    )
    assert [row[2] for row in collect_sorted_rows(result_df)] == [None, -7, 3, 500]


@few_examples
@given(
    st.lists(st.tuples(keys, small_ints), min_size=20),
    st.lists(st.tuples(keys, small_ints), min_size=10),
)
def test_as_of_join_returns_latest_available_version(
    spark, tiny_slices, lookups, updates
):
    history = [(key, time, seq) for seq, (key, time) in enumerate(updates)]
    joined_df = as_of_join(
        make_df(spark, "k string, at int", *lookups),
        make_df(spark, "k string, landed_at int, seq int", *history),
        "k",
        "at",
    )

    def get_latest_seq(key, time):
        seqs = [
            seq
            for k, landed_at, seq in history
            if key and k == key and landed_at <= time
        ]
        return max(seqs, default=None)

    expected = Counter((key, time, get_latest_seq(key, time)) for key, time in lookups)
    assert (
        Counter(collect_sorted_rows(joined_df.select("k", "at", "known.seq")))
        == expected
    )


@few_examples
@given(
    st.lists(st.tuples(small_ints, small_ints), min_size=2, max_size=6),
    st.lists(small_ints, min_size=20),
)
def test_ranges_are_start_exclusive_and_end_inclusive(
    spark, tiny_slices, intervals, event_times
):
    range_rows = [
        (i, make_timestamp(start), make_timestamp(end))
        for i, (start, end) in enumerate(intervals)
    ]
    ranges_df = make_df(
        spark, "n int, start timestamp_ntz, end timestamp_ntz", *range_rows
    )
    events_df = make_df(
        spark, "t timestamp_ntz", *((make_timestamp(t),) for t in event_times)
    )

    counts_df = count_in_ranges(ranges_df, "start", "end", events_df, "t", "inside")
    assert [row[3] for row in collect_sorted_rows(counts_df)] == [
        sum(start < t <= end for t in event_times) for start, end in intervals
    ]
    unmatched = [
        (make_timestamp(t),)
        for t in sorted(event_times)
        if not any(a < t <= b for a, b in intervals)
    ]
    assert (
        collect_sorted_rows(
            filter_outside_ranges(events_df, "t", ranges_df, "start", "end")
        )
        == unmatched
    )
    assert collect_sorted_rows(
        with_earliest_range_end(events_df, "t", ranges_df, "start", "end", "taken")
    ) == [
        (
            make_timestamp(t),
            min((make_timestamp(b) for a, b in intervals if a < t <= b), default=None),
        )
        for t in sorted(set(event_times))
    ]


def test_fold_preserves_state_across_chunks(spark, tiny_slices):
    rng = random.Random(1)
    steps = [(rng.choice("hhhhabz"), seq, rng.randrange(100)) for seq in range(60)]
    result_df = fold_in_order(
        make_df(
            spark, "k string, state int", ("h", 1), ("a", 2), ("b", 3), ("idle", 4)
        ),
        make_df(spark, "k string, n int, step int", *reversed(steps), *steps[:5]),
        "k",
        "n",
        lambda state, step: (state * 31 + step) % 1009,
        chunk_steps=10,
    )

    expected = {"h": (1, 0), "a": (2, 0), "b": (3, 0)}
    for key, _, step in steps:
        if key in expected:
            state, count = expected[key]
            expected[key] = ((state * 31 + step) % 1009, count + 1)
    assert {row[0]: row[1:] for row in collect_sorted_rows(result_df)} == expected


def test_connected_components_on_chain_star_and_cycle(spark):
    chain = random.Random(1).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1999, leaf) for leaf in range(1000, 1200)),
        *[(5001, 5002), (5002, 5000), (5000, 5001), (5001, 5000), (7000, 7000)],
    ]
    result_df = connected_components(make_df(spark, "a int, b int", *edges), "a", "b")
    components = (range(300), [*range(1000, 1200), 1999], range(5000, 5003))
    assert collect_sorted_rows(result_df) == [
        (node, nodes[0]) for nodes in components for node in nodes[1:]
    ]


def test_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    id_col = F.col("id")
    value_col = F.when(id_col % 100 == 0, "one in 100").when(
        id_col % 250 == 1, "one in 250"
    )
    df = spark.range(200_000).select(
        F.lit("g").alias("g"), F.coalesce(value_col, id_col.cast("string")).alias("v")
    )
    [(_, value, estimate, total)] = collect_sorted_rows(
        frequent_values(df, "g", "v", share=0.01)
    )
    assert (value, total) == ("one in 100", 200_000) and abs(estimate - 2000) <= 200


class TestBaskets:
    @pytest.fixture
    def baskets(self) -> list[set[str]]:
        rng = random.Random(2)
        items = [f"i{i:02d}" for i in range(24)]
        samples = [
            set(rng.sample(items, size))
            for size in [1, 2, 2, 3] * 8 + [5, 6, 6, 9, 14, 20]
        ]
        return [
            *samples,
            samples[-3],
            samples[1],
            samples[1],
            set(),
            {"alone"},
            {"x", "y", "z", "w", "v"},
        ]

    @pytest.fixture
    def members(self, spark, monkeypatch, baskets):
        monkeypatch.setattr(cooccurrence, "WIDE_BASKET", 4)
        monkeypatch.setattr(cooccurrence, "TILE_ITEMS", 3)
        rows = [
            (basket_id, [*items, None, *items])
            for basket_id, items in enumerate(baskets)
        ]
        return cooccurrence.build_basket_memberships(
            make_df(spark, "id int, l array<string>", *rows), "l"
        )

    @pytest.mark.parametrize("min_support, max_size", [(1, 2), (2, 3), (3, 5)])
    def test_frequent_itemsets(self, baskets, members, min_support, max_size):
        counts = Counter(
            itemset
            for basket in baskets
            for size in range(2, max_size + 1)
            for itemset in combinations(sorted(basket), size)
        )
        expected = sorted(
            (list(items), n) for items, n in counts.items() if n >= min_support
        )
        assert max(len(items) for items, _ in expected) == max_size
        assert (
            collect_sorted_rows(
                cooccurrence.frequent_sets(members, min_support, max_size)
            )
            == expected
        )

    def test_itemset_support_is_exact_across_tasks(self, monkeypatch, spark):
        """One itemset is in every multi-item basket; others are at or just below minimum support."""
        monkeypatch.setattr(cooccurrence, "TASK_PAIRS", 8)
        monkeypatch.setattr(cooccurrence, "WIDE_BASKET", 3)
        baskets = [["a", "b", "c", f"d{i // 3}"] for i in range(8)]
        baskets += [["a", "b", "c", "e"], ["a", "b", "c", "e", "f"], *[["e"]] * 8]
        counts = Counter(
            itemset
            for basket in baskets
            for size in (2, 3, 4)
            for itemset in combinations(basket, size)
        )
        expected = sorted((list(items), n) for items, n in counts.items() if n >= 3)
        orders_df = make_df(spark, "id int, l array<string>", *enumerate(baskets))
        result_df = cooccurrence.frequent_sets(
            cooccurrence.build_basket_memberships(orders_df, "l"), 3, 4
        )
        assert collect_sorted_rows(result_df) == expected

    @pytest.mark.parametrize("count", [100, 400])
    def test_partition_size_stays_bounded_as_basket_count_grows(
        self, monkeypatch, spark, count
    ):
        original_checkpointed = cooccurrence.checkpointed
        checkpoints = []

        def capture_checkpoint(df):
            checkpoints.append(original_checkpointed(df))
            return checkpoints[-1]

        monkeypatch.setattr(cooccurrence, "checkpointed", capture_checkpoint)
        monkeypatch.setattr(cooccurrence, "TASK_PAIRS", 300)
        orders_df = spark.range(count).selectExpr(
            "array('a', 'b', 'c', 'd', string(id)) AS l"
        )
        result_df = cooccurrence.frequent_sets(
            cooccurrence.build_basket_memberships(orders_df, "l"), 3, 3
        )
        assert [support for _, support in collect_sorted_rows(result_df)] == [
            count
        ] * 10
        partition_sizes = [
            size
            for _, size in checkpoints[-1]
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        ]
        assert sum(partition_sizes) == 5 * count and max(partition_sizes) <= 300

    @pytest.fixture
    def links(self, baskets) -> dict[str, Counter]:
        edge_weights = defaultdict(Counter)
        for basket in baskets:
            for src, dst in combinations(basket, 2):
                edge_weights[src][dst] += 1
                edge_weights[dst][src] += 1
        return edge_weights

    def test_count_distinct_partners(self, members, links):
        expected = sorted((item, len(neighbours)) for item, neighbours in links.items())
        assert (
            collect_sorted_rows(cooccurrence.count_distinct_partners(members))
            == expected
        )

    @pytest.mark.parametrize("broadcast_nodes", [0, cooccurrence.BROADCAST_NODES])
    def test_page_rank(self, monkeypatch, setting, members, links, broadcast_nodes):
        setting("spark.sql.autoBroadcastJoinThreshold", -1)
        monkeypatch.setattr(cooccurrence, "BROADCAST_NODES", broadcast_nodes)
        scores = dict.fromkeys(links, 1 / len(links))
        for _ in range(6):
            scores = {
                item: 0.2 / len(links)
                + 0.8
                * sum(
                    scores[src] * weight / links[src].total()
                    for src, weight in neighbours.items()
                )
                for item, neighbours in links.items()
            }
        assert dict(cooccurrence.page_rank(members, 6, 0.8).collect()) == pytest.approx(
            scores
        )
