"""Test Hilbert curve indexing, shard balance and data skipping."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from alluvia.llm.hilbert import hilbert_index
from alluvia.llm.sharding import assign_shards, shard_bounds, write_shards
from tests.build import list_data_files, make_df
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)

DOC_METADATA_SCHEMA = "doc_id long, lang string, bytes long"


@pytest.mark.parametrize("dimensions, bits", [(1, 3), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(spark, dimensions, bits):
    axes = [F.shiftright("id", bits * axis) % 2**bits for axis in range(dimensions)]
    cells = spark.range(2 ** (bits * dimensions)).select(
        hilbert_index(axes, bits), *axes
    )
    sorted_cells = sorted(cells.collect())
    assert [cell[0] for cell in sorted_cells] == list(range(len(sorted_cells)))
    assert all(
        sum(abs(a - b) for a, b in zip(x[1:], y[1:])) == 1
        for x, y in pairwise(sorted_cells)
    )


@pytest.fixture(scope="module")
def facts(spark):
    """Return skewed metadata with nulls, duplicates and a third of the rows in one Hilbert cell."""
    rng = random.Random(1)
    rows = [
        (
            doc_id,
            rng.choice(["a", "b", "é", "", None]),
            rng.choice([None, rng.randrange(300)]),
        )
        for doc_id in range(400)
    ]
    rows += (
        [(doc_id, "a", 5) for doc_id in range(400, 600)]
        + [(None, None, None)] * 9
        + rows[:20]
    )
    return with_conflicting_columns(make_df(spark, DOC_METADATA_SCHEMA, *rows))


@pytest.mark.parametrize("weight, spread", [(None, 1), ("bytes", 2 * 300)])
def test_shards_are_balanced_hilbert_ranges_with_contiguous_slots(
    facts, tiny_slices, weight, spread
):
    sharded_df = assign_shards(facts, ["lang", "bytes"], 7, weight=weight)
    rows = sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot))
    assert Counter(row[:3] for row in rows) == Counter(
        row[:3] for row in facts.collect()
    )
    assert [row.curve_index for row in rows] == sorted(row.curve_index for row in rows)

    slots_by_shard = defaultdict(list)
    shard_weights = Counter()
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        shard_weights[row.shard] += max(row[weight] or 1, 1) if weight else 1
    assert list(slots_by_shard) == list(range(7))
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    assert max(shard_weights.values()) - min(shard_weights.values()) <= spread
    assert_conflicting_columns_preserved(sharded_df)


def test_filter_on_any_dimension_skips_most_shards(spark, tmp_path):
    grid = spark.range(4096).selectExpr(
        "id AS doc_id", "exp(id % 64) AS x", "id DIV 64 AS y"
    )
    write_shards(
        assign_shards(grid, ["x", "y"], 16), str(tmp_path / "out"), rows_per_file=100
    )
    bounds = shard_bounds(
        spark.read.parquet(str(tmp_path / "out")), ["x", "y"]
    ).collect()
    for column, value in (("x", 1.0), ("y", 40)):
        assert (
            sum(shard[column].low <= value <= shard[column].high for shard in bounds)
            == 4
        )

    slots_per_file = (
        pq.ParquetFile(path).read()["slot"]
        for path in list_data_files(tmp_path / "out/shard=3")
    )
    assert sorted(slots.to_pylist() for slots in slots_per_file) == [
        list(range(start, min(start + 100, 256))) for start in (0, 100, 200)
    ]


@pytest.mark.parametrize("count", [0, 2])
def test_too_few_rows_leave_shards_empty(spark, count):
    sharded_df = assign_shards(
        make_df(spark, DOC_METADATA_SCHEMA, *[(1, "a", 1)] * count), ["lang"], 24
    )
    assert [row.slot for row in sharded_df.collect()] == [0] * count
