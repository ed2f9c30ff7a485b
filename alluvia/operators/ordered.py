"""Skew-resistant window functions that spread a hot key across multiple tasks.

A standard window processes all rows of a key in one task. Here a key with too many rows for one
task is range-partitioned into slices using sampled boundaries. The window runs within each slice,
and a one-row summary per slice carries the result across the boundaries. Sampling affects only
load balancing: any boundaries give the same result.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from alluvia.functions.numbers import null_to_zero
from alluvia.operators.versions import ColumnNames, as_list
from alluvia.session import get_shuffle_partitions

# Session config: keys with fewer rows than this are never split.
MIN_SLICE_ROWS_CONF = "spark.alluvia.minSliceRows"
_SLICES_PER_PARTITION = 8
_MAX_SLICES = 50_000
_SAMPLES_PER_SLICE = 16

_START = Window.unboundedPreceding
_END = Window.unboundedFollowing


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function decomposed into the four steps needed to evaluate it across slices."""

    inside: Callable[[WindowSpec], Column]
    """Compute the local value, using only the row's own slice."""
    summary: Callable[[Column], Column]
    """Aggregate a slice into a summary for the other slices, given each row's sort key."""
    carried: Callable[[Column, WindowSpec], Column]
    """Compute a slice's carry-over value from the summaries of its key's slices."""
    combined: Callable[[Column, Column], Column]
    """Merge the local value and the carry-over value, which may be null, into the result."""
    adds_rows: bool = False
    """Whether duplicate rows would change the summary."""


def _running_aggregate(
    value: Column | str,
    agg_fn: Callable[[Column | str], Column],
    combine_fn: Callable[[Column, Column], Column],
    before: bool,
) -> SlicedWindowFunction:
    return SlicedWindowFunction(
        inside=lambda rows: agg_fn(value).over(
            rows.rowsBetween(_START, -1 if before else 0)
        ),
        summary=lambda sort_key: agg_fn(value),
        carried=lambda summary, slice_window: agg_fn(summary).over(
            slice_window.rowsBetween(_START, -1)
        ),
        combined=combine_fn,
        adds_rows=agg_fn is F.sum,
    )


def running_sum(value: Column | str, before: bool = False) -> SlicedWindowFunction:
    """Return the cumulative sum, or 0 for an empty frame. ``before`` excludes the current row."""
    return _running_aggregate(
        value,
        F.sum,
        lambda local, carry: null_to_zero(local) + null_to_zero(carry),
        before,
    )


def running_max(value: Column | str, before: bool = False) -> SlicedWindowFunction:
    """Return the cumulative maximum. ``before`` excludes the current row."""
    return _running_aggregate(value, F.max, F.greatest, before)


def row_position() -> SlicedWindowFunction:
    """Return the 1-based row number within the key, as a 64-bit integer."""
    return running_sum(F.lit(1))


def key_total(value: Column | str) -> SlicedWindowFunction:
    """Return the sum over all rows of the key."""
    return SlicedWindowFunction(
        inside=lambda rows: F.sum(value).over(rows.rowsBetween(_START, _END)),
        summary=lambda sort_key: F.sum(value),
        carried=lambda summary, slice_window: F.sum(summary).over(
            slice_window.rowsBetween(_START, _END)
        ),
        combined=lambda local, carry: F.coalesce(carry, local),
        adds_rows=True,
    )


def _adjacent_value(
    value_col: str, offset_fn: Callable[..., Column], boundary_fn: Callable[..., Column]
) -> SlicedWindowFunction:
    # The struct distinguishes an adjacent row with a null value from no adjacent row in this slice.
    wrapped = F.struct(F.col(value_col).alias("value"))
    return SlicedWindowFunction(
        inside=lambda rows: offset_fn(wrapped).over(rows),
        summary=lambda sort_key: boundary_fn(wrapped, sort_key),
        carried=lambda summary, slice_window: offset_fn(summary).over(slice_window),
        combined=lambda local, carry: F.coalesce(local, carry)["value"],
    )


def previous_value(value_col: str) -> SlicedWindowFunction:
    """Return the previous row's value (``lag``), or null for a key's first row."""
    return _adjacent_value(value_col, F.lag, F.max_by)


def following(value_col: str) -> SlicedWindowFunction:
    """Return the next row's value (``lead``), or null for a key's last row."""
    return _adjacent_value(value_col, F.lead, F.min_by)


class SlicedWindow:
    """A window partitioned by ``keys`` and ascending by ``order``, with hot keys split into slices.

    The constructor counts and samples ``rows``. It only needs the same distribution as the
    DataFrames scanned later, so pass the cheapest one that has it, usually the raw log. With no
    keys, all rows form one group. Rows that tie on ``order`` share a slice, so end it with a
    tie-breaker. ``min_slice_rows`` is the default for the session config; lower it for wide rows.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: ColumnNames,
        order: ColumnNames,
        min_slice_rows: int = 20_000,
    ):
        self._keys = as_list(keys)
        self._order = as_list(order)
        group_hash = F.xxhash64(F.lit(0), *self._keys)
        self._place = F.struct(group_hash.alias("_group"), *self._order)
        sort_keys = rows.select(self._place.alias("place"))
        skewed_groups, self._cuts = _choose_slice_boundaries(sort_keys, min_slice_rows)

        boundaries_json = F.lit("[" + ",".join(self._cuts) + "]")
        boundaries = F.from_json(
            boundaries_json, ArrayType(sort_keys.schema["place"].dataType)
        )
        self._is_cut = group_hash.isin(skewed_groups)
        self._slice = F.when(
            self._is_cut, _bisect_right(self._place, boundaries, len(self._cuts))
        )

    def scan(
        self,
        rows: DataFrame,
        *,
        distinct: bool = False,
        **columns: SlicedWindowFunction,
    ) -> DataFrame:
        """Add a column to ``rows`` for each window function. ``distinct`` deduplicates first."""
        partition_cols = [*self._keys, "_slice"] if self._cuts else self._keys
        sliced_df = rows.withColumn("_slice", self._slice) if self._cuts else rows
        input_df = (
            self._without_copies(sliced_df, partition_cols) if distinct else sliced_df
        )
        window = Window.partitionBy(*partition_cols).orderBy(*self._order)
        windowed_df = input_df.withColumns(
            {name: fn.inside(window) for name, fn in columns.items()}
        )

        if self._cuts:
            skewed_df = sliced_df.filter(self._is_cut)
            if distinct and any(fn.adds_rows for fn in columns.values()):
                skewed_df = skewed_df.distinct()
            # Safe to broadcast: one row per slice of a hot key, and the slice count is bounded.
            carry_df = F.broadcast(self._carries(skewed_df, columns))
            windowed_df = windowed_df.withColumn("_part", F.struct(*partition_cols))
            windowed_df = windowed_df.join(carry_df, "_part", "left")

        def finalize_column(name: str) -> Column:
            carry = F.col("_carried")[name] if self._cuts else F.lit(None)
            return columns[name].combined(F.col(name), carry).alias(name)

        return windowed_df.select(*rows.columns, *map(finalize_column, columns))

    def _without_copies(self, rows: DataFrame, partition_cols: list[str]) -> DataFrame:
        # Reuse the window's shuffle to deduplicate, unless a repeated boundary indicates
        # enough duplicates to fill a slice.
        if partition_cols and len(set(self._cuts)) == len(self._cuts):
            rows = rows.repartition(*partition_cols)
        return rows.distinct()

    def _carries(
        self, skewed_df: DataFrame, columns: dict[str, SlicedWindowFunction]
    ) -> DataFrame:
        slice_window = Window.partitionBy(*self._keys).orderBy("_slice")
        carry_exprs = (
            fn.carried(F.col(name), slice_window).alias(name)
            for name, fn in columns.items()
        )
        return (
            skewed_df.groupBy(*self._keys, "_slice")
            .agg(*(fn.summary(self._place).alias(name) for name, fn in columns.items()))
            .select(F.struct(*self._keys, "_slice"), F.struct(*carry_exprs))
            .toDF("_part", "_carried")
        )


def _choose_slice_boundaries(
    sort_keys: DataFrame, min_rows: int
) -> tuple[list[int], list[str]]:
    """Return the hashes of groups too large for one task, and ascending slice boundaries as JSON.

    The number of slices bounds both the sample and the result, regardless of the input size.
    """
    spark = sort_keys.sparkSession
    num_slices = min(_SLICES_PER_PARTITION * get_shuffle_partitions(spark), _MAX_SLICES)
    row_count = sort_keys.count()
    rows_per_slice = max(
        int(spark.conf.get(MIN_SLICE_ROWS_CONF, str(min_rows))), row_count // num_slices
    )
    if row_count <= rows_per_slice:
        return [], []

    stride = min(_SAMPLES_PER_SLICE, rows_per_slice)
    boundaries = F.filter(
        "places", lambda _, index: (index > 0) & (index % stride == 0)
    )
    boundaries_df = (
        sort_keys.sample(stride / rows_per_slice, seed=0)
        .groupBy("place._group")
        .agg(F.sort_array(F.collect_list("place")).alias("places"))
        .filter(F.size("places") > stride)
        .select("_group", F.transform(boundaries, lambda boundary: F.to_json(boundary)))
    )
    by_group = dict(sorted(boundaries_df.collect()))
    return list(by_group), [
        boundary for group in by_group for boundary in by_group[group]
    ]


def _bisect_right(value: Column, sorted_array: Column, length: int) -> Column:
    """Count the elements of a sorted array that are at most ``value``, using binary search."""
    steps = F.array(*(F.lit(1 << bit) for bit in reversed(range(length.bit_length()))))

    def advance(index: Column, step: Column) -> Column:
        next_index = index + step
        return F.when(
            F.try_element_at(sorted_array, next_index) <= value, next_index
        ).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance)


def value_ranks(rows: DataFrame, keys: ColumnNames, value_col: str) -> DataFrame:
    """Return one row per key and distinct value, with exact counts for ranks and percentiles.

    Within each key, ``equal`` counts rows with that value, ``lower`` counts rows with a smaller
    value, and ``total`` counts all rows.
    """
    counts = rows.groupBy(*as_list(keys), value_col).agg(F.count("*").alias("equal"))
    return SlicedWindow(rows, keys, value_col).scan(
        counts, lower=running_sum("equal", before=True), total=key_total("equal")
    )
