"""Approximate aggregations using mergeable sketches of bounded size."""

import math
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2**13 registers: at most 8 KB per sketch, and a standard error of about 1.2%.
DISTINCT_PRECISION = 13

_MERGE_GROUPS = 256
_TRACKED_PER_REPORTED = 50


def daily_distinct_sketches(
    df: DataFrame, day_col: str, group_col: str, value_col: str
) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of ``value_col`` for each day and group."""
    return df.groupBy(day_col, group_col).agg(
        F.hll_sketch_agg(value_col, DISTINCT_PRECISION).alias("sketch")
    )


def estimate_trailing_distinct(
    sketches: DataFrame,
    day_col: str,
    group_col: str,
    horizons: Sequence[int],
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Estimate each group's distinct count over the ``horizon_days`` before each ``as_of_date``.

    Both window bounds are inclusive. Returns an ``estimate`` for each window containing a sketch.
    """
    first_as_of = F.greatest(F.col(day_col), F.lit(start_date))
    last_as_of = F.least(F.date_add(day_col, F.col("horizon_days")), F.lit(end_date))
    return (
        sketches.filter(
            F.col(day_col).between(start_date - timedelta(max(horizons)), end_date)
        )
        .withColumn("horizon_days", F.explode(F.lit(list(horizons))))
        .filter(first_as_of <= last_as_of)
        # Shuffle before exploding dates: one sketch per day is far cheaper than one per window.
        .repartition(
            sketches.sparkSession.sparkContext.defaultParallelism,
            group_col,
            "horizon_days",
        )
        .withColumn("as_of_date", F.explode(F.sequence(first_as_of, last_as_of)))
        .groupBy("as_of_date", group_col, "horizon_days")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("estimate"))
    )


def frequent_values(
    df: DataFrame, group_col: str, value_col: str, share: float
) -> DataFrame:
    """Find heavy hitters: all values with at least ``share`` of their group, none below half that.

    Each task keeps one frequent-items sketch per group. Only sketches are shuffled, and they are
    merged in two stages. The error in ``estimated_count`` is less than ``share * total / 10``.
    """
    max_tracked = F.lit(math.ceil(_TRACKED_PER_REPORTED / share))
    partial_sketch = F.call_function(
        "approx_top_k_accumulate", F.col(value_col), max_tracked
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_tracked
    )
    top_k = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(math.ceil(2 / share))
    )
    return (
        df.filter(F.col(value_col).isNotNull())
        .withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy(group_col, "merge_group")
        .agg(partial_sketch.alias("sketch"), F.count("*").alias("total"))
        .groupBy(group_col)
        .agg(merged_sketch.alias("sketch"), F.sum("total").alias("total"))
        .select(group_col, F.inline(top_k).alias(value_col, "estimated_count"), "total")
        .filter(F.col("estimated_count") >= 0.75 * share * F.col("total"))
    )
