"""Time range joins and aggregations that avoid a cross join.

Ranges are half-open intervals ``(start, end]`` and may overlap. A range whose start is not before
its end is empty.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alluvia.operators.joins import skew_join
from alluvia.operators.ordered import SlicedWindow, following, running_sum
from alluvia.operators.versions import union_by_name


def _range_boundaries(ranges: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Emit two rows per range: ``_opens`` is 1 at its start ``_time`` and -1 at its end."""
    boundaries = F.array(
        F.struct(F.least(start_col, end_col).alias("_time"), F.lit(1).alias("_opens")),
        F.struct(F.col(end_col).alias("_time"), F.lit(-1).alias("_opens")),
    )
    return ranges.select("*", F.inline(boundaries))


def count_in_ranges(
    ranges: DataFrame,
    start_col: str,
    end_col: str,
    df: DataFrame,
    time_col: str,
    output_col: str,
) -> DataFrame:
    """Return the distinct ``ranges``, each with the number of rows it contains in ``output_col``.

    The count is the difference between the cumulative counts at the range's end and start.
    """
    boundaries = _range_boundaries(ranges, start_col, end_col)
    row_times = df.select(F.col(time_col).alias("_time"), F.lit(1).alias("_rows"))
    events = union_by_name([row_times, boundaries.select("_time", "_opens")])
    counts_by_time = events.groupBy("_time").agg(
        F.count("_rows").alias("_rows"), F.count("_opens").alias("_edges")
    )
    cumulative_counts = (
        SlicedWindow(events, [], "_time")
        .scan(counts_by_time, _reached=running_sum("_rows"))
        .filter(F.col("_edges") > 0)
        .select("_time", "_reached")
    )
    return (
        skew_join(boundaries, cumulative_counts, "_time")
        .groupBy(*ranges.columns)
        .agg(F.sum(-F.col("_opens") * F.col("_reached")).alias(output_col))
    )


def filter_outside_ranges(
    df: DataFrame, time_col: str, ranges: DataFrame, start_col: str, end_col: str
) -> DataFrame:
    """Return the rows whose ``time_col`` falls outside every range.

    Ranges are first reduced to disjoint intervals, and each row is compared only with the
    intervals that overlap its day.
    """
    boundaries = _range_boundaries(
        ranges.select(start_col, end_col), start_col, end_col
    )
    deltas = (
        boundaries.groupBy("_time")
        .agg(F.sum("_opens").alias("_opens"))
        .filter("_opens != 0")
    )
    covered_intervals = (
        SlicedWindow(boundaries, [], "_time")
        .scan(deltas, _depth=running_sum("_opens"), _until=following("_time"))
        .filter(F.col("_depth") > 0)
    )
    return _join_by_day(df, time_col, covered_intervals, "left_anti")


def with_earliest_range_end(
    df: DataFrame,
    time_col: str,
    ranges: DataFrame,
    start_col: str,
    end_col: str,
    output_col: str,
) -> DataFrame:
    """Return each distinct row with the earliest end of any range that contains it, or null."""
    intervals = (
        ranges.filter(F.col(start_col) < F.col(end_col))
        .select(start_col, end_col)
        .toDF("_time", "_until")
    )
    joined = _join_by_day(df, time_col, intervals.distinct(), "left")
    return joined.groupBy(*df.columns).agg(F.min("_until").alias(output_col))


def _join_by_day(
    df: DataFrame, time_col: str, intervals: DataFrame, how: str
) -> DataFrame:
    """Join rows to the ``(_time, _until]`` intervals that contain them, binned by day."""
    days = F.sequence(F.col("_time").cast("date"), F.col("_until").cast("date"))
    row_time = F.col(time_col)
    in_interval = (
        (row_time.cast("date") == F.col("_day"))
        & (row_time > F.col("_time"))
        & (row_time <= F.col("_until"))
    )
    return df.join(
        intervals.select("_time", "_until", F.explode(days).alias("_day")),
        in_interval,
        how,
    )
