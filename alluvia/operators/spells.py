"""Daily change log state as validity intervals, avoiding one row per key per day."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alluvia.functions.numbers import null_to_zero
from alluvia.functions.times import (
    explode_date_range,
    midnight_after,
    timestamp_literal,
)
from alluvia.operators.versions import latest_per_key, union_by_name


def validity_intervals(versions: DataFrame, key: str) -> DataFrame:
    """Return each version that was its key's latest at the end of a day, with its validity period.

    Each version is visible from its ``from_day``. The new column ``to_day`` is the first day on
    which a greater ``seq`` is visible, or null if it is never superseded. Versions are deduplicated
    to one per key and day before windowing, so the number of days bounds the largest partition.
    """
    latest_first = Window.partitionBy(key).orderBy(F.desc("seq"))
    superseded_on = F.min("from_day").over(
        latest_first.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        latest_per_key(versions, [key, "from_day"])
        .withColumn("to_day", superseded_on)
        .filter(F.col("to_day").isNull() | (F.col("from_day") < F.col("to_day")))
    )


def daily_validity_intervals(
    change_log: DataFrame,
    key: str,
    start_date: date,
    end_date: date | None = None,
    snapshot: DataFrame | None = None,
) -> DataFrame:
    """Compute :func:`validity_intervals` by landing date, from ``start_date`` to ``end_date``.

    A key's row in ``snapshot`` stays valid until its first change record lands.
    """
    if end_date is not None:
        change_log = change_log.filter(
            F.col("landed_at") < timestamp_literal(midnight_after(end_date))
        )
    versions = change_log if snapshot is None else union_by_name([change_log, snapshot])
    from_day = F.greatest(F.col("landed_at").cast("date"), F.lit(start_date))
    return validity_intervals(versions.withColumn("from_day", from_day), key)


def daily_totals(
    intervals: DataFrame,
    group_col: str,
    groups: Sequence[str],
    measures: Sequence[str],
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Sum each measure over the active intervals, for every ``day`` and each of ``groups``.

    An interval is ``[from_day, to_day)``, or open-ended if ``to_day`` is null. Its measures are
    added on ``from_day`` and subtracted on ``to_day``, and the totals are a running sum of the net
    daily changes. Days with no active intervals are zero-filled.
    """
    boundaries = F.array(
        F.struct(F.col("from_day").alias("day"), F.lit(1).alias("sign")),
        F.struct(F.col("to_day").alias("day"), F.lit(-1).alias("sign")),
    )
    deltas = intervals.select(group_col, *measures, F.inline(boundaries)).filter(
        F.col("day") <= end_date
    )
    date_spine = (
        intervals.sparkSession.range(1, numPartitions=1)
        .select(explode_date_range(start_date, end_date).alias("day"))
        .withColumn(group_col, F.explode(F.lit(list(groups))))
    )
    cumulative_window = Window.partitionBy(group_col).orderBy("day")
    return (
        union_by_name([deltas.filter(F.col(group_col).isin(*groups)), date_spine])
        .groupBy(group_col, "day")
        .agg(*(F.sum(F.col(name) * F.col("sign")).alias(name) for name in measures))
        .withColumns(
            {
                name: null_to_zero(F.sum(name).over(cumulative_window))
                for name in measures
            }
        )
        .filter(F.col("day") >= start_date)
    )
