"""Order status transitions and fulfilment times."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alluvia.functions.text import is_distinct_from
from alluvia.functions.times import format_month, seconds_between
from alluvia.layers.measures import filter_orders_by_date
from alluvia.layers.silver import enrich_orders
from alluvia.operators.ordered import SlicedWindow, previous_value, value_ranks
from alluvia.sources.scratch import checkpointed


def _seconds_to_hours(seconds: Column) -> Column:
    return seconds.cast("double") / 3600


def summarize_status_transitions(order_log: DataFrame) -> DataFrame:
    """Compute the count, distinct orders and mean duration in hours for each status transition.

    Transitions that skip a status or go backward are included. Late-arriving records can produce
    negative durations, which are clamped to zero.
    """
    window = SlicedWindow(order_log, "orderid", "seq")
    statuses = order_log.select("orderid", "seq", "landed_at", "status").dropna()
    with_previous = window.scan(
        statuses, distinct=True, from_status=previous_value("status")
    )
    status_changes = with_previous.filter(is_distinct_from("status", "from_status"))
    duration = F.greatest(seconds_between(F.col("since"), F.col("landed_at")), F.lit(0))
    return (
        window.scan(status_changes, since=previous_value("landed_at"))
        .filter(F.col("from_status").isNotNull())
        .groupBy("from_status", F.col("status").alias("to_status"))
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("orderid").alias("order_count"),
            (_seconds_to_hours(F.sum(duration)) / F.count("*")).alias("mean_hours"),
        )
    )


def compute_stage_durations(order_log: DataFrame, stages: Sequence[str]) -> DataFrame:
    """Compute the ``seconds`` from order placement until each ``stage`` status first landed.

    Orders with no logged insert are excluded, as they may have reached a stage before the log began.
    """
    landed_at = F.col("landed_at")
    stage_times = (
        F.struct(
            F.lit(stage).alias("stage"),
            F.min(F.when(F.col("status") == stage, landed_at)),
        )
        for stage in stages
    )
    orders = (
        order_log.groupBy("orderid")
        .agg(
            F.max_by(F.struct("customerid", "orderdate"), "seq").alias("latest"),
            F.bool_or(F.col("event_name") == "INSERT").alias("inserted"),
            F.array(*stage_times).alias("reached"),
        )
        .filter("inserted")
    )
    return (
        filter_orders_by_date(orders.select("latest.*", "reached"))
        .select("*", F.inline("reached").alias("stage", "reached_at"))
        .withColumn(
            "seconds", seconds_between(F.col("ordered_at"), F.col("reached_at"))
        )
        .filter(F.col("seconds") >= 0)
    )


def summarize_fulfilment_times(
    order_log: DataFrame,
    customers: DataFrame,
    stages: Sequence[str] = ("shipped", "delivered"),
) -> DataFrame:
    """Compute the exact median and p90 of :func:`compute_stage_durations` by month and region."""
    group_cols = ["order_month", "region", "stage"]
    durations = checkpointed(
        enrich_orders(compute_stage_durations(order_log, stages), customers)
        .withColumns(
            {
                "order_month": format_month("order_date"),
                "region": F.col("customer_region"),
            }
        )
        .select(*group_cols, "seconds")
    )

    def percentile_hours(percent: int) -> Column:
        meets_percentile = (F.col("lower") + F.col("equal")) * 100 >= F.col(
            "total"
        ) * percent
        return _seconds_to_hours(F.min(F.when(meets_percentile, F.col("seconds"))))

    return (
        value_ranks(durations, group_cols, "seconds")
        .groupBy(*group_cols)
        .agg(
            F.sum("equal").alias("order_count"),
            percentile_hours(50).alias("median_hours"),
            percentile_hours(90).alias("p90_hours"),
        )
    )
