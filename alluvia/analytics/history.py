"""History rebuilt from change logs: SCD Type 2 versions, point-in-time snapshots and daily totals.

A log is ordered by ``seq``, and a row becomes visible at its ``landed_at``. The two orderings can
differ because of late-arriving rows.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alluvia.functions.numbers import (
    STOCK_STATUSES,
    to_money,
    is_out_of_stock,
    money_overflow,
    stock_status,
    whole_units,
)
from alluvia.functions.text import is_distinct_from
from alluvia.functions.times import midnight_after, timestamp_literal
from alluvia.layers.measures import HORIZON_DAYS, filter_orders_by_date
from alluvia.model import DATE, LONG, OPEN_STATUSES, Entity, schema
from alluvia.operators.ordered import (
    SlicedWindow,
    following,
    row_position,
    previous_value,
    running_sum,
)
from alluvia.operators.spells import (
    daily_validity_intervals,
    daily_totals,
    validity_intervals,
)
from alluvia.sources.table import Table


def build_scd2_history(
    log: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 history, with a new version and validity range when ``tracked_cols`` change."""
    window = SlicedWindow(log, key, "seq")
    states = log.select(key, "seq", "landed_at", F.struct(*tracked_cols).alias("state"))
    with_previous = window.scan(states, distinct=True, earlier=previous_value("state"))
    state_changes = with_previous.filter(is_distinct_from("state", "earlier"))
    versions = window.scan(
        state_changes,
        number=row_position(),
        to_seq=following("seq"),
        valid_to=following("landed_at"),
    )
    return versions.select(
        key,
        F.col("number").cast("int").alias("version_number"),
        "state.*",
        F.col("seq").alias("from_seq"),
        "to_seq",
        F.col("landed_at").alias("valid_from"),
        "valid_to",
        F.col("to_seq").isNull().alias("is_current"),
    )


def extract_price_changes(product_log: DataFrame) -> DataFrame:
    """Return each product's first known price and all later changes, ignoring null prices."""
    prices = product_log.select("productid", "seq", "landed_at", "price").dropna()
    prices = prices.withColumnsRenamed(
        {"landed_at": "changed_at", "price": "new_price"}
    )
    ratio = F.try_divide("new_price", "old_price").alias("price_ratio")
    return (
        SlicedWindow(product_log, "productid", "seq")
        .scan(prices, distinct=True, old_price=previous_value("new_price"))
        .filter(is_distinct_from("new_price", "old_price"))
        .select("productid", "seq", "changed_at", "old_price", "new_price", ratio)
    )


def find_stockout_periods(product_log: DataFrame) -> DataFrame:
    """Find each product's contiguous out-of-stock periods and the restocks that ended them.

    Uses gaps-and-islands grouping: a period's rows and its restock row are all preceded by the same
    number of in-stock rows.
    """
    stock_levels = product_log.select(
        "productid", "seq", "landed_at", "stocklevel"
    ).dropna()
    is_stockout = is_out_of_stock(F.col("stocklevel"))
    return (
        SlicedWindow(product_log, "productid", "seq")
        .scan(
            stock_levels,
            distinct=True,
            episode=running_sum((~is_stockout).cast("int"), before=True),
        )
        .groupBy("productid", "episode")
        .agg(
            F.min("seq").alias("start_seq"),
            F.min_by("landed_at", "seq").alias("started_at"),
            F.max(F.when(~is_stockout, F.col("landed_at"))).alias("ended_at"),
            F.count_if(is_stockout).alias("change_count"),
            F.max(F.when(~is_stockout, F.col("stocklevel"))).alias("restocked_to"),
        )
        .filter(F.col("change_count") > 0)
        .drop("episode")
    )


def build_daily_snapshots(log: DataFrame, key: str, days: Sequence[date]) -> DataFrame:
    """Build an end-of-day table snapshot for each of ``days``, identified by ``snapshot_date``.

    Each row is shuffled once, before it is exploded into the snapshots that contain it.
    """
    days = sorted(set(days))
    landed_at = F.col("landed_at")
    first_seen = F.coalesce(
        *(
            F.when(landed_at < timestamp_literal(midnight_after(day)), day)
            for day in days
        )
    )
    versions = log.withColumn("from_day", first_seen).filter(
        F.col("from_day").isNotNull()
    )

    def is_valid_on(day: Column) -> Column:
        return (day >= F.col("from_day")) & (
            F.col("to_day").isNull() | (day < F.col("to_day"))
        )

    snapshot_date = F.explode(F.filter(F.lit(days), is_valid_on)).alias("snapshot_date")
    return validity_intervals(versions, key).select(snapshot_date, *log.columns)


def get_snapshot_table(spark: SparkSession, path: str, entity: Entity) -> Table:
    """Return the output table for :func:`build_daily_snapshots`.

    It is partitioned by ``snapshot_date`` so that each snapshot can be read independently.
    """
    snapshot_schema = schema(entity.source_schema, seq=LONG, snapshot_date=DATE)
    return Table(spark, path, snapshot_schema, partition_by=["snapshot_date"])


def _total_with_overflow(total_col: str) -> Column:
    """Add the overflow amounts in ``excess`` to a sum of :func:`to_money` values."""
    return F.col(total_col).cast("double") + F.col("excess")


def compute_daily_key_metrics(
    order_log: DataFrame, baseline: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute key metrics as of the end of each day. ``baseline`` holds orders predating the log.

    A version counts toward a metric while it is current and its order date is within the metric's
    lookback window.
    """
    valid_from = F.col("from_day")
    valid_to = F.col("to_day")
    order_date = F.col("order_date")

    def build_metric_interval(metric: str, start: Column, days: int) -> Column:
        end = F.least(valid_to, F.date_add(order_date, days + 1))
        return F.struct(
            F.lit(metric).alias("metric"), start.alias("from_day"), end.alias("to_day")
        )

    metric_windows = {"revenue_today": (F.greatest(valid_from, order_date), 0)}
    metric_windows |= {f"revenue_{days}d": (valid_from, days) for days in HORIZON_DAYS}
    metric_intervals = F.array(
        *(
            build_metric_interval(metric, *bounds)
            for metric, bounds in metric_windows.items()
        )
    )
    amount = F.col("totalamount")
    measures = {
        "orders": F.lit(1),
        "revenue": to_money(amount),
        "excess": money_overflow(amount),
    }
    intervals = (
        filter_orders_by_date(
            daily_validity_intervals(
                order_log, "orderid", start_date, end_date, baseline
            )
        )
        .groupBy(valid_from, valid_to, order_date)
        .agg(*(F.sum(value).alias(name) for name, value in measures.items()))
        .select(*measures, F.inline(metric_intervals))
        .filter(valid_from < valid_to)
    )

    def pivot_metric(metric: str, measure: Column) -> Column:
        return F.max(F.when(F.col("metric") == metric, measure))

    totals = daily_totals(
        intervals, "metric", list(metric_windows), list(measures), start_date, end_date
    )
    return totals.groupBy(F.col("day").alias("metric_date")).agg(
        pivot_metric("revenue_today", F.col("orders")).alias("orders_today"),
        *(
            pivot_metric(metric, _total_with_overflow("revenue")).alias(metric)
            for metric in metric_windows
        ),
    )


def compute_daily_backlog(
    order_log: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute the end-of-day order count and total amount for each open status."""
    amount = F.col("totalamount")
    measures = {
        "order_count": F.lit(1),
        "amount": to_money(amount),
        "excess": money_overflow(amount),
    }
    intervals = daily_validity_intervals(
        order_log, "orderid", start_date, end_date
    ).withColumns(measures)
    totals = daily_totals(
        intervals, "status", OPEN_STATUSES, list(measures), start_date, end_date
    )
    total_amount = _total_with_overflow("amount").alias("total_amount")
    return totals.select(
        F.col("day").alias("backlog_date"), "status", "order_count", total_amount
    )


def compute_daily_inventory(
    product_log: DataFrame, baseline: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute the end-of-day product count, units and stock value for each stock status."""
    stock = whole_units("stocklevel")
    value_measures = {
        "value": stock * to_money("price"),
        "excess": stock * money_overflow("price"),
    }
    measures = {"product_count": F.lit(1), "units": stock.cast(LONG), **value_measures}
    intervals = daily_validity_intervals(
        product_log, "productid", start_date, end_date, baseline
    ).withColumns({"stock_status": stock_status(stock), **measures})
    totals = daily_totals(
        intervals, "stock_status", STOCK_STATUSES, list(measures), start_date, end_date
    )
    return totals.select(
        F.col("day").alias("stock_date"),
        "stock_status",
        "product_count",
        "units",
        _total_with_overflow("value").alias("stock_value"),
    )
