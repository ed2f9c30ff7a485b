"""Business measures for the gold layer, as transformations of silver DataFrames.

An order is attributed to the date in its ``orderdate`` regardless of status, and is excluded if
that string is not a valid timestamp. "The last N days" means dated today minus N or later, so it
spans N + 1 dates and includes future-dated orders.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alluvia.functions.numbers import sum_money, null_to_zero, stock_status, whole_units
from alluvia.functions.times import parse_time
from alluvia.operators.versions import top_n_rows

HORIZON_DAYS = (7, 30, 90)


def with_order_time(orders: DataFrame) -> DataFrame:
    """Add ``ordered_at`` and ``order_date``, which are null if ``orderdate`` is unparseable.

    An ``order_date`` already stored in silver is preserved to allow predicate pushdown.
    """
    parsed_orders = orders.withColumn("ordered_at", parse_time("orderdate"))
    if "order_date" in orders.columns:
        return parsed_orders
    return parsed_orders.withColumn("order_date", F.col("ordered_at").cast("date"))


def filter_orders_by_date(
    orders: DataFrame, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Return orders with a valid date, optionally from ``first`` to ``last`` inclusive.

    Valid dates sort lexicographically, so the bounds are applied to the raw string column, where
    they can be pushed down to Parquet.
    """
    if first is not None:
        orders = orders.filter(F.col("orderdate") >= first.isoformat())
    if last is not None:
        orders = orders.filter(F.col("orderdate") <= f"{last.isoformat()} 23:59:59")
    return with_order_time(orders).filter(F.col("order_date").isNotNull())


def filter_orders_with_region(orders: DataFrame) -> DataFrame:
    """Return orders with a non-null ``region``. Empty (unknown customer) is a separate region."""
    return orders.withColumn("region", F.col("customer_region")).filter(
        F.col("region").isNotNull()
    )


def aggregate_sales_by_date_and_region(orders: DataFrame) -> DataFrame:
    """Aggregate order count, revenue, average value and distinct customers by date and region.

    The exact distinct count makes Spark shuffle by customer first, which reduces skew from a large
    region.
    """
    revenue = sum_money("totalamount")
    return orders.groupBy("order_date", F.col("customer_region").alias("region")).agg(
        F.count("*").alias("order_count"),
        revenue.alias("total_revenue"),
        (revenue / F.count("*")).alias("avg_order_value"),
        F.count_distinct("customerid").alias("unique_customers"),
    )


def daily_sales(orders: DataFrame) -> DataFrame:
    """Apply :func:`aggregate_sales_by_date_and_region` to orders with a valid date and a region."""
    return aggregate_sales_by_date_and_region(
        filter_orders_with_region(filter_orders_by_date(orders))
    )


def compute_product_status(products: DataFrame) -> DataFrame:
    """Return each product's price, stock level and stock status."""
    stock = whole_units("stocklevel")
    return products.select(
        "productid",
        F.col("name").alias("product_name"),
        null_to_zero("price").alias("current_price"),
        stock.alias("current_stock"),
        stock_status(stock).alias("stock_status"),
    )


def key_metrics(
    orders: DataFrame, today: date, horizon_days: Sequence[int] = HORIZON_DAYS
) -> DataFrame:
    """Compute today's order count and revenue, and revenue per trailing window, in one scan.

    Returns one row per metric, even when there are no orders.
    """
    order_date = F.col("order_date")
    amount = F.col("totalamount")
    metrics = {
        "orders_today": F.count_if(order_date == today),
        "revenue_today": sum_money(F.when(order_date == today, amount)),
    }
    for days in horizon_days:
        metrics[f"revenue_{days}d"] = sum_money(
            F.when(order_date >= today - timedelta(days), amount)
        )
    return (
        filter_orders_by_date(orders, today - timedelta(max(horizon_days, default=0)))
        .agg(
            *(
                null_to_zero(value).cast("double").alias(name)
                for name, value in metrics.items()
            )
        )
        .unpivot([], list(metrics), "metric_name", "metric_value")
    )


def build_sales_report(daily_sales_df: DataFrame) -> DataFrame:
    """Sum sales and order counts by date and region from the daily sales table."""
    return daily_sales_df.groupBy("order_date", "region").agg(
        sum_money("total_revenue").alias("total_sales"),
        F.sum("order_count").alias("order_count"),
    )


def get_recent_sales(daily_sales_df: DataFrame, limit: int = 30) -> DataFrame:
    """Return the latest ``limit`` rows (not days) of :func:`build_sales_report`."""
    return top_n_rows(
        build_sales_report(daily_sales_df), [F.desc("order_date"), "region"], limit
    )
