"""Sales reports that supplement the three gold tables.

``orders`` holds the current state of each order, one row per order. Regional reports require
enriched orders, as stored in silver.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alluvia.functions.numbers import sum_money, null_to_zero, whole_units
from alluvia.functions.text import (
    non_null_elements,
    id_set,
    is_non_empty,
    null_to_empty,
)
from alluvia.functions.times import explode_date_range, format_month
from alluvia.layers.measures import (
    HORIZON_DAYS,
    filter_orders_by_date,
    filter_orders_with_region,
)
from alluvia.model import BYTES, DATE, TEXT, schema
from alluvia.operators.joins import skew_join
from alluvia.operators.sketches import (
    daily_distinct_sketches,
    estimate_trailing_distinct,
)
from alluvia.operators.versions import top_per_key
from alluvia.sources.table import Table


def _with_order_month(orders: DataFrame) -> DataFrame:
    return filter_orders_by_date(orders).withColumn(
        "order_month", format_month("order_date")
    )


def _count_distinct_buyers() -> Column:
    return F.count_distinct(F.nullif("customerid", F.lit(""))).alias("buyers")


def compute_sales_rollup(orders: DataFrame) -> DataFrame:
    """Aggregate sales by month and region, with subtotals for each and a grand total.

    ``*`` marks a rolled-up dimension. Orders are pre-aggregated to one row per customer, month and
    region before the cube expands each row into four grouping sets.
    """
    group_cols = ["order_month", "region"]
    per_customer = (
        filter_orders_with_region(_with_order_month(orders))
        .groupBy(*group_cols, "customerid")
        .agg(F.count("*").alias("orders"), sum_money("totalamount").alias("revenue"))
    )
    grain_labels = F.lit(["month_region", "month", "region", "total"])
    totals = per_customer.cube(*group_cols).agg(
        F.get(grain_labels, F.grouping_id().cast("int")).alias("grain"),
        F.sum("orders").alias("order_count"),
        sum_money("revenue").alias("total_revenue"),
        F.count_distinct("customerid").alias("unique_customers"),
    )
    return totals.select(
        "grain",
        *(F.coalesce(name, F.lit("*")).alias(name) for name in group_cols),
        "order_count",
        "total_revenue",
        (F.col("total_revenue") / F.col("order_count")).alias("avg_order_value"),
        "unique_customers",
    )


def aggregate_sales_by_category(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Count units, orders and buyers by month and category (an empty string if unknown)."""
    order_lines = _with_order_month(orders).select(
        "orderid",
        "customerid",
        "order_month",
        F.explode(non_null_elements("productids")).alias("productid"),
    )
    return (
        skew_join(
            order_lines, products.select("productid", "category"), "productid", "left"
        )
        .groupBy(
            "orderid",
            "customerid",
            "order_month",
            null_to_empty("category").alias("category"),
        )
        .agg(F.count("*").alias("units"))
        .groupBy("order_month", "category")
        .agg(
            F.sum("units").alias("units_sold"),
            F.count("*").alias("order_count"),
            _count_distinct_buyers(),
        )
    )


def get_top_products(orders: DataFrame, count: int = 10) -> DataFrame:
    """Return the top products by order count per month and region, breaking ties by lowest ID."""
    group_cols = ["order_month", "region"]
    order_counts = (
        filter_orders_with_region(_with_order_month(orders))
        .select(*group_cols, F.explode(id_set("productids")).alias("productid"))
        .groupBy(*group_cols, "productid")
        .agg(F.count("*").alias("order_count"))
    )
    ranked = top_per_key(
        order_counts,
        group_cols,
        [F.desc("order_count"), "productid"],
        count,
        "product_rank",
    )
    return ranked.select(*group_cols, "product_rank", "productid", "order_count")


def compute_stock_cover(
    orders: DataFrame, products: DataFrame, today: date, days: int = 30
) -> DataFrame:
    """Compute each product's sales over the ``days`` ending ``today`` and its days of cover."""
    recent_sales = (
        filter_orders_by_date(orders, today - timedelta(days - 1), today)
        .select(
            "customerid", F.explode(non_null_elements("productids")).alias("productid")
        )
        .groupBy("productid")
        .agg(F.count("*").alias("units_sold"), _count_distinct_buyers())
    )
    stock = whole_units("stocklevel")
    return products.join(recent_sales, "productid", "left").select(
        "productid",
        stock.alias("current_stock"),
        null_to_zero("units_sold").alias("units_sold"),
        null_to_zero("buyers").alias("buyers"),
        (float(days) * F.greatest(stock, F.lit(0)) / recent_sales["units_sold"]).alias(
            "days_of_cover"
        ),
    )


def build_daily_series(
    orders: DataFrame, measure: Column, start_date: date, end_date: date
) -> DataFrame:
    """Aggregate ``measure`` daily as ``value`` for each region with orders, filling gaps with 0."""
    daily = (
        filter_orders_with_region(filter_orders_by_date(orders, start_date, end_date))
        .groupBy("region", "order_date")
        .agg(measure.alias("value"))
    )
    # The collected map is bounded: a region has at most one entry per date in the range.
    by_date = F.map_from_entries(F.collect_list(F.struct("order_date", "value")))
    return (
        daily.groupBy("region")
        .agg(by_date.alias("by_date"))
        .withColumn("order_date", explode_date_range(start_date, end_date))
        .withColumn("value", null_to_zero(F.col("by_date")[F.col("order_date")]))
        .drop("by_date")
    )


def detect_order_count_anomalies(
    orders: DataFrame,
    start_date: date,
    end_date: date,
    baseline_days: int = 28,
    z_threshold: int = 3,
) -> DataFrame:
    """Flag anomalies in each region's daily order count against a trailing baseline.

    Output starts on the first date with a full baseline window. The z-score comparison is
    rearranged into exact integer arithmetic, so a count exactly at the threshold is never flagged.
    """
    days = baseline_days
    baseline_window = (
        Window.partitionBy("region").orderBy("order_date").rowsBetween(-days, -1)
    )
    order_count = F.col("value").cast("decimal(15,0)")
    baseline_sum = F.col("total")
    sum_of_squares = F.col("squares")
    scaled_variance = days * sum_of_squares - baseline_sum * baseline_sum
    scaled_deviation = days * order_count - baseline_sum
    return (
        build_daily_series(orders, F.count("*"), start_date, end_date)
        .withColumn("total", F.sum(order_count).over(baseline_window))
        .withColumn("squares", F.sum(order_count * order_count).over(baseline_window))
        .filter(F.col("order_date") >= start_date + timedelta(days))
        .select(
            "region",
            "order_date",
            F.col("value").alias("order_count"),
            (baseline_sum.cast("double") / days).alias("baseline_mean"),
            (F.sqrt(scaled_variance) / days).alias("baseline_stddev"),
            (
                scaled_deviation * scaled_deviation > z_threshold**2 * scaled_variance
            ).alias("is_anomaly"),
        )
    )


def compute_order_value_quantiles(
    orders: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Approximate order value percentiles by month and region, with a rank error within 0.1%."""
    quantiles = [percentile / 100 for percentile in percentiles]
    group_cols = ["order_month", "region"]
    return (
        filter_orders_with_region(_with_order_month(orders))
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("order_count"),
            F.percentile_approx(null_to_zero("totalamount"), quantiles, 2000).alias(
                "amounts"
            ),
        )
        .select("*", F.posexplode("amounts").alias("place", "order_value"))
        .withColumn("pct", F.get(F.lit(list(percentiles)), "place"))
        .select(*group_cols, "pct", "order_count", "order_value")
    )


def get_customer_sketch_table(spark: SparkSession, path: str) -> Table:
    table_schema = schema(order_date=DATE, region=TEXT, sketch=BYTES)
    return Table(spark, path, table_schema, key=["order_date", "region"])


def build_customer_sketches(orders: DataFrame) -> DataFrame:
    """Build a distinct-count sketch of customers per date and region, a few kilobytes each."""
    valid_orders = filter_orders_with_region(filter_orders_by_date(orders)).filter(
        is_non_empty("customerid")
    )
    return daily_distinct_sketches(valid_orders, "order_date", "region", "customerid")


def estimate_trailing_customers(
    sketches: DataFrame,
    start_date: date,
    end_date: date,
    horizons: Sequence[int] = HORIZON_DAYS,
) -> DataFrame:
    """Estimate distinct customers per region over each trailing window, using only the sketches."""
    estimates = estimate_trailing_distinct(
        sketches, "order_date", "region", horizons, start_date, end_date
    )
    return estimates.withColumnRenamed("estimate", "unique_customers")
