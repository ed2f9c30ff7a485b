"""Data quality audits of the medallion layers: rule violations and drift from the source."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alluvia.functions.numbers import sum_money, null_to_zero
from alluvia.functions.text import (
    is_distinct_from,
    non_null_elements,
    id_set,
    is_non_empty,
    null_to_empty,
)
from alluvia.functions.times import parse_time
from alluvia.layers.deletes import get_latest_changes
from alluvia.layers.gold import REFRESH_DAYS
from alluvia.layers.measures import (
    HORIZON_DAYS,
    filter_orders_by_date,
    filter_orders_with_region,
)
from alluvia.layers.silver import enrich_orders
from alluvia.model import (
    CLOSED_STATUSES,
    LONG,
    OPEN_STATUSES,
    ORDERS,
    TEXT_LIST,
    schema,
)
from alluvia.operators.joins import skew_join
from alluvia.operators.spells import daily_validity_intervals
from alluvia.sources.scratch import cached
from alluvia.sources.table import Table


def reconcile(
    silver: DataFrame, source: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return keys missing from either side or whose ``columns`` differ, with both sides' values."""
    sides = {"silver": silver, "source": source}
    silver_rows, source_rows = (
        sides[side].select(key, F.struct(*columns).alias(side)) for side in sides
    )
    mismatch_type = (
        F.when(F.col("source").isNull(), "only_in_silver")
        .when(F.col("silver").isNull(), "only_in_source")
        .otherwise("differs")
    )
    values = (
        F.col(side)[name].alias(f"{side}_{name}") for name in columns for side in sides
    )
    mismatches = silver_rows.join(source_rows, key, "full").filter(
        is_distinct_from("silver", "source")
    )
    return mismatches.select(key, mismatch_type.alias("finding"), *values)


def _order_checks() -> dict[str, Column]:
    """Map each check name to its failure condition."""
    has_customer = is_non_empty("customerid")
    basket_size = null_to_zero(F.array_size("productids"))
    return {
        "no_customer": ~has_customer,
        "unknown_customer": has_customer & F.col("customer_found").isNull(),
        "bad_date": parse_time("orderdate").isNull(),
        "bad_status": ~null_to_empty("status").isin(*OPEN_STATUSES, *CLOSED_STATUSES),
        "bad_amount": null_to_zero("totalamount") <= 0,
        "bad_item_count": is_distinct_from("itemcount", basket_size),
        "repeated_product": F.size(id_set("productids"))
        < F.size(non_null_elements("productids")),
        "unknown_product": F.col("product_missing").isNotNull(),
    }


def find_failing_orders(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return orders that fail any quality check, with the failed check names in ``checks``."""
    line_items = orders.select("orderid", F.explode("productids").alias("productid"))
    unmatched_items = skew_join(
        line_items, products.select("productid").distinct(), "productid", "left_anti"
    )
    missing_product_flags = unmatched_items.select(
        "orderid", F.lit(True).alias("product_missing")
    ).distinct()
    known_customers = customers.select(
        "customerid", F.lit(True).alias("customer_found")
    )
    failed_checks = F.array(
        *(F.when(condition, name) for name, condition in _order_checks().items())
    )
    return (
        skew_join(
            orders.join(missing_product_flags, "orderid", "left"),
            known_customers,
            "customerid",
            "left",
        )
        .select(*orders.columns, F.array_compact(failed_checks).alias("checks"))
        .filter(F.size("checks") > 0)
    )


def get_failing_orders_table(spark: SparkSession, path: str) -> Table:
    return Table(spark, path, schema(ORDERS.source_schema, checks=TEXT_LIST))


def check_orders(
    orders: DataFrame, customers: DataFrame, products: DataFrame, failures_table: Table
) -> DataFrame:
    """Write the output of :func:`find_failing_orders` and return the failure count per check."""
    with cached(orders):
        order_count = orders.count()
        failures_table.replace(find_failing_orders(orders, customers, products))
    check_names = list(_order_checks())
    return (
        failures_table.read()
        .agg(
            *(
                F.count_if(F.array_contains("checks", name)).alias(name)
                for name in check_names
            )
        )
        .unpivot([], check_names, "check_name", "orders_failed")
        .select(
            "check_name",
            F.lit(order_count).cast(LONG).alias("orders_checked"),
            "orders_failed",
        )
    )


def find_late_arriving_orders(
    order_log: DataFrame,
    baseline: DataFrame,
    today: date,
    refresh_days: int = REFRESH_DAYS,
) -> DataFrame:
    """Find orders that first landed after their order date left the daily table's refresh window.

    These orders are in silver, and the flags show which trailing metrics include them. Orders in
    ``baseline`` are excluded because they predate the log, so their delay is unknown.
    """
    orders = order_log.groupBy("orderid").agg(
        F.min("landed_at").cast("date").alias("arrival_date"),
        F.max_by(F.struct("orderdate", "totalamount"), "seq").alias("latest"),
    )
    order_date = F.col("order_date")
    flags = (
        (order_date >= today - timedelta(n)).alias(f"in_revenue_{n}d")
        for n in HORIZON_DAYS
    )
    return (
        filter_orders_by_date(orders.select("orderid", "arrival_date", "latest.*"))
        .withColumn("days_late", F.datediff("arrival_date", order_date))
        .filter(F.col("days_late") > refresh_days)
        .join(baseline, "orderid", "left_anti")
        .withColumn("totalamount", null_to_zero("totalamount"))
        .select(
            "orderid", order_date, "arrival_date", "days_late", "totalamount", *flags
        )
    )


def compute_deleted_order_impact(orders: DataFrame, batches: DataFrame) -> DataFrame:
    """Measure how much silver ``orders`` deleted at the source contribute to daily aggregates.

    The layers ignore deletes, so these orders remain in gold. Reinserted orders do not count as
    deleted.
    """
    deleted_orders = (
        get_latest_changes(batches, ORDERS)
        .filter("deleted")
        .select("orderid", "deleted")
    )
    is_deleted = F.col("deleted")
    amount = F.col("totalamount")
    return (
        filter_orders_with_region(filter_orders_by_date(orders))
        .join(deleted_orders, "orderid", "left")
        .groupBy("order_date", "region")
        .agg(
            F.count("*").alias("order_count"),
            F.count_if(is_deleted).alias("deleted_orders"),
            sum_money(amount).alias("total_revenue"),
            sum_money(F.when(is_deleted, amount)).alias("deleted_revenue"),
        )
        .filter("deleted_orders > 0")
    )


def compute_daily_sales_drift(
    order_log: DataFrame,
    customers: DataFrame,
    start_date: date,
    refresh_days: int = REFRESH_DAYS,
) -> DataFrame:
    """Compare the daily sales published by the rolling refresh with the actual totals.

    A date's published totals are frozen at the end of the day ``refresh_days`` later, using the
    order versions valid at that time. The actual totals use the current versions.
    """
    versions = filter_orders_by_date(
        daily_validity_intervals(order_log, "orderid", start_date), start_date
    )
    cutoff_date = F.date_add("order_date", refresh_days)
    is_current = F.col("to_day").isNull()
    is_published = (F.col("from_day") <= cutoff_date) & (
        is_current | (cutoff_date < F.col("to_day"))
    )
    amount = F.col("totalamount")
    has_drifted = F.expr(
        "published_orders != true_orders OR published_revenue != true_revenue"
    )
    return (
        enrich_orders(versions.filter(is_published | is_current), customers)
        .groupBy("order_date", F.col("customer_region").alias("region"))
        .agg(
            F.count_if(is_published).alias("published_orders"),
            F.count_if(is_current).alias("true_orders"),
            sum_money(F.when(is_published, amount)).alias("published_revenue"),
            sum_money(F.when(is_current, amount)).alias("true_revenue"),
        )
        .withColumn("drifted", has_drifted)
    )


def compute_refresh_window_coverage(
    order_log: DataFrame, start_date: date, longest: int = 30
) -> DataFrame:
    """Measure the daily table's accuracy for each refresh window of up to ``longest`` days.

    ``true_orders`` counts orders dated on or after ``start_date``. ``captured_orders`` counts those
    that would be frozen with their final order time, customer and amount, and ``outdated_orders``
    those that would be frozen with values that later changed.
    """
    sale = F.struct(
        "orderdate", "customerid", null_to_zero("totalamount").alias("amount")
    )
    # Validity intervals have at most one row per order and day.
    final_sale = F.first(sale).over(
        Window.partitionBy("orderid").orderBy(F.desc("seq"))
    )
    versions = daily_validity_intervals(order_log, "orderid", start_date).withColumn(
        "is_final", sale == final_sale
    )
    versions_by_age = filter_orders_by_date(versions, start_date).groupBy(
        "is_final",
        F.datediff("from_day", "order_date").alias("from_age"),
        F.datediff("to_day", "order_date").alias("to_age"),
    )
    refresh_days = F.col("refresh_days")
    is_current = F.col("to_age").isNull()
    is_published = (F.col("from_age") <= refresh_days) & (
        is_current | (refresh_days < F.col("to_age"))
    )

    def count_orders(condition: Column) -> Column:
        return null_to_zero(F.sum(F.when(condition, F.col("count"))))

    return (
        versions_by_age.count()
        .withColumn("refresh_days", F.explode(F.sequence(F.lit(0), F.lit(longest))))
        .groupBy("refresh_days")
        .agg(
            count_orders(is_current).alias("true_orders"),
            count_orders(is_published & F.col("is_final")).alias("captured_orders"),
            count_orders(is_published & ~F.col("is_final")).alias("outdated_orders"),
        )
    )
