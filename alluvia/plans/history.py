"""Historical and point-in-time queries over the change logs."""

from pyspark.sql import DataFrame, SparkSession

from alluvia.analytics import fulfilment, history
from alluvia.model import CUSTOMERS, ORDERS, PRODUCTS
from alluvia.plans.dates import FIRST_DAY, LAST_DAY, MONTH_ENDS
from alluvia.sources.scratch import new_scratch_path
from alluvia.sources.shop import Shop
from alluvia.sources.table import Table


def orders_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write month-end snapshots of the orders table and read them back."""
    table = history.get_snapshot_table(
        spark, new_scratch_path(spark, "order-snapshots"), ORDERS
    )
    table.replace(
        history.build_daily_snapshots(
            Shop(spark, data_dir).log(ORDERS), ORDERS.key, MONTH_ENDS
        )
    )
    return table.read().select(
        "snapshot_date",
        "orderid",
        "seq",
        "customerid",
        "orderdate",
        "status",
        "totalamount",
    )


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of each customer's name and region."""
    changes_df = Shop(spark, data_dir).log(CUSTOMERS)
    versions_df = history.build_scd2_history(
        changes_df, CUSTOMERS.key, ["name", "region"]
    )
    key_columns = [CUSTOMERS.key, "version_number"]
    table = Table(
        spark,
        new_scratch_path(spark, "customer-history"),
        versions_df.schema,
        key_columns,
    )
    table.replace(versions_df)
    return table.read()


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every price change in the product change log, with the old and new price."""
    return history.extract_price_changes(Shop(spark, data_dir).log(PRODUCTS))


def stockout_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's stockout periods with their start and end times."""
    return history.find_stockout_periods(Shop(spark, data_dir).log(PRODUCTS))


def key_metrics_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five key metrics as of the end of each day."""
    shop = Shop(spark, data_dir)
    return history.compute_daily_key_metrics(
        shop.log(ORDERS), shop.stored(ORDERS), FIRST_DAY, LAST_DAY
    )


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the end-of-day count and value of pending and processing orders."""
    return history.compute_daily_backlog(
        Shop(spark, data_dir).log(ORDERS), FIRST_DAY, LAST_DAY
    )


def inventory_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the end-of-day product count, units and stock value by stock status."""
    shop = Shop(spark, data_dir)
    return history.compute_daily_inventory(
        shop.log(PRODUCTS), shop.stored(PRODUCTS), FIRST_DAY, LAST_DAY
    )


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the frequency and duration of each order status transition."""
    return fulfilment.summarize_status_transitions(Shop(spark, data_dir).log(ORDERS))


def order_fulfilment_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median and p90 hours from order to shipment and delivery, by month and region."""
    shop = Shop(spark, data_dir)
    return fulfilment.summarize_fulfilment_times(
        shop.log(ORDERS), shop.live_customers()
    )
