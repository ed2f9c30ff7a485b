"""Customer analytics reports."""

from pyspark.sql import DataFrame, SparkSession

from alluvia.analytics import customers
from alluvia.model import CUSTOMERS, ORDERS
from alluvia.plans.dates import LAST_DAY
from alluvia.sources.shop import Shop


def enrich_orders_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each order with its customer's name and region as of the order time."""
    shop = Shop(spark, data_dir)
    return customers.enrich_as_of(
        shop.latest(ORDERS), shop.log(CUSTOMERS), shop.stored(CUSTOMERS)
    )


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's recency, frequency and monetary value (RFM) and revenue quintile."""
    return customers.compute_customer_value(
        Shop(spark, data_dir).current(ORDERS), LAST_DAY
    )


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and revenue for each signup-month cohort."""
    shop = Shop(spark, data_dir)
    return customers.compute_cohort_retention(
        shop.current(ORDERS), shop.live_customers()
    )


def linked_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked directly or transitively by a shared email or phone number."""
    return customers.find_linked_accounts(Shop(spark, data_dir).live_customers())
