"""Sales reports over the latest version of each order in the change log."""

from pyspark.sql import DataFrame, SparkSession

from alluvia.analytics import sales
from alluvia.layers.silver import enrich_orders
from alluvia.learning import forecast
from alluvia.model import ORDERS, PRODUCTS
from alluvia.plans.dates import FIRST_DAY, LAST_DAY
from alluvia.sources.scratch import new_scratch_path
from alluvia.sources.shop import Shop


def _enriched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = Shop(spark, data_dir)
    return enrich_orders(shop.latest(ORDERS), shop.live_customers())


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales and exact distinct customers by month and region, with subtotals and a total."""
    return sales.compute_sales_rollup(_enriched_orders(spark, data_dir))


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count units, orders and buyers by month and product category."""
    shop = Shop(spark, data_dir)
    return sales.aggregate_sales_by_category(shop.latest(ORDERS), shop.latest(PRODUCTS))


def top_products_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by order count for each month and region."""
    return sales.get_top_products(_enriched_orders(spark, data_dir))


def product_sales_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's trailing 30-day units sold and buyers, and its days of stock cover."""
    shop = Shop(spark, data_dir)
    return sales.compute_stock_cover(
        shop.latest(ORDERS), shop.current(PRODUCTS), LAST_DAY
    )


def daily_sales_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when a region's order count is an outlier relative to the previous four weeks."""
    return sales.detect_order_count_anomalies(
        _enriched_orders(spark, data_dir), FIRST_DAY, LAST_DAY
    )


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast two weeks of daily revenue per region from its trend and weekly seasonality."""
    return forecast.revenue_forecast(
        _enriched_orders(spark, data_dir), FIRST_DAY, LAST_DAY
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and upper-percentile order values by month and region using sketches."""
    return sales.compute_order_value_quantiles(_enriched_orders(spark, data_dir))


def approx_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert customer sketches by day and region, then estimate trailing distinct counts from them."""
    sketch_table = sales.get_customer_sketch_table(
        spark, new_scratch_path(spark, "customer-sketches")
    )
    sketch_table.upsert(
        sales.build_customer_sketches(_enriched_orders(spark, data_dir))
    )
    return sales.estimate_trailing_customers(sketch_table.read(), FIRST_DAY, LAST_DAY)
