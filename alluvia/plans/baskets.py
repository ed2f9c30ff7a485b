"""Market basket analysis of the latest version of each bronze order."""

from pyspark.sql import DataFrame, SparkSession

from alluvia.analytics import baskets
from alluvia.model import ORDERS, PRODUCTS
from alluvia.sources.shop import Shop


def basket_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's basket total at current prices, item count and product IDs."""
    shop = Shop(spark, data_dir)
    return baskets.compute_basket_totals(shop.latest(ORDERS), shop.current(PRODUCTS))


def basket_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each order's amount with the sum of its product prices as of the order time."""
    shop = Shop(spark, data_dir)
    return baskets.audit_order_prices(
        shop.latest(ORDERS), shop.log(PRODUCTS), shop.stored(PRODUCTS)
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that co-occur in at least three orders and compute their lift."""
    return baskets.find_frequent_product_pairs(Shop(spark, data_dir).latest(ORDERS))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find itemsets of three to five products that occur in at least three orders."""
    return baskets.find_frequent_itemsets(Shop(spark, data_dir).latest(ORDERS))


def product_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank centrality in the co-purchase graph."""
    return baskets.compute_product_centrality(Shop(spark, data_dir).latest(ORDERS))
