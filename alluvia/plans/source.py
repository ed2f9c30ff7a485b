"""Read, index and update tables that use the source schema."""

from pyspark.sql import DataFrame, SparkSession

from alluvia.functions.text import comma_list
from alluvia.layers import source
from alluvia.model import CUSTOMERS, ORDERS, PRODUCTS, Entity
from alluvia.sources.index import SecondaryIndex
from alluvia.sources.scratch import new_scratch_path
from alluvia.sources.shop import Shop
from alluvia.sources.table import Table


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the source orders table from the latest full record per order in the change log."""
    key, *attributes = ORDERS.source_schema.names
    orders = Shop(spark, data_dir).latest(ORDERS).select(key, "seq", *attributes)
    return orders.withColumn("productids", comma_list("productids"))


def projected_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read only the ID and price columns of the stored products."""
    return source.project(
        Shop(spark, data_dir).stored(PRODUCTS), ["productid", "price"]
    )


def open_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that are still pending or processing."""
    orders = source.filter_open_orders(Shop(spark, data_dir).latest(ORDERS))
    return orders.select("orderid", "customerid", "orderdate", "status", "totalamount")


def bounded_scan(spark: SparkSession, data_dir: str, count: int = 50) -> DataFrame:
    """Select a deterministic batch of open orders and products to update next."""
    shop = Shop(spark, data_dir)
    orders = source.select_update_candidates(
        source.filter_open_orders(shop.latest(ORDERS)), ORDERS, count
    )
    products = shop.log(PRODUCTS).select(PRODUCTS.key).distinct()
    return orders.unionByName(
        source.select_update_candidates(products, PRODUCTS, count)
    )


def _build_index(
    df: DataFrame, entity: Entity, index_key: str, sort_key: str | None = None
) -> SecondaryIndex:
    spark = df.sparkSession
    index = SecondaryIndex(
        spark,
        new_scratch_path(spark, f"{entity.name}-by-{index_key}"),
        entity,
        index_key,
        sort_key,
    )
    index.build(df)
    return index


def orders_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a secondary index of orders by customer and read it with each order's rank."""
    index = _build_index(
        Shop(spark, data_dir).latest(ORDERS), ORDERS, "customerid", "orderdate"
    )
    return index.ranked("order_rank").select(
        "customerid", "order_rank", "orderid", "orderdate", "status", "totalamount"
    )


def products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a secondary index of products by category and read it back."""
    products = _build_index(
        Shop(spark, data_dir).latest(PRODUCTS), PRODUCTS, "category"
    ).read()
    return products.select("category", *products.drop("category").columns)


def customers_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a secondary index of customers by region and read it back."""
    customers = _build_index(
        Shop(spark, data_dir).live_customers(), CUSTOMERS, "region"
    ).read()
    return customers.select("region", *customers.drop("region").columns)


def _stored(updated: DataFrame, entity: Entity, *audit_columns: str) -> DataFrame:
    """Write updated rows with all source and audit columns to a scratch table and read it back."""
    spark = updated.sparkSession
    output_df = updated.select(
        *entity.source_schema.names, *audit_columns, "updates_applied"
    )
    table = Table(
        spark, new_scratch_path(spark, entity.name), output_df.schema, key=[entity.key]
    )
    table.replace(output_df)
    return table.read()


def update_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the requested status changes to the orders that are still open."""
    shop = Shop(spark, data_dir)
    updated = source.apply_status_updates(
        shop.latest(ORDERS), shop.table("status_updates")
    )
    return _stored(updated, ORDERS, "old_status").select(
        "orderid",
        "customerid",
        "totalamount",
        "old_status",
        "status",
        "updates_applied",
    )


def adjust_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the requested stock changes in order, clamping stock at zero after each change."""
    shop = Shop(spark, data_dir)
    updated = source.apply_stock_changes(
        shop.current(PRODUCTS), shop.table("product_updates")
    )
    stored = _stored(updated, PRODUCTS, "old_stock", "new_stock")
    return stored.select("productid", "old_stock", "new_stock", "updates_applied")


def reprice_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the requested price changes in order, rounding to cents after each change."""
    shop = Shop(spark, data_dir)
    updated = source.apply_price_changes(
        shop.current(PRODUCTS), shop.table("product_updates")
    )
    stored = _stored(updated, PRODUCTS, "old_price").withColumnRenamed(
        "price", "new_price"
    )
    return stored.select("productid", "old_price", "new_price", "updates_applied")
