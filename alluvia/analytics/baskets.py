"""Market basket analysis: basket totals, price audits and product co-occurrence."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alluvia.functions.numbers import sum_money, null_to_zero
from alluvia.functions.text import comma_list, non_null_elements
from alluvia.layers.measures import filter_orders_by_date
from alluvia.operators import cooccurrence
from alluvia.operators.joins import as_of_join, skew_join
from alluvia.operators.versions import union_by_name
from alluvia.sources.scratch import checkpointed


def _explode_basket_items() -> Column:
    """Explode to one row per item, keeping duplicates. An empty basket yields one null ID."""
    return F.explode_outer(non_null_elements("productids")).alias("productid")


def _count_unpriced_items() -> Column:
    return F.count("productid") - F.count("price")


def compute_basket_totals(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Total each order's items at current prices. Unpriced items contribute 0."""
    line_items = orders.select("orderid", _explode_basket_items())
    priced_items = skew_join(
        line_items, products.select("productid", "price"), "productid", "left"
    )
    return priced_items.groupBy("orderid").agg(
        F.count("productid").alias("item_count"),
        _count_unpriced_items().alias("unpriced_items"),
        sum_money("price").alias("basket_total"),
        comma_list(F.sort_array(F.collect_list("productid"))).alias("product_list"),
    )


def audit_order_prices(
    orders: DataFrame, product_log: DataFrame, baseline: DataFrame
) -> DataFrame:
    """Compare each dated order's amount with its basket total, priced as of the order time."""
    dated_orders = filter_orders_by_date(orders).withColumn(
        "totalamount", null_to_zero("totalamount")
    )
    line_items = checkpointed(
        dated_orders.select(
            "orderid", "totalamount", "ordered_at", _explode_basket_items()
        )
    )
    prices = union_by_name([product_log, baseline]).select(
        "productid", "seq", "landed_at", "price"
    )
    expected = F.col("expected")
    audit_result = (
        F.when(expected.isNull(), "unpriced")
        .when(expected == F.round("totalamount", 2), "match")
        .otherwise("mismatch")
    )
    return (
        as_of_join(line_items, prices, "productid", "ordered_at")
        .withColumn("price", F.col("known.price"))
        .groupBy("orderid", "totalamount")
        .agg(F.when(_count_unpriced_items() == 0, sum_money("price")).alias("expected"))
        .withColumns({"expected_total": expected, "verdict": audit_result})
        .drop("expected")
    )


def _members(orders: DataFrame) -> DataFrame:
    return cooccurrence.build_basket_memberships(orders, "productids")


def find_frequent_product_pairs(orders: DataFrame, min_orders: int = 3) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_orders`` orders, with their lift."""
    memberships = _members(orders)
    basket_count = (
        memberships.select("basket", "weight").distinct().agg(F.sum("weight")).scalar()
    )
    item = F.struct(F.col("item").alias("id"), F.col("support").alias("orders"))
    paired_item = F.struct(
        F.col("partner").alias("id"), F.col("partner_support").alias("orders")
    )
    a = F.least(item, paired_item)
    b = F.greatest(item, paired_item)
    lift = (
        F.col("together").cast("double")
        * basket_count
        / (a["orders"].cast("double") * b["orders"])
    )
    return cooccurrence.find_frequent_pairs(memberships, min_orders).select(
        a["id"].alias("product_a"),
        b["id"].alias("product_b"),
        F.col("together").alias("pair_orders"),
        a["orders"].alias("orders_a"),
        b["orders"].alias("orders_b"),
        lift.alias("lift"),
    )


def find_frequent_itemsets(
    orders: DataFrame, min_orders: int = 3, min_size: int = 3, max_size: int = 5
) -> DataFrame:
    """Return the product itemsets that appear in at least ``min_orders`` orders."""
    itemsets = cooccurrence.frequent_sets(_members(orders), min_orders, max_size)
    return itemsets.filter(F.size("items") >= min_size).select(
        comma_list("items").alias("product_set"),
        F.size("items").alias("set_size"),
        F.col("together").alias("order_count"),
    )


def compute_product_centrality(
    orders: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each product's degree and PageRank in the co-purchase graph."""
    memberships = _members(orders)
    scores = cooccurrence.page_rank(memberships, iterations, damping)
    return scores.join(
        cooccurrence.count_distinct_partners(memberships), "item"
    ).select(
        F.col("item").alias("productid"), F.col("partners").alias("neighbours"), "score"
    )
