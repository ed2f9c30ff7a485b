"""Per-customer product recommendations based on market basket analysis.

A product's score is the total confidence of the association rules from the customer's purchases to
that product, plus a popularity prior. The top products are found exactly without scoring the whole
catalog: a product with no matching rule can only rank on popularity, so the only other candidates
are the most popular products that the customer has not purchased.
"""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alluvia.functions.numbers import null_to_zero
from alluvia.functions.text import id_set, is_non_empty
from alluvia.layers.measures import filter_orders_by_date
from alluvia.learning.quality import publish
from alluvia.model import INT, LONG, TEXT, schema
from alluvia.operators.cooccurrence import find_frequent_pairs, build_basket_memberships
from alluvia.operators.joins import skew_join
from alluvia.operators.ordered import SlicedWindow, following, key_total, row_position
from alluvia.operators.versions import union_by_name, top_per_key
from alluvia.sources.scratch import checkpointed
from alluvia.sources.table import Table

# Weight of the popularity prior, as an equivalent number of purchased products.
POPULARITY_WEIGHT = 3.0

_CUSTOMER_PRODUCT_KEY = ["customerid", "productid"]
_RECOMMENDATIONS_SCHEMA = schema(customerid=TEXT, product_rank=INT, productid=TEXT)
_METRICS_SCHEMA = schema(hits=LONG, baseline_hits=LONG)


def _get_distinct_purchases(orders: DataFrame) -> DataFrame:
    product = F.explode(id_set("productids")).alias("productid")
    return orders.select("customerid", product).distinct()


def _mine_association_rules(
    orders: DataFrame, min_support_count: int, min_confidence: float
) -> DataFrame:
    """Mine association rules from an ``owned`` product to ``productid``.

    ``confidence`` is the fraction of orders containing ``owned`` that also contain ``productid``.
    """

    def build_rule(antecedent: str, consequent: str, support: str) -> Column:
        confidence = (F.col("together") / F.col(support)).cast("decimal(8,7)")
        fields = {
            "owned": F.col(antecedent),
            "productid": F.col(consequent),
            "confidence": confidence,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    pairs = find_frequent_pairs(
        build_basket_memberships(orders, "productids"), min_support_count
    )
    rules = F.array(
        build_rule("item", "partner", "support"),
        build_rule("partner", "item", "partner_support"),
    )
    return pairs.select(F.inline(rules)).filter(F.col("confidence") >= min_confidence)


def _rank_by_popularity(purchases: DataFrame) -> DataFrame:
    """Rank products (``place``) by distinct buyers, then id, with their ``share`` of purchases."""
    products = checkpointed(
        purchases.groupBy("productid").agg((-F.count("*")).alias("negated"))
    )
    ranked = SlicedWindow(products, [], ["negated", "productid"]).scan(
        products, place=row_position(), total=key_total("negated")
    )
    return ranked.select(
        "productid", "place", (F.col("negated") / F.col("total")).alias("share")
    )


def _get_top_unpurchased_products(
    purchases: DataFrame, popularity: DataFrame, top_n: int
) -> DataFrame:
    """Return the ``top_n`` most popular products that each customer has not purchased.

    They are found from the first gaps in the popularity ranks of the customer's purchases.
    """
    ranks = popularity.select("productid", "place")
    sentinels = purchases.select("customerid").distinct().withColumn("place", F.lit(0))
    purchased_ranks = skew_join(purchases, ranks, "productid").drop("productid")
    gap_boundaries = checkpointed(union_by_name([sentinels, purchased_ranks]))
    gaps = SlicedWindow(gap_boundaries, "customerid", "place").scan(
        gap_boundaries, number=row_position(), next_place=following("place")
    )
    num_purchased = F.col("number") - 1
    gap_start = F.col("place") + 1
    gap_end = F.least(F.col("next_place") - 1, num_purchased + top_n)
    unpurchased_ranks = gaps.filter(gap_start <= gap_end).withColumn(
        "place", F.explode(F.sequence(gap_start, gap_end))
    )
    product_rank = (F.col("place") - num_purchased).cast("int").alias("product_rank")
    return skew_join(unpurchased_ranks, ranks, "place").select(
        "customerid", product_rank, "productid"
    )


@dataclass(frozen=True)
class Recommender:
    """Persists recommendations, a popularity-only baseline and their metrics under ``path``."""

    spark: SparkSession
    path: str

    @property
    def recommendations(self) -> Table:
        return Table(
            self.spark, f"{self.path}/recommendations", _RECOMMENDATIONS_SCHEMA
        )

    @property
    def baseline(self) -> Table:
        return Table(self.spark, f"{self.path}/baseline", _RECOMMENDATIONS_SCHEMA)

    @property
    def quality(self) -> Table:
        return Table(self.spark, f"{self.path}/quality", _METRICS_SCHEMA)

    def train(
        self,
        orders: DataFrame,
        cutoff: date,
        top_n: int = 10,
        min_support_count: int = 3,
        min_confidence: float = 0.02,
    ) -> None:
        """Save ``top_n`` unpurchased products per customer, using orders dated before ``cutoff``.

        A rule needs at least ``min_support_count`` orders and a confidence of at least
        ``min_confidence``. Lower thresholds yield more rules and a larger join with the purchases.
        """
        training_orders = filter_orders_by_date(
            orders, last=cutoff - timedelta(1)
        ).filter(is_non_empty("customerid"))
        purchases = checkpointed(_get_distinct_purchases(training_orders))
        popularity = checkpointed(_rank_by_popularity(purchases))
        self.baseline.replace(
            _get_top_unpurchased_products(purchases, popularity, top_n)
        )

        rules = _mine_association_rules(
            training_orders, min_support_count, min_confidence
        )
        rule_matches = skew_join(
            purchases.withColumnRenamed("productid", "owned"), rules, "owned"
        )
        candidates = (
            union_by_name([rule_matches, self.baseline.read()])
            .groupBy(*_CUSTOMER_PRODUCT_KEY)
            .agg(null_to_zero(F.sum("confidence")).alias("evidence"))
            .join(purchases, _CUSTOMER_PRODUCT_KEY, "left_anti")
        )
        score = F.col("evidence") + POPULARITY_WEIGHT * F.col("share")
        scored = skew_join(candidates, popularity, "productid").withColumn(
            "score", score
        )
        top_products = top_per_key(
            scored, "customerid", [F.desc("score"), "place"], top_n, "product_rank"
        )
        self.recommendations.replace(top_products)

    def evaluate(self, orders: DataFrame, since: date) -> None:
        """Save recommendation and baseline hit counts against orders dated on or after ``since``."""
        all_recommendations = union_by_name(
            table.read().withColumn("is_baseline", F.lit(is_baseline))
            for table, is_baseline in (
                (self.recommendations, False),
                (self.baseline, True),
            )
        )
        hits = all_recommendations.join(
            _get_distinct_purchases(filter_orders_by_date(orders, since)),
            _CUSTOMER_PRODUCT_KEY,
            "left_semi",
        )
        metrics = hits.agg(F.count_if(~F.col("is_baseline")), F.count_if("is_baseline"))
        publish(metrics, self.quality)
