"""Train and save each model, then apply the saved model to unseen data.

The model and its evaluation report are written to ``path``, or to a new scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession

from alluvia.analytics.customers import summarize_purchases
from alluvia.learning.cancellations import CancellationRiskModel
from alluvia.learning.categories import CategoryModel
from alluvia.learning.recommendations import Recommender
from alluvia.learning.repeat_purchases import RepeatPurchaseModel
from alluvia.learning.segments import MEASURES, SegmentationModel
from alluvia.model import ORDERS, PRODUCTS
from alluvia.plans.dates import FIRST_DAY, HOLDOUT_START, LAST_DAY
from alluvia.sources.scratch import checkpointed, new_scratch_path
from alluvia.sources.shop import Shop


def customer_segments(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and spend."""
    summary_df = summarize_purchases(
        Shop(spark, data_dir).latest(ORDERS), LAST_DAY, FIRST_DAY
    )
    features_df = checkpointed(summary_df.select("customerid", *MEASURES))
    model = SegmentationModel(spark, path or new_scratch_path(spark, "segments"))
    model.train(features_df)
    return model.assign(features_df)


def cancellation_risk(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Train on earlier months and predict each holdout-month order's cancellation probability."""
    shop = Shop(spark, data_dir)
    model = CancellationRiskModel(
        spark, path or new_scratch_path(spark, "cancellations")
    )
    model.train(shop.log(ORDERS), shop.live_customers(), HOLDOUT_START)
    return model.evaluate(shop.log(ORDERS), shop.live_customers(), HOLDOUT_START)


def repeat_purchase_scores(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Predict the probability that each existing customer orders again in the holdout month."""
    orders_df = checkpointed(
        Shop(spark, data_dir).latest(ORDERS).select("customerid", "orderdate")
    )
    model = RepeatPurchaseModel(
        spark, path or new_scratch_path(spark, "repeat-purchases")
    )
    model.train(orders_df, HOLDOUT_START.date())
    return model.evaluate(orders_df, HOLDOUT_START.date())


def product_recommendations(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Recommend ten products each customer has not ordered, and evaluate on the holdout month."""
    latest_df = Shop(spark, data_dir).latest(ORDERS)
    orders_df = checkpointed(latest_df.select("customerid", "orderdate", "productids"))
    model = Recommender(spark, path or new_scratch_path(spark, "recommendations"))
    model.train(orders_df, HOLDOUT_START.date())
    model.evaluate(orders_df, HOLDOUT_START.date())
    return model.recommendations.read()


def product_category_prediction(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Return leave-one-out category predictions based on each product's name and description."""
    latest_df = Shop(spark, data_dir).latest(PRODUCTS)
    products_df = checkpointed(
        latest_df.select("productid", "name", "description", "category")
    )
    model = CategoryModel(spark, path or new_scratch_path(spark, "categories"))
    model.train(products_df)
    return model.evaluate(products_df)
