"""Repeat purchase prediction from customer order history."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alluvia.functions.text import is_non_empty
from alluvia.layers.measures import filter_orders_by_date
from alluvia.learning.logistic import WEIGHTS_SCHEMA, LogisticModel
from alluvia.learning.quality import (
    PROBABILITY_METRICS_SCHEMA,
    evaluate_probabilities,
    publish,
)
from alluvia.sources.scratch import checkpointed
from alluvia.sources.table import Table

_PURCHASE_FEATURES = (
    "past_orders",
    "orders_30d",
    "orders_90d",
    "days_since_last",
    "days_since_first",
)


def build_purchase_features(
    orders: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Build per-customer features from orders placed before ``cutoff``.

    The ``ordered_again`` label is true if the customer ordered within the prediction horizon.
    """
    age_days = F.datediff(F.lit(cutoff), "order_date")
    is_before_cutoff = age_days > 0
    return (
        filter_orders_by_date(orders, last=cutoff + timedelta(horizon_days - 1))
        .filter(is_non_empty("customerid"))
        .groupBy("customerid")
        .agg(
            F.count_if(is_before_cutoff).alias("past_orders"),
            F.count_if(age_days.between(1, 30)).alias("orders_30d"),
            F.count_if(age_days.between(1, 90)).alias("orders_90d"),
            F.min(F.when(is_before_cutoff, age_days)).alias("days_since_last"),
            F.max(age_days).alias("days_since_first"),
            F.bool_or(~is_before_cutoff).alias("ordered_again"),
        )
        .filter(F.col("past_orders") > 0)
    )


def _feature_columns() -> dict[str, Column]:
    return {f"log_{name}": F.log1p(name) for name in _PURCHASE_FEATURES}


@dataclass(frozen=True)
class RepeatPurchaseModel:
    """Logistic regression for repeat purchases within ``horizon_days``, stored under ``path``."""

    spark: SparkSession
    path: str
    horizon_days: int = 31

    @property
    def _model(self) -> Table:
        return Table(self.spark, f"{self.path}/model", WEIGHTS_SCHEMA)

    @property
    def quality(self) -> Table:
        return Table(self.spark, f"{self.path}/quality", PROBABILITY_METRICS_SCHEMA)

    def train(self, orders: DataFrame, before: date) -> None:
        """Fit and save the model, using the last full horizon that ends before ``before``."""
        training_df = build_purchase_features(
            orders, before - timedelta(self.horizon_days), self.horizon_days
        )
        model = LogisticModel.fit(
            training_df, _feature_columns(), F.col("ordered_again")
        )
        self._model.replace(model.to_rows(self.spark))

    def score(self, orders: DataFrame, cutoff: date) -> DataFrame:
        """Score existing customers for the horizon starting at ``cutoff``.

        Returns the output of :func:`build_purchase_features` with ``buy_probability`` added.
        """
        probability = LogisticModel.from_rows(self._model.read()).probability(
            _feature_columns()
        )
        return build_purchase_features(orders, cutoff, self.horizon_days).withColumn(
            "buy_probability", probability
        )

    def evaluate(self, orders: DataFrame, cutoff: date) -> DataFrame:
        """Backtest on a completed horizon, save the evaluation metrics and return the scores."""
        columns = ["customerid", "past_orders", "buy_probability", "ordered_again"]
        scored_df = checkpointed(self.score(orders, cutoff).select(*columns))
        publish(
            evaluate_probabilities(scored_df, "buy_probability", "ordered_again"),
            self.quality,
        )
        return scored_df
