"""Predict the cancellation risk of new orders."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alluvia.functions.numbers import null_to_zero
from alluvia.functions.text import is_non_empty, null_to_empty
from alluvia.functions.times import timestamp_literal, parse_time
from alluvia.learning.logistic import WEIGHTS_SCHEMA, LogisticModel
from alluvia.learning.quality import (
    PROBABILITY_METRICS_SCHEMA,
    evaluate_probabilities,
    publish,
)
from alluvia.model import TEXT, schema
from alluvia.operators.joins import skew_join
from alluvia.operators.versions import union_by_name
from alluvia.sources.scratch import cached, checkpointed
from alluvia.sources.table import Table

# Pseudo-count of orders used to smooth each region's rate toward the overall rate.
_PRIOR_ORDERS = 500
_NIGHT_END_HOUR = 7


def build_labelled_orders(order_log: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each order as first inserted, with customer details and its final ``cancelled`` label."""
    order_fields = F.struct(
        "landed_at",
        "customerid",
        "orderdate",
        "totalamount",
        null_to_zero(F.array_size("productids")).alias("items"),
        is_non_empty("shippingaddress").alias("has_address"),
    )
    insert_seq = F.when(F.col("event_name") == "INSERT", F.col("seq"))
    orders = (
        order_log.groupBy("orderid")
        .agg(
            F.min_by(order_fields, insert_seq).alias("opening"),
            F.max_by(F.col("status").eqNullSafe("cancelled"), "seq").alias("cancelled"),
        )
        .filter(F.col("opening").isNotNull())
        .select("orderid", "opening.*", "cancelled")
    )
    has_contact_info = (is_non_empty("email") | is_non_empty("phone")).alias(
        "reachable"
    )
    customer_details = customers.select("customerid", "region", has_contact_info)
    return skew_join(orders, customer_details, "customerid", "left").withColumn(
        "region", null_to_empty("region")
    )


def _feature_columns() -> dict[str, Column]:
    amount = F.greatest("totalamount", F.lit(0))
    return {
        "log_amount": F.log1p(amount),
        "no_amount": amount == 0,
        "log_items": F.log1p("items"),
        "at_night": (F.hour(parse_time("orderdate")) < _NIGHT_END_HOUR).eqNullSafe(
            True
        ),
        "no_address": ~F.col("has_address"),
        "unreachable": F.col("reachable").eqNullSafe(False),
        "region_effect": null_to_zero("region_effect"),
    }


def _compute_region_effects(orders: DataFrame) -> DataFrame:
    """Compute each region's smoothed cancellation rate minus the overall rate."""
    cancelled = F.col("cancelled").cast("int")
    overall_rate = orders.agg(F.avg(cancelled)).first()[0] or 0.0
    excess_rate = (F.sum(cancelled) - overall_rate * F.count("*")) / (
        F.count("*") + _PRIOR_ORDERS
    )
    return orders.groupBy("region").agg(excess_rate.alias("region_effect"))


@dataclass(frozen=True)
class CancellationRiskModel:
    """Logistic regression on initial order and customer features, persisted under ``path``."""

    spark: SparkSession
    path: str

    @property
    def _model(self) -> Table:
        """The model table, with one row per feature weight and one per region effect."""
        return Table(
            self.spark, f"{self.path}/model", schema(WEIGHTS_SCHEMA, region=TEXT)
        )

    @property
    def quality(self) -> Table:
        return Table(self.spark, f"{self.path}/quality", PROBABILITY_METRICS_SCHEMA)

    def train(
        self,
        order_log: DataFrame,
        customers: DataFrame,
        cutoff: datetime,
        label_delay: timedelta = timedelta(0),
    ) -> None:
        """Train only on the rows that landed before ``cutoff``.

        Every order created by then is a training example. Recent orders may still be cancelled,
        which biases the risk slightly low; ``label_delay`` excludes orders created within that
        interval before the cutoff.
        """
        landed_at = F.col("landed_at")
        labelled_orders = build_labelled_orders(
            order_log.filter(landed_at < timestamp_literal(cutoff)), customers
        )
        with cached(
            labelled_orders.filter(landed_at < timestamp_literal(cutoff - label_delay))
        ) as orders:
            region_effects = _compute_region_effects(orders)
            training_data = skew_join(orders, region_effects, "region")
            model = LogisticModel.fit(
                training_data, _feature_columns(), F.col("cancelled")
            )
            region_effects = region_effects.withColumnRenamed("region_effect", "weight")
            self._model.replace(
                union_by_name([model.to_rows(self.spark), region_effects])
            )

    def score(self, orders: DataFrame) -> DataFrame:
        """Add ``cancel_probability`` to :func:`build_labelled_orders` output using the saved model."""
        model_rows = self._model.read()
        model = LogisticModel.from_rows(model_rows.filter(F.col("feature").isNotNull()))
        region_effects = model_rows.select(
            "region", F.col("weight").alias("region_effect")
        )
        probability = model.probability(_feature_columns()).alias("cancel_probability")
        return skew_join(orders, region_effects, "region", "left").select(
            *orders.columns, probability
        )

    def evaluate(
        self, order_log: DataFrame, customers: DataFrame, since: datetime
    ) -> DataFrame:
        """Score the orders created at or after ``since`` and save the evaluation metrics."""
        held_out = build_labelled_orders(order_log, customers).filter(
            F.col("landed_at") >= timestamp_literal(since)
        )
        scored = self.score(held_out).select(
            "orderid", "cancel_probability", "cancelled"
        )
        scored = checkpointed(scored)
        publish(
            evaluate_probabilities(scored, "cancel_probability", "cancelled"),
            self.quality,
        )
        return scored
