"""Model evaluation metrics on held-out data."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alluvia.model import DOUBLE, LONG, schema
from alluvia.operators.ordered import SlicedWindow, running_sum
from alluvia.sources.table import Table

PROBABILITY_METRICS_SCHEMA = schema(
    cases=LONG, positives=LONG, mean_probability=DOUBLE, auc=DOUBLE
)

log = logging.getLogger(__name__)


def evaluate_probabilities(
    scored: DataFrame, probability_column: str, label_column: str
) -> DataFrame:
    """Return one row of metrics comparing the predicted probabilities with the labels.

    ``auc`` is the fraction of positive-negative pairs in which the positive example scores higher,
    with ties counting half. It is computed from ranks and is null if either class is missing.
    """
    counts_by_score = scored.groupBy(probability_column).agg(
        F.count_if(label_column).alias("yes"),
        F.count_if(~F.col(label_column)).alias("no"),
    )
    positives, negatives = F.col("yes"), F.col("no")
    ranked = SlicedWindow(scored, [], probability_column).scan(
        counts_by_score, beaten=running_sum(negatives, before=True)
    )
    num_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    return ranked.agg(
        F.sum(positives + negatives).alias("cases"),
        F.sum(positives).alias("positives"),
        (
            F.sum((positives + negatives) * F.col(probability_column))
            / F.sum(positives + negatives)
        ).alias("mean_probability"),
        F.try_divide(
            F.sum(positives * (F.col("beaten") + negatives / 2)), num_pairs
        ).alias("auc"),
    )


def publish(metrics: DataFrame, table: Table) -> None:
    """Overwrite ``table`` with one row of metrics and log it. Columns are matched by position."""
    table.replace(metrics.toDF(*table.schema.names))
    log.info("%s: %s", table.path, table.read().first().asDict())
