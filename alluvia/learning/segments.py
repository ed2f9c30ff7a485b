"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from alluvia.model import DOUBLE, schema
from alluvia.session import run_concurrently
from alluvia.sources.scratch import cached
from alluvia.sources.table import Table

MEASURES = ("recency_days", "order_count", "total_revenue")

_VECTOR_TYPE = ArrayType(DOUBLE)
_MODEL_SCHEMA = schema(
    means=_VECTOR_TYPE, deviations=_VECTOR_TYPE, centres=ArrayType(_VECTOR_TYPE)
)


def _log_transform_measures() -> list[Column]:
    return [F.log1p(F.greatest(name, F.lit(0))) for name in MEASURES]


def _standardize_features(
    means: Sequence[float], stddevs: Sequence[float]
) -> list[Column]:
    return [
        (value - mean) / stddev if stddev else F.lit(0.0)
        for value, mean, stddev in zip(_log_transform_measures(), means, stddevs)
    ]


@dataclass(frozen=True)
class SegmentationModel:
    """K-means model on log-transformed, standardized RFM measures, stored under ``path``."""

    spark: SparkSession
    path: str

    @property
    def model(self) -> Table:
        """Single-row table holding the scaling parameters and cluster centroids."""
        return Table(self.spark, f"{self.path}/model", _MODEL_SCHEMA)

    def train(
        self, customers: DataFrame, num_segments: int = 5, num_runs: int = 3
    ) -> None:
        """Save the lowest-cost fit of several runs, as k-means is sensitive to initialization."""
        log_measures = _log_transform_measures()
        means, stddevs = customers.agg(
            F.array(*map(F.avg, log_measures)),
            F.array(
                *(
                    F.when(F.min(col) < F.max(col), F.stddev_pop(col))
                    for col in log_measures
                )
            ),
        ).first()
        centroids = [[0.0] * len(MEASURES)]
        if any(stddevs):
            feature_vector = array_to_vector(
                F.array(*_standardize_features(means, stddevs))
            )
            with cached(
                customers.select(feature_vector.alias("features"))
            ) as features_df:
                estimators = [
                    KMeans(k=num_segments, maxIter=60, tol=0.01, seed=seed)
                    for seed in range(num_runs)
                ]
                models = run_concurrently(
                    self.spark, lambda estimator: estimator.fit(features_df), estimators
                )
                best_model = min(models, key=lambda model: model.summary.trainingCost)
            centroids = sorted(
                centroid.tolist() for centroid in best_model.clusterCenters()
            )
        field_values = zip(_MODEL_SCHEMA, (means, stddevs, centroids))
        columns = (
            F.lit(value).cast(field.dataType).alias(field.name)
            for field, value in field_values
        )
        self.model.replace(self.spark.range(1, numPartitions=1).select(*columns))

    def assign(self, customers: DataFrame) -> DataFrame:
        """Add a ``segment`` column with the index of the nearest saved centroid."""
        means, stddevs, centroids = self.model.read().first()
        features = _standardize_features(means, stddevs)
        distances = (
            F.struct(
                sum(
                    (value - coord) ** 2 for value, coord in zip(features, centroid)
                ).alias("distance"),
                F.lit(segment_id).alias("segment"),
            )
            for segment_id, centroid in enumerate(centroids)
        )
        return customers.withColumn(
            "segment", F.array_min(F.array(*distances))["segment"]
        )
