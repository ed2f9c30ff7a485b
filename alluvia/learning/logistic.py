"""Logistic regression trained with MLlib and applied as a column expression."""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alluvia.model import DOUBLE, TEXT, schema
from alluvia.sources.scratch import cached

WEIGHTS_SCHEMA = schema(feature=TEXT, weight=DOUBLE)

_INTERCEPT = "(intercept)"
# Ridge (L2) penalty as an equivalent number of examples, so its effect shrinks as the data grows.
_PRIOR_CASES = 10.0


@dataclass(frozen=True)
class LogisticModel:
    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls, training_data: DataFrame, features: Mapping[str, Column], label: Column
    ) -> Self:
        """Fit the model, falling back to the smoothed base rate if either class is missing."""
        vector = array_to_vector(
            F.array(*(value.cast("double") for value in features.values()))
        )
        examples = training_data.select(
            vector.alias("features"), label.cast("double").alias("label")
        )
        with cached(examples):
            positives, negatives = examples.agg(
                F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)
            ).first()
            if not positives or not negatives:
                return cls(math.log((positives + 1) / (negatives + 1)), {})
            penalty = _PRIOR_CASES / (positives + negatives)
            fitted = LogisticRegression(regParam=penalty, tol=1e-5).fit(examples)
        return cls(
            fitted.intercept,
            dict(zip(features, fitted.coefficients.toArray().tolist())),
        )

    def probability(self, features: Mapping[str, Column]) -> Column:
        terms = (
            features[name].cast("double") * weight
            for name, weight in self.weights.items()
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))

    def to_rows(self, spark: SparkSession) -> DataFrame:
        """Return the weights as a DataFrame with one row per feature and one for the intercept."""
        weights = {_INTERCEPT: self.intercept, **self.weights}
        weight_map = F.map_from_arrays(
            F.lit(list(weights)), F.lit(list(weights.values()))
        )
        return spark.range(1, numPartitions=1).select(
            F.explode(weight_map).alias(*WEIGHTS_SCHEMA.names)
        )

    @classmethod
    def from_rows(cls, df: DataFrame) -> Self:
        weights = dict(sorted(df.select(*WEIGHTS_SCHEMA.names).collect()))
        return cls(weights.pop(_INTERCEPT), weights)
