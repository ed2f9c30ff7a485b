"""Predict product categories from names and descriptions."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alluvia.functions.text import null_to_empty, tokenize_words
from alluvia.learning.quality import publish
from alluvia.model import DOUBLE, LONG, TEXT, schema
from alluvia.operators.joins import skew_join
from alluvia.operators.versions import top_per_key
from alluvia.sources.scratch import cached, checkpointed
from alluvia.sources.table import Table

_SMOOTHING = 0.5
# Sentinel term added to every product, so its count in a category is that category's product count.
_ANY_TERM = ""

_COUNTS_SCHEMA = schema(term=TEXT, category=TEXT, products=LONG, vocabulary=LONG)
_METRICS_SCHEMA = schema(labelled=LONG, correct=LONG, accuracy=DOUBLE)


def _extract_product_terms(products: DataFrame) -> DataFrame:
    """Return each product's ``known_category`` and distinct ``terms``, with name terms prefixed."""
    name_terms = F.transform(
        tokenize_words(null_to_empty("name")),
        lambda word: F.concat(F.lit("name:"), word),
    )
    terms = F.concat(
        F.array(F.lit(_ANY_TERM)),
        name_terms,
        tokenize_words(null_to_empty("description")),
    )
    known_category = F.nullif(F.lower(F.trim("category")), F.lit(""))
    return products.select(
        "productid",
        known_category.alias("known_category"),
        F.array_distinct(terms).alias("terms"),
    )


@dataclass(frozen=True)
class CategoryModel:
    """Naive Bayes classifier over product terms, persisted as a table of counts under ``path``.

    Because the model consists only of counts, a product's contribution can be subtracted. This
    allows leave-one-out cross-validation without retraining for each fold.
    """

    spark: SparkSession
    path: str

    @property
    def _counts(self) -> Table:
        return Table(self.spark, f"{self.path}/model", _COUNTS_SCHEMA)

    @property
    def quality(self) -> Table:
        return Table(self.spark, f"{self.path}/quality", _METRICS_SCHEMA)

    def train(self, products: DataFrame) -> None:
        category = F.col("known_category").alias("category")
        product_terms = _extract_product_terms(products).select(
            F.explode("terms").alias("term"), category
        )
        with cached(
            product_terms.groupBy("term", "category").agg(
                F.count("*").alias("products")
            )
        ) as counts:
            vocabulary_size = F.lit(counts.select("term").distinct().count())
            self._counts.replace(
                counts.dropna().withColumn("vocabulary", vocabulary_size)
            )

    def predict(self, products: DataFrame, trained_on: bool = False) -> DataFrame:
        """Return each product's ``known_category`` and ``predicted_category``.

        The prediction is null if there are no training labels. Set ``trained_on`` when passing the
        same products as to :meth:`train` to get leave-one-out predictions.
        """
        documents = _extract_product_terms(products)
        scores = self._scores(documents, trained_on)
        top_categories = top_per_key(
            scores, "productid", [F.desc("score"), "category"], 1, "rank"
        )
        predictions = top_categories.select(
            "productid", F.col("category").alias("predicted_category")
        )
        return documents.drop("terms").join(predictions, "productid", "left")

    def evaluate(self, products: DataFrame) -> DataFrame:
        """Return leave-one-out predictions for the training products and save the accuracy."""
        predictions = checkpointed(self.predict(products, trained_on=True))
        num_labelled = F.count("known_category")
        num_correct = F.count_if(F.col("known_category") == F.col("predicted_category"))
        publish(
            predictions.agg(
                num_labelled, num_correct, F.try_divide(num_correct, num_labelled)
            ),
            self.quality,
        )
        return predictions

    def _scores(self, documents: DataFrame, trained_on: bool) -> DataFrame:
        """Compute the log-likelihood per product and category, up to a per-product constant."""
        counts = self._counts.read()
        is_own_category = F.lit(trained_on) & F.equal_null("category", "known_category")
        own_count = is_own_category.cast("int")
        adjusted_count = F.col("products") - own_count
        product_terms = documents.select(
            "productid",
            "known_category",
            F.size("terms").alias("length"),
            F.explode("terms"),
        ).withColumnRenamed("col", "term")
        is_prior = F.col("term") == _ANY_TERM
        weight = F.when(is_prior, F.log(adjusted_count)).otherwise(
            F.log1p(adjusted_count / _SMOOTHING)
        )
        # Decimal sums are order-independent, which keeps tie-breaking deterministic across runs.
        evidence = (
            skew_join(product_terms, counts, "term")
            .filter(adjusted_count > 0)
            .groupBy("productid", "known_category", "length", "category")
            .agg(F.sum(weight.cast("decimal(8,6)")).alias("evidence"))
        )
        category_sizes = counts.groupBy("category").agg(
            (F.sum("products") + _SMOOTHING * F.max("vocabulary")).alias("size")
        )
        num_terms = F.col("length")
        score = F.col("evidence") - (num_terms - 1) * F.log(
            F.col("size") - own_count * num_terms
        )
        return skew_join(evidence, category_sizes, "category").withColumn(
            "score", score
        )
