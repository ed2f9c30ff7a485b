"""Minimum covariance determinant (MCD) estimation for any number of groups, using DataFrames.

The estimate is the mean and covariance of the subset of a group with the smallest covariance
determinant. It is found from two deterministic initial estimates using the concentration steps
(C-steps) of Rousseeuw and Van Driessen, "A Fast Algorithm for the Minimum Covariance Determinant
Estimator" (1999): select the rows closest to the current estimate, then refit. Each step is one
aggregation, since rows are binned by distance and the closest bins are then summed. No task ever
has to hold an entire group.
"""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alluvia.operators.joins import skew_join
from alluvia.sources.scratch import checkpoint_to_parquet

_BINS_PER_LOG_UNIT = 32
_MIN_IMPROVEMENT = 0.01


def chi_square_cdf(value: float, dof: int) -> float:
    """Return the chi-square CDF at ``value`` for ``dof`` degrees of freedom."""
    shape, half = dof / 2, value / 2
    powers = (shape + k for k in range(int(value) + 100))
    return sum(
        math.exp(power * math.log(half) - half - math.lgamma(power + 1))
        for power in powers
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 10.0 * dof + 100
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


def squared_mahalanobis_distance(n_dims: int) -> Column:
    """Return the squared Mahalanobis distance of ``vector`` from ``centre`` under ``precision``."""
    terms = (
        f"(vector[{i}] - centre[{i}]) * (vector[{j}] - centre[{j}]) "
        f"* precision[{i * n_dims + j}] * {1 if i == j else 2}"
        for i, j in combinations_with_replacement(range(n_dims), 2)
    )
    return F.expr(" + ".join(terms))


def fit_robust_estimates(
    df: DataFrame,
    floors: Sequence[float],
    *,
    support: float = 0.75,
    max_steps: int = 20,
) -> DataFrame:
    """Return ``n_rows`` and the robust ``centre`` and ``precision`` of ``vector`` per ``group``.

    Neither ``group`` nor ``vector`` may be null. ``support`` is the fraction of each group used
    for the estimate. ``floors`` gives a minimum standard deviation per dimension, which keeps the
    covariance invertible when most rows have the same value. ``precision`` is the inverse
    covariance in row-major order, scaled so that squared distances of normally distributed data
    follow a chi-square distribution. Iteration stops once every group's ``log_determinant`` has
    converged, or after ``max_steps``.
    """
    if not 0.5 <= support < 1 or min(floors) <= 0 or max_steps < 1:
        raise ValueError(
            "give a support from 0.5 to under 1, positive floors and steps"
        )
    estimates = checkpoint_to_parquet(_starts(df, floors))
    for _ in range(max_steps):
        estimates = checkpoint_to_parquet(
            _concentration_step(df, estimates, floors, support)
        )
        if estimates.filter(
            F.col("before") - F.col("log_determinant") > _MIN_IMPROVEMENT
        ).isEmpty():
            break
    rank = F.row_number().over(
        Window.partitionBy("group").orderBy("log_determinant", "start")
    )
    return (
        estimates.withColumn("place", rank)
        .filter("place = 1")
        .drop("place", "start", "before")
    )


def _starts(df: DataFrame, floors: Sequence[float]) -> DataFrame:
    """Build two initial estimates at the medians: one scaled by the IQR, one by the floors alone.

    Quartiles are approximated from histograms whose bins widen away from zero, which keeps the
    number of bins small.
    """
    n_dims = len(floors)
    scale = F.lit([float(floor) for floor in floors])[F.col("axis")]
    axis_window = Window.partitionBy("group", "axis")
    cdf = F.sum("count").over(axis_window.orderBy("bin")) / F.sum("count").over(
        axis_window
    )
    quartiles = (
        F.expr(
            f"min(value) FILTER (WHERE axis = {i} AND share >= {quantile}) AS {name}{i}"
        )
        for i in range(n_dims)
        for name, quantile in (("low", 0.25), ("median", 0.5), ("high", 0.75))
    )
    precision_exprs = (
        (
            f"1 / (pow(start * (high{i} - low{i}) / 1.349, 2) + {floors[i] ** 2}D)"
            if i == j
            else "0D"
        )
        for i, j in product(range(n_dims), repeat=2)
    )
    return (
        df.select("group", F.posexplode("vector").alias("axis", "value"))
        .withColumn(
            "bin", F.round(F.asinh(F.col("value") / scale) * _BINS_PER_LOG_UNIT)
        )
        .groupBy("group", "axis", "bin")
        .agg(F.count("*").alias("count"), F.min("value").alias("value"))
        .withColumn("share", cdf)
        .groupBy("group")
        .agg(F.expr(f"sum(count) DIV {n_dims} AS n_rows"), *quartiles)
        .withColumn("start", F.explode(F.lit([0, 1])))
        .selectExpr(
            "group",
            "start",
            "n_rows",
            f"array({', '.join(f'median{i}' for i in range(n_dims))}) AS centre",
            f"array({', '.join(precision_exprs)}) AS precision",
            "double('inf') AS log_determinant",
        )
    )


def _concentration_step(
    df: DataFrame, estimates: DataFrame, floors: Sequence[float], support: float
) -> DataFrame:
    n_dims = len(floors)
    moments = {f"m{i}": f"vector[{i}]" for i in range(n_dims)} | {
        f"m{i}_{j}": f"vector[{i}] * vector[{j}]"
        for i, j in combinations_with_replacement(range(n_dims), 2)
    }
    # The central subset of normally distributed data underestimates the covariance by this factor.
    consistency_factor = support / chi_square_cdf(
        chi_square_quantile(support, n_dims), n_dims + 2
    )
    covariance_exprs = (
        f"{consistency_factor}D * (m{min(i, j)}_{max(i, j)} - m{i} * m{j}) + {(i == j) * floors[i] ** 2}D"
        for i, j in product(range(n_dims), repeat=2)
    )

    group_keys = ["group", "start", "n_rows", "before"]
    distance_bin = F.floor(
        F.log1p(F.abs(squared_mahalanobis_distance(n_dims))) * _BINS_PER_LOG_UNIT
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*group_keys).orderBy("bin")
    )
    bin_weight = F.least(
        F.lit(1.0), 1 + (support * F.col("n_rows") - cumulative_count) / F.col("count")
    )
    return (
        skew_join(df, estimates.withColumn("before", F.col("log_determinant")), "group")
        .groupBy(*group_keys, distance_bin.alias("bin"))
        .agg(
            F.expr("count(*) AS count"),
            *(F.expr(f"sum({expr}) AS {name}") for name, expr in moments.items()),
        )
        .withColumn("part", bin_weight)
        .filter("part > 0")
        .groupBy(*group_keys)
        .agg(
            *(
                F.expr(f"sum(part * {name}) / sum(part * count) AS {name}")
                for name in moments
            )
        )
        .select(
            *group_keys,
            F.array(*(f"m{i}" for i in range(n_dims))).alias("centre"),
            _invert_matrix(
                F.expr(f"array({', '.join(covariance_exprs)})"), n_dims
            ).alias("inverted"),
        )
        .select(*group_keys, "centre", "inverted.*")
    )


def _invert_matrix(matrix: Column, n_dims: int) -> Column:
    """Compute the inverse and log-determinant of a positive definite matrix using Gauss-Jordan."""

    def eliminate(acc: Column, k: Column) -> Column:
        current = acc["precision"]
        pivot = current[k * (n_dims + 1)]

        def update_entry(value: Column, index: Column) -> Column:
            i, j = F.floor(index / n_dims), index % n_dims
            scaled = (
                F.when(j == k, F.lit(1.0)).otherwise(current[k * n_dims + j]) / pivot
            )
            reduced = (
                F.when(j == k, F.lit(0.0)).otherwise(value)
                - current[i * n_dims + k] * scaled
            )
            return F.when(i == k, scaled).otherwise(reduced)

        log_determinant = (acc["log_determinant"] + F.log(pivot)).alias(
            "log_determinant"
        )
        return F.struct(
            F.transform(current, update_entry).alias("precision"), log_determinant
        )

    initial_state = F.struct(
        matrix.alias("precision"), F.lit(0.0).alias("log_determinant")
    )
    return F.aggregate(
        F.sequence(F.lit(0), F.lit(n_dims - 1)), initial_state, eliminate
    )
