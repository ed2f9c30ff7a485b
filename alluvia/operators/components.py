"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never grows, and a chain of n nodes converges in about log(n) iterations. Each step is a per-node
min aggregation plus a join, so no task has to collect a node's adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alluvia.operators.joins import skew_join
from alluvia.sources.scratch import checkpoint_to_parquet


def connected_components(
    edges: DataFrame, src_column: str, dst_column: str
) -> DataFrame:
    """Map each connected ``node`` to the minimum node of its ``component``, which itself has no row."""
    parents_df = edges.filter(F.col(src_column) != F.col(dst_column)).select(
        F.greatest(src_column, dst_column).alias("node"),
        F.least(src_column, dst_column).alias("parent"),
    )
    parents_df = checkpoint_to_parquet(parents_df.distinct())
    while True:
        parents_df = checkpoint_to_parquet(_small_star(_large_star(parents_df)))
        if parents_df.filter("moved").isEmpty():
            return parents_df.select("node", F.col("parent").alias("component"))


def _min_parents(parents_df: DataFrame) -> DataFrame:
    return parents_df.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(parents_df: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's minimum parent, if the parent has one."""
    grandparents_df = _min_parents(parents_df).withColumnRenamed("node", "parent")
    return skew_join(parents_df, grandparents_df, "parent", "left").select(
        "node",
        F.coalesce("least", "parent").alias("parent"),
        F.col("least").isNotNull().alias("moved"),
    )


def _small_star(parents_df: DataFrame) -> DataFrame:
    """Keep each node's minimum parent, and attach its other parents to that minimum."""
    is_extra_parent = F.col("parent") != F.col("least")
    return (
        skew_join(parents_df, _min_parents(parents_df), "node")
        .select(
            F.when(is_extra_parent, F.col("parent"))
            .otherwise(F.col("node"))
            .alias("node"),
            F.col("least").alias("parent"),
            (F.col("moved") | is_extra_parent).alias("moved"),
        )
        .groupBy("node", "parent")
        .agg(F.max("moved").alias("moved"))
    )
