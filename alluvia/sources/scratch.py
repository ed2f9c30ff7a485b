"""Checkpointing and caching of intermediate results that tolerate executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from alluvia.session import default_setting
from alluvia.sources.files import read_parquet

# Required for AQE to coalesce small partitions and split skewed partitions of a cached plan.
_CACHED_PLAN_AQE_CONF = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


def get_scratch_root(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session may leave that unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="alluvia-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch directory."""
    return f"{get_scratch_root(spark)}/alluvia/{prefix}-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the scratch directory so it can be reused without recomputation."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_to_parquet(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Like :func:`checkpointed`, but backed by Parquet, for use in iterative algorithms.

    A regular checkpoint retains its plan's size estimate, which multiplies with every iteration
    that joins it. Reading back from files gives the optimizer the actual size instead.
    """
    path = path or new_scratch_path(rows.sparkSession, "iteration")
    rows.write.parquet(path)
    return read_parquet(rows.sparkSession, rows.schema, path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    with default_setting(rows.sparkSession, _CACHED_PLAN_AQE_CONF, "true"):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
