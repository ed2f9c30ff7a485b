"""Ordered per-key folds, for state updates that must be applied sequentially."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alluvia.operators.ordered import SlicedWindow, row_position
from alluvia.operators.versions import latest_per_key
from alluvia.sources.files import read_parquet
from alluvia.sources.scratch import (
    checkpointed,
    new_scratch_path,
    checkpoint_to_parquet,
)

CHUNK_STEPS = 250_000


def fold_in_order(
    states: DataFrame,
    steps: DataFrame,
    key: str,
    order_col: str,
    update_fn: Callable[[Column, Column], Column],
    chunk_steps: int = CHUNK_STEPS,
) -> DataFrame:
    """Run ``state = update_fn(state, step)`` over each key's distinct steps in ascending order.

    ``states`` has the key and ``state``; ``steps`` has the key, ``order_col`` and ``step``. Returns
    one row per key present in both, with the final ``state`` and the number of ``steps``.

    Steps are sorted and packed into chunks in parallel. Each pass then applies one chunk to every
    key that has one left, so no task holds more than one chunk per key. Prefer a running sum or
    maximum where possible; this is for non-associative updates, such as those that round.
    """
    steps = steps.select(key, order_col, "step")
    numbered_steps = SlicedWindow(steps, key, order_col).scan(
        steps, distinct=True, place=row_position()
    )
    chunks = checkpointed(
        numbered_steps.groupBy(
            key, F.floor((F.col("place") - 1) / chunk_steps).alias("chunk")
        ).agg(
            F.sort_array(F.collect_list(F.struct("place", "step")))["step"].alias(
                "run"
            ),
            F.max("place").alias("steps"),
        )
    )
    last_chunk_index = chunks.agg(F.max("chunk")).first()[0]

    def apply_chunk(states: DataFrame, chunk: DataFrame) -> DataFrame:
        joined = states.select(key, "state").join(chunk, key)
        return joined.select(
            key, F.aggregate("run", "state", update_fn).alias("state"), "steps"
        )

    if not last_chunk_index:
        return apply_chunk(states, chunks)

    # Write chunks and states to per-pass directories so each pass reads only its own data.
    spark = steps.sparkSession
    scratch_dir = new_scratch_path(spark, "fold")
    chunks.write.parquet(f"{scratch_dir}/steps", partitionBy="chunk")
    for chunk_index in range(last_chunk_index + 1):
        chunk = read_parquet(
            spark,
            chunks.drop("chunk").schema,
            f"{scratch_dir}/steps/chunk={chunk_index}",
        )
        states = checkpoint_to_parquet(
            apply_chunk(states, chunk), f"{scratch_dir}/states/{chunk_index}"
        )
    return latest_per_key(
        read_parquet(spark, states.schema, f"{scratch_dir}/states/*"), key, "steps"
    )
