"""Shard documents into contiguous ranges of a Hilbert curve over their metadata columns.

Rows that are close on the curve are close in every dimension. Each shard therefore has a small
bounding box, and a reader that filters on any of the dimensions can skip most files.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alluvia.llm.frames import pack_row, unpack_row
from alluvia.llm.hilbert import hilbert_index
from alluvia.operators.ordered import SlicedWindow, key_total, running_sum
from alluvia.session import run_concurrently
from alluvia.sources.scratch import checkpoint_to_parquet

_MAX_BITS = 10
_MAX_SHARDS = 1_000_000
# Rows may hold entire documents, so a task fits far fewer of them than it would narrow rows.
_MIN_SLICE_ROWS = 100


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    *,
    weight: Column | str | None = None,
    bits: int = 6,
    tie_break: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add ``curve_index``, ``shard`` and ``slot`` (zero-based position in the shard) to ``docs``.

    Each dimension, of any orderable type, is split into ``2 ** bits`` quantile cells, nulls first.
    Rows are ordered by their cell's Hilbert index and then by ``tie_break``, so even a heavily
    skewed cell is spread across tasks and shards. Rows that also tie on ``tie_break`` get
    consecutive positions.

    Without a ``weight``, shard row counts differ by at most one. With one, such as a size in bytes,
    each shard's total is within one row's weight of the mean; a weight that is null or below 1
    counts as 1. Some shards are empty if there are too few rows, and empty input returns no rows.
    Other columns pass through.
    """
    if not 1 <= num_shards <= _MAX_SHARDS or not 1 <= bits <= _MAX_BITS:
        raise ValueError(f"give 1 to {_MAX_SHARDS} shards and 1 to {_MAX_BITS} bits")
    cell_cols = run_concurrently(
        docs.sparkSession, lambda name: _quantile_cell(docs, name, bits), dimensions
    )
    cell_cols = {f"cell{axis}": cell for axis, cell in enumerate(cell_cols)}
    tie_break_cols = {f"tie{i}": name for i, name in enumerate(tie_break)}
    row_weight = F.lit(1) if weight is None else F.greatest(weight, F.lit(1))
    df = pack_row(docs, **cell_cols, **tie_break_cols, load=row_weight.cast("long"))
    df = df.withColumn(
        "index", hilbert_index([F.col(name) for name in cell_cols], bits)
    )
    total_weight = df.agg(F.sum("load")).first()[0] or 1

    df = SlicedWindow(df, [], ["index", *tie_break_cols, "load"], _MIN_SLICE_ROWS).scan(
        df.drop(*cell_cols),
        place=running_sum(F.lit(1), before=True),
        filled=running_sum("load", before=True),
    )
    df = df.withColumn(
        "shard", F.expr(f"int(filled * {num_shards}BD DIV {total_weight})")
    )
    if weight is None:
        shard_start = F.expr(
            f"(shard * {total_weight}BD + {num_shards - 1}) DIV {num_shards}"
        )
    else:
        shard_starts_df = df.groupBy("shard").agg(F.min("place").alias("first"))
        df = df.join(F.broadcast(shard_starts_df), "shard")
        shard_start = F.col("first")
    return unpack_row(
        df, curve_index="index", shard="shard", slot=F.col("place") - shard_start
    )


def shard_bounds(sharded_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return ``n_rows`` and each dimension's ``low`` and ``high`` bounds per ``shard``."""
    bounds = (
        F.struct(F.min(name).alias("low"), F.max(name).alias("high")).alias(name)
        for name in dimensions
    )
    return sharded_df.groupBy("shard").agg(F.count("*").alias("n_rows"), *bounds)


def write_shards(
    sharded_df: DataFrame, output_dir: str, rows_per_file: int = 100_000
) -> None:
    """Write a new Parquet dataset partitioned by shard, with a contiguous slot range per file."""
    file_index = F.floor(F.col("slot") / rows_per_file)
    sorted_df = sharded_df.repartition("shard", file_index).sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(output_dir)


def _quantile_cell(docs: DataFrame, column: str, bits: int) -> Column:
    """Build an expression mapping each value to the quantile cell that contains its mid-rank."""
    counts_df = checkpoint_to_parquet(
        docs.groupBy(F.col(column).alias("value")).agg(F.count("*").alias("equal"))
    )
    ranks_df = SlicedWindow(counts_df, [], "value", _MIN_SLICE_ROWS).scan(
        counts_df, lower=running_sum("equal", before=True), total=key_total("equal")
    )
    midrank_cell = F.expr(
        f"int((2 * lower + equal) * {1 << bits} DIV (2 * total))"
    ).alias("cell")
    lower_bounds_df = (
        ranks_df.filter(F.col("value").isNotNull())
        .groupBy(midrank_cell)
        .agg(F.min("value"))
    )

    def build_binary_search(cells: list[tuple]) -> Column:
        if len(cells) == 1:
            return F.lit(cells[0][0])
        lower = cells[: len(cells) // 2]
        upper = cells[len(cells) // 2 :]
        return F.when(
            F.col(column) >= F.lit(upper[0][1]), build_binary_search(upper)
        ).otherwise(build_binary_search(lower))

    return build_binary_search([(0, None), *sorted(lower_bounds_df.collect())])
