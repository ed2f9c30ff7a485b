"""Deduplication, top-N, union and upsert helpers for versioned records."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ColumnNames = str | Sequence[str]


def as_list(names: ColumnNames) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def top_n_rows(df: DataFrame, order_cols: Sequence[Column | str], n: int) -> DataFrame:
    """Return the first ``n`` rows by ``order_cols``, with a ``row_rank``, avoiding a full sort."""
    rank = F.row_number().over(Window.orderBy(*order_cols))
    return df.orderBy(*order_cols).limit(n).withColumn("row_rank", rank)


def top_per_key(
    df: DataFrame,
    keys: ColumnNames,
    order_cols: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_col``.

    Spark applies this kind of limit on both sides of the shuffle, so even a hot key shuffles at
    most ``n`` rows per input partition. The optimization applies for ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    window = Window.partitionBy(*as_list(keys)).orderBy(*order_cols)
    return df.withColumn(rank_col, F.row_number().over(window)).filter(
        F.col(rank_col) <= n
    )


def latest_per_key(
    df: DataFrame, keys: ColumnNames, order_cols: ColumnNames = "seq"
) -> DataFrame:
    """Return the latest row for each key. Nulls are never filled from older versions."""
    descending_order = [F.desc(name) for name in as_list(order_cols)]
    return top_per_key(df, keys, descending_order, 1, "_rank").drop("_rank")


def earliest_per_key(
    df: DataFrame, keys: ColumnNames, order_cols: ColumnNames = "seq"
) -> DataFrame:
    """Return the earliest row for each key."""
    return top_per_key(df, keys, as_list(order_cols), 1, "_rank").drop("_rank")


def current_state(change_log: DataFrame, snapshot: DataFrame, key: str) -> DataFrame:
    """Return each key's latest change record, falling back to its row in an earlier snapshot."""
    return latest_per_key(union_by_name([change_log, snapshot]), key)


def upsert(target: DataFrame, changes: DataFrame, keys: ColumnNames) -> DataFrame:
    """Upsert ``changes`` into ``target``, inserting new keys and fully replacing matching rows.

    Only the keys of ``changes`` are joined, so a small batch avoids shuffling the target.
    """
    keys = as_list(keys)
    return changes.unionByName(target.join(changes.select(*keys), keys, "left_anti"))


def replace_where(
    target: DataFrame, replacement: DataFrame, condition: Column
) -> DataFrame:
    """Replace ``target`` rows matching ``condition`` with ``replacement``, even if it is empty."""
    return target.filter(~condition.eqNullSafe(True)).unionByName(replacement)
