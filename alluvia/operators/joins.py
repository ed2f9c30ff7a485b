"""Equi-joins, Bloom filter joins and as-of joins for skewed keys and large tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alluvia.operators.ordered import SlicedWindow, running_max
from alluvia.operators.versions import ColumnNames, as_list, union_by_name

_BLOOM_FILTER_WORDS = 1 << 22


def _key_hash(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    """Hash the join keys. Types must match, as equal values of different types hash differently."""
    key_types = [side.select(*keys).dtypes for side in (left, right)]
    if key_types[0] != key_types[1]:
        raise TypeError(f"the keys must have the same types on both sides: {key_types}")
    return F.xxhash64(*keys)


def skew_join(
    skewed_df: DataFrame, other_df: DataFrame, keys: ColumnNames, how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames when one key may account for much of ``skewed_df``.

    Spark broadcasts ``other_df`` if it is small enough. Otherwise adaptive execution splits skewed
    partitions, but only if both sides come directly from a shuffle, which a side that was just
    grouped by the key does not. Adding a hash of the key as a join column forces that shuffle.
    """
    keys = as_list(keys)
    key_hash = _key_hash(skewed_df, other_df, keys)
    left, right = (side.withColumn("_hash", key_hash) for side in (skewed_df, other_df))
    return left.join(right, [*keys, "_hash"], how).drop("_hash")


def _bloom_filter_join(
    df: DataFrame, keys_df: DataFrame, keys: ColumnNames, how: str
) -> DataFrame:
    key_hash = _key_hash(df, keys_df, as_list(keys))
    word_index = F.pmod(key_hash, F.lit(_BLOOM_FILTER_WORDS))
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (32, 40, 48)
    )
    one = F.lit(1).cast("long")
    first_bit, second_bit, third_bit = (
        F.call_function("shiftleft", one, position) for position in bit_positions
    )
    mask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)

    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return df.join(F.broadcast(bloom_filter), might_contain, how)


def bloom_semi_join(df: DataFrame, keys_df: DataFrame, keys: ColumnNames) -> DataFrame:
    """Return rows whose key is in ``keys_df``, plus false positives, without shuffling ``df``.

    Use as a pre-filter for a join with too many keys to broadcast. It broadcasts a Bloom filter of
    bounded size instead, with a false positive rate of about 5% at 40 million keys.
    """
    return _bloom_filter_join(df, keys_df, keys, "left_semi")


def bloom_anti_join(df: DataFrame, keys_df: DataFrame, keys: ColumnNames) -> DataFrame:
    """Return the rows :func:`bloom_semi_join` excludes, which can bypass a join and its shuffle."""
    return _bloom_filter_join(df, keys_df, keys, "left_anti")


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    key: str,
    time_col: str,
    known_from_col: str = "landed_at",
    order_col: str = "seq",
) -> DataFrame:
    """Join each row to the latest version of its key known as of the row's ``time_col``.

    The new struct column ``known`` holds the version's other columns, or is null if there was
    none. Latest means greatest ``order_col``, so a late-arriving old version never overrides a
    newer one. Both sides are unioned into one timeline instead of pairing rows with versions.
    """
    payload_cols = [
        name
        for name in versions.columns
        if name not in (key, known_from_col, order_col)
    ]
    version_events = versions.filter(F.col(key).isNotNull()).select(
        key,
        F.col(known_from_col).alias("_time"),
        F.lit(False).alias("_asks"),
        F.xxhash64(order_col).alias("_tie"),
        F.struct(order_col, *payload_cols).alias("_version"),
    )
    lookup_events = df.withColumns(
        {
            "_time": F.col(time_col),
            "_asks": F.lit(True),
            "_tie": F.xxhash64(*df.columns),
        }
    )
    timeline = SlicedWindow(
        union_by_name([lookup_events, version_events]), key, ["_time", "_asks", "_tie"]
    )
    return (
        timeline.scan(
            union_by_name([lookup_events, version_events.distinct()]),
            known=running_max("_version"),
        )
        .filter("_asks")
        .select(*df.columns, "known")
    )
