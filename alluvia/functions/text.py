"""Column expressions for strings and arrays of IDs."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def is_non_empty(text: Column | str) -> Column:
    """Return whether a string is neither null nor empty. The result is never null."""
    text = F.col(text) if isinstance(text, str) else text
    return text.isNotNull() & (text != "")


def is_distinct_from(left: Column | str, right: Column | str) -> Column:
    """Test for null-safe inequality, like SQL's ``IS DISTINCT FROM``."""
    return ~F.equal_null(left, right)


def non_null_elements(ids: Column | str) -> Column:
    """Remove nulls from an array, preserving order. A null array becomes an empty array."""
    return F.coalesce(F.array_compact(ids), F.array().cast("array<string>"))


def id_set(ids: Column | str) -> Column:
    """Deduplicate and sort an array's non-null elements, so that equal sets compare equal."""
    return F.sort_array(F.array_distinct(non_null_elements(ids)))


def comma_list(ids: Column | str) -> Column:
    """Join an array's non-null elements with commas; null if the array is null."""
    return F.array_join(ids, ",")


def tokenize_words(text: Column) -> Column:
    """Split text into lowercase alphanumeric tokens."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
