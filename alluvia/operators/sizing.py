"""In-memory row size estimates, for scaling shuffle partition counts with data volume.

File size is a poor proxy: a change record takes many times more space in a sort than it does in
Parquet.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

TASK_BYTES = 128 * 1024 * 1024

_WORD_BYTES = 8


def row_bytes(columns: StructType) -> Column:
    """Estimate a row's size in bytes: one word per value, plus its string and binary content."""
    return sum(
        _estimate_value_bytes(F.col(field.name), field.dataType) for field in columns
    )


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    content_bytes = zero = F.lit(0).cast("long")
    if isinstance(kind, StringType | BinaryType):
        content_bytes = F.octet_length(value)
    elif isinstance(kind, StructType):
        content_bytes = sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in kind
            ),
            zero,
        )
    elif isinstance(kind, ArrayType):
        content_bytes = F.aggregate(
            value,
            zero,
            lambda acc, element: acc + _estimate_value_bytes(element, kind.elementType),
        )
    return _WORD_BYTES + F.coalesce(content_bytes, zero)
