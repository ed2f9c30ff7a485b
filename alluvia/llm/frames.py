"""Column expressions and DataFrame helpers shared by the corpus operators."""

import pickle
from collections.abc import Callable

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def digest(text: Column | str) -> Column:
    """Return a 16-byte MD5 digest of the text; 8 bytes would collide across billions of texts."""
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` uses it in a loop."""
    return F.transform(F.array(value), func)[0]


def _alias_columns(columns: dict[str, Column | str]) -> list[Column]:
    return [
        (F.col(value) if isinstance(value, str) else value).alias(name)
        for name, value in columns.items()
    ]


def pack_row(rows: DataFrame, /, **columns: Column | str) -> DataFrame:
    """Pack the input columns into a ``row`` struct to avoid name collisions with ``columns``."""
    return rows.select(F.struct("*").alias("row"), *_alias_columns(columns))


def unpack_row(rows: DataFrame, /, **columns: Column | str) -> DataFrame:
    """Unpack the struct from :func:`pack_row` and append ``columns``, replacing same-named ones."""
    field_names = (
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in columns
    )
    return rows.select(
        *(F.col("row")[name].alias(name) for name in field_names),
        *_alias_columns(columns),
    )


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size model and its code via cloudpickle, as Spark does for functions."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())
