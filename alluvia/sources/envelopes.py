"""Read change batches and parse them into change records.

Batches are Parquet rows with ``batch_id``, ``received_at`` and ``payload``. A path or glob ending in
``.json`` is instead read as one payload per file, with the modification time as ``received_at``.

A payload is readable only if it parses in full as a JSON object with a ``Records`` array. All
readers of change batches use this module. Each record is parsed once into a variant, and each part
is extracted independently, so a malformed record or attribute does not affect the others. Parsing
is a stateless projection, so it works in both batch and streaming queries.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, VariantType

from alluvia.functions.documents import parse_json_object
from alluvia.functions.images import IMAGE_TYPE, source_table_name
from alluvia.functions.times import epoch_micros, to_utc
from alluvia.model import CHANGE_BATCHES, LONG, TEXT, WRITE_EVENTS, schema
from alluvia.sources import files

# Maps output column names to their field names in the DynamoDB change record.
_RECORD_PART_FIELDS = {"keys": "Keys", "new_image": "NewImage", "old_image": "OldImage"}

VARIANT = VariantType()


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    if path.endswith(".json"):
        return _files_to_batches(spark.read.text(path, wholetext=True))
    return files.read_parquet(spark, CHANGE_BATCHES, path)


def follow_batches(
    spark: SparkSession, path: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Read the change batches at ``path`` as a stream."""
    if path.endswith(".json"):
        text_df = files.stream_files(
            spark, path, max_batch_bytes, format="text", wholetext=True
        )
        return _files_to_batches(text_df)
    return files.stream_parquet(spark, CHANGE_BATCHES, path, max_batch_bytes)


def _files_to_batches(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        F.xxhash64("_metadata.file_path").alias("batch_id"),
        to_utc(F.col("_metadata.file_modification_time")).alias("received_at"),
        F.col("value").alias("payload"),
    )


def record_field(path: str, data_type: DataType = TEXT) -> Column:
    """Extract a field from ``record``, or null if it is missing or cannot be cast to ``data_type``."""
    return F.try_variant_get("record", f"$.{path}", data_type.simpleString())


def record_columns(**parts: DataType) -> list[Column]:
    """Return columns for ``seq``, ``event_name``, ``table_name`` and the requested parts.

    A part can be extracted as ``IMAGE_TYPE``, a struct, JSON ``TEXT`` or ``VARIANT``. Parts that
    are not JSON objects are null.
    """

    def extract_part(name: str) -> Column:
        path = f"dynamodb.{_RECORD_PART_FIELDS[name]}"
        # Only JSON objects can be cast to a struct.
        is_object = record_field(path, schema(anything=TEXT)).isNotNull()
        return F.when(is_object, record_field(path, parts[name])).alias(name)

    return [
        record_field("seq", LONG).alias("seq"),
        record_field("eventName").alias("event_name"),
        source_table_name(record_field("eventSourceARN")).alias("table_name"),
        *map(extract_part, parts),
    ]


def explode_records(batches: DataFrame) -> DataFrame:
    """Explode batches into one row per ``record``, with a zero-based ``record_index``.

    An unreadable payload produces a single row with index -1. ``payload`` is null on all other rows.
    """
    envelope = parse_json_object("payload", schema(Records=ArrayType(VARIANT)))
    unreadable = F.col("records").isNull()
    return (
        batches.withColumn("records", envelope["Records"])
        .withColumns(
            {"unreadable": unreadable, "payload": F.when(unreadable, F.col("payload"))}
        )
        .select("*", F.posexplode_outer("records").alias("record_index", "record"))
        .filter(F.col("unreadable") | F.col("record_index").isNotNull())
        .select(
            "batch_id",
            "received_at",
            F.coalesce("record_index", F.lit(-1)).alias("record_index"),
            "record",
            "payload",
        )
    )


def is_unreadable() -> Column:
    return F.col("record_index") < 0


def parse_batches(batches: DataFrame, **parts: DataType) -> DataFrame:
    """Apply :func:`explode_records` and flatten each record into columns.

    ``parts`` selects what to extract, e.g. ``keys=IMAGE_TYPE, old_image=TEXT``. It defaults to the
    new image.

    If a record has no source ``seq``, ``numbered`` is false and ``seq`` falls back to
    ``received_at`` in nanoseconds plus ``record_index``, which orders records by arrival. The
    fallback is not guaranteed to be unique.
    """
    parts = parts or {"new_image": IMAGE_TYPE}
    fallback_seq = epoch_micros(F.col("received_at")) * 1000 + F.col("record_index")
    return (
        explode_records(batches)
        .select("*", *record_columns(**parts))
        .withColumn("numbered", F.col("seq").isNotNull())
        .withColumn("seq", F.coalesce("seq", F.when(~is_unreadable(), fallback_seq)))
        .drop("record")
    )


def parse_change_records(batches: DataFrame, **parts: DataType) -> DataFrame:
    """Apply :func:`parse_batches` and filter out unreadable payloads."""
    return parse_batches(batches, **parts).filter(~is_unreadable()).drop("payload")


def is_write() -> Column:
    """Return a predicate matching insert and modify records with a table name and a new image."""
    return (
        F.col("event_name").isin(*WRITE_EVENTS)
        & F.col("table_name").isNotNull()
        & F.col("new_image").isNotNull()
    )
