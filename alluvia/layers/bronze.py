"""Bronze layer: ingest change records into an append-only change log.

Ingestion is a single pass. Duplicates are retained, since silver deduplicates anyway and the log
should reflect what was actually delivered.
"""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alluvia.functions.images import (
    IMAGE_TYPE,
    decode_image,
    extract_undeclared_attributes,
)
from alluvia.functions.times import format_iso_timestamp, iso_text
from alluvia.model import ALL_ATTRIBUTES, TEXT, schema
from alluvia.session import get_shuffle_partitions
from alluvia.sources.change_log import (
    TABLE_PARTITION_SCHEMA,
    ChangeLog,
    table_partition_columns,
)
from alluvia.sources.envelopes import (
    VARIANT,
    parse_change_records,
    parse_batches,
    is_unreadable,
    is_write,
    read_batches,
)
from alluvia.sources.files import read_parquet

ENVELOPE_SCHEMA = schema(
    event_id=TEXT,
    event_name=TEXT,
    event_timestamp=TEXT,
    table_name=TEXT,
    keys_json=TEXT,
    new_image_json=TEXT,
    processing_timestamp=TEXT,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestReport:
    records_written: int
    payloads_set_aside: int


def decode_batches(batches: DataFrame, by_arrival: bool = False) -> DataFrame:
    """Decode batches into one typed row per insert or update, plus one per unreadable payload.

    Deletes are dropped. ``event_timestamp`` is the delivery time, not the time of the change.
    Attributes without a declared column are decoded into the ``undeclared`` array.

    Each task writes one file per table and day in its partition. ``by_arrival`` range-partitions
    the payloads by arrival time, at the cost of one shuffle. Use it for a multi-day backlog that
    is unordered or has too few files to keep the cluster busy.
    """
    if by_arrival:
        num_partitions = get_shuffle_partitions(batches.sparkSession)
        batches = batches.repartitionByRange(num_partitions, "received_at", "batch_id")
    image = F.col("image")
    return (
        parse_batches(batches, new_image=VARIANT)
        .filter(is_unreadable() | is_write())
        .withColumn(
            "image", F.try_variant_get("new_image", "$", IMAGE_TYPE.simpleString())
        )
        .withColumnRenamed("received_at", "landed_at")
        .select(
            "*",
            iso_text(F.col("landed_at")).alias("event_timestamp"),
            *decode_image(image, ALL_ATTRIBUTES),
            extract_undeclared_attributes(image, ALL_ATTRIBUTES).alias("undeclared"),
        )
        .drop("new_image", "image")
    )


def ingest(
    batches: DataFrame, change_log: ChangeLog, by_arrival: bool = False
) -> IngestReport:
    """Decode batches and append them to the change log. Existing files are never modified."""
    commit = change_log.append(decode_batches(batches, by_arrival))
    report = IngestReport(commit.records_written, commit.payloads_set_aside)
    log.info("landed in %s: %s", change_log.path, report)
    return report


def run_bronze(
    spark: SparkSession, batches_path: str, log_path: str, by_arrival: bool = False
) -> IngestReport:
    """Run the bronze job: ingest the batches at ``batches_path`` into the log at ``log_path``."""
    return ingest(
        read_batches(spark, batches_path), ChangeLog(spark, log_path), by_arrival
    )


def to_envelopes(batches: DataFrame, processed_at: datetime) -> DataFrame:
    """Convert inserts and updates from any table to the envelope schema, with partition columns.

    Keys and image remain JSON strings, which preserves undeclared attributes and type tags.
    """
    records = parse_change_records(batches, keys=TEXT, new_image=TEXT)
    return (
        records.filter(is_write())
        .withColumnsRenamed({"keys": "keys_json", "new_image": "new_image_json"})
        .withColumns(
            {
                "event_id": F.concat_ws(":", "table_name", "seq"),
                "event_timestamp": iso_text(F.col("received_at")),
                "processing_timestamp": F.lit(format_iso_timestamp(processed_at)),
                **table_partition_columns(F.col("table_name"), F.col("received_at")),
            }
        )
        .select(*ENVELOPE_SCHEMA.names, *TABLE_PARTITION_SCHEMA.names)
    )


def land_envelopes(batches: DataFrame, path: str, processed_at: datetime) -> None:
    """Append the output of :func:`to_envelopes`, partitioned by table and delivery year/month/day."""
    to_envelopes(batches, processed_at).write.parquet(
        path,
        mode="append",
        partitionBy=TABLE_PARTITION_SCHEMA.names,
        compression="snappy",
    )


def read_envelopes(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, schema(ENVELOPE_SCHEMA, TABLE_PARTITION_SCHEMA), path)
