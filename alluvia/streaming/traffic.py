"""Streaming jobs that deduplicate change records and measure ingestion volume."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from alluvia.functions.images import IMAGE_TYPE, item_key
from alluvia.functions.text import null_to_empty
from alluvia.model import LONG, TEXT, TIME, schema
from alluvia.operators.versions import earliest_per_key
from alluvia.sources.envelopes import parse_change_records
from alluvia.streaming.runner import StreamJob

_DEDUP_KEYS = ["seq", "origin"]
_CHANGES_SCHEMA = schema(
    seq=LONG,
    origin=LONG,
    event_name=TEXT,
    table_name=TEXT,
    item_key=TEXT,
    new_image=TEXT,
    old_image=TEXT,
    received_at=TIME,
)
_WINDOWS_SCHEMA = schema(
    entity=TEXT,
    window_start=TIME,
    record_count=LONG,
    inserts=LONG,
    modifies=LONG,
    max_seq=LONG,
)


class ChangeDeduplicator(StreamJob):
    """Deduplicates at-least-once deliveries into an exactly-once change log, including images.

    Duplicates can arrive arbitrarily late, so the log itself serves as the deduplication state.
    Each micro-batch reads only the two key columns, from files that overlap its ``seq`` range.
    Records without a source sequence number can only be deduplicated within their delivery, so
    its ID is used as their ``origin``.
    """

    def writer(self, changes: DataFrame) -> DataStreamWriter:
        records_df = parse_change_records(
            changes, keys=IMAGE_TYPE, new_image=TEXT, old_image=TEXT
        )
        derived_columns = {
            "origin": F.when(F.col("numbered"), 0).otherwise(F.col("batch_id")),
            "table_name": null_to_empty("table_name"),
            "item_key": item_key(F.col("keys")),
        }
        return (
            records_df.withColumns(derived_columns)
            .select(*_CHANGES_SCHEMA.names)
            .writeStream
        )

    def condense(self, batch_df: DataFrame) -> DataFrame:
        return earliest_per_key(batch_df, _DEDUP_KEYS, "received_at")

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        log_table = self.table("changes", _CHANGES_SCHEMA, batch=batch_id)
        min_seq, max_seq = batch_df.agg(F.min("seq"), F.max("seq")).first()
        existing_df = log_table.read(missing_ok=True).filter(
            F.col("seq").between(min_seq, max_seq)
        )
        log_table.append(batch_df.join(existing_df, _DEDUP_KEYS, "left_anti"))

    def read(self) -> DataFrame:
        return self.table("changes", _CHANGES_SCHEMA).read(missing_ok=True)


@dataclass(frozen=True)
class IngestWindows(StreamJob):
    """Counts each entity's changes in sliding windows over ``landed_at``.

    This is a standard streaming aggregation with no watermark, so late-arriving rows are still
    counted. The state is one small row per entity and window.
    """

    length: str = "1 hour"
    slide: str = "30 minutes"

    def writer(self, changes: DataFrame) -> DataStreamWriter:
        event_name = F.col("event_name")
        counts_df = changes.groupBy(
            "entity", F.window("landed_at", self.length, self.slide)
        ).agg(
            F.count("*").alias("record_count"),
            F.count_if(event_name == "INSERT").alias("inserts"),
            F.count_if(event_name == "MODIFY").alias("modifies"),
            F.max("seq").alias("max_seq"),
        )
        output_df = counts_df.withColumn("window_start", F.col("window.start")).select(
            *_WINDOWS_SCHEMA.names
        )
        return output_df.writeStream.outputMode("update")

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        self.table(
            "windows", _WINDOWS_SCHEMA, "entity", "window_start", batch=batch_id
        ).upsert(batch_df)

    def read(self) -> DataFrame:
        return self.table("windows", _WINDOWS_SCHEMA, "entity", "window_start").read(
            missing_ok=True
        )
