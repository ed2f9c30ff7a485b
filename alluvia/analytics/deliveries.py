"""Audits of raw CDC batches: validation, attribute profiling, change diffs and gap detection."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alluvia.functions import images
from alluvia.functions.documents import json_fingerprint
from alluvia.functions.images import IMAGE_TYPE
from alluvia.functions.text import is_distinct_from, is_non_empty, null_to_empty
from alluvia.model import (
    ALL_ATTRIBUTES,
    DELETE_EVENT,
    ENTITIES,
    INT,
    LONG,
    TEXT,
    TIME,
    WRITE_EVENTS,
    schema,
)
from alluvia.operators.joins import skew_join
from alluvia.operators.ordered import SlicedWindow, previous_value
from alluvia.sources import envelopes
from alluvia.sources.envelopes import parse_change_records
from alluvia.sources.scratch import checkpointed
from alluvia.sources.table import Table

_VALIDATED_SCHEMA = schema(
    batch_id=LONG,
    record_index=INT,
    received_at=TIME,
    seq=LONG,
    reason=TEXT,
    content=TEXT,
    verdict=TEXT,
)


def _rejection_reason() -> Column:
    """Return the first validation failure for a record or payload, or null if it is valid."""
    event = F.col("event_name")
    image = F.col("new_image")
    entity = images.entity_name("table_name")
    keys = (
        F.when(entity == e.name, images.text_value(image[e.key_attribute]))
        for e in ENTITIES
    )
    numeric_attributes = F.lit(
        [name for name, tag in ALL_ATTRIBUTES.items() if tag == "N"]
    )

    def is_invalid_number(name: Column) -> Column:
        has_value = (
            F.array_contains(F.map_keys(image), name) & image[name]["NULL"].isNull()
        )
        return has_value & images.number_value(image[name]).isNull()

    return (
        F.when(envelopes.is_unreadable(), "bad_payload")
        .when(~null_to_empty(event).isin(*WRITE_EVENTS, DELETE_EVENT), "bad_event")
        .when(F.col("table_name").isNull(), "bad_source")
        .when(entity.isNull(), "unknown_table")
        .when(event == DELETE_EVENT, None)
        .when(image.isNull(), "no_image")
        .when(~is_non_empty(F.coalesce(*keys)), "no_key")
        .when(F.exists(numeric_attributes, is_invalid_number), "bad_number")
    )


def validate_records(batches: DataFrame) -> DataFrame:
    """Deduplicate batches and validate their records.

    Returns one row per record or unreadable payload, with its ``content`` and any rejection
    ``reason``.
    """
    return (
        envelopes.explode_records(batches.dropDuplicates(["batch_id"]))
        .withColumn("content", F.coalesce(F.to_json("record"), "payload"))
        .select("*", *envelopes.record_columns(new_image=IMAGE_TYPE))
        .withColumn("reason", _rejection_reason())
        .withColumn(
            "verdict", F.when(F.col("reason").isNull(), "passed").otherwise("rejected")
        )
        .select(*_VALIDATED_SCHEMA.names)
    )


@dataclass(frozen=True)
class Quarantine:
    """Table of validated records, partitioned into passed and rejected.

    A single write populates both partitions, so each record ends up in exactly one.
    """

    spark: SparkSession
    path: str

    @property
    def _table(self) -> Table:
        key = ["batch_id", "record_index"]
        return Table(
            self.spark, self.path, _VALIDATED_SCHEMA, key, partition_by=["verdict"]
        )

    def sort(self, batches: DataFrame) -> None:
        self._table.upsert(validate_records(batches))

    def passed(self) -> DataFrame:
        return self._table.read().filter("verdict = 'passed'").drop("verdict", "reason")

    def rejected(self) -> DataFrame:
        return self._table.read().filter("verdict = 'rejected'").drop("verdict")


def profile_attribute_usage(batches: DataFrame) -> DataFrame:
    """Profile each table's attributes and type tags, with frequency and first and last seen times.

    Records are aggregated by schema first, so only distinct schemas are exploded into attributes.
    """

    def to_typed_attribute(entry: Column) -> Column:
        tag = images.get_type_tag(entry["value"])
        return F.struct(entry["key"].alias("attribute"), tag.alias("type_tag"))

    record_schema = F.sort_array(
        F.transform(F.map_entries("new_image"), to_typed_attribute)
    ).alias("shape")
    time_range_aggs = [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]
    schema_counts = checkpointed(
        parse_change_records(batches)
        .filter(F.col("new_image").isNotNull())
        .groupBy(null_to_empty("table_name").alias("table_name"), "seq", record_schema)
        .agg(
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
        .groupBy("table_name", "shape")
        .agg(F.count("*").alias("records"), *time_range_aggs)
    )
    usage = (
        schema_counts.select("*", F.inline("shape"))
        .filter(F.col("type_tag").isNotNull())
        .groupBy("table_name", "attribute", "type_tag")
        .agg(F.sum("records").alias("record_count"), *time_range_aggs)
    )
    totals = schema_counts.groupBy("table_name").agg(F.sum("records").alias("total"))
    share = (F.col("record_count") / F.col("total")).alias("share")
    return skew_join(usage, totals, "table_name").select(
        "table_name",
        "attribute",
        "type_tag",
        "record_count",
        share,
        "first_seen",
        "last_seen",
    )


def _item_key_columns() -> list[Column]:
    key = images.item_key(F.col("keys"))
    return [null_to_empty("table_name").alias("table_name"), key.alias("item_key")]


def extract_field_changes(batches: DataFrame) -> DataFrame:
    """Return one row per attribute changed by a MODIFY event, with its old and new values."""
    old, new = F.col("old_image"), F.col("new_image")
    names = F.array_union(F.map_keys(old), F.map_keys(new))
    changed_names = F.filter(
        names, lambda n: is_distinct_from(F.map_entries(old[n]), F.map_entries(new[n]))
    )
    attribute = F.col("attribute")
    return (
        parse_change_records(
            batches, keys=IMAGE_TYPE, new_image=IMAGE_TYPE, old_image=IMAGE_TYPE
        )
        .filter((F.col("event_name") == "MODIFY") & old.isNotNull() & new.isNotNull())
        .withColumn("attribute", F.explode(changed_names))
        .select(
            "seq",
            *_item_key_columns(),
            attribute,
            images.extract_raw_value(old[attribute]).alias("old_value"),
            images.extract_raw_value(new[attribute]).alias("new_value"),
        )
        .filter(is_distinct_from("old_value", "new_value"))
        .distinct()
    )


def find_cdc_gaps(batches: DataFrame) -> DataFrame:
    """Find records whose old image differs from the new image of the item's previous record.

    A mismatch means a change between the two was lost. Images are compared by hash to avoid
    shuffling them.
    """
    fingerprints = checkpointed(
        parse_change_records(
            batches, keys=IMAGE_TYPE, new_image=TEXT, old_image=TEXT
        ).select(
            "seq",
            *_item_key_columns(),
            json_fingerprint(F.col("old_image")).alias("before"),
            json_fingerprint(F.col("new_image")).alias("after"),
        )
    )
    return (
        SlicedWindow(fingerprints, ["table_name", "item_key"], "seq")
        .scan(
            fingerprints,
            distinct=True,
            previous_seq=previous_value("seq"),
            expected=previous_value("after"),
        )
        .filter(
            F.col("previous_seq").isNotNull() & is_distinct_from("before", "expected")
        )
        .select("seq", "table_name", "item_key", "previous_seq")
    )


def compute_net_changes(batches: DataFrame) -> DataFrame:
    """Compact each item's records into one net change, from first old image to last new image.

    Items that end up unchanged, or are inserted and then deleted, are omitted. Consumers that only
    need the final state can apply these changes instead of replaying the whole stream.
    """
    new = F.col("new_image")
    is_delete = F.col("event_name") == DELETE_EVENT
    is_write = F.col("event_name").isin(*WRITE_EVENTS) & new.isNotNull()
    existed_before = F.col("existed")
    exists_after = F.col("new_image_json").isNotNull()
    is_unchanged = F.equal_null(
        *(json_fingerprint(F.col(f"{side}_image_json")) for side in ("old", "new"))
    )
    change_type = (
        F.when(~existed_before & exists_after, "insert")
        .when(existed_before & ~exists_after, "delete")
        .when(existed_before & ~is_unchanged, "update")
    )
    return (
        parse_change_records(batches, keys=IMAGE_TYPE, new_image=TEXT, old_image=TEXT)
        .filter(is_delete | is_write)
        .groupBy(*_item_key_columns())
        .agg(
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.min_by(F.col("event_name") != "INSERT", "seq").alias("existed"),
            F.min_by("old_image", "seq").alias("old_image_json"),
            F.max_by(F.when(is_write, new), "seq").alias("new_image_json"),
        )
        .withColumn("change_type", change_type)
        .filter(F.col("change_type").isNotNull())
        .drop("existed")
    )
