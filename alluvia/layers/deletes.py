"""A replica of a source table that applies deletes, which bronze and silver ignore."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alluvia.functions.images import (
    IMAGE_TYPE,
    build_image_schema,
    decode_image,
    entity_name,
    text_value,
)
from alluvia.model import DELETE_EVENT, FLAG, LONG, Entity, schema
from alluvia.operators.versions import latest_per_key
from alluvia.sources.envelopes import parse_change_records, is_write
from alluvia.sources.scratch import cached
from alluvia.sources.table import Table

log = logging.getLogger(__name__)


def get_latest_changes(batches: DataFrame, entity: Entity) -> DataFrame:
    """Return the latest change per key in the source schema, with ``seq`` and a ``deleted`` flag."""
    is_delete = F.col("event_name") == DELETE_EVENT
    key = text_value(F.col("keys")[entity.key_attribute])
    _, *value_columns = decode_image(F.col("new_image"), entity.attributes)
    changes = (
        parse_change_records(
            batches, keys=IMAGE_TYPE, new_image=build_image_schema(entity.attributes)
        )
        .filter((entity_name("table_name") == entity.name) & (is_delete | is_write()))
        .filter(key.isNotNull())
        .select(
            key.alias(entity.key), *value_columns, "seq", is_delete.alias("deleted")
        )
    )
    return latest_per_key(changes, entity.key)


@dataclass(frozen=True)
class MergeCounts:
    inserted: int
    updated: int
    deleted: int


@dataclass(frozen=True)
class Replica:
    """An entity's source rows, each with the ``seq`` of the last change applied to it, if any.

    A deleted key is retained as a hidden tombstone, so that redelivery of an older change cannot
    restore it.
    """

    spark: SparkSession
    path: str
    entity: Entity

    @property
    def table(self) -> Table:
        table_schema = schema(self.entity.source_schema, seq=LONG, deleted=FLAG)
        return Table(self.spark, self.path, table_schema, key=[self.entity.key])

    def load(self, snapshot: DataFrame) -> None:
        """Initialize the table from a snapshot that predates all changes. No-op if it exists."""
        if not self.table.exists():
            metadata_columns = {"seq": F.lit(None).cast(LONG), "deleted": F.lit(False)}
            self.table.replace(snapshot.withColumns(metadata_columns))

    def read(self) -> DataFrame:
        return self.table.read().filter(~F.col("deleted")).drop("deleted")

    def deleted_keys(self) -> DataFrame:
        return self.table.read().filter("deleted").select(self.entity.key, "seq")

    def apply(self, batches: DataFrame) -> MergeCounts:
        """Merge batches, keeping the highest ``seq`` per key regardless of order or duplicates."""
        key = self.entity.key
        with cached(get_latest_changes(batches, self.entity)) as latest:
            stored = self.table.lookup(latest).select(
                key,
                F.col("seq").alias("stored_seq"),
                (~F.col("deleted")).alias("present"),
            )
            is_newer = F.col("stored_seq").isNull() | (
                F.col("seq") > F.col("stored_seq")
            )
            with cached(
                latest.join(stored, key, "left").filter(is_newer)
            ) as newer_changes:
                is_present = F.col("present").eqNullSafe(True)
                is_delete = F.col("deleted")
                counts = newer_changes.agg(
                    F.count_if(~is_present & ~is_delete),
                    F.count_if(is_present & ~is_delete),
                    F.count_if(is_present & is_delete),
                ).first()
                self.table.upsert(newer_changes)
        report = MergeCounts(*counts)
        log.info("merged into %s: %s", self.path, report)
        return report
