"""The bronze source interface used by silver, and a reader for externally written entity logs."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from alluvia.functions.images import entity_name
from alluvia.functions.times import in_time_range
from alluvia.model import ENTITIES, Entity, schema
from alluvia.operators.versions import union_by_name
from alluvia.sources import files
from alluvia.sources.bronze_files import (
    DATE_PARTITION_SCHEMA,
    date_partition_filter,
    read_with_file_paths,
)
from alluvia.sources.cursor import Progress


class UnknownLayoutError(ValueError):
    """A directory does not have the expected log layout, so reading it would return no rows."""


@dataclass(frozen=True)
class PendingChanges:
    """Describes how to read one entity's unprocessed changes."""

    paths: Sequence[str]
    columns: StructType
    """The schema of the files."""
    wanted: Column | str = "true"
    """The predicate that selects new rows."""
    computed: Mapping[str, str] = field(default_factory=dict)
    """SQL expressions for attributes that are not stored as columns."""
    commit: int = 0
    overlaps: bool = False
    """Whether the changes include some that earlier runs already processed."""

    def changes(self, df: DataFrame) -> DataFrame:
        """Add computed attributes, derive any missing ``file_id`` from ``_file``, and drop ``_file``."""
        file_id = F.coalesce("file_id", F.xxhash64("_file"))
        computed = {name: F.expr(expr) for name, expr in self.computed.items()}
        return df.withColumns({"file_id": file_id, **computed}).drop("_file")

    def read(self, spark: SparkSession) -> DataFrame:
        return self.changes(
            read_with_file_paths(spark, self.columns, *self.paths).filter(self.wanted)
        )


class BronzeSource(Protocol):
    """A source of decoded changes with ``seq``, ``landed_at``, ``event_timestamp`` and attributes."""

    def due(
        self, progress: Progress, started_at: datetime
    ) -> dict[Entity, PendingChanges]:
        """Return the changes to merge for each entity when resuming from ``progress``."""


@dataclass(frozen=True)
class EntityLogs:
    """One log per entity, with ingestion metadata in ``landed_at`` and ``file_id``.

    A log is a single file, a flat directory, or a directory partitioned by the year, month and day
    of ``landed_at``. For partitioned logs, a run reads only the partitions in its time range.
    """

    spark: SparkSession
    paths: Mapping[Entity, str]

    def read(self, entity: Entity) -> DataFrame:
        return files.read_parquet(self.spark, entity.log_schema, self._checked(entity))

    def follow(self, entity: Entity, max_batch_bytes: int | None = None) -> DataFrame:
        """Read one entity's log as a stream."""
        path = self._checked(entity)
        return files.stream_parquet(
            self.spark, entity.log_schema, path, max_batch_bytes
        )

    def landings(self) -> DataFrame:
        """Union the entity key, ``seq``, ``file_id`` and ``landed_at`` columns of the three logs."""
        return union_by_name(
            self.read(entity).select(
                *entity_key_columns(entity), "seq", "file_id", "landed_at"
            )
            for entity in ENTITIES
        )

    def due(
        self, progress: Progress, started_at: datetime
    ) -> dict[Entity, PendingChanges]:
        """Return changes that landed after the previous run's start, through ``started_at`` inclusive.

        Rows with a null ``landed_at`` are always included, so they are rejected rather than skipped.
        """
        after = progress.time
        landed_at = F.col("landed_at")
        if after and started_at < after:
            raise ValueError(
                f"the run starts at {started_at}, before the cursor at {after}"
            )
        first_day = after.date() if after else date.min
        partition_filter = F.col("day").isNull() | date_partition_filter(
            first_day, started_at.date()
        )
        is_pending = partition_filter & (
            landed_at.isNull() | in_time_range(landed_at, after, started_at)
        )
        return {
            entity: PendingChanges(
                [self._checked(entity)],
                schema(entity.log_schema, DATE_PARTITION_SCHEMA),
                is_pending,
            )
            for entity in self.paths
        }

    def stream(self, max_batch_bytes: int | None = None) -> DataFrame:
        """Union all logs into one stream with an ``entity`` name column."""
        return union_by_name(
            self.follow(entity, max_batch_bytes).withColumn(
                "entity", F.lit(entity.name)
            )
            for entity in ENTITIES
        )

    def _checked(self, entity: Entity) -> str:
        """Return the log's path after validating its layout, as Spark skips non-partition subdirectories."""
        path = self.paths[entity]
        for name in files.list_names(self.spark, path):
            is_expected = name.startswith(
                ("_", ".", "year=", "part-")
            ) or name.endswith(".parquet")
            if not is_expected and files.is_directory(self.spark, f"{path}/{name}"):
                raise UnknownLayoutError(
                    f"{path} is no log of {entity.name}: it has the folder {name}"
                )
        return path


def read_landed_changes(
    spark: SparkSession, bronze: BronzeSource, after: datetime | None, until: datetime
) -> dict[Entity, DataFrame]:
    """Read each entity's changes that landed in a time range, ignoring any saved cursor."""
    is_in_range = in_time_range(F.col("landed_at"), after, until)
    pending_by_entity = bronze.due(Progress(after), until)
    return {
        entity: pending.read(spark).filter(is_in_range)
        for entity, pending in pending_by_entity.items()
    }


def route_to_entities(changes_df: DataFrame) -> DataFrame:
    """Derive ``entity`` from each change's table name and drop changes from unmapped tables."""
    routed_df = changes_df.select(entity_name("table_name").alias("entity"), "*")
    return routed_df.filter(F.col("entity").isNotNull())


def entity_key_columns(entity: Entity) -> list[Column]:
    """Return ``entity`` and ``entity_key``, the composite key that identifies a row across entities."""
    return [F.lit(entity.name).alias("entity"), F.col(entity.key).alias("entity_key")]
