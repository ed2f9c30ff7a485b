"""The append-only change log for all source tables, written by the bronze job::

    log=changes/source_table=<name>/year=2024/month=04/day=01/write=<id>/
    log=unreadable/...
    _commits/    one marker per append, listing the day partitions it wrote
    tidied/      compacted day partitions, and one marker per compaction run

Appends are atomic: data becomes visible only once its commit marker exists. Readers track the last
commit they processed and read only the partitions of later commits. They do not rely on file
modification times and never list old partitions.
"""

import json
import logging
import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import datetime
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from alluvia.functions.images import (
    UNDECLARED_ATTRIBUTES_TYPE,
    encode_declared_attribute,
)
from alluvia.functions.times import date_partition_columns
from alluvia.model import (
    ALL_ATTRIBUTES,
    ALL_SOURCE_COLUMNS,
    ENTITIES,
    FLAG,
    INT,
    LOG_HEADER_SCHEMA,
    LONG,
    TEXT,
    Entity,
    find_entity_for_table,
    schema,
)
from alluvia.operators import sizing
from alluvia.operators.versions import union_by_name
from alluvia.session import get_shuffle_partitions
from alluvia.sources import files
from alluvia.sources.bronze_files import DATE_PARTITION_SCHEMA, read_with_file_paths
from alluvia.sources.bronze_log import (
    BronzeSource,
    PendingChanges,
    EntityLogs,
    UnknownLayoutError,
)
from alluvia.sources.catalog import build_parquet_query, sql_string_literal
from alluvia.sources.cursor import Progress
from alluvia.sources.envelopes import is_unreadable
from alluvia.sources.numbered import MarkerLog

CHANGE_HEADER = schema(
    batch_id=LONG,
    record_index=INT,
    seq=LONG,
    event_name=TEXT,
    table_name=TEXT,
    event_timestamp=TEXT,
)
CHANGE_SCHEMA = schema(
    CHANGE_HEADER,
    LOG_HEADER_SCHEMA,
    ALL_SOURCE_COLUMNS,
    undeclared=UNDECLARED_ATTRIBUTES_TYPE,
)
TABLE_PARTITION_SCHEMA = schema(schema(source_table=TEXT), DATE_PARTITION_SCHEMA)
COMPACTED = "tidied"

_STORAGE_SCHEMA = schema(CHANGE_SCHEMA, payload=TEXT)
_PARTITION_COLUMNS = ["log", *TABLE_PARTITION_SCHEMA.names, "write"]

logger = logging.getLogger(__name__)


class MixedSequencingError(ValueError):
    """A table has records both with and without a ``seq``, so their order is ambiguous."""


@dataclass(frozen=True)
class DayPartition:
    """One table's changes for one day, up to ``commit``. ``path`` is relative to the log root."""

    table: str
    day: str
    path: str
    commit: int

    @property
    def is_tidied(self) -> bool:
        return self.path.startswith(f"{COMPACTED}/")


@dataclass(frozen=True)
class Commit:
    records_written: int
    payloads_set_aside: int
    folders: Sequence[DayPartition]


def table_partition_columns(table_name: Column, landed_at: Column) -> dict[str, Column]:
    """Return the table, year, month and day partition columns for a change.

    Table names that are not path-safe are sanitized, truncated and suffixed with their MD5 hash.
    """
    is_path_safe = table_name.rlike(r"\A[A-Za-z0-9][A-Za-z0-9_.-]{0,199}\z")
    sanitized = F.substring(
        F.regexp_replace(table_name, "[^A-Za-z0-9_.-]", "_"), 1, 100
    )
    escaped = F.concat_ws("~", sanitized, F.md5(table_name))
    return {
        "source_table": F.when(is_path_safe, table_name).otherwise(escaped),
        **date_partition_columns(landed_at),
    }


def day_partition_column(
    partition_by: Sequence[str], commit: int, path_prefix: str = ""
) -> Column:
    """Return a struct describing the :class:`DayPartition` a row is written to. Requires ``source``."""
    path_segments = (F.concat(F.lit(f"{name}="), name) for name in partition_by)
    return F.struct(
        F.col("source").alias("table"),
        F.concat_ws("-", *DATE_PARTITION_SCHEMA.names).alias("day"),
        F.concat(F.lit(path_prefix), F.concat_ws("/", *path_segments)).alias("path"),
        F.lit(commit).alias("commit"),
    )


def add_missing_columns(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Add a typed null column for each field of ``target_schema`` missing from ``df``."""
    missing_fields = [field for field in target_schema if field.name not in df.columns]
    return df.withColumns(
        {field.name: F.lit(None).cast(field.dataType) for field in missing_fields}
    )


@dataclass(frozen=True)
class ChangeLog:
    """The change log at ``path``. Supports one appending writer and one compaction job at a time.

    Source tables are routed to ``entities`` on read. Attributes that the built-in entities do not
    declare are also stored, so new entities can be added at any time.
    """

    spark: SparkSession
    path: str
    entities: Sequence[Entity] = ENTITIES
    allow_mixed_numbering: bool = False

    def ensure(self) -> None:
        """Create an empty log if none exists."""
        if not files.list_names(self.spark, self.path):
            files.make_directory(self.spark, self._commits.path)

    def append(self, df: DataFrame, batch_name: str | None = None) -> Commit:
        """Append changes and unreadable payloads in a single write, filling missing columns with null.

        Rows are partitioned by ``source``, falling back to ``table_name``. If ``batch_name``
        matches the last commit, the call is treated as a replay and nothing is written.
        """
        self.ensure()
        commit_number = self.last_commit() + 1
        marker = self._commits.last()
        if batch_name is None or marker.get("batch") != batch_name:
            marker = self._write(df, commit_number, marker.get("numbered", {})) | {
                "batch": batch_name
            }
            self._commits.add(marker, commit_number)
        return Commit(
            marker["records"],
            marker["payloads"],
            _partitions_from_markers([marker], "changes"),
        )

    def append_logs(self, logs: Mapping[Entity, DataFrame]) -> Commit:
        """Append per-entity logs, partitioning rows by entity regardless of their table name."""
        df = union_entity_logs(logs)
        # Size tasks by the full storage schema, since each task sorts complete rows by partition.
        total_bytes = (
            add_missing_columns(df, _STORAGE_SCHEMA)
            .agg(F.sum(sizing.row_bytes(_STORAGE_SCHEMA)))
            .first()[0]
            or 0
        )
        num_tasks = max(
            get_shuffle_partitions(self.spark),
            math.ceil(total_bytes / sizing.TASK_BYTES),
        )
        return self.append(df.repartitionByRange(num_tasks, "landed_at", "seq"))

    def last_commit(self) -> int:
        if not files.exists(self.spark, self._commits.path):
            raise UnknownLayoutError(
                f"{self.path} is not a log that the bronze job wrote"
            )
        return self._commits.last_number()

    def live_folders(
        self, after: int = 0, until: int | None = None
    ) -> list[DayPartition]:
        """Return the partitions containing live rows for a commit range (default: all commits)."""
        last_compaction = self._tidyings.last()
        until = self.last_commit() if until is None else until
        commit_markers = self._commits.between(
            max(after, last_compaction.get("commit", 0)), until
        )
        compacted = (
            p
            for p in _partitions_from_markers([last_compaction], "live")
            if p.commit > after
        )
        return [*compacted, *_partitions_from_markers(commit_markers, "changes")]

    def live(self, entity: Entity | None = None) -> DataFrame:
        """Read the live changes that silver is built from, with the full change schema."""
        return self.scan(self._of_entity(self.live_folders(), entity)).drop("_file")

    def archived(self, entity: Entity | None = None) -> DataFrame:
        """Read the superseded changes that compaction moved to the archive."""
        initial_markers = self._commits.between(0, min(self.last_commit(), 1))
        markers = initial_markers + self._tidyings.between(
            0, self._tidyings.last_number()
        )
        return self.scan(
            self._of_entity(_partitions_from_markers(markers, "archive"), entity)
        ).drop("_file")

    def read(
        self, entity: Entity | None = None, attributes: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Read live changes for all tables, or for one entity with only its attributes.

        ``attributes`` overrides the selection with a mapping of names, declared or not, to type
        tags. A value is null if the record lacks the attribute or has a different type tag for it.
        """
        attributes = attributes or (entity.attributes if entity else ALL_ATTRIBUTES)
        attribute_cols = (
            attribute_column(name, tag).alias(name.lower())
            for name, tag in attributes.items()
        )
        changes_df = self.live(entity).withColumns(
            date_partition_columns(F.col("landed_at"))
        )
        return changes_df.select(
            *CHANGE_HEADER.names, *DATE_PARTITION_SCHEMA.names, *attribute_cols
        )

    def attribute_values(self) -> DataFrame:
        """Unpivot live changes to one row per attribute, with its ``name``, ``tag`` and decoded value."""
        declared = (
            encode_declared_attribute(name, tag) for name, tag in ALL_ATTRIBUTES.items()
        )
        values = F.concat(
            F.array_compact(F.array(*declared)), F.coalesce("undeclared", F.array())
        )
        return self.live().select(*CHANGE_HEADER.names, F.inline(values))

    def unreadable(self) -> DataFrame:
        """Read the quarantined payloads that could not be parsed."""
        partitions = _partitions_from_markers(
            self._commits.between(0, self.last_commit()), "unreadable"
        )
        read_schema = schema(batch_id=LONG, event_timestamp=TEXT, payload=TEXT)
        return read_with_file_paths(
            self.spark, read_schema, *self._paths(partitions)
        ).drop("_file")

    def as_sql(self, entity: Entity) -> str:
        """Build a standalone SQL query that reads an entity's live changes directly from the files."""
        partitions = self.live_folders() if files.exists(self.spark, self.path) else []
        joined_paths = ",".join(
            partition.path for partition in self._of_entity(partitions, entity)
        )
        return build_parquet_query(
            schema(CHANGE_HEADER, entity.log_schema),
            (
                f"{files.qualify_path(self.spark, self.path)}/{{{joined_paths}}}"
                if joined_paths
                else None
            ),
            _undeclared_attribute_exprs(entity.attributes),
        )

    def due(
        self, progress: Progress, started_at: datetime
    ) -> dict[Entity, PendingChanges]:
        """Return each entity's changes from commits after ``progress``, regardless of commit time."""
        latest_commit = self.last_commit()
        processed_commits = {
            entity: progress.commits.get(entity.name, 0) for entity in self.entities
        }
        if max(processed_commits.values()) > latest_commit:
            raise UnknownLayoutError(
                f"{self.path} has fewer commits than the cursor has taken"
            )
        partitions_since = {
            after: self.live_folders(after, latest_commit)
            for after in set(processed_commits.values())
        }
        pending_by_entity = {}
        for entity, after in processed_commits.items():
            partitions, computed = self._of_entity(
                partitions_since[after], entity
            ), _undeclared_attribute_exprs(entity.attributes)
            stored_fields = (
                field for field in entity.log_schema if field.name not in computed
            )
            pending_by_entity[entity] = PendingChanges(
                self._paths(partitions),
                StructType(
                    [
                        *stored_fields,
                        *([CHANGE_SCHEMA["undeclared"]] if computed else []),
                    ]
                ),
                computed=computed,
                commit=latest_commit,
                overlaps=after > 0
                and any(partition.is_tidied for partition in partitions),
            )
        return pending_by_entity

    def scan(self, partitions: Iterable[DayPartition]) -> DataFrame:
        """Read the given partitions with the full change schema and a ``_file`` path column."""
        return read_with_file_paths(self.spark, CHANGE_SCHEMA, *self._paths(partitions))

    def publish_tidied(
        self, commit: int, live: list[DayPartition], archive: list[DayPartition]
    ) -> None:
        """Atomically replace the partitions up to ``commit`` with ``live`` and extend the archive."""
        tiers = {"live": list(map(asdict, live)), "archive": list(map(asdict, archive))}
        self._tidyings.add({"commit": commit, **tiers})

    def publish_adopted(
        self, live: list[DayPartition], archive: list[DayPartition]
    ) -> None:
        """Register partitions already written in the compacted layout as the first commit."""
        changes = [asdict(partition) | {"commit": 1} for partition in live]
        self._commits.add(
            {"changes": changes, "archive": list(map(asdict, archive))}, 1
        )

    def _write(
        self, df: DataFrame, commit_number: int, has_seq_by_table: dict[str, bool]
    ) -> dict:
        """Write a commit's data files and return its marker."""
        df = add_missing_columns(
            df, schema(_STORAGE_SCHEMA, source=TEXT, numbered=FLAG)
        )
        df = df.withColumn(
            "source", F.coalesce("source", "table_name", F.lit("unknown"))
        )
        log_type = F.when(is_unreadable(), "unreadable").otherwise("changes")
        partition_cols = table_partition_columns(F.col("source"), F.col("landed_at"))
        df = df.withColumns(
            {
                "log": log_type,
                **partition_cols,
                "write": F.lit(f"{commit_number}-{uuid4().hex}"),
            }
        )
        partition_info = F.struct(
            "log",
            "numbered",
            day_partition_column(_PARTITION_COLUMNS, commit_number).alias("folder"),
        )
        observation = Observation()
        df.observe(
            observation,
            F.count_if(F.col("log") == "changes").alias("records"),
            F.count_if(F.col("log") == "unreadable").alias("payloads"),
            F.to_json(F.collect_set(partition_info)).alias("places"),
        ).select(*_STORAGE_SCHEMA.names, *_PARTITION_COLUMNS).write.parquet(
            self.path,
            mode="append",
            partitionBy=_PARTITION_COLUMNS,
            compression="snappy",
        )

        marker = {"records": 0, "payloads": 0, "places": "[]", **observation.get}
        marker |= {"changes": [], "unreadable": [], "numbered": has_seq_by_table}
        for partition_info in json.loads(marker.pop("places")):
            if partition_info["folder"] not in marker[partition_info["log"]]:
                marker[partition_info["log"]].append(partition_info["folder"])
            if (
                partition_info["log"] == "changes"
                and partition_info.get("numbered") is not None
            ):
                self._check_numbering(
                    partition_info["folder"]["table"],
                    partition_info["numbered"],
                    has_seq_by_table,
                )
        return marker

    def _check_numbering(
        self, table: str, has_seq: bool, has_seq_by_table: dict[str, bool]
    ) -> None:
        if has_seq_by_table.setdefault(table, has_seq) != has_seq:
            message = f"{table} mixes records with and without a seq; those without always win"
            if not self.allow_mixed_numbering:
                raise MixedSequencingError(message)
            logger.warning(message)

    def _of_entity(
        self, partitions: Iterable[DayPartition], entity: Entity | None
    ) -> list[DayPartition]:
        """Return the partitions of tables routed to ``entity``, or all partitions if it is None."""
        return [
            p
            for p in partitions
            if entity in (None, find_entity_for_table(p.table, self.entities))
        ]

    def _paths(self, partitions: Iterable[DayPartition]) -> list[str]:
        return [f"{self.path}/{partition.path}" for partition in partitions]

    @property
    def _commits(self) -> MarkerLog:
        return MarkerLog(self.spark, f"{self.path}/_commits")

    @property
    def _tidyings(self) -> MarkerLog:
        return MarkerLog(self.spark, f"{self.path}/{COMPACTED}/runs")


def attribute_column(name: str, tag: str) -> Column:
    """Return a column that reads a declared or undeclared attribute from the stored changes."""
    return F.expr(
        _undeclared_attribute_exprs({name: tag}).get(name.lower(), name.lower())
    )


def union_entity_logs(logs: Mapping[Entity, DataFrame]) -> DataFrame:
    """Union per-entity logs, adding ``source`` (the row's entity) and ``landed_date``."""
    combined_df = union_by_name(
        df.withColumn("source", F.lit(entity.word)) for entity, df in logs.items()
    )
    return combined_df.withColumn("landed_date", F.col("landed_at").cast("date"))


def open_bronze(
    spark: SparkSession, paths: Sequence[str], entities: Sequence[Entity] = ENTITIES
) -> BronzeSource:
    """Open one path as a :class:`ChangeLog`, or one path per entity as :class:`EntityLogs`.

    Paths follow the order of ``entities``: by default orders, products and customers.
    """
    if len(paths) == 1:
        return ChangeLog(spark, paths[0], entities)
    if len(paths) == len(entities):
        return EntityLogs(spark, dict(zip(entities, paths)))
    raise ValueError("name one bronze log, or three: orders, products and customers")


def _partitions_from_markers(markers: Iterable[dict], key: str) -> list[DayPartition]:
    return [
        DayPartition(**partition)
        for marker in markers
        for partition in marker.get(key, [])
    ]


def _undeclared_attribute_exprs(attributes: Mapping[str, str]) -> dict[str, str]:
    """Return SQL expressions for the attributes stored in the ``undeclared`` column."""
    return {
        name.lower(): f"get(filter(undeclared, one -> one.name = {sql_string_literal(name)}), 0).{tag}"
        for name, tag in attributes.items()
        if ALL_ATTRIBUTES.get(name) != tag
    }
