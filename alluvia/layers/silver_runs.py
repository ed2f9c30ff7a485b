"""Batch jobs for the silver layer: initial load, incremental refresh from a cursor, and replay."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from alluvia.functions.images import entity_name
from alluvia.functions.text import is_non_empty
from alluvia.functions.times import format_iso_timestamp
from alluvia.layers.bronze import decode_batches
from alluvia.layers.silver import (
    Silver,
    get_change_columns,
    get_lookup_source,
    upsert_changes,
    plan_merge_stages,
    read_live_customers,
    quarantine_keyless_changes,
    to_silver,
)
from alluvia.model import ENTITIES, LONG, ORDERS, Entity
from alluvia.operators.versions import union_by_name
from alluvia.session import run_concurrently
from alluvia.sources import files
from alluvia.sources.bronze_log import (
    BronzeSource,
    PendingChanges,
    UnknownLayoutError,
    entity_key_columns,
)
from alluvia.sources.change_log import open_bronze
from alluvia.sources.cursor import Cursor, Lookbacks, Progress
from alluvia.sources.scratch import cached
from alluvia.sources.tolerant import TolerantReadResult, read_strictly, read_tolerantly

log = logging.getLogger(__name__)


class MissingKeysError(ValueError):
    """Raised when changes have no key, so they could never be matched or updated."""


@dataclass(frozen=True)
class EntityCounts:
    """Run metrics for one entity. ``records_merged`` is the count after deduplication."""

    files_read: int = 0
    records_read: int = 0
    records_keyless: int = 0
    first_seq: int | None = None
    last_landing: datetime | None = None
    records_merged: int = 0
    files_skipped: tuple[str, ...] = ()


def count_changes(changes: Mapping[Entity, DataFrame]) -> dict[str, EntityCounts]:
    """Count the pending changes per entity, in a single job that shuffles one row per file."""
    all_changes = union_by_name(
        df.select(*entity_key_columns(entity), "file_id", "seq", "landed_at")
        for entity, df in changes.items()
    )
    totals = all_changes.groupBy("entity").agg(
        F.count_distinct("file_id"),
        F.count("*"),
        F.count_if(~is_non_empty("entity_key")),
        F.min("seq"),
        F.max("landed_at"),
        F.count_if(F.col("landed_at").isNull()),
    )
    report = {entity.name: EntityCounts() for entity in changes}
    for name, *counts, null_timestamp_count in totals.collect():
        if null_timestamp_count:
            raise UnknownLayoutError(
                f"{null_timestamp_count} rows in the log of {name} have no landed_at"
            )
        report[name] = EntityCounts(*counts)
    return report


def _read_pending_changes(
    spark: SparkSession,
    pending: PendingChanges,
    retry_paths: Sequence[str],
    skip_damaged: bool,
) -> TolerantReadResult:
    """Read an entity's new changes, plus all changes in files that earlier runs skipped."""

    def read_files(paths: Sequence[str]) -> TolerantReadResult:
        if skip_damaged:
            return read_tolerantly(spark, pending.columns, *paths)
        return TolerantReadResult(read_strictly(spark, pending.columns, *paths), [])

    result = read_files(pending.paths)
    df = result.rows.filter(pending.wanted)
    skipped = result.skipped
    if retry_paths:
        missing_paths = {
            path for path in retry_paths if not files.exists(spark, unquote(path))
        }
        retry_result = read_files(
            [
                unquote(path)
                for path in retry_paths
                if not (skip_damaged and path in missing_paths)
            ]
        )
        df = union_by_name([df, retry_result.rows])
        skipped = sorted({*skipped, *retry_result.skipped, *missing_paths})
    return TolerantReadResult(pending.changes(df), skipped)


def refresh_silver(
    silver: Silver,
    bronze: BronzeSource,
    started_at: datetime,
    customers: DataFrame | None = None,
    *,
    newer_only: bool = False,
    tolerate_keyless: bool = False,
    skip_damaged: bool = False,
    lookbacks: Lookbacks | None = None,
    details: Mapping[Entity, DataFrame] | None = None,
    after_merge: Callable[[Entity], None] | None = None,
) -> dict[str, EntityCounts]:
    """Merge changes ingested since the cursor, using ``started_at`` as the processing timestamp.

    The cursor advances only after all merges succeed, including when there is nothing to merge.
    After a failure the next run safely reprocesses the same rows. Without ``lookbacks``, the first
    run reads everything and a corrupt cursor is an error. Changes without a key fail the run before
    anything is written, or are quarantined if ``tolerate_keyless`` is set.

    An unreadable file also fails the run. With ``skip_damaged`` it is instead recorded in the
    report and the cursor, and retried on every later run; its changes never overwrite newer ones.
    ``details`` maps a declared entity to the lookup DataFrame to use in place of a silver table.

    Independent merges run concurrently. With an ``after_merge`` callback they run sequentially;
    it is called with each merged entity and may raise to abort the run.
    """
    spark = silver.spark
    progress = silver.cursor.resume(started_at, lookbacks)
    pending = bronze.due(progress, started_at)
    retry_paths = {entity: progress.skipped.get(entity.name, []) for entity in pending}
    read_results = run_concurrently(
        spark,
        lambda entity: _read_pending_changes(
            spark, pending[entity], retry_paths[entity], skip_damaged
        ),
        [*pending],
    )
    changes = {entity: result.rows for entity, result in zip(pending, read_results)}
    skipped = {
        entity.name: tuple(result.skipped)
        for entity, result in zip(pending, read_results)
    }
    report = count_changes(changes)

    # Spark cannot push timezone-naive timestamp filters down to Parquet, so also filter on ``seq``.
    seq = F.col("seq")
    for entity, df in changes.items():
        changes[entity] = df.filter(
            seq.isNull() | (seq >= report[entity.name].first_seq)
        )
    if keyless_count := sum(counts.records_keyless for counts in report.values()):
        if not tolerate_keyless:
            raise MissingKeysError(f"{keyless_count} changes have no key")
        quarantine_keyless_changes(silver, changes)

    def merge_pending_changes(entity: Entity) -> None:
        counts = replace(report[entity.name], files_skipped=skipped[entity.name])
        if counts.records_read > counts.records_keyless:
            observation = Observation()
            upsert_changes(
                silver,
                entity,
                changes[entity].filter(is_non_empty(entity.key)),
                started_at,
                customers if entity is ORDERS else (details or {}).get(entity),
                newer_only or pending[entity].overlaps or bool(retry_paths[entity]),
                first_seq=counts.first_seq,
                counted=observation,
            )
            counts = replace(counts, records_merged=observation.get.get("rows", 0))
        else:
            silver.table(entity).ensure()
        report[entity.name] = counts

    for stage in plan_merge_stages(pending, has_live_customers=customers is not None):
        if after_merge is None:
            run_concurrently(spark, merge_pending_changes, stage)
            continue
        for entity in stage:
            merge_pending_changes(entity)
            after_merge(entity)
    commits = {
        entity.name: pending_changes.commit
        for entity, pending_changes in pending.items()
    }
    silver.cursor.save(
        Progress(
            started_at, {**progress.commits, **commits}, {**progress.skipped, **skipped}
        )
    )
    log.info("merged into %s: %s", silver.path, report)
    return report


def run_silver(
    spark: SparkSession,
    log_paths: Sequence[str],
    silver_path: str,
    started_at: datetime,
    customers_path: str | None = None,
    entities: Sequence[Entity] = ENTITIES,
    **options,
) -> dict[str, EntityCounts]:
    """Run the silver job from storage paths, forwarding ``options`` to :func:`refresh_silver`.

    Passing a new ``silver_path`` rebuilds the layer from the live change log.
    """
    silver = Silver(spark, silver_path, entities)
    bronze = open_bronze(spark, log_paths, entities)
    customers = read_live_customers(spark, customers_path)
    return refresh_silver(silver, bronze, started_at, customers, **options)


def replay(
    silver: Silver,
    changes: Mapping[Entity, DataFrame],
    processed_at: datetime,
    customers: DataFrame | None = None,
) -> dict[Entity, DataFrame]:
    """Merge changes that earlier runs may have missed, and return the upserted rows per entity.

    Only changes newer than the stored row are applied and the cursor does not advance, so it is
    safe to replay more than necessary. Changes without a key are skipped.
    """

    def merge_newer_changes(entity: Entity) -> DataFrame:
        keyed_changes = changes[entity].filter(is_non_empty(entity.key))
        lookup_df = customers if entity is ORDERS else None
        return upsert_changes(
            silver, entity, keyed_changes, processed_at, lookup_df, newer_only=True
        )

    upserted = {}
    for stage in plan_merge_stages(changes, has_live_customers=customers is not None):
        upserted |= zip(
            stage, run_concurrently(silver.spark, merge_newer_changes, stage)
        )
    return upserted


def bootstrap(
    silver: Silver,
    entity: Entity,
    snapshot: DataFrame,
    batches: DataFrame,
    processed_at: datetime,
    customers: DataFrame | None = None,
) -> Cursor:
    """Run a table's initial load: insert a source snapshot, then apply the subsequent changes.

    A change stream has no history, so keys that never change can only come from a snapshot. Their
    rows have a null ``seq``. A rerun adds only missing keys and newer changes. The returned cursor
    holds the delivery time of the latest batch applied.
    """
    customers = get_lookup_source(silver, entity, customers)
    metadata_columns = {
        "seq": F.lit(None).cast(LONG),
        "event_timestamp": F.lit(format_iso_timestamp(processed_at)),
    }
    silver.load(
        entity,
        to_silver(
            entity, snapshot.withColumns(metadata_columns), processed_at, customers
        ),
    )

    is_entity_change = (entity_name("table_name") == entity.name) & is_non_empty(
        entity.key
    )
    with cached(
        decode_batches(batches)
        .filter(is_entity_change)
        .select(*get_change_columns(entity))
    ) as changes:
        upsert_changes(
            silver, entity, changes, processed_at, customers, newer_only=True
        )

    cursor = Cursor(silver.spark, f"{silver.path}/{entity.name}_bootstrap_cursor")
    max_received_at = batches.agg(F.max("received_at")).first()[0]
    if max_received_at is not None:
        cursor.save(Progress(max(max_received_at, cursor.load() or max_received_at)))
    return cursor
