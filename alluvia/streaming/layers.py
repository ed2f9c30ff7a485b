"""Streaming jobs for the bronze and silver layers."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from alluvia.functions.text import is_non_empty
from alluvia.functions.times import utc_now
from alluvia.layers.bronze import decode_batches
from alluvia.layers.silver import (
    Silver,
    get_change_columns,
    upsert_changes,
    plan_merge_stages,
    quarantine_keyless_changes,
)
from alluvia.model import ENTITIES, Entity
from alluvia.operators.versions import latest_per_key
from alluvia.session import run_concurrently
from alluvia.sources.change_log import ChangeLog
from alluvia.streaming.runner import batch_name, start, start_foreach_batch

Clock = Callable[[], datetime]


def start_bronze(
    batches: DataFrame,
    change_log: ChangeLog,
    checkpoint_path: str,
    trigger_interval: str | None = None,
    by_arrival: bool = False,
) -> StreamingQuery:
    """Ingest a stream of deliveries exactly once, with one commit per micro-batch."""

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        change_log.append(
            decode_batches(batch_df, by_arrival), batch_name(batch_df, batch_id)
        )

    change_log.ensure()
    return start(
        batches.writeStream.foreachBatch(ingest_batch),
        checkpoint_path,
        trigger_interval,
    )


def start_silver(
    changes: DataFrame,
    silver: Silver,
    load_customers: Callable[[], DataFrame | None] = lambda: None,
    trigger_interval: str | None = None,
    clock: Clock = utc_now,
) -> StreamingQuery:
    """Upsert a stream of changes, tagged by ``entity``, into the three silver tables.

    A change applies only if its ``seq`` exceeds the stored one, so duplicates, replays and arrival
    order do not affect the result. ``load_customers`` is called on every batch to load the live
    customers. Changes without a key are quarantined so that they do not block the stream.
    """

    def merge_batch(rows: DataFrame, _batch: str) -> None:
        now, live_customers = clock(), load_customers()
        entity_key_flags = {
            tuple(row) for row in rows.select("entity", "has_key").distinct().collect()
        }
        changes_by_entity = {
            entity: rows.filter(F.col("entity") == entity.name) for entity in ENTITIES
        }
        if not all(has_key for _, has_key in entity_key_flags):
            quarantine_keyless_changes(silver, changes_by_entity)

        def merge_entity(entity: Entity) -> None:
            if (entity.name, True) in entity_key_flags:
                upsert_changes(
                    silver,
                    entity,
                    changes_by_entity[entity].filter("has_key"),
                    now,
                    live_customers,
                    newer_only=True,
                )

        for stage in plan_merge_stages(
            ENTITIES, has_live_customers=live_customers is not None
        ):
            run_concurrently(silver.spark, merge_entity, stage)

    silver.ensure()
    writer = changes.select("entity", *get_change_columns(*ENTITIES)).writeStream
    return start_foreach_batch(
        writer,
        _latest_changes,
        merge_batch,
        f"{silver.path}/checkpoint",
        trigger_interval,
    )


def _latest_changes(rows: DataFrame) -> DataFrame:
    """Return the latest change per entity and key, plus every distinct change without a key."""
    key = F.coalesce(
        *(
            F.when(F.col("entity") == entity.name, F.col(entity.key))
            for entity in ENTITIES
        )
    )
    dedup_columns = {
        "key": key,
        "keyless_seq": F.when(~is_non_empty(key), F.col("seq")),
    }
    latest_df = latest_per_key(
        rows.withColumns(dedup_columns), [*dedup_columns, "entity"]
    )
    return latest_df.withColumn("has_key", is_non_empty("key")).drop(*dedup_columns)
