"""Silver table maintenance. Unless noted otherwise, silver is initialized from the stored tables."""

import logging
from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alluvia.functions.numbers import sum_money, null_to_zero
from alluvia.functions.times import in_time_range, timestamp_literal
from alluvia.lake import Lake
from alluvia.layers.bronze import ingest
from alluvia.layers.deletes import Replica
from alluvia.layers.erasure import erase_deleted_customers
from alluvia.layers.silver import (
    Silver,
    build_change_feed,
    upsert_changes,
    repair_enrichment,
)
from alluvia.layers.silver_runs import bootstrap, refresh_silver, run_silver
from alluvia.layers.upkeep import RETENTION_DAYS, compact_log
from alluvia.model import CUSTOMERS, ENTITIES, ORDERS, PRODUCTS, Entity, declare
from alluvia.operators.joins import skew_join
from alluvia.operators.versions import union_by_name
from alluvia.plans import dates
from alluvia.session import run_concurrently
from alluvia.sources.bronze_log import entity_key_columns
from alluvia.sources.change_log import ChangeLog
from alluvia.sources.scratch import new_scratch_path
from alluvia.sources.shop import Shop
from alluvia.streaming.layers import start_silver

RETURNS_ENTITY_CONFIG = {
    "name": "returns",
    "attributes": {"ReturnID": "S", "OrderID": "S", "Status": "S", "Reason": "S"},
    "lookup": {
        "entity": "orders",
        "on": "orderid",
        "columns": ["customerid", "orderdate", "totalamount"],
    },
}

_COMMON_COLUMN_RENAMES = {
    "totalamount": "amount",
    "price": "amount",
    "customer_name": "name",
    "customer_region": "region",
}
_COMMON_COLUMNS = ["customerid", "orderdate", "amount", "stocklevel", "name", "region"]

log = logging.getLogger(__name__)


def create_silver_from_snapshot(shop: Shop, *entities: Entity) -> Silver:
    """Create a silver layer initialized from the shop's stored tables for the given entities."""
    silver = Silver(shop.spark, new_scratch_path(shop.spark, "silver"))
    run_concurrently(
        shop.spark, lambda entity: silver.load(entity, shop.stored(entity)), entities
    )
    return silver


def union_silver_tables(silver: Silver) -> DataFrame:
    """Union the three silver tables under a common schema."""
    entity_dfs = []
    for entity in ENTITIES:
        df = (
            silver.read(entity)
            .select(*entity_key_columns(entity), "*")
            .drop(entity.key)
        )
        entity_dfs.append(df.withColumnsRenamed(_COMMON_COLUMN_RENAMES))
    timestamp_columns = ["event_timestamp", "processing_timestamp"]
    return union_by_name(entity_dfs).select(
        "entity", "entity_key", *_COMMON_COLUMNS, *timestamp_columns
    )


def _merged(spark: SparkSession, data_dir: str, *entities: Entity) -> DataFrame:
    """Merge each entity's change log in the given order and return the last entity's table."""
    shop = Shop(spark, data_dir)
    silver = create_silver_from_snapshot(shop, *entities)
    for entity in entities:
        upsert_changes(silver, entity, shop.log(entity), dates.FINAL_RUN)
    return silver.read(entities[-1])


def merge_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert customer changes, then upsert order changes enriched from the silver customers."""
    return _merged(spark, data_dir, CUSTOMERS, ORDERS)


def merge_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the product change log into silver."""
    return _merged(spark, data_dir, PRODUCTS)


def merge_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the customer change log into silver."""
    return _merged(spark, data_dir, CUSTOMERS)


def _run_silver_job(
    shop: Shop, silver: Silver, started_at: datetime, **options
) -> None:
    log_paths = list(shop.logs.paths.values())
    customers_path = shop.path("source_customers")
    run_silver(
        shop.spark, log_paths, silver.path, started_at, customers_path, **options
    )


def silver_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the silver job twice, resuming from the first run's cursor, and return all silver rows."""
    shop = Shop(spark, data_dir)
    silver = create_silver_from_snapshot(shop, *ENTITIES)
    for started_at in (dates.EARLY_RUN, dates.FINAL_RUN):
        _run_silver_job(shop, silver, started_at)
    return union_silver_tables(silver)


def silver_refresh_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the three change logs into silver and return all silver rows."""
    shop = Shop(spark, data_dir)
    silver = create_silver_from_snapshot(shop, *ENTITIES)
    start_silver(shop.logs.stream(), silver, shop.live_customers).awaitTermination()
    return union_silver_tables(silver).drop("processing_timestamp")


class _SimulatedFailure(RuntimeError):
    """Raised deliberately to test failure recovery."""


def _inject_failure(merged: Entity) -> None:
    raise _SimulatedFailure(f"stopped after merging {merged.name}")


def silver_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test recovery over three silver runs, failing the second run after its first merge.

    Returns the number of pending records and the resulting table state per run and entity.
    """
    shop = Shop(spark, data_dir)
    silver = create_silver_from_snapshot(shop, *ENTITIES)
    runs = (
        (dates.EARLY_RUN, None),
        (dates.MIDDLE_RUN, _inject_failure),
        (dates.FINAL_RUN, None),
    )
    entity_names = F.lit([entity.name for entity in ENTITIES])
    entities = spark.range(1, numPartitions=1).select(
        F.explode(entity_names).alias("entity")
    )
    run_dfs = []
    for run_number, (started_at, after_merge) in enumerate(runs, start=1):
        scan_from = silver.cursor.load()
        try:
            _run_silver_job(shop, silver, started_at, after_merge=after_merge)
        except _SimulatedFailure as error:
            log.error("silver run %d failed: %s", run_number, error)

        pending_df = shop.logs.landings().filter(
            in_time_range(F.col("landed_at"), scan_from, started_at)
        )
        run_columns = {
            "run_number": F.lit(run_number),
            "cursor_at": timestamp_literal(silver.cursor.load()),
        }
        run_dfs.append(
            union_by_name(
                [entities, pending_df, union_silver_tables(silver)]
            ).withColumns(run_columns)
        )

    return (
        union_by_name(run_dfs)
        .groupBy("run_number", "entity")
        .agg(
            F.count("seq").alias("records_due"),
            F.count("processing_timestamp").alias("table_rows"),
            sum_money("amount").alias("amount_total"),
            F.max("cursor_at").alias("cursor_at"),
        )
    )


def bootstrap_from_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap silver customers from a source snapshot and subsequent change batches."""
    shop = Shop(spark, data_dir)
    silver = Silver(spark, new_scratch_path(spark, "silver"))
    bootstrap(
        silver, CUSTOMERS, shop.live_customers(), shop.batches(), dates.DELIVERIES_RUN
    )
    origin = (
        F.when(F.col("seq").isNull(), "snapshot").otherwise("stream").alias("origin")
    )
    return silver.table(CUSTOMERS).read().select("customerid", "name", "region", origin)


def merge_with_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply change batches, including deletes, to the latest orders from the change log."""
    shop = Shop(spark, data_dir)
    replica = Replica(spark, new_scratch_path(spark, "orders"), ORDERS)
    replica.load(shop.latest(ORDERS))
    replica.apply(shop.batches())
    origin = F.when(F.col("seq").isNull(), "log").otherwise("stream").alias("origin")
    return replica.read().select(
        "orderid", "customerid", "orderdate", "status", "totalamount", origin
    )


def silver_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order merge's inserts and updates with old and new values, excluding no-ops."""
    shop = Shop(spark, data_dir)
    incoming_df = shop.latest(ORDERS).withColumn(
        "totalamount", null_to_zero("totalamount")
    )
    tracked_columns = ["customerid", "orderdate", "totalamount"]
    return build_change_feed(
        shop.stored(ORDERS), incoming_df, ORDERS.key, tracked_columns
    )


def stale_enrichment_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate logged customer changes to the silver orders and flag the repaired rows."""
    shop = Shop(spark, data_dir)
    silver = create_silver_from_snapshot(shop, ORDERS)
    repaired_df = repair_enrichment(silver, shop.latest(CUSTOMERS), dates.FINAL_RUN)
    flags_df = repaired_df.select("orderid", F.lit(True).alias("repaired"))
    return (
        silver.read(ORDERS)
        .select(
            "orderid",
            "customerid",
            "customer_name",
            "customer_region",
            "processing_timestamp",
        )
        .join(flags_df, "orderid", "left")
        .fillna({"repaired": False})
    )


def customer_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase deleted customers' personal data from silver customers and orders, and return both."""
    shop = Shop(spark, data_dir)
    silver = Silver(spark, new_scratch_path(spark, "silver"))
    customers_df = shop.stored(CUSTOMERS)
    orders_df = shop.stored(ORDERS)
    erase_deleted_customers(
        silver, customers_df, orders_df, shop.batches(), shop.live_customers()
    )
    column_renames = {"customer_name": "name", "customer_region": "region"}
    combined_df = union_by_name(
        silver.read(entity)
        .select(*entity_key_columns(entity), "*")
        .withColumnsRenamed(column_renames)
        for entity in (CUSTOMERS, ORDERS)
    )
    erased_df = silver.erased.read().select("customerid", F.lit(True).alias("erased"))
    output_columns = [
        "customerid",
        "name",
        "region",
        "orderdate",
        "totalamount",
        "erased",
    ]
    flagged_df = skew_join(combined_df, erased_df, "customerid", "left").fillna(
        {"erased": False}
    )
    return flagged_df.select("entity", "entity_key", *output_columns)


def rebuild_after_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the logs in two batches, compacting after each, then rebuild silver from the live log."""
    shop = Shop(spark, data_dir)
    change_log = ChangeLog(spark, new_scratch_path(spark, "bronze"))
    is_early = F.col("landed_at") < timestamp_literal(dates.EARLY_RUN)
    for batch_filter in (is_early, ~is_early):
        change_log.append_logs(
            {entity: shop.log(entity).filter(batch_filter) for entity in ENTITIES}
        )
        compact_log(
            change_log, archive_before=dates.LAST_DAY - timedelta(RETENTION_DAYS)
        )

    silver = Silver(spark, new_scratch_path(spark, "silver"))
    run_silver(
        spark,
        [change_log.path],
        silver.path,
        dates.FINAL_RUN,
        shop.path("source_customers"),
    )
    readers = {"live_rows": change_log.live, "archived_rows": change_log.archived}
    versions_df = union_by_name(
        read(entity).select(*entity_key_columns(entity), F.lit(True).alias(name))
        for entity in ENTITIES
        for name, read in readers.items()
    )
    counts_df = versions_df.groupBy("entity", "entity_key").agg(
        *(F.count(n).alias(n) for n in readers)
    )
    silver_df = union_silver_tables(silver).drop(
        "event_timestamp", "processing_timestamp"
    )
    return silver_df.join(counts_df, ["entity", "entity_key"])


def onboard_source_table(
    spark: SparkSession, data_dir: str, declaration: Mapping = RETURNS_ENTITY_CONFIG
) -> DataFrame:
    """Ingest a configured table into bronze and silver (default: returns enriched from orders)."""
    shop = Shop(spark, data_dir)
    entity = declare(declaration)
    lake = Lake(spark, new_scratch_path(spark, "lake"), entities=(*ENTITIES, entity))
    ingest(shop.batches(), lake.bronze)
    refresh_silver(
        lake.silver,
        lake.bronze,
        dates.DELIVERIES_RUN,
        shop.live_customers(),
        tolerate_keyless=True,
        details={entity: shop.current(entity.lookup.entity)} if entity.lookup else None,
    )
    return lake.silver.read(entity).drop("event_timestamp", "processing_timestamp")
