"""Ingestion, queries and maintenance for the bronze layer."""

import math
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alluvia.functions.text import comma_list
from alluvia.lake import Lake
from alluvia.layers import bronze, upkeep
from alluvia.model import ENTITIES, ORDERS
from alluvia.operators.versions import union_by_name
from alluvia.plans import dates
from alluvia.sources import bronze_files
from alluvia.sources.bronze_log import EntityLogs, route_to_entities
from alluvia.sources.change_log import ChangeLog
from alluvia.sources.scratch import new_scratch_path
from alluvia.sources.shop import Shop


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CDC batches into a change log partitioned by table and day, and return its rows."""
    change_log = ChangeLog(spark, new_scratch_path(spark, "bronze"))
    batches_path = Shop(spark, data_dir).path("change_batches")
    bronze.run_bronze(spark, batches_path, change_log.path, by_arrival=True)
    return change_log.read().withColumn("productids", comma_list("productids"))


def _ingest_into_new_lake(shop: Shop, max_deliveries: int | None = None) -> Lake:
    """Create a lake and run its bronze stream until all of the shop's CDC batches are ingested."""
    lake_path = new_scratch_path(shop.spark, "lake")
    lake = Lake(shop.spark, lake_path, max_deliveries=max_deliveries, by_arrival=True)
    lake.start_bronze(shop.path("change_batches")).awaitTermination()
    return lake


def bronze_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CDC batches as a checkpointed stream and return the change log's rows."""
    change_log = _ingest_into_new_lake(Shop(spark, data_dir)).bronze
    return change_log.read().withColumn("productids", comma_list("productids"))


def bronze_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CDC batches as a stream and return all attributes, including undeclared ones."""
    values = _ingest_into_new_lake(Shop(spark, data_dir)).bronze.attribute_values()
    values = values.select(
        "seq",
        "table_name",
        F.col("name").alias("attribute"),
        F.col("tag").alias("value_type"),
        F.coalesce("S", comma_list("L")).alias("text_value"),
        F.col("N").alias("number_value"),
        F.col("BOOL").alias("bool_value"),
    ).dropna("all", subset=["text_value", "number_value", "bool_value"])
    return values.groupBy(values.columns).agg(F.count("*").alias("times_landed"))


def backlog_drain(spark: SparkSession, data_dir: str, parts: int = 5) -> DataFrame:
    """Drain the backlog oldest first in up to ``parts`` rounds and report on each CDC batch."""
    shop = Shop(spark, data_dir)
    return _ingest_into_new_lake(
        shop, max(math.ceil(shop.batches().count() / parts), 1)
    ).backlog.account()


def bronze_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest changes from any table, storing keys and images as JSON text to avoid data loss."""
    output_path = new_scratch_path(spark, "envelopes")
    bronze.land_envelopes(
        Shop(spark, data_dir).batches(), output_path, dates.DELIVERIES_RUN
    )
    return bronze.read_envelopes(spark, output_path).select(
        *bronze.ENVELOPE_SCHEMA.names
    )


def bronze_partition_scan(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2023, 12, 28),
    last: date = date(2024, 1, 3),
) -> DataFrame:
    """Write the order log partitioned by day and query a date range with partition pruning."""
    output_path = new_scratch_path(spark, "order-days")
    bronze_files.write_date_partitioned(Shop(spark, data_dir).log(ORDERS), output_path)
    table = bronze_files.register_partitioned_table(
        spark, "order_log_by_day", ORDERS.log_schema, output_path
    )
    metadata_columns = ["seq", "event_name", "event_timestamp"]
    return table.filter(bronze_files.date_partition_filter(first, last)).select(
        *metadata_columns,
        "orderid",
        "customerid",
        "status",
        "totalamount",
        "year",
        "month",
        "day"
    )


def bronze_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the three bronze logs and route each row to an entity by its table name."""
    changes = route_to_entities(
        union_by_name(Shop(spark, data_dir).log(entity) for entity in ENTITIES)
    )
    return changes.drop("file_id", "landed_at").withColumn(
        "productids", comma_list("productids")
    )


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and compact each log into a few files per day, and return daily statistics."""
    change_log = ChangeLog(spark, new_scratch_path(spark, "bronze"))
    daily_stats = upkeep.migrate_logs(Shop(spark, data_dir).logs, change_log).days
    return daily_stats.withColumnRenamed("source", "entity").drop("rows_archived")


def bronze_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive superseded order versions over 90 days old and return each row's storage tier."""
    order_logs = EntityLogs(
        spark, {ORDERS: Shop(spark, data_dir).path("bronze_orders")}
    )
    change_log = ChangeLog(spark, new_scratch_path(spark, "bronze"))
    upkeep.migrate_logs(
        order_logs,
        change_log,
        archive_before=dates.LAST_DAY - timedelta(upkeep.RETENTION_DAYS),
    )
    return union_by_name(
        df.select("seq", "orderid", "landed_at", F.lit(tier).alias("tier"))
        for tier, df in {
            "archive": change_log.archived(),
            "live": change_log.live(),
        }.items()
    )
