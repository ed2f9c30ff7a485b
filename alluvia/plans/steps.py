"""Individual pipeline steps run over full tables, for tracing data lineage."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alluvia.analytics.runs import count_skipped_by_lookback
from alluvia.functions import images, times
from alluvia.functions.images import IMAGE_TYPE
from alluvia.functions.numbers import null_to_zero, whole_units
from alluvia.functions.text import comma_list
from alluvia.lake import Lake
from alluvia.layers import bronze, gold, measures, silver, sql
from alluvia.model import ALL_ATTRIBUTES, CUSTOMERS, ENTITIES, ORDERS, PRODUCTS, Entity
from alluvia.operators.versions import union_by_name
from alluvia.plans import dates
from alluvia.plans.gold import create_gold_layer
from alluvia.plans.silver import union_silver_tables, create_silver_from_snapshot
from alluvia.sources import envelopes
from alluvia.sources.bronze_files import DATE_PARTITION_SCHEMA
from alluvia.sources.bronze_log import route_to_entities
from alluvia.sources.change_log import CHANGE_HEADER, ChangeLog
from alluvia.sources.envelopes import parse_change_records
from alluvia.sources.scratch import new_scratch_path
from alluvia.sources.shop import Shop
from alluvia.streaming.layers import start_bronze

_RECORD_KEYS = ["batch_id", "record_index", "seq"]


def _read_write_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_change_records(Shop(spark, data_dir).batches()).filter(
        envelopes.is_write()
    )


def _count_records_per_partition(log: ChangeLog) -> DataFrame:
    return (
        log.read()
        .groupBy("table_name", *DATE_PARTITION_SCHEMA.names)
        .agg(F.count("*").alias("records"))
    )


def cdc_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every CDC record with its key and flags showing which images are present."""
    field_types = {"keys": IMAGE_TYPE, "new_image": IMAGE_TYPE, "old_image": IMAGE_TYPE}
    return parse_change_records(Shop(spark, data_dir).batches(), **field_types).select(
        *_RECORD_KEYS,
        "event_name",
        "table_name",
        images.item_key(F.col("keys")).alias("item_key"),
        F.col("new_image").isNotNull().alias("has_new_image"),
        F.col("old_image").isNotNull().alias("has_old_image"),
    )


def cdc_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the write events that bronze ingests: INSERT and MODIFY records with a new image."""
    return _read_write_events(spark, data_dir).select(*_RECORD_KEYS, "event_name")


def cdc_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each write event's new image into typed columns."""
    attributes = images.decode_image(F.col("new_image"), ALL_ATTRIBUTES)
    decoded = _read_write_events(spark, data_dir).select(*_RECORD_KEYS, *attributes)
    return decoded.withColumn("productids", comma_list("productids"))


def cdc_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event name, table name and ingestion time that bronze adds to each write event."""
    decoded = bronze.decode_batches(Shop(spark, data_dir).batches())
    return decoded.filter(~envelopes.is_unreadable()).select(*CHANGE_HEADER.names)


def source_table_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stream ARN with its parsed table name and record count."""
    source_arn = envelopes.record_field("eventSourceARN")
    return (
        envelopes.explode_records(Shop(spark, data_dir).batches())
        .filter(~envelopes.is_unreadable())
        .groupBy(
            source_arn.alias("source"),
            images.source_table_name(source_arn).alias("table_name"),
        )
        .agg(F.count("*").alias("records"))
    )


def unwrap_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each write event's product list with zero-based positions, removing type tags."""
    elements = F.posexplode(images.list_value(F.col("new_image")["ProductIDs"]))
    return _read_write_events(spark, data_dir).select(
        *_RECORD_KEYS, elements.alias("place", "element")
    )


def numeric_coercion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw price and stock level alongside the coerced value that silver stores."""
    price = F.col("new_image")["Price"]
    stock = F.col("new_image")["StockLevel"]
    products = route_to_entities(_read_write_events(spark, data_dir)).filter(
        F.col("entity") == PRODUCTS.name
    )
    return products.select(
        *_RECORD_KEYS,
        images.extract_raw_value(price).alias("price_text"),
        null_to_zero(images.number_value(price)).alias("price"),
        images.extract_raw_value(stock).alias("stock_text"),
        whole_units(images.number_value(stock)).alias("stocklevel"),
    )


def audit_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit timestamps that bronze, silver and gold assign to each change batch."""
    batches = Shop(spark, data_dir).batches()
    return batches.select(
        "batch_id",
        times.iso_text(F.col("received_at")).alias("event_timestamp"),
        F.lit(times.format_iso_timestamp(dates.DELIVERIES_RUN)).alias(
            "processing_timestamp"
        ),
        times.timestamp_literal(dates.DELIVERIES_RUN).alias("computed_at"),
    )


def partition_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year, month and day partition values for each change batch."""
    batches = (
        Shop(spark, data_dir)
        .batches()
        .withColumns(times.date_partition_columns(F.col("received_at")))
    )
    return batches.select("batch_id", *DATE_PARTITION_SCHEMA.names)


def bronze_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the batches to a change log and count records per table and date partition."""
    log = ChangeLog(spark, new_scratch_path(spark, "bronze"))
    bronze.ingest(Shop(spark, data_dir).batches(), log, by_arrival=True)
    return _count_records_per_partition(log)


def stream_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per partition after a bronze stream run and an idempotent restart."""
    base_path = new_scratch_path(spark, "bronze")
    log = ChangeLog(spark, f"{base_path}/log")
    batches = Shop(spark, data_dir).follow_batches()
    for _ in range(2):
        start_bronze(
            batches, log, f"{base_path}/checkpoint", by_arrival=True
        ).awaitTermination()
    return _count_records_per_partition(log)


def entity_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each write event to its entity, dropping records from unrecognized tables."""
    return route_to_entities(_read_write_events(spark, data_dir)).select(
        *_RECORD_KEYS, "table_name", "entity"
    )


def lookback_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each silver run's lookback start, skipped row count and gold refresh window start."""
    shop = Shop(spark, data_dir)
    refresh_from = F.date_sub(F.col("started_at").cast("date"), gold.REFRESH_DAYS)
    return count_skipped_by_lookback(
        shop.table("silver_runs"), shop.logs.landings()
    ).select(
        "run_id",
        "started_at",
        "scan_from",
        refresh_from.alias("refresh_from"),
        "records_skipped",
    )


def enrich_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the latest orders with the live customer's name and region, empty if unknown."""
    shop = Shop(spark, data_dir)
    orders = shop.latest(ORDERS).select("orderid", "customerid")
    return silver.enrich_orders(orders, shop.live_customers())


def _build_silver_batch(shop: Shop, entity: Entity) -> DataFrame:
    silver_df = silver.to_silver(
        entity, shop.latest(entity), dates.FINAL_RUN, shop.live_customers()
    )
    return silver_df.select(*entity.silver_schema.names)


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the order change log and return the rows to upsert into silver."""
    return _build_silver_batch(Shop(spark, data_dir), ORDERS)


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the product change log and return the rows to upsert into silver."""
    return _build_silver_batch(Shop(spark, data_dir), PRODUCTS)


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the customer change log and return the rows to upsert into silver."""
    return _build_silver_batch(Shop(spark, data_dir), CUSTOMERS)


def stage_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage a product batch as a SQL view and classify each row as an insert or an update."""
    shop = Shop(spark, data_dir)
    views = {
        "batch": _build_silver_batch(shop, PRODUCTS),
        "products_enriched": shop.stored(PRODUCTS),
    }
    statement = """
        SELECT b.productid, b.price, b.stocklevel,
            if(p.productid IS NULL, 'insert', 'update') AS action
        FROM batch b LEFT JOIN products_enriched p ON p.productid = b.productid"""
    return sql.run_query(spark, views, statement)


def replay_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver products after merging the same batch twice; the merge is idempotent."""
    shop = Shop(spark, data_dir)
    layer = create_silver_from_snapshot(shop, PRODUCTS)
    for _ in range(2):
        silver.upsert_changes(layer, PRODUCTS, shop.log(PRODUCTS), dates.FINAL_RUN)
    return layer.read(PRODUCTS)


def stream_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver by streaming only the change batches, without a live customer table."""
    lake = Lake(spark, new_scratch_path(spark, "lake"))
    lake.start_bronze(Shop(spark, data_dir).path("change_batches")).awaitTermination()
    lake.start_silver().awaitTermination()
    return union_silver_tables(lake.silver).drop(
        "event_timestamp", "processing_timestamp"
    )


def ensure_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ensure that all six tables exist and return their column and row counts.

    Existing silver tables are preserved; gold tables are created empty.
    """
    silver_layer = create_silver_from_snapshot(Shop(spark, data_dir), *ENTITIES)
    gold_layer = create_gold_layer(spark)
    for table in (*map(silver_layer.table, ENTITIES), *gold_layer.tables().values()):
        table.ensure()
    return union_by_name(
        df.agg(
            F.lit(name).alias("table_name"),
            F.lit(len(df.columns)).alias("column_count"),
            F.count("*").alias("row_count"),
        )
        for name, df in (silver_layer.views() | gold_layer.views()).items()
    )


def parse_order_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored order's raw and parsed date; invalid timestamps parse to null."""
    orders = measures.with_order_time(Shop(spark, data_dir).stored(ORDERS))
    return orders.select("orderid", "orderdate", "order_date")


def date_window_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored orders in the rolling refresh window, including future-dated orders."""
    start_date = dates.SNAPSHOT_END.date() - timedelta(gold.REFRESH_DAYS)
    orders = measures.filter_orders_by_date(
        Shop(spark, data_dir).stored(ORDERS), start_date
    )
    return orders.select("orderid", "order_date", "totalamount")


def known_region_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored orders with a non-null region, including empty strings."""
    orders = measures.filter_orders_with_region(Shop(spark, data_dir).stored(ORDERS))
    return orders.select("orderid", "region")


def daily_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stored orders into sales totals and order counts by date and region."""
    return measures.build_sales_report(
        measures.daily_sales(Shop(spark, data_dir).stored(ORDERS))
    )


def _select_metrics(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    metrics = measures.key_metrics(
        Shop(spark, data_dir).stored(ORDERS), dates.SNAPSHOT_END.date()
    )
    return metrics.filter(F.col("metric_name").isin(*names))


def orders_today(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count for the last day of the snapshot."""
    return _select_metrics(spark, data_dir, "orders_today")


def revenue_today(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue for the last day of the snapshot."""
    return _select_metrics(spark, data_dir, "revenue_today")


def revenue_trailing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trailing 7-, 30- and 90-day revenue of the stored orders."""
    return _select_metrics(spark, data_dir, "revenue_7d", "revenue_30d", "revenue_90d")


def refresh_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily sales from the snapshot, then refresh the rolling window from the change log."""
    shop = Shop(spark, data_dir)
    layer = create_gold_layer(spark)
    gold.refresh_daily_sales(
        layer, shop.stored(ORDERS), dates.SNAPSHOT_END, refresh_days=None
    )
    gold.refresh_daily_sales(layer, _build_silver_batch(shop, ORDERS), dates.LOG_END)
    return layer.daily_sales.read()


def refresh_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build product performance from the snapshot, then fully overwrite it from the change log."""
    shop = Shop(spark, data_dir)
    layer = create_gold_layer(spark)
    gold.refresh_product_performance(layer, shop.stored(PRODUCTS), dates.SNAPSHOT_END)
    gold.refresh_product_performance(layer, shop.latest(PRODUCTS), dates.LOG_END)
    return layer.product_performance.read()
