"""Audits of CDC batches, silver job runs, and data quality across layers."""

from pyspark.sql import DataFrame, SparkSession

from alluvia.analytics import deliveries, quality, runs
from alluvia.layers.silver import enrich_orders
from alluvia.model import CUSTOMERS, ENTITIES, ORDERS, PRODUCTS
from alluvia.operators.versions import union_by_name
from alluvia.plans import dates
from alluvia.sources.scratch import new_scratch_path
from alluvia.sources.shop import Shop


def change_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid CDC records and return them with their rejection reasons."""
    quarantine = deliveries.Quarantine(spark, new_scratch_path(spark, "quarantine"))
    quarantine.sort(Shop(spark, data_dir).batches())
    return quarantine.rejected().select("batch_id", "record_index", "seq", "reason")


def attribute_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source table's attributes and type tags, including when they first appeared."""
    return deliveries.profile_attribute_usage(Shop(spark, data_dir).batches())


def change_field_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit trail of changed attributes with their old and new values."""
    return deliveries.extract_field_changes(Shop(spark, data_dir).batches())


def change_chain_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find CDC gaps: records whose old image differs from the key's previous new image."""
    return deliveries.find_cdc_gaps(Shop(spark, data_dir).batches())


def net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the CDC batches into at most one insert, update or delete per key."""
    return deliveries.compute_net_changes(Shop(spark, data_dir).batches())


def progress_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each silver run's starting cursor and the number of rows in its scan window."""
    shop = Shop(spark, data_dir)
    return runs.summarize_run_progress(shop.table("silver_runs"), shop.logs.landings())


def cursor_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bronze rows that no successful silver run processed."""
    shop = Shop(spark, data_dir)
    missed_rows = runs.find_missed_rows(shop.table("silver_runs"), shop.logs.landings())
    return missed_rows.select("entity", "seq", "entity_key", "file_id", "landed_at")


def silver_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bronze-to-silver latency per entity and ingestion date."""
    shop = Shop(spark, data_dir)
    return runs.compute_data_freshness(shop.table("silver_runs"), shop.logs.landings())


def run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files, records and distinct keys per half-hourly run and entity."""
    return runs.compute_counts_per_run(Shop(spark, data_dir).logs.landings())


def stale_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that half-hourly runs leave stale because changes arrived out of order."""
    return runs.find_stale_overwrites(Shop(spark, data_dir).logs.landings())


def redundant_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count no-op changes per entity and day, both for all columns and for silver columns only."""
    shop = Shop(spark, data_dir)
    return union_by_name(
        runs.count_redundant_changes(shop.log(entity), entity) for entity in ENTITIES
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers and products with at least 1% of change traffic, using bounded memory."""
    shop = Shop(spark, data_dir)
    return runs.find_hot_keys(shop.log(ORDERS), shop.log(PRODUCTS))


def customer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile silver customers with the source to find ignored deletes and missed changes."""
    shop = Shop(spark, data_dir)
    silver = shop.current(CUSTOMERS)
    source = shop.live_customers()
    return quality.reconcile(silver, source, CUSTOMERS.key, ["name", "region"])


def order_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store orders that violate the source's rules and count the violations per check."""
    shop = Shop(spark, data_dir)
    orders = shop.latest(ORDERS).select(*ORDERS.source_schema.names)
    products = union_by_name([shop.log(PRODUCTS), shop.stored(PRODUCTS)])
    failures = quality.get_failing_orders_table(
        spark, new_scratch_path(spark, "failing-orders")
    )
    return quality.check_orders(orders, shop.live_customers(), products, failures)


def late_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that arrived too late for daily sales, and which trailing metrics count them."""
    shop = Shop(spark, data_dir)
    return quality.find_late_arriving_orders(
        shop.log(ORDERS), shop.stored(ORDERS), dates.LAST_DAY
    )


def deleted_order_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily sales rows that still count bronze orders deleted in the CDC batches."""
    shop = Shop(spark, data_dir)
    orders = enrich_orders(shop.latest(ORDERS), shop.live_customers())
    return quality.compute_deleted_order_impact(orders, shop.batches())


def daily_sales_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in finalized daily sales caused by late-arriving orders and corrections."""
    shop = Shop(spark, data_dir)
    return quality.compute_daily_sales_drift(
        shop.log(ORDERS), shop.live_customers(), dates.FIRST_DAY
    )


def refresh_window_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders correctly captured in daily sales for each refresh window up to 30 days."""
    return quality.compute_refresh_window_coverage(
        Shop(spark, data_dir).log(ORDERS), dates.FIRST_DAY
    )
