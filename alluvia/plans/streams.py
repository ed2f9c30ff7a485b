"""Stateful streaming jobs over the shop's tables.

By default, a job uses a new scratch directory, processes all available data and returns its
result. Pass the ``path`` of an earlier run to resume from its checkpoint, or set the trigger
interval ``every`` to run until stopped.
"""

from pyspark.sql import DataFrame, SparkSession

from alluvia.model import ORDERS, PRODUCTS
from alluvia.sources.scratch import new_scratch_path
from alluvia.sources.shop import Shop
from alluvia.streaming.daily_sales import DailySalesStream
from alluvia.streaming.double_orders import DuplicateOrders
from alluvia.streaming.overdue_orders import OverdueOrders
from alluvia.streaming.oversold_orders import OversoldOrders
from alluvia.streaming.runner import StreamJob
from alluvia.streaming.stock_alerts import StockAlerts
from alluvia.streaming.traffic import IngestWindows, ChangeDeduplicator


def _run_job(job: StreamJob, changes: DataFrame, every: str | None) -> DataFrame:
    job.start(changes, every).awaitTermination()
    return job.read()


def stream_daily_sales(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Aggregate daily sales by region, retracting an order's previous contribution on update."""
    shop = Shop(spark, data_dir)
    job = DailySalesStream(
        spark, path or new_scratch_path(spark, "daily-sales"), shop.live_customers
    )
    return _run_job(job, shop.logs.follow(ORDERS), every)


def stream_change_dedup(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate change records, regardless of how often or how late they are redelivered."""
    job = ChangeDeduplicator(spark, path or new_scratch_path(spark, "unique-changes"))
    changes = _run_job(job, Shop(spark, data_dir).follow_batches(), every)
    return changes.select("seq", "event_name", "table_name", "item_key")


def stream_ingest_windows(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count changes per entity in one-hour windows that slide every 30 minutes."""
    job = IngestWindows(spark, path or new_scratch_path(spark, "ingest-windows"))
    return _run_job(job, Shop(spark, data_dir).logs.stream(), every)


def stream_stock_alerts(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Emit an alert when a product's stock status changes between Good, Low and Critical."""
    shop = Shop(spark, data_dir)
    job = StockAlerts(spark, path or new_scratch_path(spark, "stock-alerts"))
    job.load(shop.stored(PRODUCTS))
    return _run_job(job, shop.logs.follow(PRODUCTS), every)


def stream_overdue_orders(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Emit an alert for each new order not shipped, delivered or cancelled within three days."""
    job = OverdueOrders(spark, path or new_scratch_path(spark, "overdue-orders"))
    return _run_job(job, Shop(spark, data_dir).logs.follow(ORDERS), every)


def stream_oversold_orders(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Detect new orders for products that were out of stock when the order arrived."""
    job = OversoldOrders(spark, path or new_scratch_path(spark, "oversold-orders"))
    return _run_job(job, Shop(spark, data_dir).logs.stream(), every)


def stream_double_orders(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Detect duplicate orders: same customer and basket, within ten minutes of the previous one."""
    job = DuplicateOrders(spark, path or new_scratch_path(spark, "double-orders"))
    return _run_job(job, Shop(spark, data_dir).logs.follow(ORDERS), every)
