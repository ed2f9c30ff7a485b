"""Gold table refreshes and queries, including the end-to-end pipeline from CDC batches to gold."""

import logging
import time
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alluvia.functions.times import timestamp_literal
from alluvia.lake import TriggerIntervals, Lake
from alluvia.layers import gold as jobs
from alluvia.layers import measures
from alluvia.layers.gold import Gold
from alluvia.layers.silver import Silver, upsert_changes, to_silver
from alluvia.layers.sql import run_across_layers, run_statement
from alluvia.model import ENTITIES, ORDERS, PRODUCTS
from alluvia.operators.versions import latest_per_key, union_by_name, upsert
from alluvia.plans import dates
from alluvia.session import run_concurrently
from alluvia.sources.catalog import build_parquet_query
from alluvia.sources.files import read_parquet
from alluvia.sources.scratch import new_scratch_path
from alluvia.sources.shop import Shop

REGION_CHANGES = """
SELECT coalesce(o.customer_region, '') AS order_region,
    coalesce(c.region, '') AS current_region,
    count(*) AS order_count,
    CAST(sum(CAST(o.totalamount AS DECIMAL(26, 2))) AS DOUBLE) AS total_revenue
FROM orders_enriched o JOIN customers_enriched c ON o.customerid = c.customerid
GROUP BY ALL"""

LAYERS_BY_DAY = r"""
WITH logged AS (
    SELECT orderid, max_by(orderdate, seq) AS orderdate, max_by(totalamount, seq) AS totalamount
    FROM bronze.orders GROUP BY orderid
), merged AS (
    SELECT orderdate, totalamount FROM logged
    UNION ALL
    SELECT orderdate, totalamount FROM silver.orders_enriched ANTI JOIN logged USING (orderid)
), sides AS (
    SELECT side, 1 AS orders, totalamount AS revenue,
        CASE WHEN orderdate RLIKE r'\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z'
            THEN date(try_cast(orderdate AS TIMESTAMP_NTZ)) END AS order_date
    FROM (SELECT 'silver' AS side, orderdate, totalamount FROM silver.orders_enriched
        UNION ALL SELECT 'merged', orderdate, totalamount FROM merged)
    UNION ALL SELECT 'gold', order_count, total_revenue, order_date FROM gold.daily_sales_by_region
)
SELECT order_date,
    coalesce(gold_orders, 0) AS gold_orders, double(coalesce(gold_sum, 0)) AS gold_revenue,
    coalesce(silver_orders, 0) AS silver_orders, double(coalesce(silver_sum, 0)) AS silver_revenue,
    coalesce(merged_orders, 0) AS merged_orders, double(coalesce(merged_sum, 0)) AS merged_revenue
FROM sides PIVOT (
    sum(orders) AS orders, sum(CAST(revenue AS DECIMAL(38, 2))) AS sum
    FOR side IN ('gold', 'silver', 'merged'))
WHERE order_date IS NOT NULL"""

# Expressions a dashboard would sum to check each gold table for completeness.
_CONTROL_TOTALS = {
    "daily_sales_by_region": "order_count",
    "product_performance": "current_stock",
    "key_metrics": "if(metric_name = 'orders_today', metric_value, 0)",
}
_FAST_CADENCE = TriggerIntervals(
    bronze="200 milliseconds", silver="500 milliseconds", gold="1 second"
)

log = logging.getLogger(__name__)


def create_gold_layer(spark: SparkSession) -> Gold:
    return Gold(spark, new_scratch_path(spark, "gold"))


def _union_gold_tables(gold: Gold) -> DataFrame:
    """Union the three gold tables, recording each row's source table in ``gold_table``."""
    combined = union_by_name(
        table.select(F.lit(name).alias("gold_table"), "*")
        for name, table in gold.views().items()
    )
    return combined.select(*combined.drop("computed_at").columns, "computed_at")


def _build_silver_orders(shop: Shop, condition: Column | str = "true") -> DataFrame:
    latest = latest_per_key(shop.log(ORDERS).filter(condition), ORDERS.key)
    return to_silver(ORDERS, latest, dates.FINAL_RUN, shop.live_customers())


def gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the gold job once over the silver snapshot and return all gold rows."""
    shop = Shop(spark, data_dir)
    gold = create_gold_layer(spark)
    jobs.refresh_gold(
        gold, shop.stored(ORDERS), shop.stored(PRODUCTS), dates.SNAPSHOT_END
    )
    return _union_gold_tables(gold)


def daily_sales_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales after a full build and a rolling refresh two days later.

    Rows older than the refresh window keep their values and ``computed_at`` from the first run.
    """
    shop = Shop(spark, data_dir)
    gold = create_gold_layer(spark)
    built_at = dates.EARLY_RUN - timedelta(hours=1)
    initial_orders = _build_silver_orders(
        shop, F.col("landed_at") <= timestamp_literal(built_at)
    )
    jobs.refresh_daily_sales(gold, initial_orders, built_at, refresh_days=None)
    jobs.refresh_daily_sales(gold, _build_silver_orders(shop), dates.LOG_END)
    return gold.daily_sales.read()


def daily_sales_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the full daily sales history from the silver snapshot and the bronze order log."""
    shop = Shop(spark, data_dir)
    gold = create_gold_layer(spark)
    snapshot = shop.stored(ORDERS)
    orders = upsert(
        snapshot, _build_silver_orders(shop).select(*snapshot.columns), ORDERS.key
    )
    jobs.refresh_daily_sales(gold, orders, dates.LOG_END, refresh_days=None)
    return gold.daily_sales.read().drop("computed_at")


def daily_sales_touched_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily sales, upsert two more days of changes, and recompute only the affected dates."""
    shop = Shop(spark, data_dir)
    gold = create_gold_layer(spark)
    silver = Silver(spark, new_scratch_path(spark, "silver"))
    customers = shop.live_customers()
    in_initial_load = F.col("landed_at") < timestamp_literal(dates.EARLY_RUN)

    upsert_changes(
        silver,
        ORDERS,
        shop.log(ORDERS).filter(in_initial_load),
        dates.EARLY_RUN,
        customers,
    )
    orders = silver.table(ORDERS)
    initial_orders = orders.read()
    jobs.refresh_daily_sales(gold, initial_orders, dates.EARLY_RUN, refresh_days=None)

    new_changes = shop.log(ORDERS).filter(~in_initial_load)
    upsert_changes(
        silver, ORDERS, new_changes, dates.FINAL_RUN, customers, newer_only=True
    )
    jobs.refresh_affected_dates(
        gold, initial_orders, orders.read(), new_changes, dates.FINAL_RUN
    )
    is_refreshed = F.col("computed_at") == timestamp_literal(dates.FINAL_RUN)
    return (
        gold.daily_sales.read()
        .withColumn("refreshed", is_refreshed)
        .drop("computed_at")
    )


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the gold product table with each product's price, stock and stock status."""
    gold = create_gold_layer(spark)
    jobs.refresh_product_performance(
        gold, Shop(spark, data_dir).current(PRODUCTS), dates.LOG_END
    )
    return gold.product_performance.read()


def key_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the gold metrics table with today's orders and revenue, plus trailing revenue."""
    gold = create_gold_layer(spark)
    jobs.refresh_key_metrics(gold, Shop(spark, data_dir).current(ORDERS), dates.LOG_END)
    return gold.key_metrics.read()


def recent_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily sales from the silver snapshot and return the 30 most recent report rows."""
    gold = create_gold_layer(spark)
    orders = Shop(spark, data_dir).stored(ORDERS)
    jobs.refresh_daily_sales(gold, orders, dates.SNAPSHOT_END, refresh_days=None)
    return measures.get_recent_sales(gold.daily_sales.read())


def layer_sql(
    spark: SparkSession, data_dir: str, statement: str = REGION_CHANGES
) -> DataFrame:
    """Run SQL over the silver snapshot and save the result.

    The default statement compares each order's region with its customer's current region.
    """
    shop = Shop(spark, data_dir)
    silver_tables = {
        f"{entity.name}_enriched": shop.stored(entity) for entity in ENTITIES
    }
    return run_statement(
        spark, silver_tables, statement, new_scratch_path(spark, "results")
    ).rows


def cross_layer_sql(
    spark: SparkSession,
    data_dir: str,
    statement: str = LAYERS_BY_DAY,
    layer: str = "gold",
) -> DataFrame:
    """Run SQL across the bronze, silver and gold layers and save the result.

    The default statement reconciles daily totals across gold, silver, and silver with the bronze
    log merged in. Tables in ``layer`` can be referenced by unqualified name.
    """
    shop = Shop(spark, data_dir)
    gold = create_gold_layer(spark)
    jobs.refresh_daily_sales(
        gold, shop.stored(ORDERS), dates.SNAPSHOT_END, refresh_days=None
    )
    layers = {"bronze": {}, "silver": {}, "gold": gold.queries()}
    for entity in ENTITIES:
        bronze_path, silver_path = (
            shop.path(f"{prefix}_{entity.name}") for prefix in ("bronze", "stored")
        )
        layers["bronze"][entity.name] = build_parquet_query(
            entity.log_schema, bronze_path
        )
        layers["silver"][f"{entity.name}_enriched"] = build_parquet_query(
            entity.silver_schema, silver_path
        )
    return run_across_layers(
        spark, layers, layer, statement, new_scratch_path(spark, "results")
    ).rows


def gold_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh gold twice, a week apart, reading published totals from another session each time."""
    shop = Shop(spark, data_dir)
    gold = create_gold_layer(spark)
    reader_session = spark.newSession()
    totals_path = new_scratch_path(spark, "readings")
    for refresh_number, now in enumerate(
        (dates.SNAPSHOT_END - timedelta(7), dates.SNAPSHOT_END), start=1
    ):
        jobs.refresh_gold(gold, shop.stored(ORDERS), shop.stored(PRODUCTS), now)
        totals = union_by_name(
            reader_session.sql(
                f"""SELECT {refresh_number} AS refresh_number, '{table}' AS gold_table, computed_at,
                    count(*) AS row_count, bigint(sum({_CONTROL_TOTALS[table]})) AS control_total
                FROM {published.name} GROUP BY computed_at"""
            )
            for table, published in gold.published().items()
        )
        totals.write.parquet(totals_path, mode="append")
    return read_parquet(spark, totals.schema, totals_path)


def changes_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process CDC batches through bronze, silver and gold in a new lake, and return daily sales."""
    shop = Shop(spark, data_dir)
    lake = Lake(
        spark,
        new_scratch_path(spark, "lake"),
        shop.path("source_customers"),
        by_arrival=True,
    )
    lake.run(shop.path("change_batches"), dates.DELIVERIES_END)
    return lake.gold.daily_sales.read().drop("computed_at")


def scheduled_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three layers concurrently until they catch up, then return all gold rows.

    Silver is seeded from the snapshot. The streams normally trigger every 10 seconds, 30 minutes
    and hour; here they trigger at least once a second while a concurrent reader polls gold.
    """
    shop = Shop(spark, data_dir)
    lake = Lake(
        spark,
        new_scratch_path(spark, "lake"),
        shop.path("source_customers"),
        by_arrival=True,
    )
    run_concurrently(
        spark, lambda entity: lake.silver.load(entity, shop.stored(entity)), ENTITIES
    )
    streams = lake.start(
        shop.path("change_batches"), _FAST_CADENCE, clock=lambda: dates.DELIVERIES_END
    )

    def poll_gold_metrics() -> None:
        while any(stream.isActive for stream in streams):
            metrics = lake.gold.key_metrics.read(missing_ok=True).drop("computed_at")
            log.info("gold shows %s", dict(metrics.collect()))
            time.sleep(1)

    run_concurrently(
        spark, lambda task: task(), [lambda: lake.finish(streams), poll_gold_metrics]
    )
    return _union_gold_tables(lake.gold)
