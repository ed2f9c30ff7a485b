"""DuckDB SQL equivalents of the queries in ``plans.steps``."""

from alluvia.plans import audits_sql, gold_sql, silver_sql
from alluvia.plans import shared_sql as s

_RECORD_KEYS = "batch_id, record_index, seq"
_METRICS = gold_sql.key_metrics("stored_orders", "2023-09-30")

DELIVERED_RECORDS = f"""
SELECT {_RECORD_KEYS}, event_name, table_name, item_key,
    new_image IS NOT NULL AS has_new_image, old_image IS NOT NULL AS has_old_image
FROM {s.RECORDS}"""

FILTERED_RECORDS = f"SELECT {_RECORD_KEYS}, event_name FROM {s.WRITES}"

DECODED_IMAGES = f"SELECT {_RECORD_KEYS}, {s.ATTRIBUTES} FROM {s.WRITES}"

TIMESTAMPED_RECORDS = f"""
SELECT {_RECORD_KEYS}, event_name, table_name, {s.format_iso_timestamp("received_at")} AS event_timestamp
FROM {s.WRITES}"""

RECORDS_PER_SOURCE = (
    f"SELECT source, table_name, count(*) AS records FROM {s.RECORDS} GROUP BY ALL"
)

LIST_ELEMENTS = f"""
SELECT {_RECORD_KEYS}, CAST(generate_subscripts(elements, 1) - 1 AS INTEGER) AS place,
    (unnest(elements) ->> '$.*')[1] AS element
FROM (SELECT *, new_image -> '$.ProductIDs.L[*]' AS elements FROM {s.WRITES})"""

COERCED_NUMBERS = f"""
SELECT {_RECORD_KEYS}, {s.attribute_as_text("json_extract(new_image, '$.Price')")} AS price_text,
    coalesce({s.number_attribute("Price")}, 0) AS price,
    {s.attribute_as_text("json_extract(new_image, '$.StockLevel')")} AS stock_text,
    {s.stock_units(s.number_attribute("StockLevel"))} AS stocklevel
FROM {s.WRITES} WHERE entity = 'products'"""

BATCH_TIMESTAMPS = f"""
SELECT batch_id, {s.format_iso_timestamp("received_at")} AS event_timestamp,
    '2024-04-15T00:00:00.000000' AS processing_timestamp, TIMESTAMP '2024-04-15' AS computed_at
FROM change_batches"""

BATCH_PARTITIONS = (
    f"SELECT batch_id, {s.date_partition_columns('received_at')} FROM change_batches"
)

RECORDS_PER_PARTITION = f"""
SELECT table_name, {s.date_partition_columns("received_at")}, count(*) AS records
FROM {s.WRITES} GROUP BY ALL"""

ROUTED_RECORDS = f"SELECT {_RECORD_KEYS}, table_name, entity FROM {s.WRITES} WHERE entity IS NOT NULL"

RUN_BOUNDS = f"""
SELECT run_id, started_at, scan_from, CAST(started_at AS DATE) - 3 AS refresh_from,
    (SELECT count(*) FROM {s.BRONZE_RECORDS}
        WHERE landed_at > coalesce(last_success, '-infinity') AND landed_at <= scan_from)
        AS records_skipped
FROM (
    SELECT *, max(started_at) FILTER (succeeded) OVER (
        ORDER BY started_at, run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS last_success
    FROM {audits_sql.RESOLVED_RUNS})"""

ENRICHED_ORDERS = f"""
SELECT orderid, customerid, customer_name, customer_region FROM {s.enrich_orders(s.LOGGED_ORDERS)}"""

ORDER_UPSERTS = (
    f"SELECT * FROM {silver_sql.silver_orders(s.LOGGED_ORDERS, 'source_customers')}"
)

PRODUCT_UPSERTS = f"SELECT * FROM {silver_sql.silver_products(s.LOGGED_PRODUCTS)}"

CUSTOMER_UPSERTS = f"SELECT * FROM {silver_sql.silver_customers(s.LOGGED_CUSTOMERS)}"

PRODUCT_MERGE_PREVIEW = f"""
SELECT productid, price, stocklevel,
    if(productid IN (SELECT productid FROM stored_products), 'update', 'insert') AS action
FROM ({PRODUCT_UPSERTS})"""

SILVER_FROM_BATCHES = (
    "SELECT * EXCLUDE (event_timestamp, processing_timestamp) FROM "
    + (
        silver_sql.union_silver_tables(
            silver_sql.silver_orders(s.DELIVERED_ORDERS, s.DELIVERED_CUSTOMERS),
            silver_sql.silver_products(s.DELIVERED_PRODUCTS),
            silver_sql.silver_customers(s.DELIVERED_CUSTOMERS),
        )
    )
)

TABLE_SIZES = """
SELECT 'orders_enriched' AS table_name, 8 AS column_count, count(*) AS row_count FROM stored_orders
UNION ALL SELECT 'products_enriched', 6, count(*) FROM stored_products
UNION ALL SELECT 'customers_enriched', 5, count(*) FROM stored_customers
UNION ALL VALUES ('daily_sales_by_region', 7, 0), ('product_performance', 6, 0),
    ('key_metrics', 3, 0)"""

ORDER_DATES = f"""
SELECT orderid, orderdate, CAST({s.try_parse_timestamp("orderdate")} AS DATE) AS order_date
FROM stored_orders"""

ORDERS_IN_WINDOW = f"""
SELECT orderid, order_date, totalamount FROM {s.with_order_dates("stored_orders")}
WHERE order_date >= DATE '2023-09-27'"""

ORDERS_WITH_REGION = """
SELECT orderid, customer_region AS region FROM stored_orders WHERE customer_region IS NOT NULL"""

SALES_REPORT = f"""
SELECT order_date, region, total_revenue AS total_sales, order_count
FROM {s.daily_sales("stored_orders")}"""

ORDERS_TODAY = f"SELECT * FROM {_METRICS} WHERE metric_name = 'orders_today'"

REVENUE_TODAY = f"SELECT * FROM {_METRICS} WHERE metric_name = 'revenue_today'"

TRAILING_REVENUE = f"SELECT * FROM {_METRICS} WHERE metric_name NOT LIKE '%today'"

DAILY_SALES_WITH_NEW_WINDOW = f"""
SELECT *, TIMESTAMP '2023-09-30 23:59:59' AS computed_at
FROM {s.daily_sales("stored_orders", "order_date < DATE '2024-03-28'")}
UNION ALL SELECT *, TIMESTAMP '2024-03-31 23:59:59'
FROM {s.daily_sales(s.enrich_orders(s.LOGGED_ORDERS), "order_date >= DATE '2024-03-28'")}"""

LOGGED_PRODUCT_STATUSES = f"""
SELECT *, TIMESTAMP '2024-03-31 23:59:59' AS computed_at
FROM {gold_sql.product_statuses(s.LOGGED_PRODUCTS)}"""
