"""DuckDB SQL equivalents of the queries in ``plans.gold``."""

from alluvia.plans import shared_sql as s


def product_statuses(products: str) -> str:
    return f"""(SELECT productid, name AS product_name, coalesce(price, 0) AS current_price,
        {s.stock_units()} AS current_stock, {s.stock_status(s.stock_units())} AS stock_status
    FROM {products})"""


def key_metrics(orders: str, as_of_date: str) -> str:
    return f"""(WITH counted AS (SELECT totalamount, DATE '{as_of_date}' - order_date AS age
        FROM {s.with_order_dates(orders)})
    SELECT 'orders_today' AS metric_name, CAST(count(*) AS DOUBLE) AS metric_value
    FROM counted WHERE age = 0
    UNION ALL SELECT 'revenue_today', {s.total("totalamount")} FROM counted WHERE age = 0
    UNION ALL SELECT 'revenue_7d', {s.total("totalamount")} FROM counted WHERE age <= 7
    UNION ALL SELECT 'revenue_30d', {s.total("totalamount")} FROM counted WHERE age <= 30
    UNION ALL SELECT 'revenue_90d', {s.total("totalamount")} FROM counted WHERE age <= 90)"""


def _union_gold_tables(orders: str, products: str, as_of_date: str) -> str:
    return f"""
    SELECT *, TIMESTAMP '{as_of_date} 23:59:59' AS computed_at FROM (
        SELECT 'daily_sales_by_region' AS gold_table, *
        FROM {s.daily_sales(orders, f"order_date >= DATE '{as_of_date}' - 3")}
        UNION ALL BY NAME
        SELECT 'product_performance' AS gold_table, * FROM {product_statuses(products)}
        UNION ALL BY NAME SELECT 'key_metrics' AS gold_table, * FROM {key_metrics(orders, as_of_date)})"""


_ENRICHED_LOGGED_ORDERS = s.enrich_orders(s.LOGGED_ORDERS)
_ORDERS_AT_FIRST_REFRESH = s.latest(
    "bronze_orders", "orderid", "landed_at <= TIMESTAMP '2024-03-29 23:00:00'"
)
_ORDERS_AT_EARLY_RUN = s.latest(
    "bronze_orders", "orderid", "landed_at < TIMESTAMP '2024-03-30'"
)
_COMPUTED_AT_LOG_END = "TIMESTAMP '2024-03-31 23:59:59' AS computed_at"

GOLD_FROM_STORED = _union_gold_tables("stored_orders", "stored_products", "2023-09-30")

GOLD_AFTER_DELIVERIES = _union_gold_tables(
    s.upsert("stored_orders", s.enrich_orders(s.DELIVERED_ORDERS), "orderid"),
    s.upsert("stored_products", s.DELIVERED_PRODUCTS, "productid"),
    "2024-04-14",
)

DAILY_SALES_AFTER_ROLLING_REFRESH = f"""
SELECT *, TIMESTAMP '2024-03-29 23:00:00' AS computed_at
FROM {s.daily_sales(s.enrich_orders(_ORDERS_AT_FIRST_REFRESH), "order_date < DATE '2024-03-28'")}
UNION ALL SELECT *, {_COMPUTED_AT_LOG_END} FROM {s.daily_sales(_ENRICHED_LOGGED_ORDERS, "order_date >= DATE '2024-03-28'")}"""

DAILY_SALES_FULL_HISTORY = f"""
SELECT * FROM {s.daily_sales(s.upsert("stored_orders", _ENRICHED_LOGGED_ORDERS, "orderid"))}"""

DAILY_SALES_WITH_TOUCHED_DATES = f"""
WITH touched AS (
    SELECT order_date FROM {s.with_order_dates(f"({_ORDERS_AT_EARLY_RUN} UNION ALL {s.LOGGED_ORDERS})")}
    WHERE orderid IN (SELECT orderid FROM bronze_orders WHERE landed_at >= TIMESTAMP '2024-03-30'))
SELECT *, order_date IN (FROM touched) AS refreshed FROM {s.daily_sales(_ENRICHED_LOGGED_ORDERS)}"""

DAILY_SALES_FROM_DELIVERIES = f"""
SELECT * FROM {s.daily_sales(s.enrich_orders(s.DELIVERED_ORDERS), "order_date >= DATE '2024-04-11'")}"""

PRODUCT_PERFORMANCE = (
    f"SELECT *, {_COMPUTED_AT_LOG_END} FROM {product_statuses(s.CURRENT_PRODUCTS)}"
)

KEY_METRICS = f"SELECT *, {_COMPUTED_AT_LOG_END} FROM {key_metrics(s.CURRENT_ORDERS, '2024-03-31')}"

RECENT_DAILY_SALES = f"""
SELECT order_date, region, total_revenue AS total_sales, order_count,
    CAST(row_number() OVER (ORDER BY order_date DESC, region) AS INTEGER) AS row_rank
FROM {s.daily_sales("stored_orders")} QUALIFY row_rank <= 30"""

ORDERS_BY_ORIGINAL_AND_CURRENT_REGION = f"""
SELECT coalesce(customer_region, '') AS order_region, coalesce(region, '') AS current_region,
    count(*) AS order_count, {s.total("totalamount")} AS total_revenue
FROM stored_orders JOIN stored_customers USING (customerid) GROUP BY ALL"""

LAYERS_RECONCILED = f"""
WITH sides AS (
    SELECT 'silver' AS side, order_date, totalamount, customer_region IS NOT NULL AS in_gold
    FROM {s.with_order_dates("stored_orders")}
    UNION ALL SELECT 'merged', order_date, totalamount, false FROM {s.with_order_dates(s.CURRENT_ORDERS)})
SELECT order_date,
    count(*) FILTER (in_gold) AS gold_orders, {s.total("totalamount", "in_gold")} AS gold_revenue,
    count(*) FILTER (side = 'silver') AS silver_orders,
    {s.total("totalamount", "side = 'silver'")} AS silver_revenue,
    count(*) FILTER (side = 'merged') AS merged_orders,
    {s.total("totalamount", "side = 'merged'")} AS merged_revenue
FROM sides GROUP BY ALL"""

PUBLISHED_METRICS = f"""
WITH refreshes(refresh_number, computed_at) AS (
    VALUES (1, TIMESTAMP '2023-09-23 23:59:59'), (2, TIMESTAMP '2023-09-30 23:59:59'))
SELECT refresh_number, 'daily_sales_by_region' AS gold_table,
    if(order_date >= DATE '2023-09-27', computed_at, TIMESTAMP '2023-09-23 23:59:59')
        AS computed_at,
    count(*) AS row_count, CAST(sum(order_count) AS BIGINT) AS control_total
FROM refreshes, {s.daily_sales("stored_orders", "order_date >= DATE '2023-09-20'")} GROUP BY 1, 2, 3
UNION ALL
SELECT refresh_number, 'product_performance', computed_at, count(*), CAST(sum(stocklevel) AS BIGINT)
FROM refreshes, stored_products GROUP BY 1, 2, 3
UNION ALL
SELECT refresh_number, 'key_metrics', computed_at, 5, count(order_date)
FROM refreshes LEFT JOIN {s.with_order_dates("stored_orders")} ON order_date = CAST(computed_at AS DATE)
GROUP BY 1, 2, 3"""
