"""DuckDB SQL equivalents of the queries in ``plans.sales``."""

from alluvia.plans import shared_sql as s

_ORDER_ITEMS = f"""(SELECT * FROM (
    SELECT orderid, customerid, order_date, order_month, unnest(productids) AS productid
    FROM {s.with_order_dates(s.LOGGED_ORDERS)}) WHERE productid IS NOT NULL)"""

SALES_ROLLUP = f"""
WITH orders AS {s.REGIONAL_ORDERS}
SELECT grain, if(grain LIKE 'month%', order_month, '*') AS order_month,
    if(grain LIKE '%region', region, '*') AS region, {s.SALES_MEASURES}
FROM (SELECT *, unnest(['month_region', 'month', 'region', 'total']) AS grain FROM orders)
GROUP BY 1, 2, 3"""

SALES_BY_CATEGORY = f"""
SELECT order_month, coalesce(category, '') AS category, count(*) AS units_sold,
    count(DISTINCT orderid) AS order_count, count(DISTINCT nullif(customerid, '')) AS buyers
FROM {_ORDER_ITEMS} LEFT JOIN {s.LOGGED_PRODUCTS} USING (productid) GROUP BY 1, 2"""

TOP_PRODUCTS = f"""
SELECT order_month, region,
    CAST(row_number() OVER (PARTITION BY order_month, region ORDER BY order_count DESC, productid)
        AS INTEGER) AS product_rank,
    productid, order_count
FROM (SELECT order_month, region, productid, count(*) AS order_count
    FROM (SELECT *, unnest(list_distinct(productids)) AS productid FROM {s.REGIONAL_ORDERS})
    GROUP BY ALL)
QUALIFY product_rank <= 10"""

STOCK_COVER = f"""
WITH sales AS (
    SELECT productid, count(*) AS sold, count(DISTINCT nullif(customerid, '')) AS people
    FROM {_ORDER_ITEMS} WHERE order_date BETWEEN DATE '2024-03-02' AND DATE '2024-03-31' GROUP BY ALL)
SELECT productid, {s.stock_units()} AS current_stock, coalesce(sold, 0) AS units_sold,
    coalesce(people, 0) AS buyers, 30e0 * greatest(current_stock, 0) / sold AS days_of_cover
FROM {s.CURRENT_PRODUCTS} LEFT JOIN sales USING (productid)"""

ORDER_COUNT_ANOMALIES = f"""
WITH orders AS (
    SELECT orderid, region, order_date AS day FROM {s.REGIONAL_ORDERS}
    WHERE order_date BETWEEN DATE '2023-10-01' AND DATE '2024-03-31'
), counts AS (
    SELECT region, day, count(orderid) AS n
    FROM (SELECT region, unnest((SELECT list(day) FROM {s.LOG_DAYS})) AS day
        FROM (SELECT DISTINCT region FROM orders))
    LEFT JOIN orders USING (region, day) GROUP BY ALL)
SELECT t.region, t.day AS order_date, t.n AS order_count, avg(b.n) AS baseline_mean,
    stddev_pop(b.n) AS baseline_stddev,
    (28 * t.n - sum(b.n)) * (28 * t.n - sum(b.n))
        > 9 * (28 * sum(b.n * b.n) - sum(b.n) * sum(b.n)) AS is_anomaly
FROM counts t JOIN counts b ON b.region = t.region AND b.day BETWEEN t.day - 28 AND t.day - 1
WHERE t.day >= DATE '2023-10-29' GROUP BY t.region, t.day, t.n"""
