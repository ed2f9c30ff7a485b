"""DuckDB SQL that computes the final results of the jobs in ``plans.streams``."""

from alluvia.plans import shared_sql as s

DAILY_SALES = f"SELECT * FROM {s.daily_sales(s.enrich_orders(s.LOGGED_ORDERS))}"

DEDUPLICATED_CHANGES = f"""
SELECT DISTINCT seq, event_name, coalesce(table_name, '') AS table_name, item_key
FROM {s.RECORDS}"""

INGEST_WINDOWS = f"""
SELECT entity, time_bucket(INTERVAL 30 MINUTE, landed_at) - to_minutes(earlier) AS window_start,
    count(*) AS record_count, count(*) FILTER (event_name = 'INSERT') AS inserts,
    count(*) FILTER (event_name = 'MODIFY') AS modifies, max(seq) AS max_seq
FROM (SELECT *, unnest([0, 30]) AS earlier FROM {s.BRONZE_RECORDS}) GROUP BY ALL"""

STOCK_ALERTS = f"""
WITH accepted AS (
    SELECT productid, seq, landed_at, {s.stock_units()} AS stock FROM bronze_products
    QUALIFY coalesce(seq > max(seq) OVER (PARTITION BY productid ORDER BY landed_at, seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
), moves AS (
    SELECT a.*, coalesce(lag(stock) OVER (PARTITION BY productid ORDER BY seq), stocklevel) AS was
    FROM accepted a LEFT JOIN stored_products USING (productid))
SELECT productid, seq, landed_at, {s.stock_status("was")} AS old_status,
    {s.stock_status("stock")} AS new_status, stock AS stocklevel
FROM moves WHERE old_status <> new_status"""

OVERDUE_ORDERS = """
SELECT orderid, min(landed_at) FILTER (event_name = 'INSERT') AS opened_at,
    opened_at + INTERVAL 72 HOUR AS due_at
FROM bronze_orders GROUP BY orderid
HAVING due_at < (SELECT max(landed_at) FROM bronze_orders) AND due_at < coalesce(
    min(landed_at) FILTER (status IN ('shipped', 'delivered', 'cancelled')), 'infinity')"""

OVERSOLD_ORDERS = """
WITH lines AS (
    SELECT orderid, unnest(list_distinct(productids)) AS productid, landed_at AS opened_at
    FROM (SELECT * FROM bronze_orders WHERE event_name = 'INSERT'
        QUALIFY row_number() OVER (PARTITION BY orderid ORDER BY landed_at, seq) = 1))
SELECT orderid, l.productid, opened_at, seq AS stock_seq, stocklevel
FROM lines l JOIN bronze_products p ON p.productid = l.productid AND p.landed_at <= opened_at
QUALIFY row_number() OVER (PARTITION BY orderid, l.productid ORDER BY seq DESC) = 1
    AND stocklevel < 1"""

_FIRST_INSERTS = """(SELECT *, list_sort(list_distinct(productids)) AS basket
    FROM bronze_orders WHERE event_name = 'INSERT'
    QUALIFY row_number() OVER (PARTITION BY orderid ORDER BY seq) = 1)"""

DUPLICATE_ORDERS = f"""
SELECT orderid, customerid, lag(orderid) OVER alike AS previous_orderid,
    date_diff('second', lag(ordered_at) OVER alike, ordered_at) AS gap_seconds
FROM {s.with_order_dates(_FIRST_INSERTS)} WHERE customerid <> '' AND len(basket) > 0
WINDOW alike AS (PARTITION BY customerid, basket ORDER BY ordered_at, orderid)
QUALIFY gap_seconds <= 600"""
