"""DuckDB SQL equivalents of the queries in ``plans.silver``."""

from alluvia.plans import shared_sql as s

_FINAL_RUN_TIMESTAMP = "'2024-04-01T00:00:00.000000'"


def silver_orders(
    orders: str, customers: str, processed_at: str = _FINAL_RUN_TIMESTAMP
) -> str:
    return f"""(SELECT orderid, customerid, orderdate, coalesce(totalamount, 0) AS totalamount,
        customer_name, customer_region, event_timestamp, {processed_at} AS processing_timestamp
    FROM {s.enrich_orders(orders, customers)})"""


def silver_products(products: str, processed_at: str = _FINAL_RUN_TIMESTAMP) -> str:
    return f"""(SELECT productid, name, coalesce(price, 0) AS price, {s.stock_units()} AS stocklevel,
        event_timestamp, {processed_at} AS processing_timestamp FROM {products})"""


def silver_customers(customers: str, processed_at: str = _FINAL_RUN_TIMESTAMP) -> str:
    return f"""(SELECT customerid, name, region, event_timestamp, {processed_at} AS processing_timestamp
    FROM {customers})"""


def union_silver_tables(orders: str, products: str, customers: str) -> str:
    return f"""(
    SELECT 'orders' AS entity, orderid AS entity_key, customerid, orderdate, totalamount AS amount,
        CAST(NULL AS INTEGER) AS stocklevel, customer_name AS name, customer_region AS region,
        event_timestamp, processing_timestamp FROM {orders}
    UNION ALL SELECT 'products', productid, NULL, NULL, price, stocklevel, name, NULL,
        event_timestamp, processing_timestamp FROM {products}
    UNION ALL SELECT 'customers', customerid, NULL, NULL, NULL, NULL, name, region,
        event_timestamp, processing_timestamp FROM {customers})"""


def _upsert_into_snapshot(
    orders: str, products: str, customers: str, processed_at: str = _FINAL_RUN_TIMESTAMP
) -> str:
    return union_silver_tables(
        s.upsert(
            "stored_orders",
            silver_orders(orders, "source_customers", processed_at),
            "orderid",
        ),
        s.upsert(
            "stored_products", silver_products(products, processed_at), "productid"
        ),
        s.upsert(
            "stored_customers", silver_customers(customers, processed_at), "customerid"
        ),
    )


def _silver_after_runs(orders_until: str, others_until: str) -> str:
    """Return SQL for silver after a run on 30 March and a second run up to the given dates."""

    def latest_per_key(log_table: str, key: str, until: str) -> str:
        return f"""(SELECT *, CASE WHEN landed_at <= TIMESTAMP '2024-03-30'
                THEN TIMESTAMP '2024-03-30' ELSE TIMESTAMP '{until}' END AS run_at
            FROM {log_table} WHERE landed_at <= TIMESTAMP '{until}'
            QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY run_at DESC, seq DESC) = 1)"""

    return _upsert_into_snapshot(
        latest_per_key("bronze_orders", "orderid", orders_until),
        latest_per_key("bronze_products", "productid", others_until),
        latest_per_key("bronze_customers", "customerid", others_until),
        s.format_iso_timestamp("run_at"),
    )


def _run_report(run_number: int, after: str, start: str, cursor: str) -> str:
    return f"""(WITH silver AS {_silver_after_runs(orders_until=start, others_until=cursor)}
    SELECT {run_number} AS run_number, e.entity,
        (SELECT count(*) FROM {s.BRONZE_RECORDS} l WHERE l.entity = e.entity
            AND landed_at > '{after}' AND landed_at <= '{start}') AS records_due,
        count(entity_key) AS table_rows, {s.total("amount")} AS amount_total,
        TIMESTAMP '{cursor}' AS cursor_at
    FROM (VALUES ('orders'), ('products'), ('customers')) e(entity)
    LEFT JOIN silver ON silver.entity = e.entity GROUP BY e.entity)"""


MERGED_ORDERS = "SELECT * FROM " + s.upsert(
    "stored_orders", silver_orders(s.LOGGED_ORDERS, s.CURRENT_CUSTOMERS), "orderid"
)

MERGED_PRODUCTS = "SELECT * FROM " + s.upsert(
    "stored_products", silver_products(s.LOGGED_PRODUCTS), "productid"
)

MERGED_CUSTOMERS = "SELECT * FROM " + s.upsert(
    "stored_customers", silver_customers(s.LOGGED_CUSTOMERS), "customerid"
)

SILVER_AFTER_TWO_RUNS = (
    f"SELECT * FROM {_silver_after_runs('2024-04-01', '2024-04-01')}"
)

SILVER_AFTER_STREAMING = f"""
SELECT * EXCLUDE (processing_timestamp)
FROM {_upsert_into_snapshot(s.LOGGED_ORDERS, s.LOGGED_PRODUCTS, s.LOGGED_CUSTOMERS)}"""

RESTART_REPORT = f"""
{_run_report(1, after="-infinity", start="2024-03-30", cursor="2024-03-30")}
UNION ALL {_run_report(2, after="2024-03-30", start="2024-03-31", cursor="2024-03-30")}
UNION ALL {_run_report(3, after="2024-03-30", start="2024-04-01", cursor="2024-04-01")}"""

BOOTSTRAPPED_CUSTOMERS = f"""
SELECT customerid, name, region, if(seq IS NULL, 'snapshot', 'stream') AS origin
FROM {s.upsert("source_customers", s.DELIVERED_CUSTOMERS, "customerid")}"""

ORDERS_AFTER_DELETES = f"""
WITH deciding AS {s.LATEST_ORDER_CHANGES}
SELECT orderid, customerid, orderdate, status, totalamount, 'log' AS origin
FROM {s.LOGGED_ORDERS} WHERE orderid NOT IN (SELECT orderid FROM deciding)
UNION ALL
SELECT orderid, {s.text_attribute("CustomerID")}, {s.text_attribute("OrderDate")},
    {s.text_attribute("Status")}, {s.number_attribute("TotalAmount")}, 'stream'
FROM deciding WHERE event_name <> 'REMOVE'"""

ORDER_CHANGE_FEED = f"""
SELECT n.orderid, if(o.orderid IS NULL, 'insert', 'update') AS change_type,
    o.customerid AS old_customerid, n.customerid AS new_customerid,
    o.orderdate AS old_orderdate, n.orderdate AS new_orderdate,
    o.totalamount AS old_totalamount, coalesce(n.totalamount, 0) AS new_totalamount
FROM {s.LOGGED_ORDERS} n LEFT JOIN stored_orders o ON n.orderid = o.orderid
WHERE o.orderid IS NULL OR o.customerid IS DISTINCT FROM n.customerid
    OR o.orderdate IS DISTINCT FROM n.orderdate OR o.totalamount <> coalesce(n.totalamount, 0)"""

REPAIRED_ORDERS = f"""
SELECT orderid, customerid, new_name AS customer_name, new_region AS customer_region,
    if(repaired, {_FINAL_RUN_TIMESTAMP}, processing_timestamp) AS processing_timestamp, repaired
FROM (
    SELECT o.*, if(c.customerid IS NULL, customer_name, coalesce(c.name, '')) AS new_name,
        if(c.customerid IS NULL, customer_region, coalesce(c.region, '')) AS new_region,
        new_name IS DISTINCT FROM customer_name
            OR new_region IS DISTINCT FROM customer_region AS repaired
    FROM stored_orders o LEFT JOIN {s.LOGGED_CUSTOMERS} c ON o.customerid = c.customerid)"""

_CUSTOMER_CHANGES = f"""(SELECT keys ->> '$.CustomerID.S' AS customerid, seq, event_name
    FROM {s.RECORDS} WHERE entity = 'customers' AND event_name IN ('INSERT', 'MODIFY', 'REMOVE'))"""

ROWS_AFTER_ERASURE = f"""
WITH deleted AS (
    SELECT customerid
    FROM (SELECT customerid FROM stored_customers UNION SELECT customerid FROM stored_orders)
    LEFT JOIN {s.latest(_CUSTOMER_CHANGES, "customerid")} USING (customerid)
    WHERE customerid <> '' AND coalesce(event_name = 'REMOVE',
        customerid NOT IN (SELECT customerid FROM source_customers)))
SELECT 'customers' AS entity, customerid AS entity_key, customerid, name, region,
    CAST(NULL AS VARCHAR) AS orderdate, CAST(NULL AS DOUBLE) AS totalamount, false AS erased
FROM stored_customers ANTI JOIN deleted USING (customerid)
UNION ALL
SELECT 'orders', orderid, customerid, if(erased, '', customer_name),
    if(erased, '', customer_region), orderdate, totalamount, erased
FROM (SELECT *, coalesce(customerid IN (FROM deleted), false) AS erased FROM stored_orders)"""

_REBUILT_SILVER = union_silver_tables(
    silver_orders(s.LOGGED_ORDERS, "source_customers"),
    silver_products(s.LOGGED_PRODUCTS),
    silver_customers(s.LOGGED_CUSTOMERS),
)

SILVER_FROM_LIVE_LOG = f"""
WITH versions AS (
    SELECT DISTINCT entity, entity_key, seq, landed_at < TIMESTAMP '2024-01-01'
        AND seq < max(seq) OVER (PARTITION BY entity, entity_key) AS archived
    FROM {s.BRONZE_RECORDS})
SELECT * EXCLUDE (event_timestamp, processing_timestamp) FROM {_REBUILT_SILVER}
JOIN (SELECT entity, entity_key, count(*) FILTER (NOT archived) AS live_rows,
    count(*) FILTER (archived) AS archived_rows FROM versions GROUP BY ALL)
USING (entity, entity_key)"""

_RETURNS = f"""(SELECT seq, {s.text_attribute("ReturnID")} AS returnid,
        {s.text_attribute("OrderID")} AS orderid, {s.text_attribute("Status")} AS status,
        {s.text_attribute("Reason")} AS reason
    FROM {s.WRITES} WHERE entity IS NULL AND contains(lower(table_name), 'returns'))"""

RETURNS_WITH_ORDERS = f"""
SELECT returnid, r.orderid, r.status, reason, customerid, orderdate,
    CASE WHEN o.orderid IS NOT NULL THEN coalesce(totalamount, 0) END AS totalamount
FROM {s.latest(_RETURNS, "returnid", "returnid <> ''")} r
LEFT JOIN {s.CURRENT_ORDERS} o ON o.orderid = r.orderid"""
