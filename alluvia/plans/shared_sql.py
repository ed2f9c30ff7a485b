"""Shared DuckDB SQL fragments for computing expected results."""


def try_parse_timestamp(
    expr: str, pattern: str = r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"
) -> str:
    """Build SQL to parse ``expr`` as a timestamp, or null if invalid or not matching ``pattern``."""
    return f"""CASE WHEN regexp_full_match({expr}, '{pattern}')
        AND left({expr}, 4) <> '0000' AND substr({expr}, 12, 2) < '24'
        THEN try_cast({expr} AS TIMESTAMP) END"""


def to_money(amount: str) -> str:
    return f"CAST(coalesce({amount}, 0) AS DECIMAL(26, 2))"


def total(amount: str, condition: str = "true") -> str:
    return f"CAST(coalesce(sum({to_money(amount)}) FILTER ({condition}), 0) AS DOUBLE)"


def stock_units(stock: str = "stocklevel") -> str:
    return f"CAST(trunc(coalesce({stock}, 0)) AS INTEGER)"


def stock_status(stock: str) -> str:
    return f"CASE WHEN {stock} < 10 THEN 'Critical' WHEN {stock} < 50 THEN 'Low' ELSE 'Good' END"


def latest(relation: str, key: str, condition: str = "true") -> str:
    return f"""(SELECT * FROM {relation} WHERE {condition}
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY seq DESC NULLS LAST) = 1)"""


def with_order_dates(orders: str) -> str:
    """Add ``ordered_at``, ``order_date`` and ``order_month``, dropping rows with invalid timestamps."""
    return f"""(SELECT *, CAST(ordered_at AS DATE) AS order_date, left(orderdate, 7) AS order_month
        FROM (SELECT *, {try_parse_timestamp("orderdate")} AS ordered_at FROM {orders})
        WHERE ordered_at IS NOT NULL)"""


def enrich_orders(orders: str, customers: str = "source_customers") -> str:
    return f"""(SELECT o.*, coalesce(c.name, '') AS customer_name,
            coalesce(c.region, '') AS customer_region
        FROM {orders} o LEFT JOIN {customers} c ON o.customerid = c.customerid)"""


def upsert(target: str, changes: str, key: str) -> str:
    return f"""(SELECT * FROM {changes} UNION ALL BY NAME
        SELECT * FROM {target} WHERE {key} NOT IN (SELECT {key} FROM {changes}))"""


def days(start_date: str, end_date: str) -> str:
    return f"""(SELECT CAST(at_midnight AS DATE) AS day
        FROM generate_series(DATE '{start_date}', DATE '{end_date}', INTERVAL 1 DAY) t(at_midnight))"""


def join_with_commas(list_expr: str) -> str:
    """Build SQL to join a list's non-null elements with commas. A null list yields null."""
    return f"""CASE WHEN {list_expr} IS NOT NULL
        THEN coalesce(list_aggregate({list_expr}, 'string_agg', ','), '') END"""


def format_iso_timestamp(timestamp: str) -> str:
    return f"strftime({timestamp}, '%Y-%m-%dT%H:%M:%S.%f')"


def date_partition_columns(timestamp: str) -> str:
    return f"""strftime({timestamp}, '%Y') AS year, strftime({timestamp}, '%m') AS month,
        strftime({timestamp}, '%d') AS day"""


def text_attribute(name: str) -> str:
    return f"(new_image ->> '$.{name}.S')"


def number_attribute(name: str) -> str:
    raw_value = f"(new_image ->> '$.{name}.N')"
    return rf"""CASE WHEN regexp_full_match({raw_value}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        THEN try_cast({raw_value} AS DOUBLE) END"""


def list_attribute_as_text(attribute: str) -> str:
    elements = f"json_extract({attribute}, '$.L[*]')"
    values = f"list_transform({elements}, lambda element: (element ->> '$.*')[1])"
    return f"CASE WHEN json_type({attribute}, '$.L') = 'ARRAY' THEN {join_with_commas(values)} END"


def attribute_as_text(attribute: str) -> str:
    return f"""coalesce({attribute} ->> 'S', {attribute} ->> 'N', {attribute} ->> 'BOOL',
        {list_attribute_as_text(attribute)})"""


def daily_sales(orders: str, condition: str = "true") -> str:
    return f"""(SELECT order_date, customer_region AS region, {SALES_MEASURES}
        FROM {with_order_dates(orders)} WHERE customer_region IS NOT NULL AND {condition} GROUP BY ALL)"""


SALES_MEASURES = f"""count(*) AS order_count, {total("totalamount")} AS total_revenue,
    {total("totalamount")} / count(*) AS avg_order_value,
    count(DISTINCT customerid) AS unique_customers"""

ENTITY = """CASE WHEN contains(lower(table_name), 'orders') THEN 'orders'
    WHEN contains(lower(table_name), 'products') THEN 'products'
    WHEN contains(lower(table_name), 'customers') THEN 'customers' END"""

LOG_DAYS = days("2023-10-01", "2024-03-31")

ORDER_VERSIONS = "(FROM bronze_orders UNION ALL BY NAME FROM stored_orders)"
PRODUCT_VERSIONS = "(FROM bronze_products UNION ALL BY NAME FROM stored_products)"
CUSTOMER_VERSIONS = "(FROM bronze_customers UNION ALL BY NAME FROM stored_customers)"

LOGGED_ORDERS = latest("bronze_orders", "orderid")
LOGGED_PRODUCTS = latest("bronze_products", "productid")
LOGGED_CUSTOMERS = latest("bronze_customers", "customerid")
CURRENT_ORDERS = latest(ORDER_VERSIONS, "orderid")
CURRENT_PRODUCTS = latest(PRODUCT_VERSIONS, "productid")
CURRENT_CUSTOMERS = latest(CUSTOMER_VERSIONS, "customerid")

REGIONAL_ORDERS = f"(SELECT *, customer_region AS region FROM {with_order_dates(enrich_orders(LOGGED_ORDERS))})"

BRONZE_RECORDS = """(SELECT 'orders' AS entity, orderid AS entity_key, * FROM bronze_orders
    UNION ALL BY NAME SELECT 'products' AS entity, productid AS entity_key, * FROM bronze_products
    UNION ALL BY NAME
    SELECT 'customers' AS entity, customerid AS entity_key, * FROM bronze_customers)"""

PAYLOADS = """(SELECT batch_id, received_at,
        CASE WHEN json_type(document, '$.Records') = 'ARRAY'
            THEN document -> '$.Records[*]' END AS records
    FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS document
        FROM change_batches))"""

RECORDS = f"""(SELECT batch_id, received_at, CAST(place - 1 AS INTEGER) AS record_index,
        CAST(record ->> 'seq' AS BIGINT) AS seq, record ->> 'eventName' AS event_name,
        record ->> 'eventSourceARN' AS source, string_split(source, '/')[2] AS table_name,
        {ENTITY} AS entity,
        record -> '$.dynamodb.Keys' AS keys,
        (record ->> '$.dynamodb.Keys.*.S')[1] AS item_key,
        CASE WHEN json_type(record, '$.dynamodb.NewImage') = 'OBJECT'
            THEN record -> '$.dynamodb.NewImage' END AS new_image,
        CASE WHEN json_type(record, '$.dynamodb.OldImage') = 'OBJECT'
            THEN record -> '$.dynamodb.OldImage' END AS old_image
    FROM (SELECT batch_id, received_at, unnest(records) AS record,
        generate_subscripts(records, 1) AS place FROM {PAYLOADS}))"""

WRITES = f"""(SELECT * FROM {RECORDS} WHERE event_name IN ('INSERT', 'MODIFY')
    AND new_image IS NOT NULL AND table_name IS NOT NULL)"""

ATTRIBUTES = f"""{text_attribute("OrderID")} AS orderid,
    {text_attribute("CustomerID")} AS customerid,
    {text_attribute("OrderDate")} AS orderdate,
    {text_attribute("Status")} AS status,
    {number_attribute("TotalAmount")} AS totalamount,
    {number_attribute("ItemCount")} AS itemcount,
    {list_attribute_as_text("json_extract(new_image, '$.ProductIDs')")} AS productids,
    {text_attribute("ShippingAddress")} AS shippingaddress,
    CAST(new_image ->> '$.GiftWrap.BOOL' AS BOOLEAN) AS giftwrap,
    {text_attribute("ProductID")} AS productid,
    {text_attribute("Name")} AS name,
    {text_attribute("Category")} AS category,
    {number_attribute("Price")} AS price,
    {number_attribute("StockLevel")} AS stocklevel,
    {text_attribute("Description")} AS description,
    {text_attribute("SKU")} AS sku,
    {text_attribute("Email")} AS email,
    {text_attribute("Region")} AS region,
    {text_attribute("JoinDate")} AS joindate,
    {text_attribute("Phone")} AS phone,
    {text_attribute("Address")} AS address"""

DECODED_WRITES = f"""(SELECT entity, seq, {format_iso_timestamp("received_at")} AS event_timestamp, {ATTRIBUTES}
    FROM {WRITES})"""

DELIVERED_ORDERS = latest(
    DECODED_WRITES, "orderid", "entity = 'orders' AND orderid <> ''"
)
DELIVERED_PRODUCTS = latest(
    DECODED_WRITES, "productid", "entity = 'products' AND productid <> ''"
)
DELIVERED_CUSTOMERS = latest(
    DECODED_WRITES, "customerid", "entity = 'customers' AND customerid <> ''"
)

_ORDER_CHANGES = f"""(SELECT keys ->> '$.OrderID.S' AS orderid, seq, event_name, new_image
    FROM {RECORDS} WHERE entity = 'orders'
    AND (event_name = 'REMOVE' OR event_name IN ('INSERT', 'MODIFY') AND new_image IS NOT NULL))"""

LATEST_ORDER_CHANGES = latest(_ORDER_CHANGES, "orderid", "orderid IS NOT NULL")
