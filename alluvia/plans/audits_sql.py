"""DuckDB SQL equivalents of the queries in ``plans.audits``."""

from alluvia.plans import shared_sql as s


def _is_invalid_number(attribute: str) -> str:
    return f"""(json_type(new_image, '$.{attribute}') = 'OBJECT'
        AND NOT json_exists(new_image, '$.{attribute}.NULL') AND {s.number_attribute(attribute)} IS NULL)"""


def _canonical_json(image: str) -> str:
    """Build SQL that normalizes a JSON image to sorted paths and values for equality checks."""
    return f"""(SELECT list([fullkey, type, CAST(atom AS VARCHAR)] ORDER BY fullkey)
        FROM json_tree({image}))"""


def _compare_with_previous(
    entity: str, key: str, silver_columns: str, dropped_columns: str
) -> str:
    return f"""(SELECT '{entity}' AS entity, CAST(landed_at AS DATE) AS landed_date,
        ({silver_columns}) IS NOT DISTINCT FROM lag(({silver_columns})) OVER own AS same_kept,
        ({dropped_columns}) IS NOT DISTINCT FROM lag(({dropped_columns})) OVER own AS same_dropped
    FROM (SELECT DISTINCT * FROM bronze_{entity})
    WINDOW own AS (PARTITION BY {key} ORDER BY seq))"""


_DISTINCT_RECORDS = f"""(SELECT DISTINCT ON (seq) * REPLACE (coalesce(table_name, '') AS table_name)
    FROM {s.RECORDS})"""

_RUN_AT = "time_bucket(INTERVAL 30 MINUTE, landed_at - INTERVAL 1 MICROSECOND) + INTERVAL 30 MINUTE"

_ISO_TIME = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?"

RESOLVED_RUNS = f"""(
    SELECT *, {s.try_parse_timestamp("written", _ISO_TIME)} AS saved,
        coalesce(saved, started_at - if(marker IS NULL, INTERVAL 24 HOUR, INTERVAL 1 HOUR))
            AS scan_from
    FROM (SELECT *, CASE WHEN json_valid(marker) THEN marker END ->> '$.last_processed' AS written
        FROM silver_runs))"""

REJECTED_CHANGES = f"""
SELECT batch_id, -1 AS record_index, CAST(NULL AS BIGINT) AS seq, 'bad_payload' AS reason
FROM {s.PAYLOADS} WHERE records IS NULL
UNION
SELECT batch_id, record_index, seq, CASE
    WHEN coalesce(event_name, '') NOT IN ('INSERT', 'MODIFY', 'REMOVE') THEN 'bad_event'
    WHEN table_name IS NULL THEN 'bad_source'
    WHEN entity IS NULL THEN 'unknown_table'
    WHEN event_name = 'REMOVE' THEN NULL
    WHEN new_image IS NULL THEN 'no_image'
    WHEN coalesce(CASE entity WHEN 'orders' THEN {s.text_attribute("OrderID")}
        WHEN 'products' THEN {s.text_attribute("ProductID")}
        ELSE {s.text_attribute("CustomerID")} END, '') = '' THEN 'no_key'
    WHEN {_is_invalid_number("TotalAmount")} OR {_is_invalid_number("ItemCount")}
        OR {_is_invalid_number("Price")} OR {_is_invalid_number("StockLevel")} THEN 'bad_number'
    END AS reason
FROM {s.RECORDS} WHERE reason IS NOT NULL"""

ATTRIBUTE_USAGE = f"""
WITH imaged AS (
    SELECT coalesce(table_name, '') AS table_name, seq, received_at, new_image
    FROM {s.RECORDS} WHERE new_image IS NOT NULL
), totals AS (SELECT table_name, count(DISTINCT seq) AS total FROM imaged GROUP BY ALL)
SELECT table_name, entry.key AS attribute, json_keys(entry.value)[1] AS type_tag,
    count(DISTINCT seq) AS record_count, count(DISTINCT seq) / max(total) AS share,
    min(received_at) AS first_seen, max(received_at) AS last_seen
FROM imaged JOIN totals USING (table_name), json_each(new_image) entry
WHERE type_tag IS NOT NULL GROUP BY ALL"""

FIELD_CHANGES = f"""
WITH modified AS (
    SELECT * FROM {_DISTINCT_RECORDS}
    WHERE event_name = 'MODIFY' AND new_image IS NOT NULL AND old_image IS NOT NULL
), sides AS (
    SELECT seq, table_name, item_key, e.key AS attribute, {s.attribute_as_text("e.value")} AS was
    FROM modified, json_each(old_image) e
    UNION ALL BY NAME
    SELECT seq, table_name, item_key, e.key AS attribute, {s.attribute_as_text("e.value")} AS became
    FROM modified, json_each(new_image) e)
SELECT seq, table_name, item_key, attribute, max(was) AS old_value, max(became) AS new_value
FROM sides GROUP BY ALL HAVING old_value IS DISTINCT FROM new_value"""

CHANGE_CHAIN_GAPS = f"""
SELECT seq, table_name, item_key, lag(seq) OVER item AS previous_seq
FROM (SELECT seq, table_name, item_key,
        {_canonical_json("old_image")} AS was, {_canonical_json("new_image")} AS became
    FROM {_DISTINCT_RECORDS})
WINDOW item AS (PARTITION BY table_name, item_key ORDER BY seq)
QUALIFY previous_seq IS NOT NULL AND was IS DISTINCT FROM lag(became) OVER item"""

_COMPACTED_CHANGES = f"""
WITH usable AS (
    SELECT * FROM {_DISTINCT_RECORDS}
    WHERE event_name = 'REMOVE' OR event_name IN ('INSERT', 'MODIFY') AND new_image IS NOT NULL
), ends AS (
    SELECT table_name, item_key, min(seq) AS first_seq, max(seq) AS last_seq
    FROM usable GROUP BY ALL)
SELECT ends.*, CAST(a.old_image AS VARCHAR) AS old_image_json,
    if(z.event_name = 'REMOVE', NULL, CAST(z.new_image AS VARCHAR)) AS new_image_json,
    CASE WHEN a.event_name = 'INSERT' THEN if(z.event_name = 'REMOVE', NULL, 'insert')
        WHEN z.event_name = 'REMOVE' THEN 'delete'
        WHEN {_canonical_json("a.old_image")} IS DISTINCT FROM {_canonical_json("z.new_image")} THEN 'update'
    END AS change_type
FROM ends JOIN usable a ON a.seq = first_seq JOIN usable z ON z.seq = last_seq"""

NET_CHANGES = f"SELECT * FROM ({_COMPACTED_CHANGES}) WHERE change_type IS NOT NULL"

RUN_PROGRESS = f"""
SELECT run_id,
    CASE WHEN saved IS NOT NULL THEN 'ok' WHEN marker IS NULL THEN 'missing' ELSE 'damaged' END
        AS marker_state,
    scan_from,
    (SELECT count(*) FROM {s.BRONZE_RECORDS} WHERE landed_at > scan_from AND landed_at <= started_at)
        AS records_due,
    CASE WHEN succeeded THEN started_at END AS saved_cursor
FROM {RESOLVED_RUNS}"""

MISSED_ROWS = f"""
SELECT DISTINCT entity, seq, entity_key, file_id, landed_at FROM {s.BRONZE_RECORDS}
WHERE NOT EXISTS (
    FROM {RESOLVED_RUNS} WHERE succeeded AND landed_at > scan_from AND landed_at <= started_at)"""

WAITING_TIMES = f"""
SELECT entity, CAST(landed_at AS DATE) AS landed_date, count(*) AS records_landed,
    count(*) FILTER (wait IS NULL) AS records_missed,
    avg(wait) / 60e6 AS mean_wait_minutes, max(wait) / 60e6 AS max_wait_minutes
FROM (
    SELECT entity, landed_at, (SELECT epoch_us(min(started_at)) FROM {RESOLVED_RUNS}
        WHERE succeeded AND landed_at > scan_from AND landed_at <= started_at)
        - epoch_us(landed_at) AS wait
    FROM {s.BRONZE_RECORDS})
GROUP BY ALL"""

COUNTS_PER_RUN = f"""
SELECT {_RUN_AT} AS run_at, entity, count(DISTINCT file_id) AS files_read, count(*) AS records_read,
    count(DISTINCT entity_key) AS records_merged
FROM {s.BRONZE_RECORDS} GROUP BY ALL"""

STALE_OVERWRITES = f"""
SELECT entity, entity_key, {_RUN_AT} AS overwritten_at, seq AS kept_seq,
    max(seq) OVER (PARTITION BY entity, entity_key) AS newest_seq
FROM {s.BRONZE_RECORDS}
QUALIFY kept_seq < newest_seq
    AND row_number() OVER (PARTITION BY entity, entity_key ORDER BY {_RUN_AT} DESC, seq DESC) = 1"""

_EXTRA_ORDER_COLUMNS = "status, itemcount, productids, shippingaddress, giftwrap"

REDUNDANT_CHANGES = f"""
SELECT entity, landed_date, count(*) AS changes,
    count(*) FILTER (same_kept AND same_dropped) AS identical,
    count(*) FILTER (same_kept) AS same_in_silver
FROM ({_compare_with_previous("orders", "orderid", "customerid, orderdate, totalamount", _EXTRA_ORDER_COLUMNS)}
    UNION ALL
    {_compare_with_previous("products", "productid", "name, price, stocklevel", "category, description, sku")}
    UNION ALL
    {_compare_with_previous("customers", "customerid", "name, region", "email, joindate, phone, address")})
GROUP BY ALL"""

CUSTOMER_MISMATCHES = f"""
SELECT coalesce(a.customerid, b.customerid) AS customerid,
    CASE WHEN b.customerid IS NULL THEN 'only_in_silver'
        WHEN a.customerid IS NULL THEN 'only_in_source' ELSE 'differs' END AS finding,
    a.name AS silver_name, b.name AS source_name,
    a.region AS silver_region, b.region AS source_region
FROM {s.CURRENT_CUSTOMERS} a FULL JOIN source_customers b ON a.customerid = b.customerid
WHERE finding <> 'differs'
    OR a.name IS DISTINCT FROM b.name OR a.region IS DISTINCT FROM b.region"""

VIOLATIONS_PER_CHECK = f"""
WITH orders AS {s.LOGGED_ORDERS},
strays AS (
    SELECT orderid FROM (SELECT orderid, unnest(productids) AS id FROM orders)
    WHERE id IS NULL OR id NOT IN (SELECT productid FROM {s.PRODUCT_VERSIONS})
), counts AS (
    SELECT count(*) AS orders_checked,
        count(*) FILTER (coalesce(customerid, '') = '') AS no_customer,
        count(*) FILTER (customerid <> ''
            AND customerid NOT IN (SELECT customerid FROM source_customers)) AS unknown_customer,
        count(*) FILTER ({s.try_parse_timestamp("orderdate")} IS NULL) AS bad_date,
        count(*) FILTER (coalesce(status, '')
            NOT IN ('pending', 'processing', 'shipped', 'delivered', 'cancelled')) AS bad_status,
        count(*) FILTER (totalamount IS NULL OR totalamount <= 0) AS bad_amount,
        count(*) FILTER (itemcount IS DISTINCT FROM coalesce(len(productids), 0)) AS bad_item_count,
        count(*) FILTER (len(list_distinct(productids)) < list_count(productids))
            AS repeated_product,
        count(*) FILTER (orderid IN (FROM strays)) AS unknown_product
    FROM orders)
SELECT check_name, orders_checked, orders_failed
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (orders_checked))
    INTO NAME check_name VALUE orders_failed)"""

LATE_ORDERS = f"""
SELECT orderid, order_date, arrival_date, CAST(arrival_date - order_date AS INTEGER) AS days_late,
    coalesce(totalamount, 0) AS totalamount,
    order_date >= DATE '2024-03-31' - 7 AS in_revenue_7d,
    order_date >= DATE '2024-03-31' - 30 AS in_revenue_30d,
    order_date >= DATE '2024-03-31' - 90 AS in_revenue_90d
FROM {s.with_order_dates(s.LOGGED_ORDERS)}
JOIN (SELECT orderid, CAST(min(landed_at) AS DATE) AS arrival_date FROM bronze_orders GROUP BY ALL)
    USING (orderid)
WHERE days_late > 3 AND orderid NOT IN (SELECT orderid FROM stored_orders)"""

DELETED_SALES = f"""
SELECT order_date, region, count(*) AS order_count, count(*) FILTER (deleted) AS deleted_orders,
    {s.total("totalamount")} AS total_revenue,
    {s.total("totalamount", "deleted")} AS deleted_revenue
FROM (
    SELECT *, orderid IN (SELECT orderid FROM {s.LATEST_ORDER_CHANGES}
        WHERE event_name = 'REMOVE') AS deleted
    FROM {s.REGIONAL_ORDERS})
GROUP BY ALL HAVING deleted_orders > 0"""

DAILY_SALES_DRIFT = f"""
WITH versions AS (
    SELECT *,
        seq = (SELECT max(seq) FROM bronze_orders b WHERE b.orderid = v.orderid) AS is_true,
        seq = (SELECT max(seq) FROM bronze_orders b WHERE b.orderid = v.orderid
            AND CAST(b.landed_at AS DATE) <= v.order_date + 3) AS is_published
    FROM {s.with_order_dates(s.enrich_orders("(SELECT DISTINCT * FROM bronze_orders)"))} v
    WHERE order_date >= DATE '2023-10-01')
SELECT order_date, customer_region AS region,
    count(*) FILTER (is_published) AS published_orders, count(*) FILTER (is_true) AS true_orders,
    {s.total("totalamount", "is_published")} AS published_revenue,
    {s.total("totalamount", "is_true")} AS true_revenue,
    published_orders <> true_orders OR published_revenue <> true_revenue AS drifted
FROM versions WHERE is_true OR is_published GROUP BY order_date, customer_region"""

REFRESH_WINDOW_COVERAGE = f"""
WITH versions AS (
    SELECT *, CAST(unnest(range(31)) AS INTEGER) AS refresh_days
    FROM {s.with_order_dates("(SELECT DISTINCT * FROM bronze_orders)")} WHERE order_date >= DATE '2023-10-01'
), compared AS (
    SELECT refresh_days, v.seq = f.seq AS is_current,
        v.seq = (SELECT max(seq) FROM bronze_orders b WHERE b.orderid = v.orderid
            AND CAST(b.landed_at AS DATE) <= v.order_date + refresh_days) AS is_frozen,
        (v.orderdate, v.customerid, coalesce(v.totalamount, 0)) IS NOT DISTINCT FROM
            (f.orderdate, f.customerid, coalesce(f.totalamount, 0)) AS is_final
    FROM versions v JOIN {s.LOGGED_ORDERS} f ON f.orderid = v.orderid)
SELECT refresh_days, count(*) FILTER (is_current) AS true_orders,
    count(*) FILTER (is_frozen AND is_final) AS captured_orders,
    count(*) FILTER (is_frozen AND NOT is_final) AS outdated_orders
FROM compared GROUP BY ALL"""
