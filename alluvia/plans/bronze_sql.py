"""DuckDB SQL equivalents of the queries in ``plans.bronze``."""

from alluvia.plans import shared_sql as s

LANDED_CHANGES = f"""
SELECT batch_id, record_index, seq, event_name, table_name,
    {s.format_iso_timestamp("received_at")} AS event_timestamp, {s.date_partition_columns("received_at")}, {s.ATTRIBUTES}
FROM {s.WRITES}"""

ENVELOPES = f"""
SELECT table_name || ':' || seq AS event_id, event_name,
    {s.format_iso_timestamp("received_at")} AS event_timestamp, table_name,
    CAST(keys AS VARCHAR) AS keys_json, CAST(new_image AS VARCHAR) AS new_image_json,
    '2024-04-15T00:00:00.000000' AS processing_timestamp
FROM {s.WRITES}"""

ORDER_CHANGES_AROUND_NEW_YEAR = f"""
SELECT seq, event_name, event_timestamp, orderid, customerid, status, totalamount,
    {s.date_partition_columns("landed_at")}
FROM bronze_orders
WHERE CAST(landed_at AS DATE) BETWEEN DATE '2023-12-28' AND DATE '2024-01-03'"""

STACKED_LOGS = f"""
SELECT {s.ENTITY} AS entity,
    * EXCLUDE (file_id, landed_at) REPLACE ({s.join_with_commas("productids")} AS productids)
FROM (FROM bronze_orders UNION ALL BY NAME FROM bronze_products
    UNION ALL BY NAME FROM bronze_customers)
WHERE entity IS NOT NULL"""

# Assumes each day's rows fit in one file of the target size.
COMPACTION_REPORT = f"""
SELECT entity, CAST(landed_at AS DATE) AS landed_date, count(DISTINCT file_id) AS files_before,
    count(*) AS rows_before, count(DISTINCT seq) AS rows_after,
    min(seq) AS min_seq, max(seq) AS max_seq, CAST(1 AS BIGINT) AS files_after
FROM {s.BRONZE_RECORDS} GROUP BY ALL"""

RETENTION_TIERS = """
SELECT DISTINCT seq, orderid, landed_at,
    CASE WHEN landed_at < TIMESTAMP '2024-01-01' AND seq < max(seq) OVER (PARTITION BY orderid)
        THEN 'archive' ELSE 'live' END AS tier
FROM bronze_orders"""

LOGGED_ATTRIBUTES = rf"""
WITH attributes AS (
    SELECT seq, table_name, unnest(json_keys(new_image)) AS attribute,
        unnest(json_extract(new_image, '$.*')) AS tagged
    FROM {s.WRITES})
SELECT seq, table_name, attribute, json_keys(tagged)[1] AS value_type,
    coalesce(tagged ->> 'S', {s.list_attribute_as_text("tagged")}) AS text_value,
    CASE WHEN regexp_full_match(tagged ->> 'N', '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        THEN try_cast(tagged ->> 'N' AS DOUBLE) END AS number_value,
    try_cast(tagged ->> 'BOOL' AS BOOLEAN) AS bool_value, count(*) AS times_landed
FROM attributes
WHERE text_value IS NOT NULL OR number_value IS NOT NULL OR bool_value IS NOT NULL GROUP BY ALL"""

# Assumes rounds are filled greedily to their size limit, with timestamp ties broken by batch_id.
DRAINED_DELIVERIES = f"""
WITH landed AS (
    SELECT batch_id, count(DISTINCT record_index) AS records FROM {s.WRITES} GROUP BY ALL)
SELECT batch_id, received_at,
    CAST(1 + (row_number() OVER (ORDER BY received_at, batch_id) - 1)
        // ((count(*) OVER () + 4) // 5) AS INTEGER) AS round_number,
    coalesce(records, 0) AS records_landed
FROM change_batches LEFT JOIN landed USING (batch_id)"""
