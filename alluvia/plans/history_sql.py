"""DuckDB SQL equivalents of the queries in ``plans.history``."""

from alluvia.plans import shared_sql as s


def _state_by_day(versions: str, key: str, date_spine: str = s.LOG_DAYS) -> str:
    """Build SQL for the latest ingested version of each key as of each day."""
    visible_versions = f"""(SELECT * FROM {date_spine} JOIN {versions}
        ON coalesce(CAST(landed_at AS DATE), DATE '-infinity') <= day)"""
    return s.latest(visible_versions, f"day, {key}")


_MONTH_ENDS = f"(SELECT * FROM {s.LOG_DAYS} WHERE day = last_day(day))"

ORDER_SNAPSHOTS = f"""
SELECT day AS snapshot_date, orderid, seq, customerid, orderdate, status, totalamount
FROM {_state_by_day("bronze_orders", "orderid", _MONTH_ENDS)}"""

CUSTOMER_VERSIONS = """
WITH starts AS (
    SELECT * FROM (SELECT DISTINCT * FROM bronze_customers)
    WINDOW own AS (PARTITION BY customerid ORDER BY seq)
    QUALIFY lag(seq) OVER own IS NULL OR name IS DISTINCT FROM lag(name) OVER own
        OR region IS DISTINCT FROM lag(region) OVER own)
SELECT customerid, CAST(row_number() OVER history AS INTEGER) AS version_number, name, region,
    seq AS from_seq, lead(seq) OVER history AS to_seq,
    landed_at AS valid_from, lead(landed_at) OVER history AS valid_to,
    lead(seq) OVER history IS NULL AS is_current
FROM starts WINDOW history AS (PARTITION BY customerid ORDER BY seq)"""

PRICE_CHANGES = """
SELECT productid, seq, landed_at AS changed_at,
    lag(price) OVER (PARTITION BY productid ORDER BY seq) AS old_price,
    price AS new_price, price / nullif(old_price, 0) AS price_ratio
FROM (SELECT DISTINCT * FROM bronze_products WHERE price IS NOT NULL)
QUALIFY old_price IS DISTINCT FROM price"""

STOCKOUT_EPISODES = """
WITH levels AS (
    SELECT *, row_number() OVER (PARTITION BY productid ORDER BY seq) AS place,
        row_number() OVER (PARTITION BY productid, stocklevel < 1 ORDER BY seq) AS place_in_kind
    FROM (SELECT DISTINCT * FROM bronze_products WHERE stocklevel IS NOT NULL)
), episodes AS (
    SELECT productid, min(seq) AS start_seq, arg_min(landed_at, seq) AS started_at,
        count(*) AS change_count, max(place) AS last_place
    FROM levels WHERE stocklevel < 1 GROUP BY productid, place - place_in_kind)
SELECT e.productid, start_seq, started_at, l.landed_at AS ended_at, change_count,
    l.stocklevel AS restocked_to
FROM episodes e LEFT JOIN levels l ON l.productid = e.productid AND l.place = e.last_place + 1"""

KEY_METRICS_BY_DAY = f"""
SELECT day AS metric_date, count(*) FILTER (order_date = day) AS orders_today,
    {s.total("totalamount", "order_date = day")} AS revenue_today,
    {s.total("totalamount", "order_date >= day - 7")} AS revenue_7d,
    {s.total("totalamount", "order_date >= day - 30")} AS revenue_30d,
    {s.total("totalamount", "order_date >= day - 90")} AS revenue_90d
FROM {s.LOG_DAYS} LEFT JOIN {s.with_order_dates(_state_by_day(s.ORDER_VERSIONS, "orderid"))} USING (day)
GROUP BY day"""

BACKLOG_BY_DAY = f"""
SELECT day AS backlog_date, status, count(orderid) AS order_count,
    {s.total("totalamount")} AS total_amount
FROM (SELECT day, unnest(['pending', 'processing']) AS status FROM {s.LOG_DAYS})
LEFT JOIN {_state_by_day("bronze_orders", "orderid")} USING (day, status)
GROUP BY day, status"""

INVENTORY_BY_DAY = f"""
WITH states AS (
    SELECT day, {s.stock_units()} AS stock, {s.stock_status("stock")} AS stock_status, price
    FROM {_state_by_day(s.PRODUCT_VERSIONS, "productid")})
SELECT day AS stock_date, stock_status, count(stock) AS product_count,
    CAST(coalesce(sum(stock), 0) AS BIGINT) AS units,
    CAST(coalesce(sum(stock * {s.to_money("price")}), 0) AS DOUBLE) AS stock_value
FROM (SELECT day, unnest(['Critical', 'Low', 'Good']) AS stock_status FROM {s.LOG_DAYS})
LEFT JOIN states USING (day, stock_status)
GROUP BY day, stock_status"""

STATUS_TRANSITIONS = """
WITH entries AS (
    SELECT * FROM (SELECT DISTINCT * FROM bronze_orders WHERE status IS NOT NULL)
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY orderid ORDER BY seq)
), moves AS (
    SELECT orderid, lag(status) OVER own AS from_status, status AS to_status,
        epoch_us(landed_at) - epoch_us(lag(landed_at) OVER own) AS micros
    FROM entries WINDOW own AS (PARTITION BY orderid ORDER BY seq))
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT orderid) AS order_count,
    avg(greatest(micros, 0)) / 3600e6 AS mean_hours
FROM moves WHERE from_status IS NOT NULL GROUP BY ALL"""

FULFILMENT_TIMES = f"""
WITH reached AS (
    SELECT orderid, status AS stage, min(landed_at) AS reached_at FROM bronze_orders
    WHERE status IN ('shipped', 'delivered')
        AND orderid IN (SELECT orderid FROM bronze_orders WHERE event_name = 'INSERT')
    GROUP BY ALL
), durations AS (
    SELECT order_month, region, stage,
        list_sort(list((epoch_us(reached_at) - epoch_us(ordered_at)) / 3600e6)) AS hours
    FROM {s.REGIONAL_ORDERS} JOIN reached USING (orderid)
    WHERE reached_at >= ordered_at GROUP BY ALL)
SELECT order_month, region, stage, len(hours) AS order_count,
    hours[(len(hours) + 1) // 2] AS median_hours, hours[(9 * len(hours) + 9) // 10] AS p90_hours
FROM durations"""
