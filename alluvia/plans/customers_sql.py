"""DuckDB SQL equivalents of the queries in ``plans.customers``."""

from alluvia.plans import shared_sql as s

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"

ORDERS_ENRICHED_AS_OF = f"""
SELECT o.orderid, o.customerid, ordered_at, coalesce(c.name, '') AS customer_name,
    coalesce(c.region, '') AS customer_region,
    CASE WHEN c.seq IS NOT NULL THEN 'log' WHEN c.customerid IS NOT NULL THEN 'stored'
        ELSE 'none' END AS found_in
FROM {s.with_order_dates(s.LOGGED_ORDERS)} o LEFT JOIN {s.CUSTOMER_VERSIONS} c
    ON c.customerid = o.customerid AND coalesce(c.landed_at, '-infinity') <= ordered_at
QUALIFY row_number() OVER (PARTITION BY o.orderid ORDER BY c.seq DESC NULLS LAST) = 1"""

CUSTOMER_VALUE = f"""
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY total_revenue) - 1) // count(*) OVER () AS INTEGER)
    AS revenue_quintile
FROM (
    SELECT customerid, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
        CAST(DATE '2024-03-31' - max(order_date) AS INTEGER) AS recency_days,
        count(*) AS order_count, {s.total("totalamount")} AS total_revenue
    FROM {s.with_order_dates(s.CURRENT_ORDERS)}
    WHERE customerid <> '' AND order_date <= DATE '2024-03-31' GROUP BY customerid)"""

COHORTS = f"""
WITH members AS (
    SELECT customerid, joined, left(joindate, 7) AS join_month,
        count(*) OVER (PARTITION BY left(joindate, 7)) AS cohort_size
    FROM (SELECT *, {s.try_parse_timestamp("joindate", _DATE_PATTERN)} AS joined FROM source_customers)
    WHERE joined IS NOT NULL)
SELECT join_month, CAST(date_diff('month', joined, ordered_at) AS INTEGER) AS months_since,
    cohort_size, count(DISTINCT customerid) AS active_customers,
    count(DISTINCT customerid) / cohort_size AS active_share,
    {s.total("totalamount")} AS total_revenue
FROM {s.with_order_dates(s.CURRENT_ORDERS)} JOIN members USING (customerid)
WHERE months_since >= 0 GROUP BY 1, 2, 3"""

LINKED_ACCOUNTS = """
WITH RECURSIVE contacts AS (
    SELECT customerid, 'email' AS kind, lower(trim(email, ' ')) AS contact
    FROM source_customers WHERE contact <> ''
    UNION ALL
    SELECT customerid, 'phone', regexp_replace(phone, '[^0-9]', '', 'g') AS digits
    FROM source_customers WHERE length(digits) >= 7 AND trim(digits, '0') <> ''
), reach AS (
    SELECT customerid, customerid AS reached FROM source_customers
    UNION
    SELECT r.customerid, b.customerid FROM reach r JOIN contacts a ON a.customerid = r.reached
    JOIN contacts b ON b.kind = a.kind AND b.contact = a.contact)
SELECT customerid, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL"""
