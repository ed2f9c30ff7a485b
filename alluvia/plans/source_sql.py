"""DuckDB SQL equivalents of the queries in ``plans.source``."""

from alluvia.plans import shared_sql as s

LATEST_ORDERS = f"""
SELECT orderid, seq, customerid, orderdate, status, totalamount, itemcount,
    {s.join_with_commas("productids")} AS productids, shippingaddress, giftwrap
FROM {s.LOGGED_ORDERS}"""

PRICE_LIST = "SELECT productid, price FROM stored_products"

OPEN_ORDERS = f"""
SELECT orderid, customerid, orderdate, status, totalamount
FROM {s.LOGGED_ORDERS} WHERE status IN ('pending', 'processing')"""

UPDATE_CANDIDATES = f"""
SELECT *, CAST(row_number() OVER (PARTITION BY entity ORDER BY entity_key) AS INTEGER) AS row_rank
FROM (SELECT 'orders' AS entity, orderid AS entity_key FROM ({OPEN_ORDERS})
    UNION SELECT 'products', productid FROM bronze_products)
QUALIFY row_rank <= 50"""

ORDERS_BY_CUSTOMER = f"""
SELECT customerid,
    row_number() OVER (PARTITION BY customerid ORDER BY orderdate, orderid) AS order_rank,
    orderid, orderdate, status, totalamount
FROM {s.LOGGED_ORDERS} WHERE customerid <> '' AND orderdate <> ''"""

PRODUCTS_BY_CATEGORY = f"""
SELECT category, productid, name, price, stocklevel, description, sku
FROM {s.LOGGED_PRODUCTS} WHERE category <> ''"""

CUSTOMERS_BY_REGION = (
    "SELECT region, * EXCLUDE (region) FROM source_customers WHERE region <> ''"
)

UPDATED_STATUSES = f"""
WITH requests AS (SELECT DISTINCT * FROM status_updates WHERE new_status IS NOT NULL),
in_time AS (
    SELECT * FROM requests r WHERE NOT EXISTS (
        FROM requests e WHERE e.orderid = r.orderid AND e.update_id < r.update_id
            AND e.new_status NOT IN ('pending', 'processing')))
SELECT o.orderid, customerid, totalamount, o.status AS old_status,
    coalesce(arg_max(new_status, update_id), o.status) AS status,
    count(update_id) AS updates_applied
FROM {s.LOGGED_ORDERS} o
LEFT JOIN in_time r ON r.orderid = o.orderid AND o.status IN ('pending', 'processing')
GROUP BY o.orderid, customerid, totalamount, o.status"""

ADJUSTED_STOCK = f"""
WITH requests AS (
    SELECT productid, list(CAST(stock_change AS BIGINT) ORDER BY update_id) AS changes
    FROM (SELECT DISTINCT * FROM product_updates WHERE stock_change IS NOT NULL) GROUP BY ALL)
SELECT productid, CAST({s.stock_units()} AS BIGINT) AS old_stock,
    list_reduce([old_stock] || coalesce(changes, []),
        lambda stock, change: greatest(stock + change, 0)) AS new_stock,
    coalesce(len(changes), 0) AS updates_applied
FROM {s.CURRENT_PRODUCTS} LEFT JOIN requests USING (productid)"""

# Prices are in cents and factors in ten-thousandths, so the calculation uses integer arithmetic.
REPRICED_PRODUCTS = f"""
WITH requests AS (
    SELECT productid,
        list(CAST((1 + price_fraction) * 10000 AS HUGEINT) ORDER BY update_id) AS factors
    FROM (SELECT DISTINCT * FROM product_updates WHERE price_fraction IS NOT NULL) GROUP BY ALL)
SELECT productid, price AS old_price,
    list_reduce([CAST(CAST(price AS DECIMAL(26, 2)) * 100 AS HUGEINT)] || coalesce(factors, []),
        lambda cents, factor: sign(cents * factor) * ((abs(cents * factor) + 5000) // 10000)
    ) / 100 AS new_price,
    if(price IS NULL, 0, coalesce(len(factors), 0)) AS updates_applied
FROM {s.CURRENT_PRODUCTS} LEFT JOIN requests USING (productid)"""
