"""DuckDB SQL equivalents of the queries in ``plans.baskets``."""

from alluvia.plans import shared_sql as s

_ITEMS = (
    f"(SELECT orderid, unnest(list_distinct(productids)) AS id FROM {s.LOGGED_ORDERS})"
)

BASKET_TOTALS = f"""
WITH orders AS {s.LOGGED_ORDERS},
entries AS (SELECT orderid, unnest(productids) AS id FROM orders)
SELECT orderid, count(id) AS item_count, count(id) FILTER (price IS NULL) AS unpriced_items,
    {s.total("price")} AS basket_total,
    coalesce(string_agg(id, ',' ORDER BY id), '') AS product_list
FROM orders LEFT JOIN entries USING (orderid) LEFT JOIN {s.CURRENT_PRODUCTS} p ON p.productid = id
GROUP BY orderid"""

PRICE_AUDIT = f"""
WITH orders AS {s.with_order_dates(s.LOGGED_ORDERS)},
entries AS (
    SELECT orderid, ordered_at, unnest(productids) AS id,
        generate_subscripts(productids, 1) AS place FROM orders
), priced AS (
    SELECT orderid, id, price FROM entries LEFT JOIN {s.PRODUCT_VERSIONS} p
        ON p.productid = id AND coalesce(p.landed_at, '-infinity') <= ordered_at
    QUALIFY row_number() OVER (PARTITION BY orderid, place ORDER BY p.seq DESC NULLS LAST) = 1)
SELECT orderid, coalesce(any_value(totalamount), 0) AS totalamount,
    CASE WHEN count(id) = count(price) THEN {s.total("price")} END AS expected_total,
    CASE WHEN expected_total IS NULL THEN 'unpriced'
        WHEN {s.to_money("expected_total")} = {s.to_money("any_value(totalamount)")} THEN 'match'
        ELSE 'mismatch' END AS verdict
FROM orders LEFT JOIN priced USING (orderid) GROUP BY orderid"""

PAIRS_BOUGHT_TOGETHER = f"""
WITH items AS (SELECT *, count(*) OVER (PARTITION BY id) AS orders FROM {_ITEMS})
SELECT a.id AS product_a, b.id AS product_b, count(*) AS pair_orders,
    a.orders AS orders_a, b.orders AS orders_b,
    count(*) * (SELECT count(DISTINCT orderid) FROM items) / (a.orders * b.orders) AS lift
FROM items a JOIN items b ON a.orderid = b.orderid AND a.id < b.id
GROUP BY a.id, b.id, a.orders, b.orders HAVING count(*) >= 3"""

BUNDLES = f"""
WITH RECURSIVE items AS {_ITEMS},
grown AS (
    SELECT orderid, [id] AS ids FROM items
    UNION ALL
    SELECT orderid, ids || [id] FROM grown JOIN items USING (orderid)
    WHERE id > ids[-1] AND len(ids) < 5 QUALIFY count(*) OVER (PARTITION BY ids, id) >= 3)
SELECT array_to_string(ids, ',') AS product_set, CAST(len(ids) AS INTEGER) AS set_size,
    count(*) AS order_count
FROM grown WHERE len(ids) >= 3 GROUP BY ids"""

PRODUCT_CENTRALITY = f"""
WITH RECURSIVE items AS {_ITEMS},
links AS (
    SELECT a.id AS source, b.id AS target,
        count(*) / sum(count(*)) OVER (PARTITION BY a.id) AS part
    FROM items a JOIN items b ON a.orderid = b.orderid AND a.id <> b.id GROUP BY a.id, b.id
), nodes AS (
    SELECT source AS productid, count(*) AS neighbours, count(*) OVER () AS n
    FROM links GROUP BY source
), scores AS (
    SELECT 0 AS step, productid, n, 1 / n AS score FROM nodes
    UNION ALL
    SELECT step + 1, target, n, 0.15e0 / n + 0.85e0 * sum(score * part)
    FROM scores JOIN links ON source = productid WHERE step < 20 GROUP BY step, target, n)
SELECT productid, neighbours, score FROM scores JOIN nodes USING (productid) WHERE step = 20"""
