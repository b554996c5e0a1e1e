-- The documents once both feeds are merged, one row per document and order.
WITH customers_now AS (
    SELECT * FROM (SELECT customer_id AS id, * FROM customer_changes
                   UNION ALL BY NAME SELECT * FROM shop_customers)
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY committed_at DESC NULLS LAST, change_id DESC) = 1
), orders_now AS (
    SELECT * FROM (SELECT order_id AS id, * FROM order_changes
                   UNION ALL BY NAME SELECT * FROM shop_orders)
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY committed_at DESC NULLS LAST, change_id DESC) = 1
), lines AS (
    SELECT * FROM shop_order_products WHERE product_id IN (SELECT id FROM shop_products)
), held AS (
    SELECT o.id, o.customer_id, o.status, count(l.product_id) AS order_lines,
           coalesce(sum(quantity * price_at_time::decimal(24, 2)), 0) AS order_value
    FROM orders_now o LEFT JOIN lines l ON l.order_id = o.id
    WHERE o.deleted_at IS NULL
    GROUP BY ALL
)
SELECT c.id AS customer_id, c.name, c.email, c.deleted_at IS NOT NULL AS is_deleted,
       o.id AS order_id, o.status AS order_status, order_lines, order_value
FROM customers_now c LEFT JOIN held o ON o.customer_id = c.id
