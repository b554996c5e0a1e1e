-- The size of each document a week after the shop tables were read.
WITH customers_then AS (
    SELECT * FROM (
        SELECT customer_id AS id, * FROM customer_changes WHERE committed_at <= '2025-07-07 12:00'
        UNION ALL BY NAME SELECT * FROM shop_customers)
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY committed_at DESC NULLS LAST, change_id DESC) = 1
), orders_then AS (
    SELECT * FROM (
        SELECT order_id AS id, * FROM order_changes WHERE committed_at <= '2025-07-07 12:00'
        UNION ALL BY NAME SELECT * FROM shop_orders)
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY committed_at DESC NULLS LAST, change_id DESC) = 1
), lines AS (
    SELECT * FROM shop_order_products WHERE product_id IN (SELECT id FROM shop_products)
)
SELECT c.id AS customer_id, c.name, c.email, c.deleted_at IS NOT NULL AS is_deleted,
       count(DISTINCT o.id) AS order_count, count(l.product_id) AS line_count
FROM customers_then c
LEFT JOIN orders_then o ON o.customer_id = c.id AND o.deleted_at IS NULL
LEFT JOIN lines l ON l.order_id = o.id
GROUP BY ALL
