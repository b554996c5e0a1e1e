-- The documents that a run rebuilds when it also visits those that hold a changed order.
WITH touched AS (
    SELECT id, customer_id FROM shop_orders WHERE greatest(updated_at, deleted_at) > '2025-06-16'
), affected AS (
    SELECT id FROM shop_customers
    WHERE greatest(created_at, updated_at) > '2025-06-16' OR deleted_at IS NOT NULL
       OR id IN (SELECT customer_id FROM touched)
), holders AS (
    SELECT _id FROM (SELECT _id, unnest(orders) AS e FROM customer_docs)
    WHERE coalesce(e.order_id, e.id) IN (SELECT id FROM touched)
), lines AS (
    SELECT * FROM shop_order_products WHERE product_id IN (SELECT id FROM shop_products)
)
SELECT c.id AS customer_id, c.id NOT IN (SELECT id FROM affected) AS only_by_moves,
       c.id NOT IN (SELECT _id FROM customer_docs) AS created,
       count(DISTINCT o.id) AS order_count, count(l.product_id) AS line_count
FROM shop_customers c
LEFT JOIN shop_orders o ON o.customer_id = c.id AND o.deleted_at IS NULL
LEFT JOIN lines l ON l.order_id = o.id
WHERE c.id IN (SELECT id FROM affected UNION SELECT _id FROM holders)
GROUP BY c.id
