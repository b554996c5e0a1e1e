-- The orders and documents that embed each changed product.
WITH affected AS (
    SELECT id FROM shop_customers
    WHERE greatest(created_at, updated_at) > '2025-06-16' OR deleted_at IS NOT NULL OR id IN (
        SELECT customer_id FROM shop_orders WHERE greatest(updated_at, deleted_at) > '2025-06-16')
), sales AS (
    SELECT product_id, order_id, customer_id, customer_id NOT IN (SELECT id FROM affected) AS missed
    FROM shop_order_products JOIN shop_orders ON id = order_id
    WHERE deleted_at IS NULL AND customer_id IN (SELECT id FROM shop_customers)
)
SELECT p.id AS product_id, p.deleted_at IS NOT NULL AS is_deleted, count(order_id) AS orders,
       count(DISTINCT customer_id) AS documents,
       count(DISTINCT customer_id) FILTER (missed) AS missed_documents
FROM shop_products p LEFT JOIN sales ON sales.product_id = p.id
WHERE greatest(p.created_at, p.updated_at, p.deleted_at) > '2025-06-16'
GROUP BY p.id, p.deleted_at
