-- The documents that a run rebuilds when it also follows changed products.
WITH affected AS (
    SELECT id FROM shop_customers
    WHERE greatest(created_at, updated_at) > '2025-06-16' OR deleted_at IS NOT NULL OR id IN (
        SELECT customer_id FROM shop_orders WHERE greatest(updated_at, deleted_at) > '2025-06-16')
), lines AS (
    SELECT l.*, greatest(p.created_at, p.updated_at, p.deleted_at) > '2025-06-16' AS changed
    FROM shop_order_products l JOIN shop_products p ON p.id = l.product_id
), documents AS (
    SELECT c.id, count(DISTINCT o.id) AS order_count, count(l.product_id) AS line_count,
           bool_or(l.changed) AS holds_changed_product
    FROM shop_customers c
    LEFT JOIN shop_orders o ON o.customer_id = c.id AND o.deleted_at IS NULL
    LEFT JOIN lines l ON l.order_id = o.id
    GROUP BY c.id
)
SELECT id AS customer_id, id NOT IN (SELECT id FROM affected) AS only_by_products,
       id NOT IN (SELECT _id FROM customer_docs) AS created, order_count, line_count
FROM documents
WHERE holds_changed_product OR id IN (SELECT id FROM affected)
