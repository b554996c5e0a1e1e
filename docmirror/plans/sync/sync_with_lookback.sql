-- The documents that a run rebuilds when it starts ten minutes before the mark.
WITH customers AS (
    SELECT id, deleted_at IS NOT NULL AS deleted,
           greatest(created_at, updated_at, (
               SELECT max(greatest(o.updated_at, o.deleted_at)) FROM shop_orders o
               WHERE o.customer_id = c.id)) AS changed_at
    FROM shop_customers c
), lines AS (
    SELECT * FROM shop_order_products WHERE product_id IN (SELECT id FROM shop_products)
)
SELECT c.id AS customer_id,
       NOT (deleted OR changed_at > '2025-06-16') AS only_by_lookback,
       c.id NOT IN (SELECT _id FROM customer_docs) AS created,
       count(DISTINCT o.id) AS order_count, count(l.product_id) AS line_count
FROM customers c
LEFT JOIN shop_orders o ON o.customer_id = c.id AND o.deleted_at IS NULL
LEFT JOIN lines l ON l.order_id = o.id
WHERE deleted OR changed_at > '2025-06-15 23:50'
GROUP BY c.id, deleted, changed_at
