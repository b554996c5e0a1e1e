-- The long-deleted customers, and how many rows go with each.
SELECT c.id AS customer_id, c.deleted_at, count(DISTINCT o.id) AS orders_removed,
       count(DISTINCT o.id) FILTER (o.deleted_at IS NULL) AS live_orders_removed,
       count(l.order_id) AS lines_removed,
       c.id IN (SELECT _id FROM customer_docs) AS document_removed
FROM shop_customers c
LEFT JOIN shop_orders o ON o.customer_id = c.id
LEFT JOIN shop_order_products l ON l.order_id = o.id
WHERE c.deleted_at < '2025-04-01'
GROUP BY c.id, c.deleted_at
