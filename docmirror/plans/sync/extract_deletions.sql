-- The customers and orders deleted since the mark.
SELECT 'customer' AS entity, id, id AS document_id, deleted_at
FROM shop_customers WHERE deleted_at > '2025-06-16'
UNION ALL
SELECT 'order', id, customer_id, deleted_at
FROM shop_orders WHERE deleted_at > '2025-06-16'
