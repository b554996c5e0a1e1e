-- The changed orders of unchanged customers, with their lines.
SELECT o.id AS order_id, o.customer_id, o.status, o.updated_at, o.deleted_at,
       l.product_id, p.name AS product_name, p.price, l.quantity, l.price_at_time
FROM shop_orders o
LEFT JOIN (shop_order_products l JOIN shop_products p ON p.id = l.product_id) ON l.order_id = o.id
WHERE greatest(o.updated_at, o.deleted_at) > '2025-06-16' AND NOT EXISTS (
    SELECT 1 FROM shop_customers c
    WHERE c.id = o.customer_id AND greatest(c.updated_at, c.deleted_at) > '2025-06-16')
