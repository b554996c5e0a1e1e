-- The collection that a first run from midnight creates, one row per order and line.
WITH customers AS (
    SELECT *, coalesce(greatest(created_at, updated_at) > '2025-06-30', false)
              OR deleted_at IS NOT NULL AS changed
    FROM shop_customers
), sent AS (
    SELECT * FROM customers
    WHERE changed OR id IN (
        SELECT customer_id FROM shop_orders WHERE greatest(updated_at, deleted_at) > '2025-06-30')
), carried AS (
    SELECT o.* FROM shop_orders o JOIN sent c ON c.id = o.customer_id
    WHERE (o.updated_at > '2025-06-30' OR (c.changed AND o.deleted_at IS NOT NULL))
      AND (o.deleted_at IS NULL OR o.deleted_at <= '2025-06-30')
), lines AS (
    SELECT * FROM shop_order_products WHERE product_id IN (SELECT id FROM shop_products)
)
SELECT c.id AS customer_id, c.email,
       replace(strftime(if(c.deleted_at > '2025-06-30', '2025-06-30 12:00', c.deleted_at),
                        '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS deleted_at,
       o.id AS order_id, o.status, l.product_id, l.quantity, l.price_at_time
FROM sent c
LEFT JOIN carried o ON o.customer_id = c.id
LEFT JOIN lines l ON l.order_id = o.id
