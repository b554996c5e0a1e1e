-- The customers changed since the mark, with the orders that go along.
WITH attached AS (
    SELECT *, (SELECT count(*) FROM shop_order_products l JOIN shop_products p ON p.id = product_id
               WHERE l.order_id = o.id) AS order_lines
    FROM shop_orders o WHERE updated_at > '2025-06-16' OR deleted_at IS NOT NULL
)
SELECT c.id AS customer_id, c.name, c.email,
       greatest(c.created_at, c.updated_at, c.deleted_at) <= '2025-06-16' AS only_old_deletion,
       o.id AS order_id, o.status AS order_status, o.updated_at AS order_updated_at,
       o.deleted_at AS order_deleted_at, o.order_lines
FROM shop_customers c LEFT JOIN attached o ON o.customer_id = c.id
WHERE greatest(c.created_at, c.updated_at) > '2025-06-16' OR c.deleted_at IS NOT NULL
