-- The elements of a run's documents in the legacy layout, by shape.
WITH changed AS (
    SELECT id AS customer_id FROM shop_customers
    WHERE greatest(created_at, updated_at) > '2025-06-16' OR deleted_at IS NOT NULL
), counted AS (
    SELECT *, (SELECT count(*) FROM shop_order_products l JOIN shop_products p ON p.id = product_id
               WHERE l.order_id = o.id) AS lines
    FROM shop_orders o
), elements AS (
    SELECT customer_id, 'order_id' AS shape, id AS order_id, status,
           deleted_at IS NOT NULL AS is_deleted, nullif(lines, 0) AS line_count
    FROM counted JOIN changed USING (customer_id)
    WHERE (updated_at > '2025-06-16' AND deleted_at IS NULL) OR deleted_at <= '2025-06-16'
    UNION ALL
    SELECT customer_id, 'id', o.id, status, o.deleted_at IS NOT NULL, lines
    FROM counted o JOIN shop_customers c ON c.id = o.customer_id
    WHERE greatest(o.updated_at, o.deleted_at) > '2025-06-16'
      AND (greatest(c.updated_at, c.deleted_at) > '2025-06-16') IS NOT true
)
SELECT * FROM (SELECT customer_id FROM changed UNION SELECT customer_id FROM elements)
LEFT JOIN elements USING (customer_id)
