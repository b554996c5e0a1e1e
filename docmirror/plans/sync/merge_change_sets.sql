-- One change document per customer, and which scan found each of its orders.
WITH changed AS (
    SELECT id FROM shop_customers
    WHERE greatest(created_at, updated_at) > '2025-06-16' OR deleted_at IS NOT NULL
), scans AS (
    SELECT *, 'customer_scan' AS scan FROM shop_orders
    WHERE customer_id IN (SELECT id FROM changed)
      AND (updated_at > '2025-06-16' OR deleted_at IS NOT NULL)
    UNION ALL
    SELECT *, 'order_scan' FROM shop_orders o
    WHERE greatest(updated_at, deleted_at) > '2025-06-16' AND NOT EXISTS (
        SELECT 1 FROM shop_customers c
        WHERE c.id = o.customer_id AND greatest(c.updated_at, c.deleted_at) > '2025-06-16')
), found AS (
    SELECT id, customer_id, status, if(count(*) = 2, 'both', min(scan)) AS found_by
    FROM scans GROUP BY ALL
)
SELECT c.id AS customer_id, c.email, changed.id IS NULL AS looked_up,
       o.id AS order_id, o.status, o.found_by
FROM shop_customers c
LEFT JOIN changed ON changed.id = c.id
LEFT JOIN found o ON o.customer_id = c.id
WHERE changed.id IS NOT NULL OR o.id IS NOT NULL
