-- The upserts, deletion marks and order removals of one run.
WITH customers AS (
    SELECT c.id, c.deleted_at,
           greatest(c.created_at, c.updated_at) > '2025-06-16'
           OR c.deleted_at IS NOT NULL AS changed,
           count(*) FILTER (o.updated_at > '2025-06-16' OR o.deleted_at IS NOT NULL) AS attached,
           count(*) FILTER (greatest(o.updated_at, o.deleted_at) > '2025-06-16') AS touched
    FROM shop_customers c LEFT JOIN shop_orders o ON o.customer_id = c.id
    GROUP BY ALL
)
SELECT 'upsert' AS op, 1 AS op_rank, id AS customer_id, NULL::bigint AS order_id,
       if(changed, attached, touched) AS order_count, deleted_at
FROM customers WHERE changed OR touched > 0
UNION ALL
SELECT 'mark_deleted', 2, id, NULL, NULL, TIMESTAMP '2025-06-30 12:00'
FROM shop_customers WHERE deleted_at > '2025-06-16'
UNION ALL
SELECT 'pull_order', 3, customer_id, id, NULL, NULL
FROM shop_orders WHERE deleted_at > '2025-06-16'
