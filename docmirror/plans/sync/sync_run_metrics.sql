-- The sizes of a run's change sets, and the outcome of its operations.
WITH changed AS (
    SELECT id FROM shop_customers
    WHERE greatest(created_at, updated_at) > '2025-06-16' OR deleted_at IS NOT NULL
), lone AS (
    SELECT * FROM shop_orders o
    WHERE greatest(updated_at, deleted_at) > '2025-06-16' AND NOT EXISTS (
        SELECT 1 FROM shop_customers c
        WHERE c.id = o.customer_id AND greatest(c.updated_at, c.deleted_at) > '2025-06-16')
), upserts AS (
    SELECT id, id IN (SELECT _id FROM customer_docs) AS stored FROM shop_customers
    WHERE id IN (SELECT id FROM changed UNION SELECT customer_id FROM lone)
), held AS (
    SELECT _id, coalesce(e.order_id, e.id) AS order_id
    FROM (SELECT _id, unnest(orders) AS e FROM customer_docs)
), operations AS (
    SELECT 'upsert' AS op, stored AS matched, stored AS modified FROM upserts
    UNION ALL
    SELECT 'mark', true, true FROM shop_customers WHERE deleted_at > '2025-06-16'
    UNION ALL
    SELECT 'pull', customer_id IN (SELECT _id FROM customer_docs UNION SELECT id FROM upserts),
           customer_id IN (SELECT id FROM shop_customers)
           OR EXISTS (SELECT 1 FROM held WHERE _id = o.customer_id AND order_id = o.id)
    FROM shop_orders o WHERE deleted_at > '2025-06-16'
)
SELECT (SELECT count(*) FROM changed) AS changed_customers,
       (SELECT count(*) FROM lone) AS lone_orders,
       count(*) FILTER (op = 'mark') AS deleted_customers,
       count(*) FILTER (op = 'pull') AS deleted_orders,
       count(*) AS operations,
       count(*) FILTER (op = 'upsert' AND NOT matched) AS upserted,
       count(*) FILTER (matched) AS matched,
       count(*) FILTER (modified) AS modified
FROM operations
