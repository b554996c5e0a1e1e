-- What a reader finds after each of four attempts, of which the first two die.
WITH attempts (attempt, clock, mark_used, mark_saved) AS (
    VALUES (1, '2025-06-30T12:00:00', TIMESTAMP '2025-06-16', TIMESTAMP '2025-06-16'),
           (2, '2025-06-30T12:05:00', TIMESTAMP '2025-06-16', TIMESTAMP '2025-06-16'),
           (3, '2025-06-30T12:10:00', TIMESTAMP '2025-06-16', TIMESTAMP '2025-06-30 12:10'),
           (4, '2025-06-30T12:15:00', TIMESTAMP '2025-06-30 12:10', TIMESTAMP '2025-06-30 12:15')
), writes AS (
    SELECT 0 AS attempt, _id, synced_at, len([e FOR e IN orders IF e IS NOT NULL]) AS elements
    FROM customer_docs
    UNION ALL
    SELECT attempt, c.id, clock, count(o.id) FILTER (o.deleted_at IS NULL)
    FROM attempts, shop_customers c LEFT JOIN shop_orders o ON o.customer_id = c.id
    WHERE attempt > 1
    GROUP BY attempt, c.id, clock
    HAVING bool_or(c.deleted_at IS NOT NULL
                   OR greatest(c.created_at, c.updated_at, o.updated_at, o.deleted_at) > mark_used)
), visible AS (
    SELECT a.attempt, w._id, w.synced_at, w.elements
    FROM attempts a JOIN writes w ON w.attempt <= a.attempt
    QUALIFY row_number() OVER (PARTITION BY a.attempt, w._id ORDER BY w.attempt DESC) = 1
)
SELECT attempt, mark_used, mark_saved, count(_id) AS documents,
       count(*) FILTER (synced_at = clock) AS stamped,
       coalesce(sum(elements), 0)::bigint AS order_elements
FROM attempts LEFT JOIN visible USING (attempt)
GROUP BY ALL
