-- The pairs of document and order that are wrong.
WITH stored AS (
    SELECT _id AS customer_id, coalesce(e.order_id, e.id) AS order_id, count(*) AS copies,
           first(e.status) AS stored_status
    FROM (SELECT _id, unnest(orders) AS e FROM customer_docs)
    WHERE coalesce(e.order_id, e.id) IS NOT NULL
    GROUP BY ALL
), expected AS (
    SELECT customer_id, id AS order_id FROM shop_orders
    WHERE deleted_at IS NULL AND customer_id IN (SELECT id FROM shop_customers)
), pairs AS (
    SELECT * FROM stored FULL JOIN expected USING (customer_id, order_id)
)
SELECT p.customer_id, p.order_id,
       CASE WHEN p.copies IS NULL THEN 'lost'
            WHEN o.id IS NULL THEN 'unknown'
            WHEN o.customer_id IS DISTINCT FROM p.customer_id THEN 'misplaced'
            WHEN o.deleted_at IS NOT NULL THEN 'deleted'
            WHEN p.copies > 1 THEN 'duplicate'
            WHEN o.status IS DISTINCT FROM stored_status THEN 'stale' END AS verdict,
       coalesce(p.copies, 0) AS copies,
       coalesce(greatest(o.updated_at, o.deleted_at) > '2025-06-16', false) AS pending
FROM pairs p LEFT JOIN shop_orders o ON o.id = p.order_id
WHERE verdict IS NOT NULL
