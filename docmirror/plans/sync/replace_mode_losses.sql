-- The live orders that a run in replace mode drops from documents, and the deleted ones it adds.
WITH customers AS (
    SELECT id, coalesce(greatest(created_at, updated_at) > '2025-06-16', false)
               OR deleted_at IS NOT NULL AS changed
    FROM shop_customers
), sent AS (
    SELECT * FROM customers
    WHERE changed OR id IN (
        SELECT customer_id FROM shop_orders WHERE greatest(updated_at, deleted_at) > '2025-06-16')
), compared AS (
    SELECT o.customer_id, o.deleted_at IS NULL AS live,
           coalesce(list_contains([coalesce(e.order_id, e.id) FOR e IN d.orders], o.id), false)
               AS held_before,
           coalesce((o.updated_at > '2025-06-16' OR (c.changed AND o.deleted_at IS NOT NULL))
                    AND (o.deleted_at IS NULL OR o.deleted_at <= '2025-06-16'), false) AS held_after
    FROM shop_orders o
    JOIN sent c ON c.id = o.customer_id
    LEFT JOIN customer_docs d ON d._id = c.id
)
SELECT customer_id, count(*) FILTER (held_before) AS held_orders,
       count(*) FILTER (live AND held_before AND NOT held_after) AS lost_orders,
       count(*) FILTER (NOT live AND held_after AND NOT held_before) AS resurrected_orders
FROM compared GROUP BY customer_id HAVING lost_orders + resurrected_orders > 0
