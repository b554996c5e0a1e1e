-- The collection after one run in replace mode, one row per order element.
WITH customers AS (
    SELECT *, coalesce(greatest(created_at, updated_at) > '2025-06-16', false)
              OR deleted_at IS NOT NULL AS changed
    FROM shop_customers
), sent AS (
    SELECT * FROM customers
    WHERE changed OR id IN (
        SELECT customer_id FROM shop_orders WHERE greatest(updated_at, deleted_at) > '2025-06-16')
), unsent AS (
    SELECT * FROM customer_docs WHERE _id NOT IN (SELECT id FROM sent)
), heads AS (
    SELECT c.id AS customer_id, c.name, c.email,
           replace(strftime(if(c.deleted_at > '2025-06-16', '2025-06-30 12:00', c.deleted_at),
                            '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS deleted_at,
           '2025-06-30T12:00:00' AS synced_at, d.support_note
    FROM sent c LEFT JOIN customer_docs d ON d._id = c.id
    UNION ALL
    SELECT _id, name, email, deleted_at, synced_at, support_note FROM unsent
), elements AS (
    SELECT o.customer_id, o.id AS order_id, o.status AS order_status,
           (SELECT count(*) FROM shop_order_products l JOIN shop_products p ON p.id = l.product_id
            WHERE l.order_id = o.id) AS order_lines
    FROM shop_orders o JOIN sent c ON c.id = o.customer_id
    WHERE greatest(o.updated_at, o.deleted_at) > '2025-06-16'
       OR (c.changed AND o.deleted_at IS NOT NULL)
    UNION ALL
    SELECT _id, coalesce(e.order_id, e.id), e.status, coalesce(len(e.products), 0)
    FROM (SELECT _id, unnest(orders) AS e FROM unsent)
    WHERE e IS NOT NULL
), remaining AS (
    SELECT * FROM elements e
    WHERE NOT EXISTS (
        SELECT 1 FROM shop_orders o
        WHERE o.id = e.order_id AND o.customer_id = e.customer_id AND o.deleted_at > '2025-06-16')
)
SELECT * FROM heads LEFT JOIN remaining USING (customer_id)
