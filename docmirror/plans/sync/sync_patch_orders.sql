-- All order elements after the changed orders were patched into the stored arrays.
WITH changed AS (
    SELECT * FROM shop_orders WHERE greatest(updated_at, deleted_at) > '2025-06-16'
)
SELECT _id AS customer_id, coalesce(e.order_id, e.id) AS order_id, e.status,
       coalesce(len(e.products), 0) AS line_count, 'stored' AS origin
FROM (SELECT _id, unnest(orders) AS e FROM customer_docs)
WHERE e IS NOT NULL AND NOT EXISTS (SELECT 1 FROM changed c WHERE c.id = coalesce(e.order_id, e.id))
UNION ALL
SELECT customer_id, id, status,
       (SELECT count(*) FROM shop_order_products l JOIN shop_products p ON p.id = l.product_id
        WHERE l.order_id = o.id),
       'source'
FROM changed o
WHERE deleted_at IS NULL AND customer_id IN (SELECT id FROM shop_customers)
