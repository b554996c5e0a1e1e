-- Every customer after the queued deletes.
WITH deletes AS (
    SELECT customer_id AS id, max(executed_at) AS last_at, count(DISTINCT statement_id) AS deletes
    FROM shop_statements WHERE table_name = 'customers' AND verb = 'delete'
    GROUP BY customer_id
)
SELECT id, coalesce(last_at, c.updated_at) AS updated_at,
       coalesce(last_at, c.deleted_at) AS deleted_at, coalesce(d.deletes, 0) AS deletes,
       c.deleted_at IS NOT NULL AS was_deleted,
       (SELECT count(*) FROM shop_orders o WHERE o.customer_id = c.id AND o.deleted_at IS NULL)
           AS live_orders
FROM shop_customers c LEFT JOIN deletes d USING (id)
