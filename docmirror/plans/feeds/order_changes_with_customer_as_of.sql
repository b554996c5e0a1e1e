-- Each order change with its customer as it was at that moment.
WITH images AS (
    SELECT * FROM customer_changes
    QUALIFY row_number() OVER (PARTITION BY customer_id, committed_at ORDER BY change_id DESC) = 1
)
SELECT o.change_id, o.order_id, o.customer_id, o.committed_at,
       CASE WHEN i.change_id IS NOT NULL THEN 'feed' WHEN c.id IS NOT NULL THEN 'table'
            ELSE 'none' END AS origin,
       i.change_id AS customer_change_id, coalesce(i.name, c.name) AS name,
       coalesce(i.email, c.email) AS email,
       CASE origin WHEN 'feed' THEN i.deleted_at IS NOT NULL
                   WHEN 'table' THEN c.deleted_at IS NOT NULL END AS customer_deleted
FROM (SELECT DISTINCT * FROM order_changes) o
ASOF LEFT JOIN images i ON i.customer_id = o.customer_id AND o.committed_at >= i.committed_at
LEFT JOIN shop_customers c ON c.id = o.customer_id
