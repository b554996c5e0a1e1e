-- The order table after all queued inserts, updates and deletes.
WITH statements AS (
    SELECT *, row_number() OVER (ORDER BY executed_at, statement_id) AS seq,
           try_cast(fields AS json) AS members
    FROM (SELECT DISTINCT * FROM shop_statements WHERE table_name = 'orders')
), sound AS (
    SELECT *, verb != 'delete' AND json_exists(members, 'status') AS sets_status,
           members ->> 'status' AS new_status
    FROM statements
    WHERE verb = 'delete' OR (verb IN ('insert', 'update') AND json_type(members) = 'OBJECT'
                              AND coalesce(length(members ->> 'status'), 0) <= 50)
), starts AS (
    SELECT *, 0 AS born FROM shop_orders
    UNION ALL
    SELECT order_id, customer_id, 'pending', executed_at, executed_at, NULL, seq FROM sound
    WHERE verb = 'insert' AND order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM shop_orders)
      AND (customer_id IS NULL OR customer_id IN (SELECT id FROM shop_customers))
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq) = 1
)
SELECT o.id, o.customer_id,
       if(bool_or(sets_status), last(new_status ORDER BY seq) FILTER (sets_status), o.status)
           AS status,
       o.created_at, coalesce(max(executed_at), o.updated_at) AS updated_at,
       coalesce(max(executed_at) FILTER (verb = 'delete'), o.deleted_at) AS deleted_at,
       count(seq) AS applied
FROM starts o
LEFT JOIN sound s ON s.order_id = o.id AND if(verb = 'insert', seq = born, seq > born)
GROUP BY o.id, o.customer_id, o.status, o.created_at, o.updated_at, o.deleted_at
