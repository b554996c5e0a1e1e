-- The documents that a run rebuilds once the queued deletes have reached the source.
WITH deletes AS (
    SELECT table_name, if(table_name = 'orders', order_id, customer_id) AS row_id,
           max(executed_at) AS last_at
    FROM shop_statements WHERE verb = 'delete' GROUP BY ALL
), customers_now AS (
    SELECT id, created_at, coalesce(last_at, c.updated_at) AS updated_at,
           coalesce(last_at, c.deleted_at) AS deleted_at
    FROM shop_customers c LEFT JOIN deletes ON table_name = 'customers' AND row_id = id
), orders_now AS (
    SELECT id, customer_id, coalesce(last_at, o.updated_at) AS updated_at,
           coalesce(last_at, o.deleted_at) AS deleted_at
    FROM shop_orders o LEFT JOIN deletes ON table_name = 'orders' AND row_id = id
), live AS (
    SELECT customer_id, id FROM orders_now WHERE deleted_at IS NULL
), dropped AS (
    SELECT _id, coalesce(e.order_id, e.id) FROM (SELECT _id, unnest(orders) AS e FROM customer_docs)
    WHERE coalesce(e.order_id, e.id) IS NOT NULL
    EXCEPT
    SELECT * FROM live
)
SELECT id AS customer_id, deleted_at, id NOT IN (SELECT _id FROM customer_docs) AS created,
       (SELECT count(*) FROM live WHERE live.customer_id = c.id) AS order_count,
       (SELECT count(*) FROM dropped WHERE _id = c.id) AS dropped_orders
FROM customers_now c
WHERE greatest(created_at, updated_at) > '2025-06-16' OR deleted_at IS NOT NULL OR id IN (
    SELECT customer_id FROM orders_now WHERE greatest(updated_at, deleted_at) > '2025-06-16')
