-- Every change of both feeds, once.
SELECT DISTINCT feed, change_id, committed_at, committed_at::date AS commit_day, row_id,
       customer_id AS document_id,
       CASE WHEN deleted_at IS NOT NULL THEN 'delete' WHEN created_at = updated_at THEN 'insert'
            ELSE 'update' END AS kind
FROM (SELECT 'customers' AS feed, customer_id AS row_id, * FROM customer_changes
      UNION ALL BY NAME
      SELECT 'orders' AS feed, order_id AS row_id, * FROM order_changes)
