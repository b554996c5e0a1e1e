-- The latest image of every order in the feed.
SELECT order_id, change_id, committed_at, customer_id, status, created_at, updated_at, deleted_at
FROM order_changes
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY committed_at DESC, change_id DESC) = 1
