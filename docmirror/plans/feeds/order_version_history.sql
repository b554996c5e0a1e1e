-- The versions of each order, with their validity periods.
WITH images AS (
    SELECT *, row_number() OVER history AS seq, count(*) OVER (PARTITION BY order_id) AS total,
           seq = 1 OR customer_id IS DISTINCT FROM lag(customer_id) OVER history
           OR status IS DISTINCT FROM lag(status) OVER history
           OR is_deleted != lag(is_deleted) OVER history AS opens
    FROM (SELECT DISTINCT *, deleted_at IS NOT NULL AS is_deleted FROM order_changes)
    WINDOW history AS (PARTITION BY order_id ORDER BY committed_at, change_id)
)
SELECT order_id, row_number() OVER versions AS version, change_id, customer_id, status, is_deleted,
       committed_at AS valid_from, lead(committed_at) OVER versions AS valid_to,
       coalesce(lead(seq) OVER versions, total + 1) - seq AS images
FROM images WHERE opens
WINDOW versions AS (PARTITION BY order_id ORDER BY seq)
