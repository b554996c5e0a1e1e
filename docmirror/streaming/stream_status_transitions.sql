-- How often orders went from one status to another.
WITH states AS (
    SELECT *, row_number() OVER history AS seq, lag(status) OVER history AS previous
    FROM (SELECT order_id, committed_at, change_id, status FROM order_changes
          UNION SELECT id, NULL, NULL, status FROM shop_orders)
    WINDOW history AS (PARTITION BY order_id ORDER BY committed_at NULLS FIRST, change_id)
)
SELECT previous AS from_status, status AS to_status, count(*) AS transitions,
       count(DISTINCT order_id) AS orders, max(committed_at) AS last_at
FROM states WHERE seq > 1 AND status IS DISTINCT FROM previous
GROUP BY ALL
