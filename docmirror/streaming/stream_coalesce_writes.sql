-- Each customer's bursts of changes that are at most five minutes apart.
WITH changes AS (
    SELECT 'customers' AS feed, change_id, committed_at, customer_id, NULL AS order_id
    FROM customer_changes
    UNION
    SELECT 'orders', change_id, committed_at, customer_id, order_id
    FROM order_changes WHERE customer_id IS NOT NULL
), spaced AS (
    SELECT *, committed_at - INTERVAL 5 MINUTES
              > lag(committed_at) OVER (PARTITION BY customer_id ORDER BY committed_at) AS after_gap
    FROM changes
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY customer_id ORDER BY committed_at)
              AS burst
    FROM spaced
)
SELECT customer_id, min(committed_at) AS first_at, max(committed_at) AS last_at,
       count(*) FILTER (feed = 'customers') AS customer_images,
       count(*) FILTER (feed = 'orders') AS order_images, count(DISTINCT order_id) AS orders
FROM numbered GROUP BY customer_id, burst
