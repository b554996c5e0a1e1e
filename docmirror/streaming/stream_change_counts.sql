-- The changes of each feed in each window of five minutes.
SELECT feed, time_bucket(INTERVAL 5 MINUTES, committed_at) AS window_start, count(*) AS changes,
       count(deleted_at) AS deletions, count(DISTINCT row_id) AS changed_rows,
       max(epoch_us(committed_at) - epoch_us(updated_at)) AS max_lag_micros
FROM (SELECT 'customers' AS feed, customer_id AS row_id, * FROM customer_changes
      UNION BY NAME
      SELECT 'orders' AS feed, order_id AS row_id, * FROM order_changes)
GROUP BY ALL
