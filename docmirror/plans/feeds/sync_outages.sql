-- The gaps of more than twelve and a half minutes between good runs, or since the last one.
WITH ends AS (
    SELECT min(run_id) AS ending_run_id, started_at AS closes
    FROM sync_runs WHERE outcome = 'ok' GROUP BY started_at
    UNION ALL SELECT NULL, TIMESTAMP '9999-12-31'
), gaps AS (
    SELECT *, coalesce(lag(closes) OVER (ORDER BY closes), '2025-06-16') AS last_good_at,
           if(ending_run_id IS NULL, NULL, closes) AS ended_at
    FROM ends
), events AS (
    SELECT 'run' AS kind, run_id AS id, started_at AS moment, NULL AS customer_id
    FROM sync_runs WHERE outcome IS DISTINCT FROM 'ok'
    UNION SELECT 'customer', change_id, committed_at, customer_id FROM customer_changes
    UNION SELECT 'order', change_id, committed_at, customer_id FROM order_changes
), waiting AS (
    SELECT closes, kind, moment, customer_id FROM events ASOF JOIN gaps ON moment <= closes
)
SELECT ending_run_id, last_good_at, ended_at,
       epoch_us(coalesce(ended_at, max(moment))) - epoch_us(last_good_at) AS gap_micros,
       count(*) FILTER (kind = 'run') AS bad_runs,
       if(last_good_at >= '2025-06-30 12:00', count(*) FILTER (kind != 'run'), NULL)
           AS waiting_changes,
       if(last_good_at >= '2025-06-30 12:00', count(DISTINCT customer_id), NULL) AS stale_documents
FROM gaps LEFT JOIN waiting USING (closes)
GROUP BY ending_run_id, last_good_at, ended_at
HAVING gap_micros > 750000000
