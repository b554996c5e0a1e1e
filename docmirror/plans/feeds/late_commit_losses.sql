-- The order changes whose stamp was behind the mark of the first run that could see them.
WITH good_runs AS (
    SELECT started_at, min(run_id) AS run_id,
           coalesce(lag(started_at) OVER (ORDER BY started_at), '2025-06-16') AS mark
    FROM sync_runs WHERE outcome = 'ok' GROUP BY started_at
), seen AS (
    SELECT change_id, order_id, run_id, mark,
           epoch_us(mark) - epoch_us(greatest(updated_at, deleted_at)) AS behind_micros,
           row_number() OVER (ORDER BY committed_at, change_id) AS seq
    FROM (SELECT DISTINCT * FROM order_changes) ASOF JOIN good_runs ON committed_at <= started_at
)
SELECT change_id, order_id, run_id, mark, behind_micros,
       coalesce(max(seq) FILTER (behind_micros < 0) OVER (PARTITION BY order_id) > seq, false)
           AS healed
FROM seen
QUALIFY behind_micros IS NULL OR behind_micros >= 0
