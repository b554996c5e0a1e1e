-- How many of the late commits each lookback would catch.
WITH good_runs AS (
    SELECT started_at, coalesce(lag(started_at) OVER (ORDER BY started_at), '2025-06-16') AS mark
    FROM sync_runs WHERE outcome = 'ok' GROUP BY started_at
), seen AS (
    SELECT order_id, epoch_us(mark) - epoch_us(greatest(updated_at, deleted_at)) AS behind,
           row_number() OVER (ORDER BY committed_at, change_id) AS seq
    FROM (SELECT DISTINCT * FROM order_changes) ASOF JOIN good_runs ON committed_at <= started_at
), lost AS (
    SELECT behind,
           coalesce(max(seq) FILTER (behind < 0) OVER (PARTITION BY order_id) > seq, false)
               AS healed
    FROM seen
    QUALIFY behind IS NULL OR behind >= 0
), trials AS (
    SELECT seconds, healed, coalesce(behind < seconds * 1000000, false) AS is_caught
    FROM unnest([0, 1, 10, 60, 300, 600, 1800, 3600, 21600, 86400]::bigint[]) lookbacks (seconds)
    LEFT JOIN lost ON true
)
SELECT seconds AS lookback_seconds, count(healed) FILTER (is_caught) AS caught,
       count(healed) FILTER (NOT is_caught) AS still_lost,
       count(healed) FILTER (NOT is_caught AND NOT healed) AS still_lost_unhealed
FROM trials GROUP BY seconds
