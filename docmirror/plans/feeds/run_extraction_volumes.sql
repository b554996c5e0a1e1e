-- Each logged run's mark, and the images that lay between it and the run's start.
WITH states AS (
    SELECT *, try_cast(regexp_extract(try_cast(state_text AS json) ->> 'last_sync',
                  '^\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?$') AS timestamp)
              AS saved
    FROM sync_runs
), runs AS (
    SELECT *, coalesce(saved, started_at::date::timestamp) AS mark FROM states
), stamped AS (
    SELECT DISTINCT *, greatest(updated_at, deleted_at) AS stamp FROM order_changes
)
SELECT run_id, mark, saved IS NULL AS used_default, count(change_id) AS images,
       count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers
FROM runs LEFT JOIN stamped ON committed_at <= started_at AND stamp > mark
GROUP BY ALL
