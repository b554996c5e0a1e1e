-- How far each customer's document lags behind its latest change.
WITH compared AS (
    SELECT c.id AS customer_id, d._id,
           greatest(c.created_at, c.updated_at, c.deleted_at, (
               SELECT max(greatest(o.created_at, o.updated_at, o.deleted_at)) FROM shop_orders o
               WHERE o.customer_id = c.id)) AS changed_at,
           try_cast(regexp_extract(d.synced_at,
               '^\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?$') AS timestamp) AS synced
    FROM shop_customers c LEFT JOIN customer_docs d ON d._id = c.id
)
SELECT customer_id, changed_at, synced AS synced_at,
       CASE WHEN _id IS NULL THEN 'missing'
            WHEN changed_at > synced THEN 'stale'
            WHEN changed_at <= synced THEN 'fresh' ELSE 'unknown' END AS state,
       CASE state WHEN 'stale' THEN epoch_us(changed_at) - epoch_us(synced)
                  WHEN 'fresh' THEN 0 END AS lag_micros
FROM compared
