-- The changed rows and touched documents of each day from the mark to the clock.
WITH windows AS (
    SELECT day AS window_start, least(day + INTERVAL 1 DAY, '2025-06-30 12:00') AS window_end
    FROM generate_series(TIMESTAMP '2025-06-16', TIMESTAMP '2025-06-30', INTERVAL 1 DAY) days (day)
), changes AS (
    SELECT 'customer' AS kind, greatest(created_at, updated_at, deleted_at) AS changed_at,
           deleted_at, id AS document
    FROM shop_customers
    UNION ALL
    SELECT 'order', greatest(o.updated_at, o.deleted_at), o.deleted_at, c.id
    FROM shop_orders o LEFT JOIN shop_customers c ON c.id = o.customer_id
)
SELECT window_start, window_end,
       count(*) FILTER (kind = 'customer') AS customers,
       count(*) FILTER (kind = 'order') AS orders,
       count(deleted_at) FILTER (kind = 'customer') AS deleted_customers,
       count(deleted_at) FILTER (kind = 'order') AS deleted_orders,
       count(DISTINCT document) AS documents
FROM windows LEFT JOIN changes ON changed_at > window_start AND changed_at <= window_end
GROUP BY ALL
