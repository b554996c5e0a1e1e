-- The source rows with missing, contradictory or future times.
WITH stamped AS (
    SELECT 'customers' AS table_name, id, created_at, updated_at, deleted_at FROM shop_customers
    UNION ALL
    SELECT 'orders', id, created_at, updated_at, deleted_at FROM shop_orders
    UNION ALL
    SELECT 'products', id, created_at, updated_at, deleted_at FROM shop_products
)
SELECT table_name, id, problem, created_at, updated_at, deleted_at
FROM stamped, LATERAL (
    VALUES ('null_created', created_at IS NULL),
           ('null_updated', updated_at IS NULL),
           ('updated_before_created', updated_at < created_at),
           ('deleted_before_created', deleted_at < created_at),
           ('deleted_after_updated', deleted_at > updated_at),
           ('future', greatest(created_at, updated_at, deleted_at) > '2025-06-30 12:00')
) checks (problem, found)
WHERE found
