-- A run's documents in batches of a thousand, by ascending customer id.
WITH affected AS (
    SELECT id, (row_number() OVER (ORDER BY id) - 1) // 1000 + 1 AS batch_no FROM shop_customers
    WHERE greatest(created_at, updated_at) > '2025-06-16' OR deleted_at IS NOT NULL OR id IN (
        SELECT customer_id FROM shop_orders WHERE greatest(updated_at, deleted_at) > '2025-06-16')
), lines AS (
    SELECT * FROM shop_order_products WHERE product_id IN (SELECT id FROM shop_products)
), sizes AS (
    SELECT batch_no, c.id, count(DISTINCT o.id) AS order_count, count(l.product_id) AS line_count
    FROM affected c
    LEFT JOIN shop_orders o ON o.customer_id = c.id AND o.deleted_at IS NULL
    LEFT JOIN lines l ON l.order_id = o.id
    GROUP BY ALL
)
SELECT batch_no, min(id) AS first_id, max(id) AS last_id, count(*) AS documents,
       sum(order_count)::bigint AS orders, sum(line_count)::bigint AS lines,
       max(order_count) AS largest_document
FROM sizes GROUP BY batch_no
