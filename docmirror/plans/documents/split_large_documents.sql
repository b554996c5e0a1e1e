-- Every customer's live orders in chunks of 25.
WITH live AS (
    SELECT id, customer_id,
           (row_number() OVER (PARTITION BY customer_id ORDER BY id) - 1) // 25 + 1 AS chunk,
           (SELECT count(*) FROM shop_order_products l JOIN shop_products p ON p.id = l.product_id
            WHERE l.order_id = o.id) AS lines
    FROM shop_orders o WHERE deleted_at IS NULL
)
SELECT c.id AS customer_id, coalesce(chunk, 1) AS chunk_no,
       count(*) OVER (PARTITION BY c.id) AS chunks, min(o.id) AS first_order_id,
       max(o.id) AS last_order_id, count(o.id) AS order_count,
       coalesce(sum(lines), 0)::bigint AS line_count
FROM shop_customers c LEFT JOIN live o ON o.customer_id = c.id
GROUP BY c.id, chunk
