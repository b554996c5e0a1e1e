-- The outcome of each line of the order file, and the order lines that it gives.
WITH entries AS (
    SELECT line_no, entry.product_id, coalesce(entry.quantity, 1) AS quantity, p.price
    FROM (SELECT line_no, unnest(basket) AS entry FROM new_orders)
    LEFT JOIN shop_products p ON p.id = entry.product_id
), judged AS (
    SELECT *, CASE
        WHEN length(status) > 50 THEN 'too_long'
        WHEN customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM shop_customers)
            THEN 'unknown_customer'
        WHEN line_no IN (SELECT line_no FROM entries WHERE price IS NULL) THEN 'unknown_product'
        WHEN line_no IN (SELECT line_no FROM entries GROUP BY 1, product_id HAVING count(*) > 1)
            THEN 'duplicate_product'
        ELSE 'loaded' END AS outcome
    FROM new_orders
), loaded AS (
    SELECT line_no,
           (SELECT coalesce(max(id), 0) FROM shop_orders)
           + row_number() OVER (ORDER BY line_no) AS order_id,
           customer_id, coalesce(status, 'pending') AS status,
           coalesce(created_at, '2025-06-30 12:00') AS created_at
    FROM judged WHERE outcome = 'loaded'
)
SELECT j.line_no, j.outcome, o.order_id, o.customer_id, o.status, o.created_at,
       e.product_id, e.quantity, e.price AS price_at_time
FROM judged j
LEFT JOIN loaded o ON o.line_no = j.line_no
LEFT JOIN entries e ON e.line_no = o.line_no
