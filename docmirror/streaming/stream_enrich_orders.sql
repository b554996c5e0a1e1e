-- Every order change with its customer's email and the totals of its lines.
WITH baskets AS (
    SELECT order_id, count(*) AS lines,
           string_agg(product_id::text, ',' ORDER BY product_id) AS ids,
           sum(quantity * price_at_time::decimal(24, 2)) AS value
    FROM shop_order_products WHERE product_id IN (SELECT id FROM shop_products)
    GROUP BY order_id
)
SELECT DISTINCT change_id, order_id, customer_id, status, email, coalesce(lines, 0) AS line_count,
       coalesce(ids, '') AS product_ids, coalesce(value, 0) AS order_value
FROM order_changes
LEFT JOIN baskets USING (order_id)
LEFT JOIN shop_customers ON id = customer_id
