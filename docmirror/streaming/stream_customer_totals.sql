-- Each customer's order totals once the whole feed is merged.
WITH orders_now AS (
    SELECT * FROM (SELECT order_id AS id, * FROM order_changes
                   UNION ALL BY NAME SELECT * FROM shop_orders)
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY committed_at DESC NULLS LAST, change_id DESC) = 1
), order_values AS (
    SELECT order_id AS id, sum(quantity * price_at_time::decimal(24, 2)) AS value
    FROM shop_order_products WHERE product_id IN (SELECT id FROM shop_products)
    GROUP BY order_id
)
SELECT customer_id, count(*) AS orders,
       count(*) FILTER (status IN ('pending', 'processing')) AS open_orders,
       count(*) FILTER (status = 'completed') AS completed_orders,
       coalesce(sum(value) FILTER (status = 'completed'), 0) AS completed_value
FROM orders_now LEFT JOIN order_values USING (id)
WHERE deleted_at IS NULL AND customer_id IS NOT NULL
GROUP BY customer_id
