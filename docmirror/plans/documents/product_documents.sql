-- Every product with the totals of its live orders and the ten latest of them.
WITH sales AS (
    SELECT *, row_number() OVER (
               PARTITION BY product_id ORDER BY created_at DESC NULLS LAST, id DESC) AS rank
    FROM shop_order_products JOIN shop_orders ON id = order_id
    WHERE deleted_at IS NULL
)
SELECT p.id AS product_id, p.name, p.price, count(order_id) AS order_count,
       count(DISTINCT customer_id) AS customer_count, coalesce(sum(quantity), 0)::bigint AS units,
       coalesce(string_agg(order_id::text, ',' ORDER BY rank) FILTER (rank <= 10), '')
           AS latest_order_ids
FROM shop_products p LEFT JOIN sales ON sales.product_id = p.id
GROUP BY p.id, p.name, p.price
