-- All customers with their live orders and lines, and the positions that these take in arrays.
WITH live AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY id)::int AS order_pos
    FROM shop_orders WHERE deleted_at IS NULL
), lines AS (
    SELECT l.*, p.name, p.price,
           row_number() OVER (PARTITION BY order_id ORDER BY product_id)::int AS product_pos
    FROM shop_order_products l JOIN shop_products p ON p.id = l.product_id
)
SELECT c.id AS customer_id, c.name, c.email,
       replace(strftime(c.deleted_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS deleted_at,
       o.order_pos, o.id AS order_id, o.status,
       replace(strftime(o.created_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS order_created_at,
       l.product_pos, l.product_id, l.name AS product_name, l.price, l.quantity, l.price_at_time
FROM shop_customers c
LEFT JOIN live o ON o.customer_id = c.id
LEFT JOIN lines l ON l.order_id = o.id
