-- The product elements that a changed product gives another name or price.
WITH elements AS (
    SELECT _id, generate_subscripts(orders, 1) AS order_pos, unnest(orders) AS e FROM customer_docs
), embedded AS (
    SELECT _id, order_pos, coalesce(e.order_id, e.id) AS order_id,
           generate_subscripts(e.products, 1) AS product_pos, unnest(e.products) AS p
    FROM elements
)
SELECT _id AS customer_id, order_pos::int AS order_pos, product_pos::int AS product_pos, order_id,
       p.product_id, p.name AS old_name, now.name AS new_name, p.price AS old_price,
       now.price AS new_price, p.price_at_time
FROM embedded JOIN shop_products now ON now.id = p.product_id
WHERE greatest(now.created_at, now.updated_at, now.deleted_at) > '2025-06-16'
  AND (p.name IS DISTINCT FROM now.name OR p.price IS DISTINCT FROM now.price)
