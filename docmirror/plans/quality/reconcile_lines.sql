-- The products that are wrong in the first copy of each known order in each document.
WITH elements AS (
    SELECT _id, generate_subscripts(orders, 1) AS pos, unnest(orders) AS e FROM customer_docs
), first_copies AS (
    SELECT _id AS customer_id, o.id AS order_id, e.products
    FROM elements JOIN shop_orders o ON o.id = coalesce(e.order_id, e.id)
    QUALIFY row_number() OVER (PARTITION BY _id, o.id ORDER BY pos) = 1
), embedded AS (
    SELECT customer_id, order_id, p.product_id, count(*) AS copies, first(p) AS held
    FROM (SELECT customer_id, order_id, unnest(products) AS p FROM first_copies)
    WHERE p.product_id IS NOT NULL
    GROUP BY ALL
), due AS (
    SELECT customer_id, l.*, p.name, p.price
    FROM first_copies
    JOIN shop_order_products l USING (order_id)
    JOIN shop_products p ON p.id = l.product_id
)
SELECT customer_id, order_id, product_id,
       CASE WHEN embedded.copies IS NULL THEN 'missing'
            WHEN due.quantity IS NULL THEN 'extra'
            WHEN embedded.copies > 1 THEN 'duplicate'
            WHEN held.quantity IS DISTINCT FROM due.quantity
              OR held.price_at_time IS DISTINCT FROM due.price_at_time THEN 'line_differs'
            WHEN held.name IS DISTINCT FROM due.name
              OR held.price IS DISTINCT FROM due.price THEN 'product_differs' END AS verdict,
       coalesce(embedded.copies, 0) AS copies, due.quantity AS source_quantity
FROM embedded FULL JOIN due USING (customer_id, order_id, product_id)
WHERE verdict IS NOT NULL
