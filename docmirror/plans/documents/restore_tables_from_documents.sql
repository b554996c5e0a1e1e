-- The order lines that the best copies in the documents tell of.
WITH elements AS (
    SELECT _id, generate_subscripts(orders, 1) AS order_pos, unnest(orders) AS e,
           try_cast(regexp_extract(synced_at,
               '^\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?$') AS timestamp) AS synced
    FROM customer_docs
), embedded AS (
    SELECT * FROM (
        SELECT _id, synced, order_pos, generate_subscripts(e.products, 1) AS product_pos,
               unnest(e.products) AS p
        FROM elements)
    WHERE p.product_id IS NOT NULL
), restored AS (
    SELECT _id, order_pos, coalesce(e.order_id, e.id) AS order_id, e.status FROM elements
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY synced DESC NULLS LAST, _id, order_pos) = 1
), lines AS (
    SELECT _id, order_pos, p.product_id, p.quantity, p.price_at_time FROM embedded
    QUALIFY row_number() OVER (PARTITION BY _id, order_pos, p.product_id ORDER BY product_pos) = 1
), products AS (
    SELECT p.product_id, p.name, p.price FROM embedded
    QUALIFY row_number() OVER (
        PARTITION BY p.product_id ORDER BY synced DESC NULLS LAST, _id, order_pos, product_pos) = 1
)
SELECT order_id, _id AS customer_id, status, product_id, quantity, price_at_time,
       name AS product_name, price
FROM restored LEFT JOIN lines USING (_id, order_pos) LEFT JOIN products USING (product_id)
