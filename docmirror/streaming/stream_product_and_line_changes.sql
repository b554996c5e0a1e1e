-- The product elements of all documents after every product and line statement.
WITH statements AS (
    SELECT *, row_number() OVER (ORDER BY executed_at, statement_id) AS seq,
           try_cast(if(verb = 'update', fields, NULL) AS json) AS members
    FROM shop_statements
), product_updates AS (
    SELECT product_id, seq, members ->> 'name' AS new_name,
           CASE WHEN regexp_full_match(members ->> 'price', ' *-?\d+(\.\d+)? *') THEN round(
               try_cast(regexp_extract(members ->> 'price', '-?\d+(\.\d{1,3})?') AS decimal(38, 3)),
               2) END AS new_price
    FROM statements
    WHERE table_name = 'products' AND json_type(members) = 'OBJECT'
      AND (NOT json_exists(members, 'name') OR length(new_name) <= 200)
      AND (NOT json_exists(members, 'price') OR abs(new_price) < 100000000)
), product_effects AS (
    SELECT product_id, arg_max(new_name, seq) AS new_name, arg_max(new_price, seq) AS new_price
    FROM product_updates GROUP BY ALL
), line_effects AS (
    SELECT order_id, product_id, bool_or(verb = 'delete') AS removed,
           arg_max(try_cast(regexp_extract(members ->> 'quantity', '^-?\d+$') AS int), seq)
               AS wanted
    FROM statements WHERE table_name = 'order_products' GROUP BY ALL
)
SELECT o.customer_id, order_id, product_id, coalesce(new_name, p.name) AS product_name,
       coalesce(new_price, p.price)::decimal(10, 2) AS price,
       coalesce(wanted, quantity) AS quantity, price_at_time
FROM shop_order_products
LEFT JOIN line_effects USING (order_id, product_id)
LEFT JOIN product_effects USING (product_id)
JOIN shop_products p ON p.id = product_id
JOIN shop_orders o ON o.id = order_id AND o.deleted_at IS NULL
WHERE removed IS NOT TRUE AND o.customer_id IN (SELECT id FROM shop_customers)
