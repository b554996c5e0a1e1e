-- The order lines that queued statements remove or give another quantity.
WITH statements AS (
    SELECT *, row_number() OVER (ORDER BY executed_at, statement_id) AS seq,
           try_cast(regexp_extract(try_cast(fields AS json) ->> 'quantity', '^-?\d+$') AS int)
               AS wanted
    FROM shop_statements WHERE table_name = 'order_products'
), effects AS (
    SELECT order_id, product_id, bool_or(verb = 'delete') AS removed,
           arg_max(wanted, seq) FILTER (verb = 'update') AS wanted
    FROM statements GROUP BY ALL
)
SELECT order_id, product_id, quantity AS old_quantity, if(removed, NULL, wanted) AS new_quantity,
       price_at_time, o.customer_id
FROM shop_order_products
JOIN effects USING (order_id, product_id)
LEFT JOIN shop_orders o ON o.id = order_id
WHERE removed OR wanted != quantity
