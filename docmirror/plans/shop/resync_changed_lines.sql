-- The documents that queued line statements touch, with their sizes afterwards.
WITH statements AS (
    SELECT *, row_number() OVER (ORDER BY executed_at, statement_id) AS seq,
           try_cast(regexp_extract(try_cast(fields AS json) ->> 'quantity', '^-?\d+$') AS int)
               AS wanted
    FROM shop_statements WHERE table_name = 'order_products'
), effects AS (
    SELECT order_id, product_id, bool_or(verb = 'delete') AS removed,
           arg_max(wanted, seq) FILTER (verb = 'update') AS wanted
    FROM statements GROUP BY ALL
), lines AS (
    SELECT order_id, removed OR wanted != quantity AS altered,
           removed IS NOT true AND product_id IN (SELECT id FROM shop_products) AS held
    FROM shop_order_products LEFT JOIN effects USING (order_id, product_id)
)
SELECT c.id AS customer_id, count(*) FILTER (altered) AS altered_lines,
       count(DISTINCT o.id) AS order_count, count(*) FILTER (held) AS line_count
FROM shop_customers c
JOIN shop_orders o ON o.customer_id = c.id AND o.deleted_at IS NULL
LEFT JOIN lines ON order_id = o.id
GROUP BY c.id HAVING altered_lines > 0
