-- The rows of the four tables before and after loading all three files.
WITH entries AS (
    SELECT line_no, p.id AS known_product
    FROM (SELECT line_no, unnest(basket) AS entry FROM new_orders)
    LEFT JOIN shop_products p ON p.id = entry.product_id
), accepted_orders AS (
    SELECT line_no FROM new_orders
    WHERE coalesce(length(status), 0) <= 50
      AND (customer_id IS NULL OR customer_id IN (SELECT id FROM shop_customers))
      AND line_no NOT IN (
          SELECT line_no FROM entries GROUP BY 1 HAVING count(DISTINCT known_product) < count(*))
), counts (table_name, stored, offered, loaded) AS (
    SELECT 'customers', (SELECT count(*) FROM shop_customers), count(*),
           count(DISTINCT email) FILTER (length(name) <= 100 AND length(email) <= 150
                                         AND email NOT IN (SELECT email FROM shop_customers))
    FROM new_customers
    UNION ALL
    SELECT 'products', (SELECT count(*) FROM shop_products), count(*),
           count(*) FILTER (
               length(name) <= 200 AND regexp_full_match(price, ' *-?\d+(\.\d+)? *')
               AND try_cast(regexp_extract(price, '\d+(\.\d{1,3})?') AS decimal(38, 3))
                   < 99999999.995)
    FROM new_products
    UNION ALL
    SELECT 'orders', (SELECT count(*) FROM shop_orders), count(*), count(accepted.line_no)
    FROM new_orders LEFT JOIN accepted_orders accepted USING (line_no)
    UNION ALL
    SELECT 'order_products', (SELECT count(*) FROM shop_order_products), count(*),
           count(accepted.line_no)
    FROM entries LEFT JOIN accepted_orders accepted USING (line_no)
)
SELECT table_name, stored AS rows_before, loaded AS rows_loaded, offered - loaded AS rows_rejected,
       stored + loaded AS rows_after
FROM counts
