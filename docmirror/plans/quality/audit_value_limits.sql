-- The values in the load files that their columns cannot hold.
WITH findings (table_name, line_no, column_name, value, problem) AS (
    SELECT 'new_customers', line_no, 'name', name, 'too_long'
    FROM new_customers WHERE length(name) > 100
    UNION ALL
    SELECT 'new_customers', line_no, 'email', email, 'too_long'
    FROM new_customers WHERE length(email) > 150
    UNION ALL
    SELECT 'new_products', line_no, 'name', name, 'too_long'
    FROM new_products WHERE length(name) > 200
    UNION ALL
    SELECT 'new_orders', line_no, 'status', status, 'too_long'
    FROM new_orders WHERE length(status) > 50
    UNION ALL
    SELECT 'new_products', line_no, 'price', price, CASE
        WHEN NOT regexp_full_match(price, ' *-?\d+(\.\d+)? *') THEN 'bad_price'
        WHEN (try_cast(regexp_extract(price, '\d+(\.\d{1,3})?') AS decimal(38, 3)) < 99999999.995)
            IS NOT true THEN 'overflow'
        WHEN length(rtrim(split_part(trim(price), '.', 2), '0')) > 2 THEN 'rounded' END
    FROM new_products WHERE price IS NOT NULL
)
SELECT table_name, line_no, column_name, problem, length(value) AS value_length
FROM findings WHERE problem IS NOT NULL
