-- The outcome of each line of the product file.
WITH priced AS (
    SELECT *, round(try_cast(regexp_extract(price, '-?\d+(\.\d{1,3})?') AS decimal(38, 3)), 2)
              AS amount
    FROM new_products
), judged AS (
    SELECT *, CASE WHEN name IS NULL OR price IS NULL THEN 'missing_value'
                   WHEN length(name) > 200 THEN 'too_long'
                   WHEN NOT regexp_full_match(price, ' *-?\d+(\.\d+)? *') THEN 'bad_price'
                   WHEN abs(amount) < 100000000 THEN 'loaded' ELSE 'overflow' END AS outcome
    FROM priced
), loaded AS (
    SELECT line_no, amount::decimal(10, 2) AS price, TIMESTAMP '2025-06-30 12:00' AS created_at,
           (SELECT coalesce(max(id), 0) FROM shop_products)
           + row_number() OVER (ORDER BY line_no) AS id
    FROM judged WHERE outcome = 'loaded'
)
SELECT line_no, outcome, id, name, loaded.price, description, created_at
FROM judged LEFT JOIN loaded USING (line_no)
