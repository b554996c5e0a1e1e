-- The outcome of each line of the customer file.
WITH checked AS (
    SELECT *, CASE WHEN name IS NULL OR email IS NULL THEN 'missing_value'
                   WHEN length(name) > 100 OR length(email) > 150 THEN 'too_long' END AS flaw
    FROM new_customers
), judged AS (
    SELECT *, CASE WHEN flaw IS NOT NULL THEN flaw
                   WHEN email IN (SELECT email FROM shop_customers)
                        OR line_no > min(line_no) OVER (PARTITION BY email, flaw)
                   THEN 'duplicate_email' ELSE 'loaded' END AS outcome
    FROM checked
), loaded AS (
    SELECT line_no, coalesce(created_at, '2025-06-30 12:00') AS created_at,
           TIMESTAMP '2025-06-30 12:00' AS updated_at,
           (SELECT coalesce(max(id), 0) FROM shop_customers)
           + row_number() OVER (ORDER BY line_no) AS id
    FROM judged WHERE outcome = 'loaded'
)
SELECT line_no, outcome, id, name, email, loaded.created_at, updated_at
FROM judged LEFT JOIN loaded USING (line_no)
