-- The ids on which customers and documents disagree.
WITH differing AS (
    SELECT c.id AS customer_id, c.name IS DISTINCT FROM d.name AS name_differs,
           c.email IS DISTINCT FROM d.email AS email_differs,
           (c.deleted_at IS NULL) != (d.deleted_at IS NULL) AS deletion_differs
    FROM shop_customers c JOIN customer_docs d ON d._id = c.id
    WHERE name_differs OR email_differs OR deletion_differs
), verdicts AS (
    SELECT customer_id, 'differs' AS verdict FROM differing
    UNION ALL
    SELECT id, 'missing' FROM shop_customers WHERE id NOT IN (SELECT _id FROM customer_docs)
    UNION ALL
    SELECT _id, 'orphan' FROM customer_docs WHERE _id NOT IN (SELECT id FROM shop_customers)
)
SELECT *, customer_id IN (
    SELECT id FROM shop_customers
    WHERE greatest(created_at, updated_at) > '2025-06-16' OR deleted_at IS NOT NULL) AS pending
FROM verdicts LEFT JOIN differing USING (customer_id)
