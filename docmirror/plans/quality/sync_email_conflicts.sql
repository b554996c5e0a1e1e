-- The sent customers whose email another document holds.
WITH sent AS (
    SELECT id, email FROM shop_customers
    WHERE greatest(created_at, updated_at) > '2025-06-16' OR deleted_at IS NOT NULL OR id IN (
        SELECT customer_id FROM shop_orders WHERE greatest(updated_at, deleted_at) > '2025-06-16')
)
SELECT c.id AS customer_id, d._id AS holder_id, c.email,
       CASE WHEN d._id IN (SELECT id FROM sent) THEN 'sent'
            WHEN d._id IN (SELECT id FROM shop_customers) THEN 'not_sent'
            ELSE 'no_customer' END AS holder_state
FROM sent c JOIN customer_docs d ON d.email = c.email AND d._id != c.id
