-- Every stored document after those of newly deleted customers were stamped.
SELECT _id AS customer_id, if(c.id IS NULL, d.deleted_at, '2025-06-30T12:00:00') AS deleted_at,
       synced_at, c.id IS NOT NULL AS marked, len(orders) AS order_elements
FROM customer_docs d
LEFT JOIN shop_customers c ON c.id = d._id AND c.deleted_at > '2025-06-16'
