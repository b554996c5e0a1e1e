-- The collection after one run in rebuild mode, one row per order element and product element.
WITH affected AS (
    SELECT * FROM shop_customers
    WHERE greatest(created_at, updated_at) > '2025-06-16' OR deleted_at IS NOT NULL OR id IN (
        SELECT customer_id FROM shop_orders WHERE greatest(updated_at, deleted_at) > '2025-06-16')
), lines AS (
    SELECT l.*, p.name, p.price
    FROM shop_order_products l JOIN shop_products p ON p.id = l.product_id
), elements AS (
    SELECT _id, generate_subscripts(orders, 1) AS pos, unnest(orders) AS e FROM customer_docs
), products AS (
    SELECT _id, pos, unnest(e.products) AS p FROM elements
)
SELECT c.id AS customer_id, c.email,
       replace(strftime(c.deleted_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS deleted_at,
       '2025-06-30T12:00:00' AS synced_at, d.support_note, o.id AS order_id, o.status,
       l.product_id, l.name AS product_name, l.price, l.quantity, l.price_at_time
FROM affected c
LEFT JOIN customer_docs d ON d._id = c.id
LEFT JOIN shop_orders o ON o.customer_id = c.id AND o.deleted_at IS NULL
LEFT JOIN lines l ON l.order_id = o.id
UNION ALL
SELECT d._id, d.email, d.deleted_at, d.synced_at, d.support_note, coalesce(e.order_id, e.id),
       e.status, p.product_id, p.name, p.price, p.quantity, p.price_at_time
FROM customer_docs d
LEFT JOIN elements ON elements._id = d._id AND e IS NOT NULL
LEFT JOIN products ON products._id = d._id AND products.pos = elements.pos AND p IS NOT NULL
WHERE d._id NOT IN (SELECT id FROM affected)
