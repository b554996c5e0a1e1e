-- What a repair does to each id, and the document that is left.
WITH baskets AS (
    SELECT order_id,
           list(json_array(product_id, name, price, quantity, price_at_time)::text) AS products
    FROM shop_order_products l JOIN shop_products p ON p.id = l.product_id
    GROUP BY order_id
), fresh AS (
    SELECT customer_id, sum(len(products))::bigint AS lines,
           list(json_array(id, status, list_sort(coalesce(products, [])))::text) AS orders
    FROM shop_orders LEFT JOIN baskets ON order_id = id
    WHERE deleted_at IS NULL
    GROUP BY customer_id
), stored AS (
    SELECT * REPLACE ([
        json_array(coalesce(e.order_id, e.id), e.status, list_sort([
            json_array(p.product_id, p.name, p.price, p.quantity, p.price_at_time)::text
            FOR p IN coalesce(e.products, []) IF p IS NOT NULL]))::text
        FOR e IN coalesce(orders, []) IF e IS NOT NULL] AS orders)
    FROM customer_docs
)
SELECT c.id AS customer_id,
       CASE WHEN s._id IS NULL THEN 'insert'
            WHEN s.name = c.name AND s.email = c.email
                 AND (s.deleted_at IS NULL) = (c.deleted_at IS NULL)
                 AND list_sort(s.orders) = list_sort(coalesce(f.orders, [])) THEN 'keep'
            ELSE 'rewrite' END AS action,
       coalesce(len(f.orders), 0) AS order_count, coalesce(f.lines, 0) AS line_count,
       s.support_note, if(action = 'keep', s.synced_at, '2025-06-30T12:00:00') AS synced_at
FROM shop_customers c
LEFT JOIN fresh f ON f.customer_id = c.id
LEFT JOIN stored s ON s._id = c.id
UNION ALL
SELECT _id, 'remove', NULL, NULL, NULL, NULL FROM customer_docs
WHERE _id NOT IN (SELECT id FROM shop_customers)
