-- Rows in the source, due in the copy, and found there.
WITH due AS (
    SELECT id FROM shop_orders
    WHERE deleted_at IS NULL AND customer_id IN (SELECT id FROM shop_customers)
), elements AS (
    SELECT coalesce(e.order_id, e.id) AS order_id, e.products
    FROM (SELECT unnest(orders) AS e FROM customer_docs) WHERE e IS NOT NULL
), embedded AS (
    SELECT order_id, p.product_id
    FROM (SELECT order_id, unnest(products) AS p FROM elements) WHERE p IS NOT NULL
), counts (entity, source_rows, expected_rows, stored_rows, stored_distinct) AS (
    SELECT 'customers', (SELECT count(*) FROM shop_customers),
           (SELECT count(*) FROM shop_customers), count(*), count(DISTINCT _id)
    FROM customer_docs
    UNION ALL
    SELECT 'orders', (SELECT count(*) FROM shop_orders), (SELECT count(*) FROM due),
           count(*), count(DISTINCT order_id)
    FROM elements
    UNION ALL
    SELECT 'lines', (SELECT count(*) FROM shop_order_products),
           (SELECT count(*) FROM shop_order_products l
            JOIN due ON due.id = l.order_id JOIN shop_products p ON p.id = l.product_id),
           count(*), count(DISTINCT order_id || ':' || product_id)
    FROM embedded
)
SELECT *, stored_rows - expected_rows AS difference FROM counts
