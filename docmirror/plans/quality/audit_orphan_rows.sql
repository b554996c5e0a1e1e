-- The missing or deleted parents that rows still point to.
WITH children (reference, parent_table, parent_id, counts_if_deleted) AS (
    SELECT 'orders.customer_id', 'customers', customer_id, deleted_at IS NULL FROM shop_orders
    UNION ALL
    SELECT 'new_orders.customer_id', 'customers', customer_id, true FROM new_orders
    UNION ALL
    SELECT 'order_products.order_id', 'orders', order_id, true FROM shop_order_products
    UNION ALL
    SELECT 'order_products.product_id', 'products', product_id, true FROM shop_order_products
    UNION ALL
    SELECT 'new_orders.product_id', 'products', unnest([e.product_id FOR e IN basket]), true
    FROM new_orders
), parents (parent_table, parent_id, deleted) AS (
    SELECT 'customers', id, deleted_at IS NOT NULL FROM shop_customers
    UNION ALL
    SELECT 'orders', id, deleted_at IS NOT NULL FROM shop_orders
    UNION ALL
    SELECT 'products', id, deleted_at IS NOT NULL FROM shop_products
)
SELECT reference, parent_id, if(deleted, 'deleted', 'missing') AS problem, count(*) AS child_rows
FROM children LEFT JOIN parents USING (parent_table, parent_id)
WHERE parent_id IS NOT NULL AND (deleted IS NULL OR (deleted AND counts_if_deleted))
GROUP BY ALL
