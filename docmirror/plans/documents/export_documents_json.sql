-- The texts and totals of each document, which a dump must give back unchanged.
WITH flattened AS (
    SELECT *, [p FOR p IN flatten([e.products FOR e IN orders]) IF p IS NOT NULL] AS products
    FROM customer_docs
)
SELECT _id AS customer_id, name, email, deleted_at, synced_at, support_note,
       len(orders) AS order_elements,
       coalesce(len([e FOR e IN orders IF e IS NOT NULL AND e.products IS NULL]), 0)
           AS null_product_arrays,
       coalesce(len(products), 0) AS product_elements,
       coalesce(list_sum([p.quantity * p.price_at_time::decimal(24, 2) FOR p IN products]), 0)
           AS total_value
FROM flattened
