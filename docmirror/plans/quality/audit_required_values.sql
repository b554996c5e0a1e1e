-- The nulls and blanks in each required column.
WITH elements AS (
    SELECT unnest(orders) AS e FROM customer_docs
), checks (column_name, texts) AS (
    SELECT 'new_customers.name', list(name) FROM new_customers
    UNION ALL
    SELECT 'new_customers.email', list(email) FROM new_customers
    UNION ALL
    SELECT 'new_products.name', list(name) FROM new_products
    UNION ALL
    SELECT 'new_products.price', list(price) FROM new_products
    UNION ALL
    SELECT 'new_orders.product_id', list(entry.product_id::text)
    FROM (SELECT unnest(basket) AS entry FROM new_orders)
    UNION ALL
    SELECT 'customer_docs.name', list(name) FROM customer_docs
    UNION ALL
    SELECT 'customer_docs.email', list(email) FROM customer_docs
    UNION ALL
    SELECT 'customer_docs.order_key', list(coalesce(e.order_id, e.id)::text) FROM elements
    UNION ALL
    SELECT 'customer_docs.product_id', list(p.product_id::text)
    FROM (SELECT unnest(e.products) AS p FROM elements)
)
SELECT column_name, coalesce(len(texts), 0) AS checked,
       coalesce(len([1 FOR t IN texts IF t IS NULL]), 0) AS "nulls",
       coalesce(len([1 FOR t IN texts IF replace(t, ' ', '') = '']), 0) AS blanks
FROM checks
