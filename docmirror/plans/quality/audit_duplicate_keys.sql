-- The values that occur more than once under each unique rule.
WITH keys (rule, scope, value) AS (
    SELECT 'customer_email', NULL::bigint, email FROM shop_customers
    UNION ALL
    SELECT 'customer_email', NULL, email FROM new_customers
    UNION ALL
    SELECT 'document_email', NULL, email FROM customer_docs
    UNION ALL
    SELECT 'basket_product', line_no, unnest([entry.product_id::text FOR entry IN basket])
    FROM new_orders
    UNION ALL
    SELECT 'document_order', NULL, unnest([coalesce(e.order_id, e.id)::text FOR e IN orders])
    FROM customer_docs
)
SELECT *, count(*) AS occurrences FROM keys
WHERE value IS NOT NULL GROUP BY ALL HAVING count(*) > 1
