-- Monthly sales of each product in the completed orders that the documents hold.
WITH elements AS (
    SELECT _id, generate_subscripts(orders, 1) AS pos, unnest(orders) AS e FROM customer_docs
), first_copies AS (
    SELECT _id, e FROM elements
    WHERE coalesce(e.order_id, e.id) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY _id, coalesce(e.order_id, e.id) ORDER BY pos) = 1
), sold AS (
    SELECT _id, unnest(e.products) AS p,
           try_cast(regexp_extract(e.created_at,
               '^\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?$') AS timestamp) AS placed
    FROM first_copies WHERE e.status = 'completed' AND e.deleted_at IS NULL
)
SELECT p.product_id, date_trunc('month', placed)::date AS month, count(*) AS lines,
       count(DISTINCT _id) AS customers, coalesce(sum(p.quantity), 0)::bigint AS units,
       coalesce(sum(p.quantity * p.price_at_time::decimal(24, 2)), 0) AS revenue,
       coalesce(sum(p.quantity * p.price::decimal(24, 2)), 0) AS list_revenue
FROM sold WHERE p.product_id IS NOT NULL
GROUP BY ALL
