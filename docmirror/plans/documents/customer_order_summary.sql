-- Order counts, spend and the latest order in each live document.
WITH elements AS (
    SELECT _id, generate_subscripts(orders, 1) AS pos, unnest(orders) AS e FROM customer_docs
), first_copies AS (
    SELECT _id, e FROM elements
    WHERE coalesce(e.order_id, e.id) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY _id, coalesce(e.order_id, e.id) ORDER BY pos) = 1
), counted AS (
    SELECT _id, e.status,
           list_sum([p.quantity * p.price_at_time::decimal(24, 2) FOR p IN e.products]) AS value,
           try_cast(regexp_extract(e.created_at,
               '^\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?$') AS timestamp) AS placed
    FROM first_copies WHERE e.deleted_at IS NULL
)
SELECT d._id AS customer_id, email, count(counted._id) AS orders,
       count(*) FILTER (status IN ('pending', 'processing')) AS open_orders,
       count(*) FILTER (status = 'completed') AS completed_orders,
       coalesce(sum(value) FILTER (status = 'completed'), 0) AS spend,
       max(placed) AS last_order_at
FROM customer_docs d LEFT JOIN counted ON counted._id = d._id
WHERE d.deleted_at IS NULL
GROUP BY ALL
