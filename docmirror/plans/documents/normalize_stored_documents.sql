-- The freshest copy of each order in each document, with typed times.
WITH elements AS (
    SELECT _id, generate_subscripts(orders, 1) AS pos, unnest(orders) AS e FROM customer_docs
), typed AS (
    SELECT _id, pos, coalesce(e.order_id, e.id) AS order_id, e.status, e.products, [
        try_cast(regexp_extract(written,
            '^\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?$') AS timestamp)
        FOR written IN [e.created_at, e.updated_at, e.deleted_at]] AS times
    FROM elements
), kept AS (
    SELECT *, count(*) OVER (PARTITION BY _id, order_id) AS copies
    FROM typed WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY _id, order_id ORDER BY times[2] DESC NULLS LAST, pos) = 1
)
SELECT _id AS customer_id, order_id,
       row_number() OVER (PARTITION BY _id ORDER BY order_id)::int AS order_pos, status,
       times[1] AS created_at, times[2] AS updated_at, times[3] AS deleted_at,
       coalesce(len(products), 0) AS line_count, copies
FROM kept
