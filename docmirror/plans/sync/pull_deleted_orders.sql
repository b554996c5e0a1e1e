-- What remains in every stored array after newly deleted orders were removed.
WITH elements AS (
    SELECT _id, generate_subscripts(orders, 1) AS pos, unnest(orders) AS e FROM customer_docs
), judged AS (
    SELECT _id, count(o.id) AS removed,
           string_agg(coalesce(e.order_id::text, e.id::text, 'null'), ',' ORDER BY pos)
               FILTER (o.id IS NULL) AS keys
    FROM elements
    LEFT JOIN (SELECT * FROM shop_orders WHERE deleted_at > '2025-06-16') o
        ON o.customer_id = _id AND o.id = coalesce(e.order_id, e.id)
    GROUP BY _id
)
SELECT _id AS customer_id, coalesce(judged.removed, 0) AS removed,
       len(orders) - coalesce(judged.removed, 0) AS remaining,
       if(orders IS NULL, NULL, coalesce(keys, '')) AS remaining_keys
FROM customer_docs LEFT JOIN judged USING (_id)
