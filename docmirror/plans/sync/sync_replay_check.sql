-- Two runs in a row in each mode: the documents after each, and those that the second alters.
WITH runs (mode, run, mark) AS (
    VALUES ('rebuild', 1, TIMESTAMP '2025-06-16'), ('rebuild', 2, TIMESTAMP '2025-06-30 12:00'),
           ('replace', 1, TIMESTAMP '2025-06-16'), ('replace', 2, TIMESTAMP '2025-06-30 12:00')
), customers AS (
    SELECT runs.*, c.id,
           greatest(c.created_at, c.updated_at) > mark OR c.deleted_at IS NOT NULL AS changed
    FROM runs, shop_customers c
), sent AS (
    SELECT c.mode, c.run, c.id, coalesce(list(o.id ORDER BY o.id) FILTER (
               o.id IS NOT NULL AND CASE mode
                   WHEN 'rebuild' THEN o.deleted_at IS NULL
                   ELSE (o.updated_at > mark OR (changed AND o.deleted_at IS NOT NULL))
                        AND (o.deleted_at IS NULL OR o.deleted_at <= mark) END), []) AS order_ids
    FROM customers c LEFT JOIN shop_orders o ON o.customer_id = c.id
    GROUP BY c.mode, c.run, c.id
    HAVING bool_or(changed OR greatest(o.updated_at, o.deleted_at) > mark)
), documents AS (
    SELECT mode, id NOT IN (SELECT _id FROM customer_docs) AS created,
           bool_or(run = 1) AS in_first, bool_or(run = 2) AS in_second,
           min(order_ids) != max(order_ids) AS altered
    FROM sent GROUP BY mode, id
), counts AS (
    SELECT mode,
           (SELECT count(*) FROM customer_docs) AS stored,
           count(*) FILTER (created AND in_first) AS created_first,
           count(*) FILTER (created) AS created_second,
           count(*) FILTER (in_second) AS resent,
           count(*) FILTER (altered) AS altered
    FROM (SELECT DISTINCT mode FROM runs) LEFT JOIN documents USING (mode)
    GROUP BY mode
)
SELECT mode, stored + created_first AS documents_first, stored + created_second AS documents_second,
       created_first = created_second AS same_count, resent, altered
FROM counts
