-- Every document once the latest image of each customer is merged into it.
WITH latest AS (
    SELECT * FROM customer_changes
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY committed_at DESC, change_id DESC) = 1
)
SELECT customer_id, c.name, c.email,
       replace(strftime(c.updated_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS updated_at,
       replace(strftime(c.deleted_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS deleted_at,
       support_note, if(_id IS NULL, 0, len(orders)) AS order_elements,
       if(_id IS NULL, 'inserted', 'updated') AS action
FROM latest c LEFT JOIN customer_docs ON _id = customer_id
UNION ALL
SELECT _id, name, email, updated_at, deleted_at, support_note, len(orders), 'untouched'
FROM customer_docs WHERE _id NOT IN (SELECT customer_id FROM latest)
