-- The groups of accounts that shared emails link, by paths of any length.
WITH RECURSIVE sightings AS (
    SELECT DISTINCT id, nullif(translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                         'abcdefghijklmnopqrstuvwxyz'), '') AS email
    FROM (SELECT id, email FROM shop_customers
          UNION ALL SELECT _id, email FROM customer_docs
          UNION ALL SELECT customer_id, email FROM customer_changes)
), spokes AS (
    SELECT id, min(id) OVER (PARTITION BY email) AS hub FROM sightings WHERE email IS NOT NULL
), links (a, b) AS (
    SELECT id, hub FROM spokes UNION SELECT hub, id FROM spokes
), reached (id, origin) AS (
    SELECT id, id FROM sightings
    UNION
    SELECT b, origin FROM reached JOIN links ON a = id WHERE origin < b
        AND origin NOT IN (SELECT id FROM spokes WHERE hub < id)
), accounts AS (
    SELECT id, min(origin) AS group_id FROM reached GROUP BY id
)
SELECT id AS customer_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
       count(email) AS emails
FROM accounts JOIN sightings USING (id)
GROUP BY id, group_id
