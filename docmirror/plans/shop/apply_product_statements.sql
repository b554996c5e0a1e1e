-- The catalogue after all queued updates and deletes.
WITH statements AS (
    SELECT *, row_number() OVER (ORDER BY executed_at, statement_id) AS seq,
           try_cast(if(verb = 'delete', '{}', fields) AS json) AS members
    FROM (SELECT DISTINCT * FROM shop_statements)
    WHERE table_name = 'products' AND verb IN ('update', 'delete')
), parsed AS (
    SELECT *, members ->> 'name' AS new_name,
           CASE WHEN regexp_full_match(members ->> 'price', ' *-?\d+(\.\d+)? *') THEN round(
               try_cast(regexp_extract(members ->> 'price', '-?\d+(\.\d{1,3})?') AS decimal(38, 3)),
               2) END AS new_price
    FROM statements
), judged AS (
    SELECT *, coalesce(
        json_type(members) = 'OBJECT'
        AND (NOT json_exists(members, 'name') OR length(new_name) <= 200)
        AND (NOT json_exists(members, 'price') OR abs(new_price) < 100000000), false) AS sound
    FROM parsed
)
SELECT p.id, coalesce(arg_max(new_name, seq) FILTER (sound), p.name) AS name,
       coalesce(arg_max(new_price, seq) FILTER (sound), p.price)::decimal(10, 2) AS price,
       coalesce(max(executed_at) FILTER (sound), p.updated_at) AS updated_at,
       coalesce(max(executed_at) FILTER (verb = 'delete'), p.deleted_at) AS deleted_at,
       count(*) FILTER (sound) AS applied, count(*) FILTER (NOT sound) AS rejected
FROM shop_products p LEFT JOIN judged ON product_id = p.id
GROUP BY p.id, p.name, p.price, p.updated_at, p.deleted_at
