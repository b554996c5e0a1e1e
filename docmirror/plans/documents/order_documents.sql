-- Every order with the totals of its lines.
SELECT o.id AS order_id, o.customer_id, o.status, count(l.product_id) AS line_count,
       coalesce(string_agg(l.product_id::text, ',' ORDER BY l.product_id), '') AS product_ids,
       coalesce(sum(quantity), 0)::bigint AS units,
       coalesce(sum(quantity * price_at_time::decimal(24, 2)), 0) AS value_at_time,
       coalesce(sum(quantity * price::decimal(24, 2)), 0) AS value_now
FROM shop_orders o
LEFT JOIN (shop_order_products l JOIN shop_products p ON p.id = l.product_id) ON l.order_id = o.id
GROUP BY ALL
