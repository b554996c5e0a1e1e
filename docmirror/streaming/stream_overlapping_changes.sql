-- The order changes within five minutes of a change of their own customer.
WITH pairs AS (
    SELECT DISTINCT o.change_id, o.order_id, o.customer_id, c.change_id AS match_id,
           epoch_us(c.committed_at) - epoch_us(o.committed_at) AS gap
    FROM order_changes o JOIN customer_changes c USING (customer_id)
    WHERE abs(gap) <= 300000000
)
SELECT change_id, order_id, customer_id, count(*) AS matches,
       first(match_id ORDER BY abs(gap), match_id) AS nearest_change_id,
       first(gap ORDER BY abs(gap), match_id) AS gap_micros
FROM pairs GROUP BY ALL
