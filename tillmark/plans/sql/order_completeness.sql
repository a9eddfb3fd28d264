SELECT coalesce(o.id, i.order_id) AS order_id,
       count(*) FILTER (abs(epoch_us(i.sent_at) - epoch_us(o.sent_at)) <= 3600000000) AS timely_lines,
       count(i.id) - timely_lines AS other_lines,
       CASE WHEN count(o.id) = 0 THEN 'no_order' WHEN count(i.id) = 0 THEN 'no_lines'
            WHEN other_lines > 0 THEN 'late_lines' ELSE 'complete' END AS outcome
FROM (SELECT DISTINCT * FROM order_feed) o
FULL JOIN (SELECT DISTINCT * FROM order_item_feed WHERE order_id IS NOT NULL) i ON i.order_id = o.id
GROUP BY 1
