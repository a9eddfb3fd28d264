WITH lines AS (
    SELECT order_id, sum(quantity * unit_price) AS lines_amount, count(*) AS line_count
    FROM shop_order_items
    WHERE order_id IS NOT NULL
    GROUP BY order_id
)
SELECT coalesce(o.id, l.order_id) AS order_id,
       CASE WHEN o.id IS NULL THEN 'no_order'
            WHEN l.order_id IS NULL THEN 'no_lines'
            WHEN total_amount IS NULL THEN 'no_total'
            ELSE 'mismatch' END AS issue,
       total_amount, lines_amount, total_amount - lines_amount AS difference, coalesce(line_count, 0) AS line_count
FROM shop_orders o
FULL JOIN lines l ON l.order_id = o.id
WHERE (total_amount = lines_amount) IS NOT TRUE
