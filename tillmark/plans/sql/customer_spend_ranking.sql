WITH spenders AS (
    SELECT customer_id, sum(total_amount) AS spend
    FROM shop_orders
    WHERE status = 'completed' AND customer_id IN (SELECT id FROM shop_customers)
    GROUP BY customer_id
)
SELECT *, row_number() OVER upwards AS place,
       sum(coalesce(spend, 0)) OVER upwards AS cumulative_spend,
       ntile(5) OVER upwards AS quintile,
       rank() OVER (ORDER BY spend DESC NULLS LAST) AS spend_rank
FROM spenders
WINDOW upwards AS (ORDER BY spend NULLS FIRST, customer_id)
