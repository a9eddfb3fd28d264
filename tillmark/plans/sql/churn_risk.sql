WITH measures AS (
    SELECT customer_id, c.name AS customer_name, email,
           DATE '2025-03-31' - max(order_date)::DATE AS recency_days,
           count(*) AS frequency_count, sum(total_amount) AS monetary_value
    FROM shop_orders o
    JOIN shop_customers c ON c.id = o.customer_id
    WHERE status = 'completed' AND (order_date::DATE > '2025-03-31') IS NOT TRUE
    GROUP BY ALL
), scored AS (
    SELECT *,
           1 + len(list_filter([30, 90, 180, 365], lambda days: recency_days <= days))
               + 1 + len(list_filter([3, 6, 11, 20], lambda orders: frequency_count >= orders))
               + ntile(5) OVER (ORDER BY monetary_value NULLS FIRST, customer_id) AS rfm_score,
           CASE WHEN rfm_score < 6 THEN 'Lost' WHEN rfm_score < 9 THEN 'At Risk'
                WHEN rfm_score < 12 THEN 'Loyal' ELSE 'Champions' END AS segment
    FROM measures
)
SELECT * FROM scored WHERE rfm_score < 9
