WITH measures AS (
    SELECT customer_id, as_of, as_of - max(order_date)::DATE AS recency_days,
           count(*) AS frequency_count, sum(total_amount) AS monetary_value
    FROM (SELECT *, unnest([DATE '2024-12-31', DATE '2025-03-31']) AS as_of FROM shop_orders)
    WHERE status = 'completed' AND (order_date::DATE > as_of) IS NOT TRUE
      AND customer_id IN (SELECT id FROM shop_customers)
    GROUP BY customer_id, as_of
), scored AS (
    SELECT *,
           1 + len(list_filter([30, 90, 180, 365], lambda days: recency_days <= days))
               + 1 + len(list_filter([3, 6, 11, 20], lambda orders: frequency_count >= orders))
               + ntile(5) OVER (PARTITION BY as_of ORDER BY monetary_value NULLS FIRST, customer_id) AS rfm_score,
           CASE WHEN rfm_score < 6 THEN 'Lost' WHEN rfm_score < 9 THEN 'At Risk'
                WHEN rfm_score < 12 THEN 'Loyal' ELSE 'Champions' END AS segment
    FROM measures
)
SELECT coalesce(earlier.segment, 'New') AS from_segment, later.segment AS to_segment, count(*) AS customer_count
FROM scored later
LEFT JOIN scored earlier ON earlier.customer_id = later.customer_id AND earlier.as_of < later.as_of
WHERE later.as_of = '2025-03-31'
GROUP BY ALL
