WITH history AS (
    SELECT *, row_number() OVER sequence AS order_no, count(*) OVER (PARTITION BY customer_id) AS orders,
           order_date::DATE - lag(order_date::DATE) OVER sequence AS gap
    FROM shop_orders
    WHERE status = 'completed'
    WINDOW sequence AS (PARTITION BY customer_id ORDER BY order_date NULLS LAST, id)
), winners AS (
    SELECT customer_id, category
    FROM history o
    JOIN shop_order_items i ON i.order_id = o.id
    JOIN shop_products p ON p.id = i.product_id
    GROUP BY customer_id, category
    QUALIFY sum(quantity) = max(sum(quantity)) OVER (PARTITION BY customer_id)
)
SELECT h.customer_id, c.name AS customer_name, email, count(*) AS total_orders,
       avg(gap) AS avg_days_between_orders, stddev_pop(gap) AS stddev_days_between_orders,
       (SELECT string_agg(category, ', ' ORDER BY category) FROM winners w WHERE w.customer_id = h.customer_id)
           AS most_frequent_category,
       avg(total_amount) AS avg_order_value,
       CASE WHEN sum(total_amount) FILTER (order_no > orders - 3) * count(total_amount) FILTER (order_no <= 3)
                 > sum(total_amount) FILTER (order_no <= 3) * count(total_amount) FILTER (order_no > orders - 3)
            THEN 'Increasing' ELSE 'Decreasing' END AS trend_indicator,
       max(order_date)::DATE - min(order_date)::DATE AS customer_lifetime_days
FROM history h
JOIN shop_customers c ON c.id = h.customer_id
GROUP BY h.customer_id, c.name, email
HAVING count(*) >= 3 AND bool_or(year(order_date) = 2024)
