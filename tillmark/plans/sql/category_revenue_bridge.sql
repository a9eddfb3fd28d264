WITH months AS (
    SELECT date_trunc('month', order_date)::DATE AS sales_month, category,
           sum(greatest(quantity, 0) * price) AS list_value,
           sum(greatest(quantity, 0) * (price - unit_price)) AS discounts,
           sum(greatest(-quantity, 0) * unit_price) AS returns,
           nullif(sum(greatest(quantity, 0)), 0) AS bought, sum(greatest(-quantity, 0)) AS returned
    FROM shop_order_items i
    JOIN shop_orders o ON o.id = i.order_id
    JOIN shop_products p ON p.id = i.product_id
    WHERE status = 'completed' AND order_date IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (bought, returned), list_value - discounts - returns AS total_revenue,
       ((20000 * returned + bought) // (2 * bought)) / 100 AS returned_units_pct
FROM months
