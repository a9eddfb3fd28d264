WITH demand AS (
    SELECT product_id,
           sum(quantity) FILTER (DATE '2025-02-28' - order_date::DATE BETWEEN 0 AND 89) AS old_units,
           sum(quantity) FILTER (DATE '2025-03-31' - order_date::DATE BETWEEN 0 AND 89) AS new_units
    FROM shop_order_items i
    JOIN shop_orders o ON o.id = i.order_id
    WHERE status = 'completed'
    GROUP BY product_id
), cover AS (
    SELECT product_id, coalesce(stock_quantity, 0)::BIGINT AS stock,
           CASE WHEN old_units > 0 THEN stock * 90 / old_units END AS old_days,
           CASE WHEN new_units > 0 THEN stock * 90 / new_units END AS new_days
    FROM demand
    JOIN shop_products ON id = product_id
)
SELECT product_id,
       CASE WHEN old_days < 7 THEN 'Critical' WHEN old_days < 30 THEN 'Low' END AS old_status,
       CASE WHEN new_days < 7 THEN 'Critical' WHEN new_days < 30 THEN 'Low' END AS new_status,
       CASE WHEN old_status IS NULL THEN 'added' WHEN new_status IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type
FROM cover
WHERE old_status IS DISTINCT FROM new_status
