WITH demand AS (
    SELECT product_id, sum(quantity)::BIGINT AS units
    FROM shop_order_items i
    JOIN shop_orders o ON o.id = i.order_id
    WHERE status = 'completed' AND order_date::DATE BETWEEN '2025-01-01' AND '2025-03-31'
    GROUP BY product_id
), cover AS (
    SELECT category, price, greatest(stock_quantity, 0) AS stock, coalesce(units, 0) AS sold
    FROM shop_products
    LEFT JOIN demand ON product_id = id
)
SELECT category, count(*) AS product_count, sum(stock)::BIGINT AS stock_units, sum(sold)::BIGINT AS units_sold_90,
       sum(sold) / nullif(sum(stock), 0) AS turnover,
       sum(stock * price) AS stock_value,
       coalesce(sum(stock * price) FILTER (sold <= 0), 0) AS dead_stock_value,
       sum(greatest(ceil(sold / 2)::BIGINT - stock, 0) * price) AS reorder_value
FROM cover
GROUP BY category
