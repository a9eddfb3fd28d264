WITH accepted AS (
    SELECT DISTINCT ON (id) id, name, category, price, stock_quantity
    FROM product_feed
    WHERE id IS NOT NULL AND price IS NOT NULL AND length(name) <= 255 AND coalesce(length(category), 0) <= 100
    ORDER BY id, change_id DESC
)
SELECT *, CASE WHEN id IN (SELECT id FROM shop_products) THEN 'updated' ELSE 'inserted' END AS outcome FROM accepted
UNION ALL
SELECT *, 'kept' FROM shop_products ANTI JOIN accepted USING (id)
