SELECT category, count(*) AS products
FROM shop_products
WHERE id % 5 <> 0 AND category IS NOT NULL
GROUP BY category
