WITH states AS (
    SELECT id, change_id, price, (stock_quantity > 0) IS TRUE AS in_stock, sent_at
    FROM product_feed
    WHERE id IS NOT NULL AND price IS NOT NULL AND length(name) <= 255 AND coalesce(length(category), 0) <= 100
    UNION
    SELECT id, NULL, price, (stock_quantity > 0) IS TRUE, NULL FROM shop_products
), starts AS (
    SELECT *
    FROM states
    WINDOW log AS (PARTITION BY id ORDER BY change_id NULLS FIRST)
    QUALIFY (price, in_stock) IS DISTINCT FROM lag((price, in_stock)) OVER log
)
SELECT id AS product_id, row_number() OVER log AS period_no, price, in_stock,
       sent_at AS valid_from, lead(sent_at) OVER log AS valid_to
FROM starts
WINDOW log AS (PARTITION BY id ORDER BY change_id NULLS FIRST)
