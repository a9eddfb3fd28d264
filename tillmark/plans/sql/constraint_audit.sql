WITH customer_ids AS (
    SELECT id FROM shop_customers UNION SELECT id FROM customer_feed WHERE id IS NOT NULL
), product_ids AS (
    SELECT id FROM shop_products UNION SELECT id FROM product_feed WHERE id IS NOT NULL
), order_ids AS (
    SELECT id FROM shop_orders UNION SELECT id FROM order_feed WHERE id IS NOT NULL
), findings(table_name, finding) AS (
    SELECT 'shop_customers', unnest([
        ('id', 'not_null', count(*) - count(id)),
        ('email', 'not_null', count(*) - count(email)),
        ('name', 'not_null', count(*) - count(name)),
        ('id', 'unique', count(id) - count(DISTINCT id)),
        ('email', 'unique', count(email) - count(DISTINCT email)),
        ('email', 'max_length', count(*) FILTER (length(email) > 255)),
        ('name', 'max_length', count(*) FILTER (length(name) > 255)),
        ('country', 'max_length', count(*) FILTER (length(country) > 100))
    ]) FROM shop_customers
    UNION ALL
    SELECT 'customer_feed', unnest([
        ('id', 'not_null', count(*) - count(id)),
        ('email', 'not_null', count(*) - count(email)),
        ('name', 'not_null', count(*) - count(name)),
        ('id', 'unique', count(id) - count(DISTINCT id)),
        ('email', 'unique', count(email) - count(DISTINCT email)),
        ('email', 'max_length', count(*) FILTER (length(email) > 255)),
        ('name', 'max_length', count(*) FILTER (length(name) > 255)),
        ('country', 'max_length', count(*) FILTER (length(country) > 100))
    ]) FROM customer_feed
    UNION ALL
    SELECT 'shop_products', unnest([
        ('id', 'not_null', count(*) - count(id)),
        ('name', 'not_null', count(*) - count(name)),
        ('price', 'not_null', count(*) - count(price)),
        ('id', 'unique', count(id) - count(DISTINCT id)),
        ('name', 'max_length', count(*) FILTER (length(name) > 255)),
        ('category', 'max_length', count(*) FILTER (length(category) > 100))
    ]) FROM shop_products
    UNION ALL
    SELECT 'product_feed', unnest([
        ('id', 'not_null', count(*) - count(id)),
        ('name', 'not_null', count(*) - count(name)),
        ('price', 'not_null', count(*) - count(price)),
        ('id', 'unique', count(id) - count(DISTINCT id)),
        ('name', 'max_length', count(*) FILTER (length(name) > 255)),
        ('category', 'max_length', count(*) FILTER (length(category) > 100))
    ]) FROM product_feed
    UNION ALL
    SELECT 'shop_orders', unnest([
        ('id', 'not_null', count(*) - count(id)),
        ('id', 'unique', count(id) - count(DISTINCT id)),
        ('status', 'max_length', count(*) FILTER (length(status) > 50)),
        ('status', 'allowed_value', count(*) FILTER (status NOT IN ('pending', 'completed', 'cancelled'))),
        ('customer_id', 'foreign_key', count(customer_id) FILTER (customer_id NOT IN (SELECT id FROM shop_customers)))
    ]) FROM shop_orders
    UNION ALL
    SELECT 'order_feed', unnest([
        ('id', 'not_null', count(*) - count(id)),
        ('id', 'unique', count(id) - count(DISTINCT id)),
        ('status', 'max_length', count(*) FILTER (length(status) > 50)),
        ('status', 'allowed_value', count(*) FILTER (status NOT IN ('pending', 'completed', 'cancelled'))),
        ('customer_id', 'foreign_key', count(customer_id) FILTER (customer_id NOT IN (FROM customer_ids)))
    ]) FROM order_feed
    UNION ALL
    SELECT 'shop_order_items', unnest([
        ('id', 'not_null', count(*) - count(id)),
        ('quantity', 'not_null', count(*) - count(quantity)),
        ('unit_price', 'not_null', count(*) - count(unit_price)),
        ('id', 'unique', count(id) - count(DISTINCT id)),
        ('order_id', 'foreign_key', count(order_id) FILTER (order_id NOT IN (SELECT id FROM shop_orders))),
        ('product_id', 'foreign_key', count(product_id) FILTER (product_id NOT IN (SELECT id FROM shop_products)))
    ]) FROM shop_order_items
    UNION ALL
    SELECT 'order_item_feed', unnest([
        ('id', 'not_null', count(*) - count(id)),
        ('quantity', 'not_null', count(*) - count(quantity)),
        ('unit_price', 'not_null', count(*) - count(unit_price)),
        ('id', 'unique', count(id) - count(DISTINCT id)),
        ('order_id', 'foreign_key', count(order_id) FILTER (order_id NOT IN (FROM order_ids))),
        ('product_id', 'foreign_key', count(product_id) FILTER (product_id NOT IN (FROM product_ids)))
    ]) FROM order_item_feed
)
SELECT table_name, finding[1] AS column_name, finding[2] AS rule_name, finding[3] AS violations FROM findings
