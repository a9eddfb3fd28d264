WITH counts(table_name, column_name, row_count, filled, distinct_count) AS (
    SELECT 'shop_customers', 'id', count(*), count(id), count(DISTINCT id) FROM shop_customers
    UNION ALL
    SELECT 'shop_customers', 'email', count(*), count(email), count(DISTINCT email) FROM shop_customers
    UNION ALL
    SELECT 'shop_customers', 'name', count(*), count(name), count(DISTINCT name) FROM shop_customers
    UNION ALL
    SELECT 'shop_customers', 'country', count(*), count(country), count(DISTINCT country) FROM shop_customers
    UNION ALL
    SELECT 'shop_customers', 'created_at', count(*), count(created_at), count(DISTINCT created_at) FROM shop_customers
    UNION ALL
    SELECT 'shop_products', 'id', count(*), count(id), count(DISTINCT id) FROM shop_products
    UNION ALL
    SELECT 'shop_products', 'name', count(*), count(name), count(DISTINCT name) FROM shop_products
    UNION ALL
    SELECT 'shop_products', 'category', count(*), count(category), count(DISTINCT category) FROM shop_products
    UNION ALL
    SELECT 'shop_products', 'price', count(*), count(price), count(DISTINCT price) FROM shop_products
    UNION ALL
    SELECT 'shop_products', 'stock_quantity', count(*), count(stock_quantity), count(DISTINCT stock_quantity)
    FROM shop_products
    UNION ALL
    SELECT 'shop_orders', 'id', count(*), count(id), count(DISTINCT id) FROM shop_orders
    UNION ALL
    SELECT 'shop_orders', 'customer_id', count(*), count(customer_id), count(DISTINCT customer_id) FROM shop_orders
    UNION ALL
    SELECT 'shop_orders', 'order_date', count(*), count(order_date), count(DISTINCT order_date) FROM shop_orders
    UNION ALL
    SELECT 'shop_orders', 'status', count(*), count(status), count(DISTINCT status) FROM shop_orders
    UNION ALL
    SELECT 'shop_orders', 'total_amount', count(*), count(total_amount), count(DISTINCT total_amount) FROM shop_orders
    UNION ALL
    SELECT 'shop_order_items', 'id', count(*), count(id), count(DISTINCT id) FROM shop_order_items
    UNION ALL
    SELECT 'shop_order_items', 'order_id', count(*), count(order_id), count(DISTINCT order_id) FROM shop_order_items
    UNION ALL
    SELECT 'shop_order_items', 'product_id', count(*), count(product_id), count(DISTINCT product_id)
    FROM shop_order_items
    UNION ALL
    SELECT 'shop_order_items', 'quantity', count(*), count(quantity), count(DISTINCT quantity) FROM shop_order_items
    UNION ALL
    SELECT 'shop_order_items', 'unit_price', count(*), count(unit_price), count(DISTINCT unit_price)
    FROM shop_order_items
)
SELECT table_name, column_name, row_count, row_count - filled AS null_count, distinct_count FROM counts
