WITH states AS (
    SELECT order_id, change_id, CASE WHEN op <> 'delete' THEN status END AS status, op = 'delete' AS deleted, sent_at
    FROM order_changes
    UNION
    SELECT id, NULL, status, false, NULL FROM shop_orders
), starts AS (
    SELECT *
    FROM states
    WINDOW log AS (PARTITION BY order_id ORDER BY change_id NULLS FIRST)
    QUALIFY deleted IS DISTINCT FROM lag(deleted) OVER log OR status IS DISTINCT FROM lag(status) OVER log
)
SELECT order_id, row_number() OVER log AS period_no, status, deleted,
       sent_at AS valid_from, lead(sent_at) OVER log AS valid_to
FROM starts
WINDOW log AS (PARTITION BY order_id ORDER BY change_id NULLS FIRST)
