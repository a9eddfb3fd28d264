WITH RECURSIVE versions AS (
    SELECT DISTINCT id,
           translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS address
    FROM (SELECT id, email FROM shop_customers UNION ALL SELECT id, email FROM customer_feed)
    WHERE id IS NOT NULL
), stars AS (
    SELECT id, min(id) OVER (PARTITION BY address) AS centre FROM versions WHERE address <> ''
), links AS (
    SELECT id AS source, centre AS target FROM stars UNION SELECT centre, id FROM stars
), reached(origin, id) AS (
    SELECT id, id FROM versions
    UNION
    SELECT origin, target FROM reached JOIN links ON source = id WHERE origin < target
)
SELECT id AS customer_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY id
