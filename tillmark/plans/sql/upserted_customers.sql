WITH candidates AS (
    SELECT DISTINCT ON (id) id, email, name, country, created_at
    FROM customer_feed
    WHERE id IS NOT NULL AND length(email) <= 255 AND length(name) <= 255 AND coalesce(length(country), 0) <= 100
    ORDER BY id, change_id DESC
), accepted AS (
    SELECT *
    FROM candidates c
    WHERE NOT EXISTS (FROM shop_customers s WHERE s.email = c.email AND s.id <> c.id)
      AND (email IN (SELECT email FROM shop_customers)
           OR NOT EXISTS (FROM candidates rival WHERE rival.email = c.email AND rival.id <> c.id))
)
SELECT *, CASE WHEN id IN (SELECT id FROM shop_customers) THEN 'updated' ELSE 'inserted' END AS outcome FROM accepted
UNION ALL
SELECT *, 'kept' FROM shop_customers ANTI JOIN accepted USING (id)
