-- Rows observed while writing each snapshot.
WITH src AS (SELECT 1)
SELECT 'shop_orders' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM shop_orders
UNION ALL SELECT 'shop_users', CAST(count(*) AS BIGINT) FROM shop_users
