-- The snapshot holds every source row and column unchanged.
WITH src AS (SELECT * FROM shop_orders)
SELECT * FROM src
