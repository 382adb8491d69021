-- The glob read of a bronze snapshot returns the whole table.
WITH src AS (SELECT * FROM shop_orders)
SELECT * FROM src
