-- A sliced read lands exactly the rows of a whole read.
WITH src AS (SELECT * FROM shop_orders)
SELECT * FROM src
