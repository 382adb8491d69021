-- Source orders stamped with a run instant, every column but the stamp.
WITH src AS (SELECT * FROM shop_orders)
SELECT * FROM src
