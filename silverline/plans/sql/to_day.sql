-- Each order's time and its calendar day.
WITH src AS (SELECT order_id, order_date FROM shop_orders)
SELECT order_id, order_date, CAST(order_date AS DATE) AS order_day FROM src
